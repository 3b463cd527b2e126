"""File system utilities for any storage that Spark can access."""

import re
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._fs.mkdirs(self._new_path(self.path))

    def has(self, child: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._new_path(self.path, child))

    def count_and_size(self, child: str) -> tuple[int, int]:
        """Return a subfolder's recursive file count and size in bytes, or zeros if it is missing."""
        if not self.has(child):
            return 0, 0
        summary = self._fs.getContentSummary(self._new_path(self.path, child))
        return summary.getFileCount(), summary.getLength()

    def move(self, child: str, new_child: str) -> None:
        """Move a file or subfolder, failing if the destination exists."""
        target = self._new_path(self.path, new_child)
        self._fs.mkdirs(target.getParent())
        if self.has(new_child) or not self._fs.rename(
            self._new_path(self.path, child), target
        ):
            raise OSError(f"could not move {child} to {new_child} in {self.path}")

    def release(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._fs.delete(self._new_path(self.path), True)

    def names(self, child: str) -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it doesn't exist."""
        folder = self._new_path(self.path, child)
        entries = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, child: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._new_path(self.path, child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, child: str, text: str) -> None:
        """Create a small text file atomically."""
        target = self._new_path(self.path, child)
        temp_path = self._new_path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target):
            raise OSError(f"could not create {target}")


def arrow_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Folder.path`` to an Arrow file system and path for use in a Python task."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def create_file(fs: pyarrow.fs.FileSystem, path: str, content: bytes) -> None:
    """Create a file atomically from a task. Skip an identical existing file; raise if it differs."""
    if fs.get_file_info(path).is_file:
        with fs.open_input_stream(path) as existing:
            if existing.read() != content:
                raise FileExistsError(f"{path} exists and holds other bytes")
        return
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, path)
