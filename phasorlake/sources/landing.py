"""The folder in which collector tasks land what they receive, and the stream that follows it.

    <landing>/<table>/<writer>/<number // FILES_PER_FOLDER>/<number>.parquet

Every attempt of a task is a writer of its own, and numbers its files from 0 without gaps. So the
stream's position is one count per writer. Spark's file source would list the whole folder for each
batch and remember every file, of which a task lands one a second. Here the driver only asks whether
each writer's next file exists, and executors read the files themselves.

Nothing is moved or removed. Once all readers have passed a writer's earlier folders, a retention
rule may remove them.
"""

import io
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from phasorlake.sources.client import LANDING_SCHEMAS
from phasorlake.sources.files import Folder, arrow_location, create_file

FILES_PER_FOLDER = 4096
FILES_PER_TASK = 64

_SUFFIX = ".parquet"


def _file_path(folder: str, writer: str, file_number: int) -> str:
    return f"{folder}/{writer}/{file_number // FILES_PER_FOLDER}/{file_number}{_SUFFIX}"


class LandingWriter:
    """Writes landing files from within a task. ``name`` must never be reused by another writer."""

    def __init__(self, landing: str, name: str) -> None:
        self._files, self._folder = arrow_location(landing)
        self._name, self._counts = name, Counter()

    def land(self, table: str, rows: pa.Table) -> None:
        """Atomically write ``rows`` as the table's next Parquet file."""
        pq.write_table(rows, buffer := io.BytesIO())
        path = _file_path(f"{self._folder}/{table}", self._name, self._counts[table])
        create_file(self._files, path, buffer.getvalue())
        self._counts[table] += 1


def _names(files: FileSystem, folder: str) -> list[str]:
    entries = files.get_file_info(FileSelector(folder, allow_not_found=True))
    return [
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith((".", "_"))
    ]


def _count_landed_files(files: FileSystem, folder: str, writer: str) -> int:
    """Return a writer's file count, derived from its last non-empty subdirectory."""
    for subdir in sorted(_names(files, f"{folder}/{writer}"), key=int, reverse=True):
        if file_names := _names(files, f"{folder}/{writer}/{subdir}"):
            return max(int(name.removesuffix(_SUFFIX)) for name in file_names) + 1
    return 0


@dataclass
class _FileRangePartition(InputPartition):
    writer: str
    numbers: range


class LandingReader(DataSourceStreamReader):
    """Stream reader for one landing table. An offset maps each writer to its file count."""

    def __init__(self, path: str) -> None:
        self._path, self._counts = path, {}

    def initialOffset(self) -> dict:
        """Return the offset before the first file."""
        return {}

    def latestOffset(self) -> dict:
        """Return the offset after all currently available files."""
        files, folder = arrow_location(self._path)
        counts = {}
        for writer in sorted(_names(files, folder)):
            count = self._counts.get(writer) or _count_landed_files(
                files, folder, writer
            )
            while files.get_file_info(_file_path(folder, writer, count)).is_file:
                count += 1
            counts[writer] = count
        self._counts = counts
        return counts

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Split the files between two offsets into input partitions, one per task."""
        return [
            _FileRangePartition(
                writer, range(first, min(first + FILES_PER_TASK, count))
            )
            for writer, count in end.items()
            for first in range(start.get(writer, 0), count, FILES_PER_TASK)
        ]

    def read(self, partition: _FileRangePartition) -> Iterator[pa.RecordBatch]:
        """Yield a partition's record batches. A missing file raises rather than being skipped."""
        files, folder = arrow_location(self._path)
        for file_number in partition.numbers:
            with pq.ParquetFile(
                _file_path(folder, partition.writer, file_number), filesystem=files
            ) as file:
                yield from file.read(use_threads=False).to_batches()


class LandingSource(DataSource):
    """Streaming data source for a landing directory. Takes the options ``path`` and ``table``."""

    @classmethod
    def name(cls) -> str:
        """Return the source's format name."""
        return "phasorlake_landing"

    def schema(self) -> StructType:
        """Return the schema of the landing table."""
        return from_arrow_schema(LANDING_SCHEMAS[self.options["table"]])

    def streamReader(self, schema: StructType) -> LandingReader:
        """Create the stream reader for one query."""
        return LandingReader(f"{self.options['path']}/{self.options['table']}")


def stream_landed(
    spark: SparkSession, landing: str, table: str = "chunks"
) -> DataFrame:
    """Stream existing and new landed ``chunks`` or ``attempts``. Supports any number of queries."""
    spark.dataSource.register(LandingSource)
    return spark.readStream.load(
        Folder(spark, landing).path, LandingSource.name(), table=table
    )


def read_landed(spark: SparkSession, landing: str, table: str = "chunks") -> DataFrame:
    """Read the ``chunks`` or ``attempts`` landed so far as a batch DataFrame."""
    path = f"{Folder(spark, landing).path}/{table}"
    schema = from_arrow_schema(LANDING_SCHEMAS[table])
    return spark.read.load(path, "parquet", schema, recursiveFileLookup=True)
