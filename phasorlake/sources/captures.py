"""Read and write capture folders: raw device bytes stored as ``<stream_id>/<byte_offset>.bin``.

Stream IDs are percent-encoded so that every ID maps to a valid, non-hidden folder name.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substr,
    try_url_decode,
    when,
)

from phasorlake.operators.runs import assemble_runs
from phasorlake.sources.files import Folder, arrow_location, create_file
from phasorlake.sources.tables import file_stream_options

# Spark reads each binary file in full, so capture files roll over at this size.
MAX_FILE_BYTES = 1 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.bin"}
# Folder name for the empty stream ID. It cannot collide with any other encoded ID.
_EMPTY_ID = "%"


def _folder_name(stream_id: str) -> str:
    # Spark skips names that start with a dot or an underscore, as well as some names that end
    # with one.
    encoded = re.sub(
        r"^[._]|[._]$", lambda match: f"%{ord(match[0]):02X}", quote(stream_id, safe="")
    )
    return encoded or _EMPTY_ID


def write_captures(
    chunks: DataFrame, folder: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Write contiguous byte runs to files, rolling over at every multiple of ``max_file_bytes``.

    Files are renamed into place once complete and are never overwritten. An existing file with the
    same content is skipped, so task retries are idempotent. Different content fails the job.
    """
    root = Folder(chunks.sparkSession, folder)
    root.create()
    root_path = root.path

    def write_partition(rows: Iterator[Row]) -> None:
        fs, base_path = arrow_location(root_path)
        for stream_id, byte_offset, payload in rows:
            create_file(
                fs, f"{base_path}/{_folder_name(stream_id)}/{byte_offset}.bin", payload
            )

    assemble_runs(chunks, max_file_bytes).foreachPartition(write_partition)


def _files_to_chunks(files: DataFrame, root: str) -> DataFrame:
    relative_path = substr("path", lit(len(root.rstrip("/")) + 2))
    folder, offset = (
        regexp_extract(relative_path, r"\A([^/]+)/(-?\d+)\.bin\z", group)
        for group in (1, 2)
    )
    decoded_id = try_url_decode(replace(folder, lit("+"), lit("%2B")))
    return files.select(
        when(folder == _EMPTY_ID, "").otherwise(decoded_id).alias("stream_id"),
        offset.try_cast("bigint").alias("byte_offset"),
        col("content").alias("payload"),
        col("modificationTime").alias("received_at"),
    ).dropna(subset=["stream_id", "byte_offset"])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read a capture folder as one chunk per file, ignoring files outside the naming scheme."""
    root = Folder(spark, folder).path
    return _files_to_chunks(
        spark.read.load(root, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS), root
    )


def stream_captures(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_captures``, also picking up new files regardless of age."""
    root = Folder(spark, folder).path
    files = spark.readStream.load(
        root,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        **_READ_OPTIONS,
        **file_stream_options(files_per_batch),
    )
    return _files_to_chunks(files, root)
