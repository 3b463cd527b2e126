"""Batch and streaming readers for the input tables, using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from phasorlake import schemas

BATCH_BYTES = 64 << 30


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``: a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the named table's schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(path)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_table(spark, table, table_path(data_dir, table))


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Load several tables from ``data_dir``."""
    return [load(spark, data_dir, table) for table in tables]


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that limit the micro-batch size and never skip old files.

    Spark then tracks every file name, so use ``landing`` for feeds that write a file per second.
    """
    rate_limit = (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    )
    return {**rate_limit, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession,
    table: str,
    path: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    options = file_stream_options(files_per_batch) | options
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table]).options(**options)
    # Spark only streams a single file if its path is a glob pattern; the glob also matches directories.
    return reader.parquet(re.sub(r"(?<!/)/([\w.=-]+)/?$", r"/{\1}", path))


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the named table from ``data_dir`` as a stream."""
    return stream_table(spark, table, table_path(data_dir, table))
