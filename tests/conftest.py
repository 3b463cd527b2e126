"""Shared fixtures: a Spark session and a data directory with sample and edge-case rows."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from phasorlake import schemas
from tests.odd_rows import edge_case_rows
from tests.support import land


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a fractional-hour UTC offset, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Directory containing the unmodified sample tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, sample_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Directory containing the sample tables plus the edge-case rows."""
    root = tmp_path_factory.mktemp("tables")
    for table in schemas.TABLE_SCHEMAS:
        table_dir = root / f"{table}.parquet"
        land(table_dir, table, edge_case_rows(table))
        shutil.copyfile(sample_dir / table_dir.name, table_dir / "sample.parquet")
    return str(root)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """A DuckDB connection with the tables from ``data_dir`` loaded."""
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            file_glob = f"{data_dir}/{table}.parquet/*.parquet"
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        yield connection
