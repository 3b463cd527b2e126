"""Fixtures for the sample corpus, extended with edge-case rows."""

from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import NEAR_DUPLICATES, EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS * 2 + NEAR_DUPLICATES, 1 << 40))
    extra_rows = {
        "documents": [
            {"doc_id": n, "text": t, "source": [None, "junk"][n % 2]}
            for n, t in edge_cases
        ],
        "pages": [
            {"page_id": n, "html": t, "url": t and t[:40]} for n, t in edge_cases
        ],
    }
    for name in TABLES:
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]), root / f"{name}.parquet"
        )
    return str(root)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Document text keyed by ``doc_id``, with nulls replaced by empty strings."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
