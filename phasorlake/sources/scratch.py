"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from phasorlake.sources.files import Folder

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The name of a new folder under ``spark.checkpoint.dir``.

    Like Spark's own checkpoints it outlives the job, and is left to that folder's retention rule.
    """
    return f"{_get_scratch_root(spark)}/phasorlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it allows column
    pruning downstream and gives Spark the actual size when choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    _scoped_folders.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_observe(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with SQL aggregate values observed in the same job.

    A retried task may be counted twice, so use aggregates that are insensitive to duplicates.
    """
    observation = Observation()
    metrics = (F.expr(expr).alias(f"value_{i}") for i, expr in enumerate(agg_exprs))
    return materialize(df.observe(observation, *metrics)), list(
        observation.get.values()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, release the scratch tables that this thread materialized inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            Folder(spark, path).release()
