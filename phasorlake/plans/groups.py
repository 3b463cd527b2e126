"""Vectorized NumPy processing of many small groups.

``applyInPandas`` calls Python once per group, and that overhead dominates when groups are small.
These helpers instead pass an Arrow batch of complete groups to each call. Callers must choose keys
that bound the group size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes sorted rows and each row's group ID (0, 1, ...), and returns the output columns.
GroupMapFunc = Callable[[pa.Table, np.ndarray], Mapping[str, Any]]

# Approximate input limit per GroupMapFunc call; may be exceeded by the remainder of one group.
_BATCH_BYTES = 2 << 20
_ARROW_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``_BATCH_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BYTES_CONF_KEY, _BATCH_BYTES)


def _assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_new_group = np.zeros(len(table), bool)
    for key in keys:
        is_new_group[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), bool
        )
    return np.cumsum(is_new_group)


def _split_large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_rows = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        yield from (
            batch.slice(offset, max_rows) for offset in range(0, len(batch), max_rows)
        )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input, buffering each batch's last group until it is known to be complete."""
    pending: list[pa.RecordBatch] = []
    for batch in _split_large_batches(batches):
        previous_row = pending[-1][-1:] if pending else batch[:1]
        group_ids = _assign_group_ids(
            pa.Table.from_batches([previous_row, batch]), keys
        )[1:]
        last_group_start = int(np.argmax(group_ids))
        if group_ids[-1]:
            yield pa.Table.from_batches(
                [*pending, batch[:last_group_start]]
            ).combine_chunks()
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def group_slices(group_ids: np.ndarray) -> list[slice]:
    """Return the row slice of each group, given group IDs in ascending order."""
    bounds = [0, *(np.flatnonzero(np.diff(group_ids)) + 1).tolist(), len(group_ids)]
    return list(map(slice, bounds, bounds[1:]))


def map_sorted_groups(
    df: DataFrame, keys: Sequence[str], func: GroupMapFunc, schema: str
) -> DataFrame:
    """Like ``map_groups``, for input that is already partitioned and sorted by ``keys``."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, keys):
            columns = func(table, _assign_group_ids(table, keys))
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, result_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupMapFunc,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups sorted by ``order``. Keys must not be null."""
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_sorted_groups(grouped, keys, func, schema)
