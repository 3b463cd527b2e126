"""Changelog helpers for correcting published results when input arrives late.

A *change* is a row with a ``retracted`` flag: true deletes the row with the same key, and false
inserts a row. Only stream consumers see changes. Tables hold only the current rows, because
partitions affected by a retraction are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from phasorlake.sources.store import Commit, LayoutFunc, by_partition


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an insert."""
    return df.selectExpr("*", "false AS retracted")


def compute_changes(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the retractions and inserts that turn ``old`` into ``new``."""
    row_struct = struct(*new.columns)
    return (
        old.select(*key_columns, row_struct.alias("old"))
        .join(
            new.select(*key_columns, row_struct.alias("new")), list(key_columns), "full"
        )
        .filter("NOT old <=> new")
        .selectExpr("explode(map(true, old, false, new)) AS (retracted, change)")
        .filter("change IS NOT NULL")
        .select("change.*", "retracted")
    )


def merge_changes(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``df`` with the retractions and inserts in ``changes`` applied."""
    retained = df.join(changes.filter("retracted"), list(key_columns), "left_anti")
    return retained.select(df.columns).union(
        changes.filter("NOT retracted").select(df.columns)
    )


def apply_changes(
    commit: Commit,
    table: str,
    changes: DataFrame,
    key_columns: Sequence[str],
    partition_by: Sequence[str],
    layout_func: LayoutFunc = by_partition,
) -> DataFrame:
    """Overwrite partitions that have retractions, append to the others, and return the changes."""
    written, partitions_to_rewrite = commit.append_except(
        table, changes, "retracted", partition_by, layout_func
    )
    if partitions_to_rewrite:
        existing = commit.store.read(table, partitions_to_rewrite)
        retained = existing.join(
            written.filter("retracted"), list(key_columns), "left_anti"
        )
        commit.meanwhile(
            commit.overwrite,
            table,
            retained.select(existing.columns),
            partitions_to_rewrite,
        )
    return written.drop(*partition_by)
