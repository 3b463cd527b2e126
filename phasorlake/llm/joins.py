"""Skew-aware joins for attaching per-key results back to their rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from phasorlake.sources.scratch import materialize

_NUM_SALTS = 4096
_FIELD_BYTES = 8


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured, uncompressed size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    row_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each join key column."""
    aliases = {key: make_temp_column_name(key) for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key, overwriting non-key columns of the same name.

    The lookup table is broadcast if its measured size is small enough. Otherwise the join is salted
    with a hash of ``salt_by``, and each lookup row is replicated only to the salts its key uses.
    """
    lookup_df = materialize(lookup_df)
    df = df.drop(*(column for column in lookup_df.columns if column not in keys))
    if _fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, "left")
    salt_col = make_temp_column_name("salt")
    salted_df = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(_NUM_SALTS)))
    replicated_df = null_safe_join(
        salted_df.select(*keys, salt_col).distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, salt_col], "left").drop(
        salt_col
    )
