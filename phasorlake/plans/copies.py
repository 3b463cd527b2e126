"""Map-side deduplication before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType


def _first_occurrence_mask(key: pa.Array, position: pa.Array) -> pa.Array:
    table = pa.table({"key": key, "position": position, "row": np.arange(len(key))})
    first_rows = table.group_by(["key", "position"], use_threads=False).aggregate(
        [("row", "min")]
    )
    mask = np.zeros(len(key), bool)
    mask[first_rows["row_min"].to_numpy()] = True
    return pa.array(mask)


def deduplicate_within_batches(df: DataFrame, key: str, position: str) -> DataFrame:
    """Keep one row per ``key`` and ``position`` in every Arrow batch, without a shuffle.

    This is the map-side half of ``dropDuplicates``, for operators that shuffle by block and drop
    the remaining duplicates there. It avoids a second full shuffle while preventing a row with
    millions of duplicates from overloading one task. At least one copy is always kept, so results
    don't depend on batch boundaries.
    """
    return df.filter(arrow_udf(_first_occurrence_mask, BooleanType())(key, position))
