"""Point-in-interval range join, implemented as an equi-join on time bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

# The bin size is 2 ** 20 microseconds (about a second), or that times a power of 2 ** 5.
_FINEST_BITS = 20
_BITS_PER_LEVEL = 5


def join_to_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to ranges on ``keys`` where ``start_col <= time_col < end_col``.

    Adding a time bin to the join key spreads a hot key across many tasks and compares each point
    only with nearby ranges. Each range uses a bin size suited to its length, so a very long range
    is not replicated millions of times.
    """
    first_us = f"unix_micros({start_col})"
    last_us = f"(unix_micros({end_col}) - 1)"
    level = f"greatest(floor((log2({last_us} - {first_us} + 1) - {_FINEST_BITS}) / {_BITS_PER_LEVEL}), 0)"
    sized_ranges = ranges.filter(f"{start_col} < {end_col}").withColumn(
        "_bits", expr(f"int({_FINEST_BITS} + {_BITS_PER_LEVEL} * {level})")
    )
    # There are at most nine bin sizes, and usually only one.
    bin_sizes = sized_ranges.agg(collect_set("_bits")).scalar()
    range_bins = expr(
        f"explode(sequence(shiftright({first_us}, _bits), shiftright({last_us}, _bits)))"
    )
    return (
        points.withColumn("_sizes", bin_sizes)
        .withColumn("_bits", explode("_sizes"))
        .withColumn("_cell", expr(f"shiftright(unix_micros({time_col}), _bits)"))
        .join(sized_ranges.withColumn("_cell", range_bins), [*keys, "_bits", "_cell"])
        .filter(f"{start_col} <= {time_col} AND {time_col} < {end_col}")
        .drop("_sizes", "_bits", "_cell")
    )
