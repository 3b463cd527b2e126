"""Skew-resistant window operations on series that may be too large for one task.

A window over ``partitionBy(key)`` sorts all rows of a high-volume stream or PMU in one task. These
functions split each series into blocks and process each block independently. Only data at block
boundaries is then combined across the key. The results match those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from phasorlake.functions import clock

SEQ_BLOCK_BITS = 16
TIME_BLOCK_US = 10 * clock.MINUTE

AggregateFunc = Callable[[Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by the ``order`` column, which must have no ties.

    ``blocks`` split a series into contiguous ranges. Each block expression is non-decreasing in
    ``order``, and each after the first subdivides the previous one.
    """

    keys: Sequence[str]
    order: str
    blocks: Sequence[Column]

    @classmethod
    def in_time(cls, *keys: str, order: str = "event_time") -> "Series":
        """Create a series ordered by timestamp, with ten-minute blocks."""
        return cls(keys, order, [clock.period_number(order, TIME_BLOCK_US)])

    @classmethod
    def in_stream(cls, *keys: str) -> "Series":
        """Create a series of bound frames ordered by ``seq``; its first pass adds no shuffle."""
        return cls(["stream_id", *keys], "seq", [col("seq_block")])

    def block_columns(self) -> dict[str, Column]:
        """Return the block expressions keyed by temporary column name, coarsest first."""
        return {f"_block{level}": block for level, block in enumerate(self.blocks)}


def seq_block(seq: Column | str, bits: int = SEQ_BLOCK_BITS) -> Column:
    """Return the block index of ``seq``, with ``2 ** bits`` sequence numbers per block."""
    return shiftright(seq, bits)


def _grouping_levels(series: Series) -> list[list[str]]:
    """Return the grouping columns for each pass, from the finest blocks up to the whole series.

    A finalized row stores its block hash in ``_settled``, a salt that keeps it out of the coarser
    groups. Passing it through is cheaper than a second plan branch that recomputes the input.
    """
    blocks = list(series.block_columns())
    coarser_levels = [
        [*series.keys, *blocks[:depth], "_settled"]
        for depth in reversed(range(len(blocks)))
    ]
    return [[*series.keys, *blocks], *coarser_levels]


def filter_with_previous_row(
    rows: DataFrame, series: Series, columns: Sequence[str], keep: Column
) -> DataFrame:
    """Add the previous row's ``columns`` as ``previous``, then filter by the ``keep`` predicate.

    ``previous`` is a struct, null for the first row of a series.
    """
    blocks = series.block_columns()
    rows = rows.withColumns({**blocks, "_settled": lit(None), "previous": lit(None)})
    for group_cols in _grouping_levels(series):
        window = Window.partitionBy(*group_cols).orderBy(series.order)
        previous_row = lag(struct(*columns)).over(window)
        is_last = lead(series.order).over(window).isNull()
        is_interior = col("_before").isNotNull() & ~col("_is_last")
        rows = (
            rows.withColumns({"_before": previous_row, "_is_last": is_last})
            .withColumns(
                {
                    "previous": coalesce("previous", "_before"),
                    "_settled": coalesce(
                        "_settled", when(is_interior, xxhash64(*blocks))
                    ),
                }
            )
            .filter(col("_settled").isNull() | keep)
        )
    return rows.filter(keep).drop(*blocks, "_settled", "_before", "_is_last")


def sessionize(
    rows: DataFrame,
    series: Series,
    label_col: str,
    aggregations: Mapping[str, AggregateFunc],
    max_gap_us: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Aggregate consecutive rows with the same ``label_col`` value into one row per session.

    ``aggregations`` maps columns to functions that can be reapplied to partial results, such as
    ``F.sum``. If ``max_gap_us`` is set, a longer gap also ends a session. ``keep`` filters the
    completed sessions.

    The result contains the keys, the label and the aggregates. The order column holds the session
    start, ``until`` its end, and ``followed_at`` the start of the next session, if any. Input with
    an ``until`` column is treated as intervals, so the output can be sessionized again.
    """
    order = series.order
    blocks = series.block_columns()
    keep = lit(True) if keep is None else keep
    interval_end = col("until" if "until" in rows.columns else order)
    rows = rows.withColumns(
        {
            **blocks,
            "_settled": lit(None),
            "until": interval_end,
            "followed_at": lit(None),
        }
    )
    for group_cols in _grouping_levels(series):
        window = Window.partitionBy(*group_cols).orderBy(order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # A session with a known successor is closed, even if the next row in this pass has the
        # same label.
        previous_is_open = lag(isnull("followed_at")).over(window)
        continues_session = previous_is_open & lag(label_col).over(window).eqNullSafe(
            col(label_col)
        )
        if max_gap_us is not None:
            continues_session &= (
                clock.elapsed_us(lag("until").over(window), order) <= max_gap_us
            )
        flagged = rows.withColumns(
            {
                "_opens": when(continues_session, 0).otherwise(1),
                "_is_first": lag("until").over(window).isNull(),
                "_next": lead(order).over(window),
            }
        )
        at_boundary = isnull("_settled") & (col("_is_first") | col("_next").isNull())
        rows = (
            flagged.withColumn("_episode", F.sum("_opens").over(running_window))
            .groupBy(*group_cols, "_episode")
            .agg(
                *(
                    F.min(block).alias(block)
                    for block in blocks
                    if block not in group_cols
                ),
                *(
                    agg_func(col(name)).alias(name)
                    for name, agg_func in aggregations.items()
                ),
                first(label_col).alias(label_col),
                F.min(order).alias(order),
                F.max("until").alias("until"),
                max_by(coalesce("followed_at", "_next"), order).alias("followed_at"),
                F.max(at_boundary).alias("_at_edge"),
            )
            .withColumn("_settled", when(~col("_at_edge"), xxhash64(*blocks)))
            .filter(col("_at_edge") | keep)
        )
    return rows.filter(keep).select(
        *series.keys, label_col, order, "until", "followed_at", *aggregations
    )


def _with_running_aggregate(
    rows: DataFrame,
    series: Series,
    name: str,
    value: Column,
    agg_func: AggregateFunc,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    blocks = series.block_columns()
    hierarchy_cols = [*series.keys, *blocks, series.order]

    def prefix_scan(df: DataFrame, depth: int) -> DataFrame:
        group_cols = hierarchy_cols[:depth]
        order = hierarchy_cols[depth]
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_prefix = agg_func(col("_value")).over(preceding_window)
        if depth == len(series.keys):
            return df.withColumn(name, combine(local_prefix, lit(None)))
        block_totals = df.groupBy(*group_cols).agg(
            agg_func(col("_value")).alias("_value")
        )
        block_prefixes = prefix_scan(block_totals, depth - 1).select(
            *group_cols, col(name).alias("_carried")
        )
        joined = df.withColumn(name, local_prefix).join(block_prefixes, group_cols)
        return joined.withColumn(name, combine(col(name), col("_carried"))).drop(
            "_carried"
        )

    result = prefix_scan(
        rows.withColumns({**blocks, "_value": value}), len(hierarchy_cols) - 1
    )
    return result.drop(*blocks, "_value")


def with_sum_before(
    rows: DataFrame, series: Series, name: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value`` over preceding rows in the series, or 0 if none."""
    return _with_running_aggregate(
        rows, series, name, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_max_before(
    rows: DataFrame, series: Series, name: str, value: Column
) -> DataFrame:
    """Add the running maximum of ``value`` over preceding rows in the series, or null if none."""
    return _with_running_aggregate(rows, series, name, value, F.max, greatest)


def with_overlapping_time_blocks(
    rows: DataFrame, time_col: str, before_us: int = 0, after_us: int = 0
) -> DataFrame:
    """Add ``time_block`` and ``time_us``, copying rows just before and after each block into it.

    Operations with a bounded lookback or lookahead then need only one window per block. Copied
    rows have ``in_margin`` set and must not produce output rows of their own.
    """
    first_block = clock.period_number(
        clock.add_microseconds(time_col, -after_us), TIME_BLOCK_US
    )
    last_block = clock.period_number(
        clock.add_microseconds(time_col, before_us), TIME_BLOCK_US
    )
    in_margin = col("time_block") != clock.period_number(time_col, TIME_BLOCK_US)
    return rows.withColumn(
        "time_block", explode(sequence(first_block, last_block))
    ).withColumns({"in_margin": in_margin, "time_us": unix_micros(time_col)})


def value_at_time_offset(column: str, keys: Sequence[str], offset_us: int) -> Column:
    """Return ``column`` from the row exactly ``offset_us`` away, or null if there is none.

    The input must be prepared with ``with_overlapping_time_blocks``.
    """
    block_window = Window.partitionBy(*keys, "time_block").orderBy("time_us")
    return first(column).over(block_window.rangeBetween(offset_us, offset_us))
