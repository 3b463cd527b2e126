"""Per-stream or per-PMU state for incremental jobs.

The ``progress`` table has one row per key, holding its high-water mark and the state needed to
resume from there. An in-order load reads nothing else. It is a table rather than streaming state
because a hot key is processed by many tasks, and because daily batch jobs use it too.

All other data is stored in *history tables*, partitioned by key ``bucket`` and position ``block``,
so a late or duplicate row only scans the partitions for its own key and position. A stream is
assigned a bucket for the day it starts, and its blocks are numbered from its first position. This
bounds partition size, and streams from the same day write to the same few partitions at a time.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from phasorlake.functions import clock
from phasorlake.functions.wire import Sql
from phasorlake.sources.changes import apply_changes
from phasorlake.sources.scratch import materialize, materialize_and_observe
from phasorlake.sources.store import Commit, Store, by_partition

PROGRESS = "progress"
PARTITION_COLUMNS = ("bucket", "block")
# More buckets mean cheaper corrections but more files per load. Changes only affect new keys.
BUCKETS_SETTING = "spark.phasorlake.history.buckets"
DEFAULT_BUCKETS = 8

# Whether a key's rows in this load start at or before its high-water mark.
IS_LATE = "coalesce(low <= reach, false)"
UNBOUNDED_POSITION = 1 << 62
# The nearest-row search starts with a range of the block size shifted right by this many bits.
_PROXIMITY_BITS = 8
# Target input bytes per write task. The decoded output is many times larger.
WRITE_BYTES = 8 << 20
_ESTIMATED_BYTES_EXPR = "(extent + row_count * 100)"


@dataclass(frozen=True)
class HistoryTable:
    """A table whose rows are identified by a ``key`` and an integer or timestamp ``position``."""

    name: str
    key: str = "stream_id"
    position: str = "seq"
    is_timed: bool = False

    @property
    def identity(self) -> list[str]:
        """The columns that identify a row."""
        return [self.key, self.position]

    @property
    def place(self) -> Sql:
        """The SQL expression for a row's position as an integer."""
        return f"unix_micros({self.position})" if self.is_timed else self.position

    def between(self, first: int, last: int) -> Sql:
        """Build an inclusive position range predicate that supports Parquet pushdown."""
        bounds = (
            f"timestamp_micros({pos}L)" if self.is_timed else f"{pos}L"
            for pos in (first, last)
        )
        return f"{self.position} BETWEEN {' AND '.join(bounds)}"

    def read(self, store: Store) -> DataFrame:
        """Read all rows as any Parquet reader would see them, without the partition columns."""
        return store.read(self.name).drop(*PARTITION_COLUMNS)


class _BlockRange(NamedTuple):
    """A contiguous range of blocks in one bucket, and the range of positions to read from it."""

    bucket: str
    low_block: int
    high_block: int
    first: int
    last: int


class IncrementalLoad:
    """The ``rows`` of one load that are not yet in ``input_history``, and their ``keys``.

    Previously loaded rows are dropped first, so a redelivery does not set ``is_late``. A block
    spans ``2 ** block_bits`` positions, and a row spans from its own position to ``end_position``.

    In ``keys``, each key has ``row_count`` rows from ``low`` to ``high``, with a total length of
    ``extent``. Earlier loads covered ``lowest`` to ``reach`` (the high-water mark), and ``carry``
    is the state saved by the last of them; all three are null for a new key. ``longest`` is the
    key's maximum row length across all loads.
    """

    def __init__(
        self,
        commit: Commit,
        rows: DataFrame,
        input_history: HistoryTable,
        block_bits: int,
        end_position: Sql | None = None,
        carry_type: str = "boolean",
    ) -> None:
        self.commit = commit
        self.store = commit.store
        self.key = input_history.key
        self._seen = input_history
        self._bits = block_bits
        self._last = end_position or input_history.place
        self._progress = self.store.read(PROGRESS) if PROGRESS in self.store else None
        self._carry_type = carry_type
        if overlaps := self._take(rows):
            existing = self._read(input_history, overlaps)
            self._take(
                materialize(rows.join(existing, input_history.identity, "left_anti"))
            )
        self._shares = (
            materialize(self._partition_shares()) if self._writers > 1 else None
        )

    def _take(self, rows: DataFrame) -> list[_BlockRange]:
        """Initialize the load from ``rows``, and return stored ranges that may hold duplicates."""
        first, last = self._seen.place, self._last
        num_buckets = int(
            rows.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        date_prefix = (
            [] if self._seen.is_timed else [clock.utc_date(F.min("received_at"))]
        )
        key_stats = rows.groupBy(self.key).agg(
            concat_ws(
                "_", *date_prefix, pmod(xxhash64(self.key), lit(num_buckets))
            ).alias("offered"),
            expr(f"min({first}) AS low"),
            expr(f"max({last}) AS high"),
            expr(f"sum({last} - {first} + 1) AS extent"),
            expr(f"max({last} - {first} + 1) AS longest_here"),
            expr(f"collect_set({first} >> {self._bits}) AS blocks"),
            count("*").alias("row_count"),
        )
        if self._progress is None:
            null_columns = (
                "string AS bucket",
                "bigint AS first_block",
                "bigint AS reach",
            )
            null_columns += (
                "bigint AS lowest",
                "bigint AS longest",
                f"{self._carry_type} AS carry",
            )
            keys = key_stats.selectExpr(
                "*", *(f"NULL::{column}" for column in null_columns)
            )
        else:
            keys = key_stats.join(self._progress, self.key, "left")
        first_block = "0" if self._seen.is_timed else f"low >> {self._bits}"
        keys = keys.selectExpr(
            *(
                self.key,
                "low",
                "high",
                "extent",
                "row_count",
                "blocks",
                "lowest",
                "reach",
                "carry",
            ),
            "coalesce(bucket, offered) AS bucket",
            f"coalesce(first_block, {first_block}) AS first_block",
            "greatest(longest, longest_here) AS longest",
        )
        key_partitions = (
            "transform(blocks, block -> struct(bucket, block - first_block))"
        )
        self.keys, (estimated_bytes, late_partitions, *bounds) = (
            materialize_and_observe(
                keys,
                f"sum({_ESTIMATED_BYTES_EXPR})",
                f"array_distinct(flatten(collect_set(if({IS_LATE}, {key_partitions}, NULL))))",
                f"min(if({IS_LATE}, low, NULL))",
                f"max(if({IS_LATE}, least(high, reach), NULL))",
            )
        )
        self.rows, self.is_late = rows, bool(late_partitions)
        # A retry may double-count the size, but that only adds empty tasks.
        self._writers = 1 + (estimated_bytes or 0) // WRITE_BYTES
        return [
            _BlockRange(bucket, block, block, *bounds)
            for bucket, block in late_partitions
        ]

    def _block(self, position: Sql) -> Sql:
        return f"({position} >> {self._bits}) - first_block"

    def _read(self, history: HistoryTable, ranges: list[_BlockRange]) -> DataFrame:
        predicate = " OR ".join(
            f"bucket = '{bucket}' AND block BETWEEN {low} AND {high} AND {history.between(*bounds)}"
            for bucket, low, high, *bounds in ranges
        )
        # Partition pruning alone would skip reading other buckets, but Spark would still list them.
        rows = self.store.read(
            history.name, {f"bucket={block_range.bucket}" for block_range in ranges}
        )
        return rows.filter(predicate or "false").drop(*PARTITION_COLUMNS)

    def stored(
        self,
        history: HistoryTable,
        keys: DataFrame,
        start: Sql,
        until: Sql = str(UNBOUNDED_POSITION),
    ) -> DataFrame:
        """Read previously loaded rows for ``keys`` in the position range ``[start, until)``."""
        bounds = (
            f"greatest({start}, lowest) AS first",
            f"least({until} - 1, reach) AS last",
        )
        key_ranges = (
            keys.filter("reach IS NOT NULL")
            .selectExpr(f"{self.key} AS owner", "bucket", "first_block", *bounds)
            .filter("first <= last")
        )
        block_bounds = (expr(self._block(bound)) for bound in ("first", "last"))
        ranges = (
            key_ranges.groupBy("bucket", *block_bounds)
            .agg(F.min("first"), F.max("last"))
            .collect()
        )
        in_range = expr(
            f"{self.key} = owner AND {history.place} BETWEEN first AND last"
        )
        return self._read(history, [_BlockRange(*row) for row in ranges]).join(
            key_ranges, in_range, "semi"
        )

    def nearest(
        self,
        history: HistoryTable,
        keys: DataFrame,
        position: Sql,
        backwards: bool = False,
    ) -> DataFrame:
        """Return the first stored row at or after ``position`` for each of ``keys``.

        With ``backwards``, return the last row before it instead. The search starts with a narrow
        range, widens to one block, and only then scans all history in that direction.
        """
        matches = []
        agg_func = max_by if backwards else min_by
        for width in (
            1 << self._bits >> _PROXIMITY_BITS,
            1 << self._bits,
            UNBOUNDED_POSITION,
        ):
            bound = f"{position} - {width}" if backwards else f"{position} + {width}"
            rows = self.stored(
                history, keys, *((bound, position) if backwards else (position, bound))
            )
            nearest_rows = rows.groupBy(self.key).agg(
                agg_func(struct(*rows.columns), history.position).alias("nearest")
            )
            has_more = f"lowest < {bound}" if backwards else f"{bound} <= reach"
            is_pending = f"nearest IS NULL AND {has_more}"
            searched_keys, (has_pending,) = materialize_and_observe(
                keys.join(nearest_rows, self.key, "left"), f"any({is_pending})"
            )
            matches.append(
                searched_keys.filter("nearest IS NOT NULL").select("nearest.*")
            )
            if not has_pending:
                break
            keys = searched_keys.filter(is_pending).drop("nearest")
        return reduce(DataFrame.union, matches)

    def _placed(self, history: HistoryTable, rows: DataFrame) -> DataFrame:
        with_bucket = rows.join(
            self.keys.select(self.key, "bucket", "first_block"), self.key
        )
        return with_bucket.selectExpr(
            "* EXCEPT (first_block)", f"{self._block(history.place)} AS block"
        )

    def _partition_shares(self) -> DataFrame:
        """Estimate the load's bytes in each partition and the total in all preceding partitions."""
        blocks = self.keys.selectExpr(
            "bucket",
            f"ceil({_ESTIMATED_BYTES_EXPR} / size(blocks)) AS _share",
            "explode(transform(blocks, block -> block - first_block)) AS block",
        )
        partition_sizes = blocks.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("_share").alias("_share")
        )
        running_total = F.sum("_share").over(Window.orderBy(*PARTITION_COLUMNS))
        return partition_sizes.withColumn("_before", running_total - col("_share"))

    def _lay_out(
        self, history: HistoryTable, rows: DataFrame, *columns: str
    ) -> DataFrame:
        """Repartition a large load into tasks of about ``WRITE_BYTES`` each, in partition order.

        Spark would size the tasks by compressed bytes. Decoded rows compress so well that a task
        would then have to sort gigabytes of them.
        """
        if self._shares is None:
            return by_partition(rows, *columns)
        byte_offset = f"_before + pmod(xxhash64({', '.join(history.identity)}), _share)"
        fallback_task_id = f"pmod(xxhash64({self.key}, block), {self._writers})"
        task_id = expr(
            f"int(coalesce(({byte_offset}) div {WRITE_BYTES}, {fallback_task_id}))"
        )
        with_sizes = rows.join(broadcast(self._shares), list(columns), "left")
        with_task_id = with_sizes.select(*rows.columns, task_id.alias("_task"))
        return with_task_id.repartitionById(self._writers, col("_task")).drop("_task")

    def append(self, history: HistoryTable, rows: DataFrame) -> DataFrame:
        """Append rows for this load's keys to a history table, and return them as written."""
        with_partitions = self._placed(history, rows)
        repartition = partial(self._lay_out, history)
        return self.commit.append(
            history.name, with_partitions, PARTITION_COLUMNS, repartition
        ).drop(*PARTITION_COLUMNS)

    def correct(self, history: HistoryTable, changes: DataFrame) -> DataFrame:
        """Apply changes for this load's keys to a history table, and return them."""
        rows = self._placed(history, changes)
        repartition = partial(self._lay_out, history)
        return apply_changes(
            self.commit,
            history.name,
            rows,
            history.identity,
            PARTITION_COLUMNS,
            repartition,
        )

    def remember(self, key_states: DataFrame | None = None) -> None:
        """Save each key's high-water mark and new ``carry`` state."""
        self.commit.meanwhile(self._write_progress, key_states)

    def _write_progress(self, key_states: DataFrame | None) -> None:
        bounds = "least(lowest, low) AS lowest", "greatest(reach, high) AS reach"
        rows = self.keys.selectExpr(
            self.key, "bucket", "first_block", *bounds, "longest", "carry"
        )
        if key_states is not None:
            rows = rows.drop("carry").join(key_states, self.key, "left")
        if self._progress is not None:
            rows = rows.unionByName(
                self._progress.join(self.keys, self.key, "left_anti")
            )
        self.commit.replace(PROGRESS, rows)
