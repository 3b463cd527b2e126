"""Update-mode windowed aggregations for streams with arbitrarily late data.

Spark's built-in streaming aggregation must either drop rows older than the watermark or keep every
window and deduplication key in state indefinitely. Here both are stored in tables partitioned by UTC
``hour``. Each batch recomputes only the windows it adds rows to and replaces their results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, unix_micros

from phasorlake.functions import clock
from phasorlake.sources.changes import as_inserts, apply_changes, compute_changes
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import Commit, Store

_HOUR_COLUMN = "hour"


def _format_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour as a string that sorts chronologically, such as ``2024-03-01T05``."""
    hour = clock.trunc_div(clock.period_offset_us(timestamp, clock.DAY), clock.HOUR)
    return format_string("%sT%02d", clock.utc_date(timestamp).cast("string"), hour)


@dataclass(frozen=True)
class WindowedTable:
    """A table of per-window results (``name``) and the table of its input rows (``row_table``).

    In both tables, the column named by ``window`` holds the window start time. Duplicate rows have
    the same values in that column and in ``row_identity``.
    """

    name: str
    identity: tuple[str, ...]
    window: str
    row_table: str
    row_identity: tuple[str, ...]

    def read(
        self, store: Store, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the results for windows starting in ``[since, until)``, or all windows by default."""
        results = store.read(self.name)
        hour = col(_HOUR_COLUMN)
        window_start = col(self.window)
        if since:
            results = results.filter(
                (hour >= _format_hour(lit(since))) & (window_start >= since)
            )
        if until:
            results = results.filter(
                (hour <= _format_hour(lit(until))) & (window_start < until)
            )
        return results.drop(_HOUR_COLUMN)

    def _touched_by(self, store: Store, new_rows: DataFrame) -> list[DataFrame]:
        """Read the stored input rows and results for the windows affected by ``new_rows``."""
        start_us = unix_micros(self.window)
        ranges = (
            new_rows.groupBy(_HOUR_COLUMN)
            .agg(F.min(start_us), F.max(start_us))
            .collect()
        )
        predicate = " OR ".join(
            f"{self.window} BETWEEN timestamp_micros({min_us}) AND timestamp_micros({max_us})"
            for _, min_us, max_us in ranges
        )
        partitions = [f"{_HOUR_COLUMN}={hour}" for hour, *_ in ranges]
        windows = new_rows.select(self.window).distinct()
        return [
            store.read(table, partitions)
            .filter(predicate or "false")
            .join(windows, self.window, "semi")
            for table in (self.row_table, self.name)
        ]

    def update(
        self,
        commit: Commit,
        batch_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Ingest a deduplicated batch and return the changes to the results."""

        def with_hour(df: DataFrame) -> DataFrame:
            return df.withColumn(_HOUR_COLUMN, _format_hour(self.window))

        new_rows = materialize(with_hour(batch_df))
        if self.name in commit.store:
            stored_rows, old_results = self._touched_by(commit.store, new_rows)
            new_rows = new_rows.join(
                stored_rows, list(self.row_identity), "left_anti"
            ).select(new_rows.columns)
            new_results = with_hour(
                aggregate(new_rows.unionByName(stored_rows).drop(_HOUR_COLUMN))
            )
            changes = compute_changes(old_results, new_results, self.identity)
        else:
            changes = as_inserts(with_hour(aggregate(new_rows.drop(_HOUR_COLUMN))))
        commit.meanwhile(commit.append, self.row_table, new_rows, [_HOUR_COLUMN])
        return apply_changes(commit, self.name, changes, self.identity, [_HOUR_COLUMN])
