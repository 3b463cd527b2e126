"""Detect which UTC days of an input are new or have changed since a job last loaded them."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from phasorlake.functions import clock


def find_changed_days(
    df: DataFrame,
    time_column: str,
    key_columns: Sequence[str],
    loaded_days: Mapping[str, list[int]],
) -> dict[str, list[int]]:
    """Return days whose row count or key checksum differs from ``loaded_days``, oldest first."""
    day = clock.utc_date(time_column).cast("string")
    daily_stats = df.groupBy(day).agg(count("*"), F.sum(F.hash(*key_columns))).collect()
    return {
        day: stats
        for day, *stats in sorted(daily_stats)
        if loaded_days.get(day) != stats
    }


def filter_by_days(df: DataFrame, time_column: str, days: Sequence[str]) -> DataFrame:
    """Filter rows to the given UTC days, which must be sorted in ascending order."""
    if not days:
        return df.limit(0)
    dates = list(map(date.fromisoformat, days))
    # Unlike the date filter, a timestamp range predicate is pushed down to the scan.
    start, end = (
        datetime.combine(d, time(), UTC) for d in (dates[0], dates[-1] + timedelta(1))
    )
    in_range = col(time_column).between(start, end)
    return df.filter(in_range & clock.utc_date(time_column).isin(dates))
