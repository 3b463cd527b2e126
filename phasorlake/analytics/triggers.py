"""Capture an area's PMU readings around each device trigger, for post-event analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from phasorlake.analytics.readings import (
    get_pmu_areas,
    is_valid_sample,
    deduplicate_readings,
)
from phasorlake.functions import clock, status
from phasorlake.plans.ranges import join_to_ranges
from phasorlake.plans.series import Series, filter_with_previous_row
from phasorlake.schemas import READING_KEY
from phasorlake.sources.scratch import materialize

TRIGGER_KEY = ["trigger_pmu", "trigger_time"]


def find_triggers(readings: DataFrame) -> DataFrame:
    """Find the rising edges of each PMU's trigger flag, ignoring readings with a null status."""
    flags = deduplicate_readings(
        readings.filter("stat IS NOT NULL"),
        status.get_stat_field("triggered").alias("triggered"),
    )
    is_rising_edge = expr("triggered AND previous.triggered IS NOT TRUE")
    return filter_with_previous_row(
        flags, Series.in_time("pmu_id"), ["triggered"], is_rising_edge
    ).select(*READING_KEY)


def _with_scope(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``scope`` join key, derived from the PMU's area or, if it has none, its ID."""
    scope = expr("coalesce(concat('area ', grid_area), concat('pmu ', pmu_id))")
    return (
        df.join(get_pmu_areas(sites), "pmu_id", "left")
        .withColumn("scope", scope)
        .drop("grid_area")
    )


def capture_trigger_windows(
    readings: DataFrame,
    sites: DataFrame,
    before_us: int = 2 * clock.SECOND,
    after_us: int = 5 * clock.SECOND,
) -> DataFrame:
    """Return the area's readings around each trigger, with ``trigger_pmu`` and ``trigger_time``."""
    capture_windows = _with_scope(materialize(find_triggers(readings)), sites).select(
        "scope",
        col("pmu_id").alias("trigger_pmu"),
        col("event_time").alias("trigger_time"),
        clock.add_microseconds("event_time", -before_us).alias("capture_start"),
        clock.add_microseconds("event_time", after_us + 1).alias("capture_end"),
    )
    scoped_readings = _with_scope(readings.dropDuplicates(READING_KEY), sites)
    captures = join_to_ranges(
        scoped_readings,
        capture_windows,
        ["scope"],
        "event_time",
        "capture_start",
        "capture_end",
    )
    return captures.select(*TRIGGER_KEY, *readings.columns)


def summarize_captures(captures: DataFrame) -> DataFrame:
    """Return one row per trigger with its reading and PMU counts, frequency range and nadir time."""
    pmu_stats = captures.groupBy(*TRIGGER_KEY, "pmu_id").agg(
        count("*").alias("readings"),
        F.min(when(is_valid_sample(), struct("freq_hz", "event_time"))).alias("nadir"),
        F.max(when(is_valid_sample(), col("freq_hz"))).alias("peak"),
    )
    return pmu_stats.groupBy(col("trigger_pmu").alias("pmu_id"), "trigger_time").agg(
        F.sum("readings").alias("reading_count"),
        count("*").alias("pmu_count"),
        F.min("nadir")["freq_hz"].alias("min_hz"),
        F.max("peak").alias("max_hz"),
        F.min("nadir")["event_time"].alias("nadir_time"),
    )
