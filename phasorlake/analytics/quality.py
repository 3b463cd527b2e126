"""Data quality metrics for readings: completeness, timeliness and validity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    median,
    when,
    zeroifnull,
)

from phasorlake.analytics.readings import (
    MAX_GAP_US,
    get_pmu_areas,
    get_frequency_samples,
    is_valid_sample,
    deduplicate_readings,
)
from phasorlake.functions import clock, status
from phasorlake.plans.series import Series, sessionize, with_max_before

# A longer gap between a PMU's readings counts as a dropout and ends its session.
SESSION_GAP_US = 250 * clock.MILLISECOND


def compute_pmu_daily_quality(
    readings: DataFrame, sites: DataFrame, max_latency_us: int = clock.SECOND
) -> DataFrame:
    """Compute daily quality metrics per PMU. Registered PMUs get a row for every day with any data."""
    conditions = {
        "no_status": isnull("stat"),
        "data_errors": status.has_error(),
        "sync_lost": ~status.has_error() & status.get_stat_field("sync_lost"),
        "no_value": status.is_trusted() & ~is_valid_sample().eqNullSafe(True),
        "good": is_valid_sample(),
        "late": clock.elapsed_us("event_time", "received_at") > max_latency_us,
    }
    event_date = clock.utc_date("event_time").alias("event_date")
    daily_counts = (
        deduplicate_readings(
            readings, *(condition.alias(name) for name, condition in conditions.items())
        )
        .groupBy("pmu_id", event_date)
        .agg(
            count("*").alias("reading_count"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )
    # The list has one entry per calendar day, so it stays small regardless of the row count.
    days = (
        readings.select(event_date).distinct().agg(collect_list("event_date")).scalar()
    )
    expected_pmu_days = sites.withColumn("days", days).select(
        "pmu_id", explode("days").alias("event_date"), lit(True).alias("registered")
    )
    return expected_pmu_days.join(
        daily_counts, ["pmu_id", "event_date"], "full"
    ).select(
        "pmu_id",
        "event_date",
        isnotnull("registered").alias("registered"),
        *(zeroifnull(name).alias(name) for name in ("reading_count", *conditions)),
        (col("good") / col("reading_count")).alias("good_share"),
    )


def detect_stuck_values(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Find runs in which a PMU repeats the same frequency while reporting a good status."""
    samples = get_frequency_samples(readings).withColumn("samples", lit(1))
    has_min_samples = col("samples") >= min_samples
    stuck_runs = sessionize(
        samples,
        Series.in_time("pmu_id"),
        "freq_hz",
        {"samples": F.sum},
        MAX_GAP_US,
        has_min_samples,
    )
    return stuck_runs.selectExpr(
        "pmu_id", "event_time AS start_time", "until AS end_time", "samples", "freq_hz"
    )


def align_readings(
    readings: DataFrame, sites: DataFrame, wait_us: int = 100 * clock.MILLISECOND
) -> DataFrame:
    """Time-align each area's readings within a wait time, like a phasor data concentrator (PDC).

    The wait starts at the first arrival for a timestamp. Frequency statistics use only trusted
    readings that arrived on time. Each group has at most one row per registered PMU in the area.
    """
    areas = get_pmu_areas(sites)
    group_keys = ["grid_area", "event_time"]
    deadline = clock.add_microseconds(
        F.min("received_at").over(Window.partitionBy(*group_keys)), wait_us
    )
    is_on_time = col("received_at") <= col("closes_at")
    on_time_hz = when(is_on_time, col("freq_hz"))
    return (
        deduplicate_readings(
            readings,
            "received_at",
            when(is_valid_sample(), col("freq_hz")).alias("freq_hz"),
        )
        .join(areas.join(areas.groupBy("grid_area").count(), "grid_area"), "pmu_id")
        .withColumn("closes_at", deadline)
        .groupBy(*group_keys, "closes_at")
        .agg(
            count_if(is_on_time).alias("on_time"),
            count_if(~is_on_time).alias("late"),
            (F.max("count") - count("*")).alias("absent"),
            median(on_time_hz).alias("median_hz"),
            (F.max(on_time_hz) - F.min(on_time_hz)).alias("spread_hz"),
        )
    )


def sessionize_readings(
    readings: DataFrame, gap_us: int = SESSION_GAP_US, begun: DataFrame | None = None
) -> DataFrame:
    """Group distinct (``pmu_id``, ``event_time``, ``trusted``) rows into reporting sessions.

    ``begun`` holds existing sessions that the rows may extend. Each must end before its PMU's
    first row.
    """
    aggregations = {"reading_count": F.sum, "trusted_count": F.sum}
    count_exprs = "1L AS reading_count", "if(trusted, 1L, 0L) AS trusted_count"
    intervals = readings.selectExpr(
        "pmu_id", "event_time", "event_time AS until", *count_exprs
    )
    if begun is not None:
        intervals = intervals.union(
            begun.select("pmu_id", "start_time", "end_time", *aggregations)
        )
    intervals = intervals.withColumn("reporting", lit(True))
    return sessionize(
        intervals, Series.in_time("pmu_id"), "reporting", aggregations, gap_us
    ).selectExpr(
        "pmu_id", "event_time AS start_time", "until AS end_time", *aggregations
    )


def compute_reporting_sessions(
    readings: DataFrame, gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """Sessionize each PMU's readings regardless of status, splitting at gaps over ``gap_us``."""
    return sessionize_readings(
        deduplicate_readings(readings, status.is_trusted().alias("trusted")), gap_us
    )


def merge_reporting_sessions(
    sessions: DataFrame, gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """Merge sessions from disjoint sets of readings if they overlap or are within ``gap_us``."""
    agg_exprs = [
        F.max("end_time").alias("end_time"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("trusted_count").alias("trusted_count"),
    ]
    series = Series.in_time("pmu_id", order="start_time")
    distinct_starts = sessions.groupBy("pmu_id", "start_time").agg(*agg_exprs)
    # Extend each session to the running maximum end time so nested sessions can't cause false gaps.
    extended_sessions = with_max_before(
        distinct_starts, series, "reached", col("end_time")
    ).withColumns({"until": greatest("reached", "end_time"), "reporting": lit(True)})
    aggregations = {"reading_count": F.sum, "trusted_count": F.sum}
    return sessionize(
        extended_sessions, series, "reporting", aggregations, gap_us
    ).selectExpr("pmu_id", "start_time", "until AS end_time", *aggregations)
