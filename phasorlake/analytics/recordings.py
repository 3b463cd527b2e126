"""Disturbance recordings per grid area, and each PMU's deviation from its baseline.

A *recording* is a maximal run of an area's samples with no gap longer than one second. A PMU's
baseline is the median of its first ten samples in the recording, and ``departure_hz`` is the
absolute deviation from it. No step loads a whole recording into one task, so length is unbounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, median, row_number, struct

from phasorlake.analytics.readings import (
    MAX_GAP_US,
    get_pmu_areas,
    get_frequency_samples,
)
from phasorlake.functions import clock
from phasorlake.plans.ranges import join_to_ranges
from phasorlake.plans.series import Series, filter_with_previous_row, sessionize
from phasorlake.sources.scratch import materialize

RECORDING_KEY = ["grid_area", "recording_start"]
# A disturbance has reached a PMU once ARRIVAL_SAMPLES consecutive samples deviate from the baseline
# by more than ARRIVAL_HZ.
ARRIVAL_HZ, ARRIVAL_SAMPLES = 0.1, 3

_TRACE_KEY = [*RECORDING_KEY, "pmu_id"]
_BASELINE_SAMPLES = 10


def get_recording_samples(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Materialize samples of PMUs that have an area, adding ``RECORDING_KEY`` and ``departure_hz``."""
    samples = get_frequency_samples(readings).join(get_pmu_areas(sites), "pmu_id")
    time_buckets = samples.groupBy(
        "grid_area", clock.period_number("event_time", MAX_GAP_US)
    ).agg(
        F.min("event_time").alias("event_time"),
        F.max("event_time").alias("until"),
        lit(True).alias("is_recorded"),
    )
    area_series = Series.in_time("grid_area")
    recordings = sessionize(
        time_buckets, area_series, "is_recorded", {}, MAX_GAP_US
    ).select(
        "grid_area",
        col("event_time").alias("recording_start"),
        clock.add_microseconds("until", 1).alias("recording_end"),
    )
    time_columns = "event_time", "recording_start", "recording_end"
    recording_samples = join_to_ranges(
        samples, materialize(recordings), ["grid_area"], *time_columns
    )
    recording_samples = materialize(recording_samples.drop("recording_end"))
    # The rank limit is small enough for Spark to apply it map-side, before the shuffle.
    rank = row_number().over(Window.partitionBy(_TRACE_KEY).orderBy("event_time"))
    baseline_samples = recording_samples.withColumn("rank", rank).filter(
        col("rank") <= _BASELINE_SAMPLES
    )
    baselines = baseline_samples.groupBy(_TRACE_KEY).agg(
        median("freq_hz").alias("baseline_hz")
    )
    deviation_sql = "abs(freq_hz - baseline_hz) AS departure_hz"
    return materialize(
        recording_samples.join(baselines, _TRACE_KEY).selectExpr(
            *recording_samples.columns, deviation_sql
        )
    )


def compute_wave_arrival_times(samples: DataFrame) -> DataFrame:
    """Find each PMU's first ``ARRIVAL_HZ`` crossing sustained for ``ARRIVAL_SAMPLES``, if any.

    ``arrival_s`` is relative to the recording start and is interpolated between two samples.
    """
    elapsed_s = clock.elapsed_us("recording_start", "event_time") / clock.SECOND
    point = struct(elapsed_s.alias("s"), col("departure_hz").alias("hz"))
    flagged_samples = samples.withColumns(
        {
            "is_over": col("departure_hz") > ARRIVAL_HZ,
            "n": lit(1),
            "head": point,
            "tail": point,
        }
    )
    series = Series.in_time(*_TRACE_KEY)
    runs = sessionize(
        flagged_samples, series, "is_over", {"n": F.sum, "head": F.min, "tail": F.max}
    )
    is_arrival = expr(f"is_over AND n >= {ARRIVAL_SAMPLES} AND previous IS NOT NULL")
    fraction_sql = f"({ARRIVAL_HZ} - previous.tail.hz) / (head.hz - previous.tail.hz)"
    crossing_time_sql = f"previous.tail.s + (head.s - previous.tail.s) * {fraction_sql}"
    arrivals = filter_with_previous_row(runs, series, ["tail"], is_arrival)
    return arrivals.groupBy(_TRACE_KEY).agg(
        expr(f"min({crossing_time_sql}) AS arrival_s")
    )
