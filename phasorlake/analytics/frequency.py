"""Per-PMU frequency analytics. Only trusted readings with a finite frequency are used."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    signum,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from phasorlake.analytics.readings import (
    MAX_GAP_US,
    get_pmu_areas,
    get_frequency_samples,
    with_deviation,
)
from phasorlake.functions import clock
from phasorlake.functions.quantiles import estimate_quantiles
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.plans.series import (
    TIME_BLOCK_US,
    Series,
    filter_with_previous_row,
    sessionize,
    value_at_time_offset,
    with_overlapping_time_blocks,
)
from phasorlake.schemas import READING_KEY

# Hysteresis thresholds on the deviation from nominal frequency. An alarm is raised above the first
# and stays active until the deviation is back within the second.
ALARM_RAISE_HZ = 0.2
ALARM_CLEAR_HZ = 0.1


def compute_frequency_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate each PMU's frequency statistics by second, minute, hour and day.

    Deduplication spreads a PMU's samples across all partitions. Repartitioning by PMU and time
    block first lets partial aggregation combine them, instead of shuffling each sample once per
    resolution.
    """
    min_hz = F.min("freq_hz")
    max_hz = F.max("freq_hz")
    return (
        get_frequency_samples(readings)
        .repartition("pmu_id", clock.period_number("event_time", TIME_BLOCK_US))
        .select("*", clock.explode_periods("event_time", list(clock.RESOLUTIONS)))
        .groupBy("pmu_id", "resolution", "period_start")
        .agg(
            count("*").alias("samples"),
            min_hz.alias("min_hz"),
            max_hz.alias("max_hz"),
            avg("freq_hz").alias("mean_hz"),
            when(min_hz == max_hz, 0.0)
            .otherwise(stddev_pop("freq_hz"))
            .alias("stddev_hz"),
            max_by("freq_hz", "event_time").alias("last_hz"),
        )
    )


def estimate_frequency_quantiles(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate daily frequency quantiles per area. PMUs without an area are grouped under null."""
    return (
        get_frequency_samples(readings)
        .join(get_pmu_areas(sites), "pmu_id", "left")
        .groupBy("grid_area", clock.utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("samples"),
            *estimate_quantiles("freq_hz", p01_hz=0.01, p50_hz=0.5, p99_hz=0.99),
        )
    )


def resample_frequency(
    readings: DataFrame, step_us: int = 100 * clock.MILLISECOND
) -> DataFrame:
    """Resample all PMUs to a common time grid, linearly interpolating gaps of up to one second."""
    return resample(get_frequency_samples(readings), step_us)


def resample(
    samples: DataFrame, step_us: int, max_gap_us: int = MAX_GAP_US
) -> DataFrame:
    """Resample samples that are already filtered and deduplicated. See ``resample_frequency``."""
    block_window = Window.partitionBy("pmu_id", "time_block").orderBy("time_us")
    time_us = col("time_us")
    next_us = col("next_us")
    grid_us = col("step") * step_us
    freq = col("freq_hz")
    # Each sample generates the grid points in [time_us, next_us), provided the next sample is
    # within max_gap_us.
    first_step = clock.floor_div(time_us + (step_us - 1), step_us)
    last_step = clock.floor_div(
        when(next_us - time_us <= max_gap_us, next_us - 1).otherwise(time_us), step_us
    )
    interpolated_hz = freq + (col("next_hz") - freq) * (
        (grid_us - time_us) / (next_us - time_us)
    )
    return (
        with_overlapping_time_blocks(samples, "event_time", after_us=MAX_GAP_US)
        .withColumns(
            {
                "next_us": lead(time_us).over(block_window),
                "next_hz": lead(freq).over(block_window),
            }
        )
        .filter("NOT in_margin")
        .withColumn(
            "step",
            explode(when(first_step <= last_step, sequence(first_step, last_step))),
        )
        .select(
            "pmu_id",
            timestamp_micros(grid_us).alias("grid_time"),
            when(grid_us > time_us, interpolated_hz).otherwise(freq).alias("freq_hz"),
            (grid_us > time_us).alias("interpolated"),
        )
    )


def detect_frequency_excursions(
    readings: DataFrame, sites: DataFrame, band_hz: float = ALARM_RAISE_HZ
) -> DataFrame:
    """Find intervals in which a PMU's frequency stays above, or stays below, the normal band."""
    deviation = col("deviation_hz")
    samples = with_deviation(get_frequency_samples(readings), sites).withColumns(
        {
            "sign": when(F.abs(deviation) > band_hz, signum(deviation)),
            "samples": lit(1),
            "extreme": when(
                F.abs(deviation) > band_hz,
                struct(-F.abs(deviation), "event_time", "freq_hz"),
            ),
        }
    )
    aggregations = {"samples": F.sum, "extreme": F.min}
    excursions = sessionize(
        samples,
        Series.in_time("pmu_id"),
        "sign",
        aggregations,
        MAX_GAP_US,
        isnotnull("sign"),
    )
    return excursions.selectExpr(
        "pmu_id",
        "event_time AS start_time",
        "until AS end_time",
        "if(sign > 0, 'high', 'low') AS side",
        "samples",
        "extreme.freq_hz AS extreme_hz",
        "extreme.event_time AS extreme_time",
    )


def get_alarm_signals(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Label samples with an alarm ``new_state``, dropping those within the hysteresis band."""
    deviation = col("deviation_hz")
    state = (
        when(deviation > ALARM_RAISE_HZ, "high")
        .when(deviation < -ALARM_RAISE_HZ, "low")
        .when(F.abs(deviation) <= ALARM_CLEAR_HZ, "normal")
    )
    samples = with_deviation(get_frequency_samples(readings), sites)
    return samples.select(*READING_KEY, "freq_hz", state.alias("new_state")).filter(
        "new_state IS NOT NULL"
    )


def get_alarm_transitions(signals: DataFrame) -> DataFrame:
    """Filter ``get_alarm_signals`` output to state changes. Each PMU starts as ``normal``."""
    old_state = coalesce("previous.new_state", lit("normal"))
    transitions = filter_with_previous_row(
        signals, Series.in_time("pmu_id"), ["new_state"], old_state != col("new_state")
    )
    return transitions.select(
        *READING_KEY, "freq_hz", old_state.alias("old_state"), "new_state"
    )


def detect_frequency_alarms(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Detect under- and over-frequency alarm transitions, using hysteresis to avoid chattering."""
    return get_alarm_transitions(get_alarm_signals(readings, sites))


def steepest_rocof(
    readings: DataFrame,
    sites: DataFrame,
    top_n: int = 10,
    span_us: int = 500 * clock.MILLISECOND,
) -> DataFrame:
    """Return each area's top events by absolute ROCOF over ``span_us``, at most one per PMU-minute."""
    rocof = (col("freq_hz") - value_at_time_offset("freq_hz", ["pmu_id"], -span_us)) / (
        span_us / clock.SECOND
    )
    sort_keys = [-F.abs("slope_hz_s"), "event_time"]
    rank_window = Window.partitionBy("grid_area").orderBy(*sort_keys, "pmu_id")
    return (
        with_overlapping_time_blocks(
            get_frequency_samples(readings), "event_time", before_us=span_us
        )
        .withColumn("slope_hz_s", rocof)
        .filter("NOT in_margin AND slope_hz_s IS NOT NULL")
        .groupBy(
            "pmu_id", "time_block", clock.period_number("event_time", clock.MINUTE)
        )
        .agg(F.min(struct(*sort_keys, "slope_hz_s")).alias("best"))
        .select("pmu_id", "best.event_time", "best.slope_hz_s")
        .join(get_pmu_areas(sites), "pmu_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("grid_area", "place", *READING_KEY, "slope_hz_s")
    )


def _select_swinging_door_points(
    times: list[int], values: list[float], tolerance: float
) -> Iterator[int]:
    """Yield the indices of the points retained by swinging door compression.

    ``min_slope`` and ``max_slope`` bound the lines from the last retained point that stay within
    ``tolerance`` of every point since. When the slope to a point is out of bounds, the previous
    point is retained.
    """
    anchor = 0
    min_slope = -math.inf
    max_slope = math.inf
    yield anchor
    for i in range(1, len(times)):
        if (
            not min_slope
            <= (values[i] - values[anchor]) / (times[i] - times[anchor])
            <= max_slope
        ):
            anchor = i - 1
            min_slope = -math.inf
            max_slope = math.inf
            yield anchor
        dy = values[i] - values[anchor]
        dt = times[i] - times[anchor]
        min_slope = max(min_slope, (dy - tolerance) / dt)
        max_slope = min(max_slope, (dy + tolerance) / dt)
    if len(times) > 1:
        yield len(times) - 1


def compress_frequency_series(
    readings: DataFrame, tolerance_hz: float = 0.005
) -> DataFrame:
    """Compress each series so that linear interpolation reconstructs it within ``tolerance_hz``.

    Series are split into segments at long gaps and time block boundaries. Both endpoints of every
    segment are retained, so blocks can be compressed independently.
    """

    def compress_batch(samples: pa.Table, block_ids: np.ndarray) -> dict:
        times = samples["time_us"].to_numpy()
        values = samples["freq_hz"].to_numpy()
        segment_ids = block_ids + np.cumsum(
            np.diff(times, prepend=times[0]) > MAX_GAP_US
        )
        retained_indices = [
            segment.start + offset
            for segment in group_slices(segment_ids)
            for offset in _select_swinging_door_points(
                times[segment].tolist(), values[segment].tolist(), tolerance_hz
            )
        ]
        return {
            name: samples[name].take(retained_indices)
            for name in ("pmu_id", "time_us", "freq_hz")
        }

    samples = get_frequency_samples(readings).select(
        "pmu_id",
        clock.period_number("event_time", TIME_BLOCK_US).alias("time_block"),
        unix_micros("event_time").alias("time_us"),
        "freq_hz",
    )
    schema = "pmu_id bigint, time_us bigint, freq_hz double"
    compressed = map_groups(
        samples, ["pmu_id", "time_block"], compress_batch, schema, order=["time_us"]
    )
    return compressed.selectExpr(
        "pmu_id", "timestamp_micros(time_us) AS event_time", "freq_hz"
    )
