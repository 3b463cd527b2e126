"""Per-PMU voltage analytics. Only trusted readings are used."""

import cmath
import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from phasorlake.analytics.readings import (
    MAX_GAP_US,
    deduplicate_readings,
    get_voltage_angles,
)
from phasorlake.functions import clock, phasor, status
from phasorlake.functions.phasor import Complex
from phasorlake.plans.series import Series, sessionize, with_overlapping_time_blocks
from phasorlake.schemas import READING_KEY


def compute_sequence_components(readings: DataFrame) -> DataFrame:
    """Compute symmetrical components and voltage unbalance for complete three-phase readings."""
    a, b, c = (
        Complex.from_polar(phasor.get_phase("voltages", index)) for index in range(3)
    )
    rotation = cmath.rect(1, 2 * math.pi / 3)
    alpha = Complex.constant(rotation)
    alpha_squared = Complex.constant(rotation.conjugate())
    sequence_sums = {
        "zero_v": a + b + c,
        "positive_v": a + alpha * b + alpha_squared * c,
        "negative_v": a + alpha_squared * b + alpha * c,
    }
    three_phase_readings = readings.filter(
        status.is_trusted() & phasor.has_three_phases("voltages")
    )
    components = deduplicate_readings(
        three_phase_readings,
        *((total.modulus() / 3).alias(name) for name, total in sequence_sums.items()),
    )
    return components.withColumn("unbalance", try_divide("negative_v", "positive_v"))


def voltage_sags(
    readings: DataFrame,
    sites: DataFrame,
    start_level: float = 0.9,
    end_level: float = 0.92,
) -> DataFrame:
    """Detect voltage sags from each reading's lowest phase magnitude, in per unit of nominal.

    A sag starts below ``start_level`` and lasts while the level stays below ``end_level``. It is
    marked ``recovered`` unless it ends at a gap or the end of the data. To avoid tracking state,
    find runs below ``end_level`` and trim the readings before the first one below ``start_level``.
    """
    level = col("lowest_level")
    series = Series.in_time("pmu_id")
    min_magnitude = phasor.lowest_magnitude("voltages")
    rated_sites = sites.filter(
        phasor.is_finite("nominal_volts") & (col("nominal_volts") > 0)
    )
    levels = (
        deduplicate_readings(
            readings.filter(status.is_trusted()), min_magnitude.alias("volts")
        )
        .filter("volts IS NOT NULL")
        .join(rated_sites.select("pmu_id", "nominal_volts"), "pmu_id")
        .selectExpr(
            *READING_KEY, "volts / nominal_volts AS lowest_level", "1L AS reading_count"
        )
        .withColumn(
            "limits_broken",
            (level < end_level).cast("int") + (level < start_level).cast("int"),
        )
    )
    aggregations = {"reading_count": F.sum, "lowest_level": F.min}
    runs = sessionize(
        levels, series, "limits_broken", aggregations, MAX_GAP_US
    ).selectExpr(
        "*",
        "limits_broken > 0 AS is_low",
        "if(limits_broken = 2, event_time, NULL) AS start_time",
        "if(limits_broken = 1, reading_count, 0) AS lead_in",
    )
    aggregations |= {
        "start_time": F.min,
        "lead_in": lambda count: min_by(count, "event_time"),
    }
    sags = sessionize(
        runs, series, "is_low", aggregations, MAX_GAP_US, isnotnull("start_time")
    )
    return sags.select(
        "pmu_id",
        "start_time",
        col("until").alias("end_time"),
        expr("reading_count - lead_in AS reading_count"),
        "lowest_level",
        (clock.elapsed_us("until", "followed_at") <= MAX_GAP_US)
        .eqNullSafe(True)
        .alias("recovered"),
    )


def _accumulate_turns(increments: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Compute a running sum of ``turns`` per segment and forward-fill ``stretch_start``."""
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_before_segment = last(
        expr("if(stretch_start IS NULL, NULL, total - turns)"), True
    ).over(running_window)
    return increments.withColumn(
        "total", F.sum("turns").over(running_window)
    ).withColumns(
        {
            "stretch_start": F.max("stretch_start").over(running_window),
            "turns": col("total") - coalesce(total_before_segment, lit(0)),
        }
    )


def unwrap_angles(readings: DataFrame) -> DataFrame:
    """Unwrap each PMU's first-phase voltage angle, starting a new segment after a long gap.

    Phase wraps are accumulated within each time block. A second running sum over the blocks' last
    rows gives each block's carry-in offset, so segments can be arbitrarily long.
    """
    block_keys = ["pmu_id", "time_block"]
    block_window = Window.partitionBy(*block_keys).orderBy("event_time")
    angle_delta = col("angle_rad") - lag("angle_rad").over(block_window)
    is_contiguous = (
        clock.elapsed_us(lag("event_time").over(block_window), "event_time")
        <= MAX_GAP_US
    )
    increments = (
        with_overlapping_time_blocks(
            get_voltage_angles(readings), "event_time", before_us=MAX_GAP_US
        )
        .withColumn("rise", when(is_contiguous, angle_delta))
        .filter("NOT in_margin")
        .selectExpr(
            "*",
            "if(rise IS NULL, event_time, NULL) AS stretch_start",
            "CASE WHEN rise > pi() THEN -1 WHEN rise < -pi() THEN 1 ELSE 0 END AS turns",
        )
    )
    local_turns = _accumulate_turns(increments, block_window)
    block_ends = local_turns.groupBy(*block_keys).agg(
        F.max("stretch_start").alias("stretch_start"),
        max_by("turns", "event_time").alias("turns"),
    )
    pmu_window = Window.partitionBy("pmu_id").orderBy("time_block")
    block_offsets = _accumulate_turns(block_ends, pmu_window).selectExpr(
        "pmu_id",
        "time_block + 1 AS time_block",
        "stretch_start AS carried_start",
        "turns AS carried_turns",
    )
    return (
        local_turns.join(block_offsets, block_keys, "left")
        .withColumn(
            "turns", expr("turns + if(stretch_start IS NULL, carried_turns, 0)")
        )
        .selectExpr(
            *READING_KEY,
            "coalesce(stretch_start, carried_start) AS stretch_start",
            "turns",
            "angle_rad + 2 * pi() * turns AS unwrapped_rad",
        )
    )
