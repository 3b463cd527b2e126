"""Graph analytics over the grid topology: islanding and wide-area event detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from phasorlake.analytics.lines import neighbours
from phasorlake.analytics.readings import (
    get_frequency_samples,
    is_valid_sample,
    deduplicate_readings,
    with_deviation,
)
from phasorlake.functions import clock
from phasorlake.plans.components import (
    make_node,
    with_component,
    with_component_per_second,
)
from phasorlake.sources.scratch import materialize

# Deviations from nominal frequency above this threshold count as disturbances.
DISTURBANCE_THRESHOLD_HZ = 0.1


def detect_grid_islands(
    readings: DataFrame, lines: DataFrame, tolerance_hz: float = 0.05
) -> DataFrame:
    """Find per-second connected components of PMUs linked by lines and matching in frequency.

    A PMU's frequency is its lower median in that second. The island ID is its lowest PMU ID.
    """
    window_sql = "PARTITION BY pmu_id, second ORDER BY freq_hz"
    count_sql = f"count(*) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    medians = materialize(
        get_frequency_samples(readings)
        .withColumn("second", clock.period_number("event_time", clock.SECOND))
        .selectExpr(
            "*",
            f"row_number() OVER ({window_sql}) = ({count_sql} + 1) div 2 AS is_median",
        )
        .filter("is_median")
        .selectExpr("second", "pmu_id", "freq_hz AS median_hz")
    )
    neighbour_medians = medians.selectExpr(
        "second", "pmu_id AS neighbour", "median_hz AS far_hz"
    )
    edges = (
        medians.join(neighbours(lines).filter("pmu_id < neighbour"), "pmu_id")
        .join(neighbour_medians, ["second", "neighbour"])
        .filter(expr("abs(median_hz - far_hz)") <= tolerance_hz)
        .select(make_node().alias("a"), make_node(pmu_id="neighbour").alias("b"))
    )
    return with_component_per_second(medians, edges).selectExpr(
        "timestamp_seconds(second) AS second_start",
        "pmu_id",
        "median_hz",
        "component.pmu_id AS island_id",
        "count(*) OVER (PARTITION BY component) AS island_size",
    )


def cluster_disturbed_seconds(
    disturbed_samples: DataFrame, sites: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate disturbed samples by PMU and second, assigning one ``component`` per event.

    Two nodes are connected if their seconds are equal or adjacent, and their PMUs are the same or
    neighbours.
    """
    second = clock.period_number("event_time", clock.SECOND).alias("second")
    nodes = materialize(
        disturbed_samples.groupBy(second, "pmu_id").agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("samples"),
            F.max(F.abs("deviation_hz")).alias("worst_deviation_hz"),
        )
    )
    adjacency = neighbours(lines).selectExpr(
        "*", "explode(if(pmu_id < neighbour, array(0, 1), array(1))) AS later"
    )
    adjacency = adjacency.unionByName(
        sites.selectExpr("pmu_id", "pmu_id AS neighbour", "1 AS later")
    )
    edges = (
        nodes.join(adjacency, "pmu_id")
        .select(
            make_node().alias("a"),
            make_node(expr("second + later"), "neighbour").alias("b"),
        )
        .join(nodes.select(make_node().alias("b")), "b", "left_semi")
    )
    return with_component(nodes, edges)


def detect_wide_area_events(
    readings: DataFrame,
    sites: DataFrame,
    lines: DataFrame,
    threshold_hz: float = DISTURBANCE_THRESHOLD_HZ,
) -> DataFrame:
    """Merge disturbances across neighbouring PMUs so that each event is reported once."""
    samples = with_deviation(readings.filter(is_valid_sample()), sites)
    disturbed_samples = deduplicate_readings(
        samples.filter(F.abs("deviation_hz") > threshold_hz), "deviation_hz"
    )
    return (
        cluster_disturbed_seconds(disturbed_samples, sites, lines)
        .groupBy("component")
        .agg(
            F.min("start_time").alias("start_time"),
            F.min(struct("start_time", "pmu_id"))["pmu_id"].alias("first_pmu"),
            F.max("end_time").alias("end_time"),
            count_distinct("pmu_id").alias("pmu_count"),
            F.sum("samples").alias("samples"),
            F.max("worst_deviation_hz").alias("worst_deviation_hz"),
        )
        .drop("component")
    )
