"""Roughly estimate the origin of each grid-wide event in the archive, including cross-area events.

The wave arrives at a PMU when its frequency crosses the disturbance threshold. The bus with the
first arrival is nearest to the origin. As in two-ended fault location, if the wave reaches a
neighbour in less than the full travel time of their line, the origin is on that line. Travel time
is proportional to reactance, and the delay per ohm is estimated per event from the other lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from phasorlake.analytics.readings import (
    MAX_GAP_US,
    GlitchFilterConfig,
    get_frequency_samples,
    with_deviation,
    remove_glitches,
)
from phasorlake.analytics.wide_area import (
    DISTURBANCE_THRESHOLD_HZ,
    cluster_disturbed_seconds,
)
from phasorlake.functions import phasor
from phasorlake.plans.series import with_overlapping_time_blocks
from phasorlake.sources.scratch import materialize

_FINDING = """CASE WHEN pmu_count = 0 THEN 'no_arrival' WHEN pmu_count = 1 THEN 'one_arrival'
    WHEN near IS NOT NULL AND us_per_ohm > 0 THEN 'on_line' ELSE 'nearest_bus' END"""


def wave_arrivals(
    readings: DataFrame,
    sites: DataFrame,
    lines: DataFrame,
    threshold_hz: float,
    glitch_config: GlitchFilterConfig,
) -> DataFrame:
    """Return ``arrival_us`` per event (``component``) and PMU, interpolated between two samples.

    A PMU that was already disturbed when its recording began has a null arrival.
    """
    over_clause = "OVER (PARTITION BY pmu_id, time_block ORDER BY time_us)"
    overshoot = f"(deviation_hz - signum(deviation_hz) * {threshold_hz}) / (deviation_hz - earlier_hz)"
    is_crossing = f"pause_us <= {MAX_GAP_US} AND abs(earlier_hz) <= {threshold_hz}"
    samples = with_deviation(
        remove_glitches(get_frequency_samples(readings), glitch_config), sites
    )
    disturbed_samples = materialize(
        with_overlapping_time_blocks(samples, "event_time", before_us=MAX_GAP_US)
        .selectExpr(
            "*",
            f"time_us - lag(time_us) {over_clause} AS pause_us",
            f"lag(deviation_hz) {over_clause} AS earlier_hz",
        )
        .filter(f"NOT in_margin AND abs(deviation_hz) > {threshold_hz}")
        .selectExpr(
            "pmu_id",
            "event_time",
            "deviation_hz",
            f"if({is_crossing}, time_us - bigint(pause_us * {overshoot}), NULL) AS arrival_us",
        )
    )
    first_samples = (
        cluster_disturbed_seconds(disturbed_samples, sites, lines)
        .groupBy("component", "pmu_id")
        .agg(F.min("start_time").alias("event_time"))
    )
    crossings = disturbed_samples.filter("arrival_us IS NOT NULL")
    return first_samples.join(crossings, ["pmu_id", "event_time"], "left").select(
        "component", "pmu_id", "event_time", "arrival_us"
    )


def locate(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate each event's origin from its wave arrivals; see ``event_origins``."""
    events = arrivals.groupBy("component").agg(
        F.min("event_time").alias("start_time"),
        expr(
            "min(struct(arrival_us, pmu_id)) FILTER (WHERE arrival_us IS NOT NULL) AS first"
        ),
        count("arrival_us").alias("pmu_count"),
    )
    arrivals = arrivals.filter("arrival_us IS NOT NULL")
    valid_lines = lines.filter(
        phasor.is_finite("reactance_ohm") & (col("reactance_ohm") > 0)
    )
    arrivals_by_end = {
        end: arrivals.selectExpr(
            "component",
            f"pmu_id AS {end}_pmu",
            f"struct(arrival_us, pmu_id) AS {end}_end",
        )
        for end in ("from", "to")
    }
    line_delays = (
        arrivals_by_end["from"]
        .join(valid_lines.filter("from_pmu != to_pmu"), "from_pmu")
        .join(arrivals_by_end["to"], ["component", "to_pmu"])
        .selectExpr(
            "component",
            "line_id",
            "least(from_end, to_end) AS early",
            "greatest(from_end, to_end).pmu_id AS toward_pmu",
            "abs(from_end.arrival_us - to_end.arrival_us) / reactance_ohm AS us_per_ohm",
        )
    )
    line_share = "greatest((1 - try_divide(near.us_per_ohm, us_per_ohm)) / 2, 0)"
    return (
        events.join(line_delays, "component", "left")
        .groupBy(events.columns)
        .agg(
            expr(
                "min(struct(us_per_ohm, line_id, toward_pmu)) FILTER (WHERE early = first) AS near"
            ),
            expr("median(us_per_ohm) FILTER (WHERE early != first) AS us_per_ohm"),
        )
        .selectExpr(
            "start_time",
            "timestamp_micros(first.arrival_us) AS arrival_time",
            "first.pmu_id AS origin_pmu",
            "near.line_id",
            "near.toward_pmu",
            f"if(near IS NOT NULL AND us_per_ohm > 0, {line_share}, NULL) AS line_share",
            "us_per_ohm",
            "pmu_count",
            f"{_FINDING} AS finding",
        )
    )


def event_origins(
    readings: DataFrame,
    sites: DataFrame,
    lines: DataFrame,
    threshold_hz: float = DISTURBANCE_THRESHOLD_HZ,
    glitch_config: GlitchFilterConfig = GlitchFilterConfig(),
) -> DataFrame:
    """Return one row per event with its ``start_time`` and estimated origin.

    ``origin_pmu`` is the bus reached first, at ``arrival_time``. When ``finding`` is ``on_line``,
    the origin lies a fraction ``line_share`` (0 to 0.5) of the way along ``line_id`` from that bus
    to ``toward_pmu``. Otherwise ``line_share`` is null: either the propagation delay,
    ``us_per_ohm``, is unknown (``nearest_bus``), or too few PMUs recorded an arrival
    (``one_arrival``, ``no_arrival``).
    """
    return locate(
        materialize(wave_arrivals(readings, sites, lines, threshold_hz, glitch_config)),
        lines,
    )
