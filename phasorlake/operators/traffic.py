"""Stream delivery reports: volume, corruption, data gaps, clock faults and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    when,
    xxhash64,
)

from phasorlake.functions import clock, header, wire
from phasorlake.functions.quantiles import estimate_quantiles
from phasorlake.operators.binding import REJECTED, frame_outcomes
from phasorlake.operators.frames import validate_frames
from phasorlake.plans.series import Series, filter_with_previous_row
from phasorlake.schemas import FRAME_KEY

# Sketches of 2 ** 15 buckets estimate distinct counts with a standard error under 0.6 percent.
_SKETCH_BITS = 15


def frame_counts(df: DataFrame, interval_us: int = clock.SECOND) -> DataFrame:
    """Count rows per stream and device-time interval to measure the actual reporting rate."""
    window_start = clock.period_start("event_time", interval_us).alias("window_start")
    timestamped = df.filter(col("event_time").isNotNull())
    return timestamped.groupBy("stream_id", window_start).agg(
        count("*").alias("frame_count")
    )


def stream_quality_report(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count each stream's rows by outcome to identify faulty links and devices.

    Every row counts either as a duplicate (``repeated``) or under its outcome. ``reject_share`` is
    the fraction of distinct frames that are corrupt or undecodable.
    """
    outcome_by_column = {reason: reason for reason in REJECTED}
    outcome_by_column |= {
        "configs": "config",
        "records": "record",
        "other_frames": "other",
    }
    outcome = col("outcome")
    outcome_counts = (
        frame_outcomes(frames)
        .groupBy("stream_id")
        .agg(
            count("*").alias("distinct_frames"),
            *(
                count_if(outcome == value).alias(name)
                for name, value in outcome_by_column.items()
            ),
            (count_if(outcome.isin(*REJECTED)) / count("*")).alias("reject_share"),
        )
    )
    received_counts = frames.groupBy("stream_id").agg(count("*").alias("received"))
    duplicate_count = (col("received") - col("distinct_frames")).alias("repeated")
    return (
        received_counts.join(outcome_counts, "stream_id")
        .join(sessions.select("stream_id", "endpoint_id"), "stream_id", "left")
        .select(
            "stream_id",
            "endpoint_id",
            "received",
            duplicate_count,
            *outcome_by_column,
            "reject_share",
        )
    )


def data_gaps(records: DataFrame) -> DataFrame:
    """Find missing frames in each stream, based on device time and the configured data rate.

    The interval between consecutive timestamps is measured in periods of the earlier frame's rate,
    rounded half up. Duplicate, out-of-order and late frames do not produce gaps.
    """
    distinct_times = (
        records.filter("time_base > 0")
        .groupBy("stream_id", "event_time")
        .agg(min_by("data_rate", "seq").alias("data_rate"))
    )
    rate = col("previous.data_rate")
    elapsed_us = clock.elapsed_us("previous.event_time", "event_time")
    # Multiply whole seconds separately to avoid overflow when the clock jumps by decades.
    positive_rate_periods = clock.trunc_div(
        elapsed_us, clock.SECOND
    ) * rate + clock.trunc_div(
        elapsed_us % clock.SECOND * rate + clock.SECOND // 2, clock.SECOND
    )
    period_us = -rate.cast("bigint") * clock.SECOND
    negative_rate_periods = clock.trunc_div(elapsed_us * 2 + period_us, period_us * 2)
    missing_count = (
        when(rate > 0, positive_rate_periods).when(rate < 0, negative_rate_periods) - 1
    )
    gaps = filter_with_previous_row(
        distinct_times,
        Series.in_time("stream_id"),
        ["event_time", "data_rate"],
        keep=missing_count > 0,
    )
    return gaps.select(
        "stream_id",
        col("previous.event_time").alias("gap_start"),
        col("event_time").alias("gap_end"),
        rate.alias("data_rate"),
        missing_count.alias("missing_frames"),
    )


def clock_faults(records: DataFrame) -> DataFrame:
    """Find records whose device time repeats, decreases, is in the future or is flagged as failed."""
    event_time = col("event_time")
    previous_time = col("previous.event_time")
    timestamped = records.filter("time_base > 0").select(
        *FRAME_KEY,
        "seq_block",
        "event_time",
        *wire.columns(
            in_future="event_time > received_at",
            clock_failed=f"{wire.extract_bits(header.FIELDS['time_quality'], 3, 0)} = 15",
        ),
    )
    is_faulty = (event_time <= previous_time) | col("in_future") | col("clock_failed")
    return filter_with_previous_row(
        timestamped, Series.in_stream(), ["event_time"], keep=is_faulty
    ).select(
        *FRAME_KEY,
        "event_time",
        previous_time.alias("previous_time"),
        event_time.eqNullSafe(previous_time).alias("repeated_time"),
        (event_time < previous_time).eqNullSafe(True).alias("went_back"),
        "in_future",
        "clock_failed",
    )


def estimate_latency_quantiles(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate delivery latency quantiles per endpoint, for tuning wait times."""
    latencies = records.filter("time_base > 0").select(
        "stream_id", clock.elapsed_us("event_time", "received_at").alias("delay_us")
    )
    return (
        latencies.join(sessions.select("stream_id", "endpoint_id"), "stream_id")
        .groupBy("endpoint_id")
        .agg(
            count("*").alias("record_count"),
            count_if(col("delay_us") > clock.SECOND).alias("over_one_second"),
            *estimate_quantiles("delay_us", p50_us=0.5, p95_us=0.95, p99_us=0.99),
        )
    )


def estimate_distinct_traffic(frames: DataFrame) -> DataFrame:
    """Estimate hourly and daily distinct counts of intact frames and their streams.

    Frames are hashed into one pair of HyperLogLog sketches per hour, which are then merged by day.
    """
    column_by_metric = {"distinct_frames": "frame", "distinct_streams": "stream_id"}
    hourly_sketches = (
        validate_frames(frames)
        .groupBy(clock.period_start("received_at", clock.HOUR).alias("hour"))
        .agg(
            count("*").alias("intact_rows"),
            *(
                hll_sketch_agg(xxhash64(c), _SKETCH_BITS).alias(name)
                for name, c in column_by_metric.items()
            ),
        )
    )
    return (
        hourly_sketches.select("*", clock.explode_periods("hour", ["hour", "day"]))
        .groupBy("resolution", "period_start")
        .agg(
            F.sum("intact_rows").alias("intact_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in column_by_metric
            ),
        )
    )
