"""Commissioning check that reports each session's configuration and first decoded data frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from phasorlake.functions import phasor, units, wire
from phasorlake.functions.config import PMU_DETAILS
from phasorlake.functions.layout import COUNTS
from phasorlake.operators import binding
from phasorlake.operators.configs import (
    config_report,
    parse_valid_configs,
    with_settings,
)
from phasorlake.operators.frames import first_frames, filter_valid_frames_by_type
from phasorlake.operators.measurements import extract_pmu_readings, with_channels
from phasorlake.operators.records import get_pmu_block
from phasorlake.schemas import FRAME_KEY, PMU_ROW_KEY
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import WritableStore


def session_snapshot(frames: DataFrame, output: str, count: int = 50) -> DataFrame:
    """Decode the first ``count`` data frames after each stream's first configuration.

    Overwrites ``configuration`` (a key-value report) and ``readings`` (CSV, with channel arrays
    as JSON). Returns one summary row per stream that has a configuration.
    """
    frames = frames.select(*FRAME_KEY, "frame")
    config_frames = materialize(filter_valid_frames_by_type(frames, "Config-2"))
    earliest = F.min(struct("seq", "frame")).alias("earliest")
    first_configs = (
        parse_valid_configs(config_frames).groupBy("stream_id").agg(earliest)
    )
    first_configs = materialize(
        with_settings(first_configs.select("stream_id", "earliest.*")).drop(
            *PMU_DETAILS
        )
    )
    start_seqs = first_configs.selectExpr("stream_id", "seq AS first_seq")
    frames_after_config = frames.join(start_seqs, "stream_id").filter("seq > first_seq")
    bound = binding.bind_checked(
        materialize(first_frames(frames_after_config, count)), config_frames
    )

    readings = with_channels(
        extract_pmu_readings(binding.select_records(bound))
    ).selectExpr(
        *PMU_ROW_KEY,
        *("station", "event_time", "stat", "freq_hz", "rocof_hz_s"),
        *(
            f"to_json({name}) AS {name}"
            for name in ("voltages", "currents", "analogs", "digitals")
        ),
    )
    with WritableStore(frames.sparkSession, output).commit() as commit:
        commit.replace("configuration", config_report(first_configs))
        commit.replace("readings", readings, file_format="csv")
    return _build_stream_summary(first_configs, bound)


def _build_stream_summary(first_configs: DataFrame, bound: DataFrame) -> DataFrame:
    freq_hz = expr(f"if(outcome = 'record', {units.freq_hz(get_pmu_block(1))}, NULL)")
    finite_hz = phasor.finite_or_null(col("freq_hz"))
    stream_stats = (
        bound.withColumn("freq_hz", freq_hz)
        .groupBy("stream_id")
        .agg(
            *wire.columns(
                read="count(*)",
                decoded="count_if(outcome = 'record')",
                last_seq="max(seq)",
            ),
            F.min(finite_hz).alias("min_freq_hz"),
            F.max(finite_hz).alias("max_freq_hz"),
        )
    )
    return first_configs.join(stream_stats, "stream_id", "left").selectExpr(
        "stream_id",
        "seq AS config_seq",
        "size(layout) AS num_pmu",
        *(f"get(layout, 0).{name} AS {name}" for name in COUNTS),
        "coalesce(read, 0) AS frames_read",
        "coalesce(decoded, 0) AS frames_decoded",
        "last_seq",
        "min_freq_hz",
        "max_freq_hz",
    )
