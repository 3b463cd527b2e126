"""Continuous ingestion from persistent device connections to decoded output, with a connection log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from phasorlake.functions import config, header
from phasorlake.operators.splitting import split_frames
from phasorlake.plans.series import Series, with_sum_before
from phasorlake.sources.client import Client
from phasorlake.sources.endpoints import Collector
from phasorlake.sources.landing import read_landed
from phasorlake.sources.store import Store
from phasorlake.streaming.chunks import decode_stream, frequency_decoding
from phasorlake.streaming.frames import RECORDS_DECODING
from phasorlake.streaming.runner import TRIGGER_EVERY_SECOND, Sink


def live_fleet_ingest(
    endpoints: DataFrame,
    landing: str,
    output: str,
    checkpoint: str,
    client: Client = Client(),
    frequency: bool = False,
    sink: Sink | None = None,
    config_sink: Sink | None = None,
    **collector_options: float,
) -> DataFrame:
    """Continuously ingest each endpoint's records, or its first PMU's frequency if ``frequency``.

    Rows are written to ``sink`` and to ``RECORDS`` or ``FREQUENCY``. Configuration fields are written
    to ``config_sink`` and to the ``configurations`` table. Slow decoding never drops a connection or
    loses data; a decoding failure stops the devices and raises. Blocks until ``stop_collecting`` is
    called on ``landing``, then decodes the backlog and returns all rows with their ``endpoint_id``.
    """
    spark = endpoints.sparkSession
    decoding = frequency_decoding() if frequency else RECORDS_DECODING
    decoding = replace(decoding, lists_configs=True, config_sink=config_sink)
    with Collector(endpoints, landing, client, **collector_options) as collector:
        chunks = collector.chunks()
        collector.wait(
            decode_stream(
                chunks, decoding, output, checkpoint, TRIGGER_EVERY_SECOND, sink
            )
        )
    return with_endpoint(decoding.results.read(Store(spark, output)), landing)


def _load_attempts(spark: SparkSession, landing: str) -> DataFrame:
    attempts = read_landed(spark, landing, "attempts")
    key_columns = ["stream_id", "endpoint_id", "opened_at"]
    agg_exprs = (
        F.max(name).alias(name) for name in attempts.columns if name not in key_columns
    )
    return attempts.groupBy(key_columns).agg(*agg_exprs)


def load_collected_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Load a collector's connection attempts as ``device_sessions`` rows for the fleet reports."""
    columns = "stream_id", "endpoint_id", "opened_at", "closed_at", "close_reason"
    return _load_attempts(spark, landing).select(*columns)


def with_endpoint(df: DataFrame, landing: str) -> DataFrame:
    """Prepend an ``endpoint_id`` column to rows from a collector's streams."""
    endpoint_lookup = load_collected_sessions(df.sparkSession, landing).select(
        "stream_id", "endpoint_id"
    )
    return df.join(endpoint_lookup, "stream_id", "left").select(
        "endpoint_id", *df.columns
    )


def connection_log(spark: SparkSession, landing: str) -> DataFrame:
    """Return each connection attempt's byte and frame counts, handshake status and close reason.

    ``attempt`` is numbered from 1 per endpoint. ``handshake`` is ``clean`` if the connection
    started with a configuration, ``recovered`` if one arrived later (at ``config_seq``), and
    ``failed`` if none arrived. Refused attempts have a null ``handshake`` and ``stream_id``.
    """
    frames = split_frames(read_landed(spark, landing, "chunks")).filter("intact")
    is_config = header.has_type("Config-2") & expr(
        f"{config.block_bounds()} IS NOT NULL"
    )
    stream_stats = frames.groupBy("stream_id").agg(
        count("*").alias("frame_count"),
        F.min(when(is_config, col("seq"))).alias("config_seq"),
    )
    series = Series.in_time("endpoint_id", order="opened_at")
    numbered_attempts = with_sum_before(
        _load_attempts(spark, landing), series, "earlier", lit(1)
    )
    handshake_expr = """CASE WHEN config_seq = first_offset THEN 'clean'
        WHEN config_seq IS NOT NULL THEN 'recovered'
        WHEN first_offset IS NOT NULL THEN 'failed' END"""
    return numbered_attempts.join(stream_stats, "stream_id", "left").selectExpr(
        "endpoint_id",
        "earlier + 1 AS attempt",
        "nvl2(first_offset, stream_id, NULL) AS stream_id",
        "byte_count",
        "coalesce(frame_count, 0) AS frame_count",
        "config_seq",
        f"{handshake_expr} AS handshake",
        "close_reason",
    )
