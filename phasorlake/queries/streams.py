"""Queries that run a streaming job over all available input and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.store import Store
from phasorlake.sources.tables import load, load_stream
from phasorlake.streaming import chunks, frames, readings
from phasorlake.streaming.runner import run_available_now


def frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job: decode raw bytes into the first PMU's frequency per frame."""
    output_path = run_available_now(
        chunks.frequency_stream, load_stream(spark, data_dir, "chunks")
    )
    return chunks.FREQUENCY.read(Store(spark, output_path))


def bind_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse data frames from raw bytes, each with the offset and digest of its configuration."""
    output_path = run_available_now(
        chunks.bind_stream, load_stream(spark, data_dir, "chunks")
    )
    return chunks.BOUND_FRAMES.read(Store(spark, output_path)).selectExpr(
        *FRAME_KEY,
        "hex(frame) AS frame_hex",
        "config_seq",
        "sha2(config_frame, 256) AS config_sha256",
    )


def record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each incoming data frame into keyed fields, one row per key."""
    output_path = run_available_now(
        frames.record_stream, load_stream(spark, data_dir, "frames")
    )
    return frames.RECORDS.read(Store(spark, output_path)).selectExpr(
        *FRAME_KEY, "inline(fields)"
    )


def frame_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames, streams and bytes received per second."""
    output_path = run_available_now(
        frames.frame_counts_stream, load_stream(spark, data_dir, "frames")
    )
    return frames.read_throughput(Store(spark, output_path))


def route_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming frames to folders by type or defect, and count them per stream and route."""
    output_path = run_available_now(
        frames.route_frames_stream, load_stream(spark, data_dir, "frames")
    )
    return frames.summarize_routing(frames.read_routed_frames(spark, output_path))


def frequency_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final set of frequency alarms after all readings have been processed."""
    stream = load_stream(spark, data_dir, "readings")
    sites = load(spark, data_dir, "pmu_sites")
    output_path = run_available_now(readings.frequency_alarm_stream, stream, sites)
    return readings.FREQUENCY_ALARMS.read(Store(spark, output_path))


def angle_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds in which the angle difference across a line exceeded 30 degrees."""
    stream = load_stream(spark, data_dir, "readings")
    lines = load(spark, data_dir, "grid_lines")
    output_path = run_available_now(readings.angle_alarm_stream, stream, lines)
    return readings.ANGLE_ALARMS.read(Store(spark, output_path))


def latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PMU's latest reading and last good frequency."""
    output_path = run_available_now(
        readings.latest_state_stream, load_stream(spark, data_dir, "readings")
    )
    return Store(spark, output_path).read(readings.LATEST_STATE_TABLE)


def reporting_spells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each PMU's reporting sessions as readings arrive."""
    output_path = run_available_now(
        readings.reporting_spells_stream, load_stream(spark, data_dir, "readings")
    )
    return readings.SPELLS.read(Store(spark, output_path))
