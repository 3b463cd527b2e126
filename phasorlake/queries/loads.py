"""Queries that run a load job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.jobs import archive, daily, measurements, retention, snapshot
from phasorlake.schemas import FRAME_KEY, READING_KEY
from phasorlake.sources.scratch import new_scratch_path
from phasorlake.sources.tables import load, load_tables

_READING_COLUMNS = ["received_at", "stat", "freq_hz", "rocof_hz_s"]


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured bytes into tables and reconcile the byte counts of each stream."""
    chunks = load(spark, data_dir, "chunks")
    return measurements.ingest_captures(chunks, new_scratch_path(spark, "captures"))


def write_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored frames into a table in engineering units, partitioned by event date."""
    frames = load(spark, data_dir, "frames")
    return measurements.write_measurements(
        frames, new_scratch_path(spark, "measurements")
    )


def export_frequency_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every station's frequency as CSV, one folder per endpoint."""
    frames, sessions = load_tables(spark, data_dir, "frames", "device_sessions")
    return measurements.export_frequency_csv(
        frames, sessions, new_scratch_path(spark, "export")
    )


def session_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every session: list its configuration and decode its first 50 data frames."""
    frames = load(spark, data_dir, "frames")
    return snapshot.session_snapshot(frames, new_scratch_path(spark, "snapshot"))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode daily data in two incremental loads, repairing rows with late-arriving configurations."""
    frames = load(spark, data_dir, "frames")
    return daily.incremental_ingest(
        frames, new_scratch_path(spark, "decoded"), max_loads=2
    )


def frame_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the frames into a separate store and return those kept by a 48-hour retention policy."""
    frames, sessions = load_tables(spark, data_dir, "frames", "device_sessions")
    store_path = new_scratch_path(spark, "frame_store")
    retention.store_frames(frames, store_path, max_loads=1)
    return retention.frame_retention(sessions, store_path).selectExpr(
        *FRAME_KEY, "received_at", "received_date", "kept_as", "hex(frame) AS frame_hex"
    )


def archive_frames_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings from the stored frames into a copy of the archive, without duplicates."""
    tables = load_tables(
        spark, data_dir, "readings", "frames", "device_sessions", "pmu_sites"
    )
    merged = archive.archive_frames_merge(*tables, new_scratch_path(spark, "archive"))
    return merged.select(*READING_KEY, *_READING_COLUMNS, "stream_id")


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the devices' nightly uploads into a copy of the archive."""
    tables = load_tables(spark, data_dir, "readings", "reading_backfills")
    merged = archive.backfill_merge(*tables, new_scratch_path(spark, "archive"))
    voltage_expr = "get(voltages, 0).magnitude AS voltage_a"
    return merged.selectExpr(
        *READING_KEY, "action", "backfill_id", *_READING_COLUMNS, voltage_expr
    )
