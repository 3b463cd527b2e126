"""The collector's frame store, and the maintenance that keeps it bounded and directly readable.

The ``frames`` table holds deduplicated frames, partitioned by UTC ``received_date``. Old frames
expire, but a data frame cannot be decoded without the preceding configuration, which a device that
stays connected may have sent long ago. ``kept_as`` records why a row is retained:

============  ======================================================================
``recent``    received within the retention period, whether valid or corrupt
``in_force``  the last valid Config-2 frame before a recent valid data frame
``latest``    the last valid Config-2 frame of a stream that may still be active
============  ======================================================================

Malformed configurations are retained like any other, so retained frames decode, or fail to decode,
exactly as before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

from phasorlake.functions import clock
from phasorlake.jobs.daily import load_days
from phasorlake.jobs.upkeep import compact_small_files
from phasorlake.operators.frames import filter_valid_frames_by_type
from phasorlake.plans.series import Series, filter_with_previous_row, seq_block
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.scratch import materialize, scratch_scope
from phasorlake.sources.store import Commit, WritableStore

STORED_FRAMES = "frames"
RETENTION_HOURS = 48.0

_DATE_COLUMN = "received_date"


def _list_partition_dirs(df: DataFrame) -> list[str]:
    dates = df.select(col(_DATE_COLUMN).cast("string")).distinct()
    return [f"{_DATE_COLUMN}={date}" for (date,) in dates.collect()]


def store_frames(
    frames: DataFrame, output: str, max_loads: int | None = None
) -> DataFrame:
    """Deduplicate and append frames from new or changed days, and return all stored frames."""

    def append_batch(commit: Commit, batch_frames: DataFrame) -> None:
        rows = batch_frames.withColumn(_DATE_COLUMN, clock.utc_date("received_at"))
        new_frames = rows.dropDuplicates(FRAME_KEY).withColumn("kept_as", lit("recent"))
        if STORED_FRAMES in commit.store:
            existing = commit.store.read(STORED_FRAMES, _list_partition_dirs(rows))
            new_frames = new_frames.join(existing, FRAME_KEY, "left_anti")
        commit.append(STORED_FRAMES, new_frames, [_DATE_COLUMN])

    return load_days(frames, output, max_loads, append_batch).read(STORED_FRAMES)


def find_required_configs(
    frames: DataFrame, sessions: DataFrame, cutoff: Column
) -> DataFrame:
    """Return the keys of the Config-2 frames still required, with the reason in ``needed_as``.

    ``frames`` must already be deduplicated.
    """
    configs = materialize(
        filter_valid_frames_by_type(frames, "Config-2").select(FRAME_KEY)
    )
    recent_data = filter_valid_frames_by_type(
        frames.filter(col("received_at") >= cutoff), "Data"
    )
    combined = configs.withColumn("is_config", lit(True)).union(
        recent_data.select(*FRAME_KEY, lit(False))
    )
    effective_configs = filter_with_previous_row(
        combined,
        Series(["stream_id"], "seq", [seq_block("seq")]),
        ["seq", "is_config"],
        expr("previous.is_config AND NOT is_config"),
    ).selectExpr("stream_id", "previous.seq", "'in_force' AS needed_as")
    latest_configs = (
        configs.groupBy("stream_id")
        .agg(F.max("seq"), lit("latest"))
        .join(sessions.filter(col("closed_at") < cutoff), "stream_id", "left_anti")
    )
    return (
        effective_configs.union(latest_configs)
        .groupBy(FRAME_KEY)
        .agg(F.min("needed_as").alias("needed_as"))
    )


def _expire_frames(
    store: WritableStore, sessions: DataFrame, retention_us: int
) -> None:
    frames = store.read(STORED_FRAMES)
    (max_received_us,) = frames.selectExpr("unix_micros(max(received_at))").first()
    if max_received_us is None:
        return
    cutoff = timestamp_micros(lit(max_received_us - retention_us))
    required_configs = materialize(find_required_configs(frames, sessions, cutoff))
    reason = when(col("received_at") >= cutoff, "recent").otherwise(col("needed_as"))
    candidates = frames.filter(
        (col("received_at") < cutoff) | (col("kept_as") != "recent")
    )
    stale = candidates.join(required_configs, FRAME_KEY, "left").filter(
        ~reason.eqNullSafe(col("kept_as"))
    )
    if partition_dirs := _list_partition_dirs(stale):
        partition_rows = store.read(STORED_FRAMES, partition_dirs).join(
            required_configs, FRAME_KEY, "left"
        )
        retained = (
            partition_rows.withColumn("kept_as", reason)
            .filter("kept_as IS NOT NULL")
            .drop("needed_as")
        )
        with store.commit() as commit:
            commit.overwrite(STORED_FRAMES, retained, partition_dirs)


def frame_retention(
    sessions: DataFrame, output: str, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """Expire old frames, compact the store's small files, and return the retained frames.

    Retention is measured from the newest frame, so nothing expires while the collector is down. A
    stream counts as active unless its session closed before the cutoff. Only changed partitions
    are rewritten, so the job is idempotent and safe to rerun after an interruption.
    """
    store = WritableStore(sessions.sparkSession, output)
    with scratch_scope(store.spark):
        _expire_frames(store, sessions, round(retention_hours * clock.HOUR))
    compact_small_files(store, {STORED_FRAMES: store.root.names(STORED_FRAMES)})
    return store.read(STORED_FRAMES)
