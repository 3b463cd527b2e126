"""The reading archive and the two merge jobs that write to it.

The ``archive`` table is partitioned by ``event_date``. It has the reading columns plus lineage
columns: ``action`` relative to the original readings (``kept``, ``updated`` or ``inserted``) and
the source ``backfill_id`` or ``stream_id``. Every merge first loads new rows from ``readings``,
which is never modified. A merge rewrites only the affected partitions in a single commit, so it is
safe to rerun after an interrupted or completed run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from phasorlake.functions import clock
from phasorlake.jobs.days import find_changed_days, filter_by_days
from phasorlake.operators.binding import bind_records
from phasorlake.operators.measurements import extract_pmu_readings, with_channels
from phasorlake.schemas import PMU_ROW_KEY, READING_KEY
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import Commit, WritableStore, by_partition

ARCHIVE = "archive"
_MEASUREMENT_COLUMNS = [
    "received_at",
    "stat",
    "freq_hz",
    "rocof_hz_s",
    "voltages",
    "currents",
]


def _build_entry(
    action: str, backfill_id: str = "NULL", stream_id: str = "NULL"
) -> Column:
    lineage_exprs = (
        f"'{action}' AS action",
        f"bigint({backfill_id}) AS backfill_id",
        f"string({stream_id}) AS stream_id",
    )
    return struct(*_MEASUREMENT_COLUMNS, *map(expr, lineage_exprs))


def _to_archive_rows(df: DataFrame, entry: Column) -> DataFrame:
    flattened = df.select(*READING_KEY, entry.alias("entry")).select(
        *READING_KEY, "entry.*"
    )
    return flattened.withColumn("event_date", clock.utc_date("event_time"))


def _upsert(commit: Commit, incoming: DataFrame, merge_expr: Column) -> None:
    """Upsert ``new`` entries by key; ``merge_expr`` chooses between ``new`` and the stored ``old``.

    The batch is materialized so that Spark knows its size. If it is small, the unchanged rows are
    copied without a shuffle.
    """
    incoming = materialize(incoming)
    # Collect one value per calendar day up front so the scan can prune all other partitions.
    dates = [
        row[0]
        for row in incoming.select(clock.utc_date("event_time")).distinct().collect()
    ]
    existing = commit.store.read(ARCHIVE).filter(col("event_date").isin(dates))
    old = struct(*incoming.select("new.*").columns).alias("old")
    matched = existing.join(incoming, READING_KEY, "left_semi").select(
        *READING_KEY, old
    )
    merged = _to_archive_rows(incoming.join(matched, READING_KEY, "left"), merge_expr)
    unchanged = existing.join(incoming, READING_KEY, "left_anti")
    rows = unchanged.unionByName(by_partition(merged, "event_date"))
    commit.replace_partitions(ARCHIVE, rows, "event_date")


def _open_archive(readings: DataFrame, output: str) -> WritableStore:
    """Load new or changed days of ``readings`` into the store at ``output``, and return the store.

    A late-arriving reading gives the same result as if it had been the first row for its key.
    """
    store = WritableStore(readings.sparkSession, output)
    loaded_days = store.notes.get("reading_days", {})
    changed_days = find_changed_days(readings, "event_time", READING_KEY, loaded_days)
    if ARCHIVE in store and not changed_days:
        return store
    readings = filter_by_days(
        readings, "event_time", list(changed_days)
    ).dropDuplicates(READING_KEY)
    with store.commit(reading_days=loaded_days | changed_days) as commit:
        if ARCHIVE in store:
            backfill_entry = col("old").withField("action", lit("updated"))
            merge_expr = when(isnotnull("old.backfill_id"), backfill_entry).otherwise(
                col("new")
            )
            _upsert(
                commit,
                readings.select(*READING_KEY, _build_entry("kept").alias("new")),
                merge_expr,
            )
        else:
            rows = by_partition(
                _to_archive_rows(readings, _build_entry("kept")), "event_date"
            )
            commit.replace_partitions(ARCHIVE, rows, "event_date")
    return store


def backfill_merge(readings: DataFrame, backfills: DataFrame, output: str) -> DataFrame:
    """Upsert device backfills to fill gaps and replace bad values, and return the archive.

    Backfills take precedence over live readings. Among backfills, the latest ``received_at`` wins,
    with ties broken by the highest ``backfill_id``. Both are stored, so load order does not matter.
    """
    latest_entry = max_by(
        _build_entry("inserted", backfill_id="backfill_id"),
        struct("received_at", "backfill_id"),
    )
    old, new = col("old"), col("new")
    should_replace = expr(
        "old.backfill_id IS NULL "
        "OR (new.received_at, new.backfill_id) > (old.received_at, old.backfill_id)"
    )
    action = expr("if(old.action IN ('kept', 'updated'), 'updated', 'inserted')")
    store = _open_archive(readings, output)
    with store.commit() as commit:
        _upsert(
            commit,
            backfills.groupBy(*READING_KEY).agg(latest_entry.alias("new")),
            when(
                new.isNotNull() & should_replace, new.withField("action", action)
            ).otherwise(old),
        )
    return store.read(ARCHIVE)


def archive_frames_merge(
    readings: DataFrame,
    frames: DataFrame,
    sessions: DataFrame,
    sites: DataFrame,
    output: str,
) -> DataFrame:
    """Insert readings from newly stored frames unless already archived, and return the archive.

    Measurements from redundant feeds are deduplicated by earliest arrival. Blocks whose PMU or
    event time cannot be resolved are quarantined in the ``set_aside`` table with a reason.
    """
    reject_reason = """CASE WHEN endpoint_id IS NULL THEN 'unknown_stream'
        WHEN pmu_id IS NULL THEN 'unregistered_pmu'
        WHEN event_time IS NULL THEN 'no_event_time' END"""
    pmu_readings = (
        with_channels(extract_pmu_readings(bind_records(frames)))
        .select(*PMU_ROW_KEY, "pmu_idcode", "event_time", *_MEASUREMENT_COLUMNS)
        .join(sessions.select("stream_id", "endpoint_id"), "stream_id", "left")
        .join(
            sites.select("endpoint_id", "pmu_idcode", "pmu_id"),
            ["endpoint_id", "pmu_idcode"],
            "left",
        )
        .withColumn("reason", expr(reject_reason))
    )
    earliest_entry = min_by(
        _build_entry("inserted", stream_id="stream_id"),
        struct("received_at", *PMU_ROW_KEY),
    )
    store = _open_archive(readings, output)
    with store.commit() as commit:
        candidates = materialize(pmu_readings)
        deduplicated = (
            candidates.filter("reason IS NULL")
            .groupBy(*READING_KEY)
            .agg(earliest_entry.alias("new"))
        )
        rejects = candidates.filter("reason IS NOT NULL")
        if "set_aside" in store:
            rejects = rejects.join(store.read("set_aside"), PMU_ROW_KEY, "left_anti")
        commit.append("set_aside", rejects.select(candidates.columns))
        _upsert(commit, deduplicated, coalesce("old", "new"))
    return store.read(ARCHIVE)
