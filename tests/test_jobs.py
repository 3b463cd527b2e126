"""Test load jobs for correct output, crash recovery, idempotency and independence from batching."""

import csv
from collections import Counter

import pytest
from pyspark.sql.functions import get

from phasorlake.functions.clock import DAY, HOUR
from phasorlake.jobs import archive, daily, measurements, retention, snapshot
from phasorlake.jobs.progress import PARTITION_COLUMNS
from phasorlake.sources.files import Folder
from phasorlake.sources.store import Store
from phasorlake.sources.tables import load
from tests.builders import Pmu, config_frame, flip_bit, data_frame
from tests.odd_rows import MIDNIGHT, edge_case_rows
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reference_frame_rows,
    reference_split_frames,
    collect_rows,
    run_reference_sql,
)

PMU = Pmu(station='say "hi",\nthen', format=0, phasors=2)
DATA = data_frame(PMU.measure(freq=-25))
SESSION_ROWS = [
    ("s", seq, data, MIDNIGHT)
    for seq, data in enumerate([DATA, config_frame(PMU), DATA, flip_bit(DATA)])
]


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts a job after it writes its files but before it commits."""

    def run(job, *job_args):
        def fail_commit(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "create_text", fail_commit)
            job(*job_args)

    return run


def test_ingest_captures_reconciles_byte_and_frame_counts(spark, data_dir, tmp_path):
    chunks_df = load(spark, data_dir, "chunks")
    rows = collect_rows(chunks_df)
    frames = reference_frame_rows(rows)
    byte_counts = Counter()
    for stream_id, _, is_valid, data in reference_split_frames(rows):
        byte_counts[stream_id, is_valid] += len(data)
    pmu_row_counts = Counter(
        row[0] for row in run_reference_sql("frequency_values", frames=frames)
    )
    outcome_counts = {
        row[0]: row[7:13]
        for row in run_reference_sql(
            "stream_quality_report", frames=frames, device_sessions=[]
        )
    }
    expected = []
    for stream in {row[0] for row in rows}:
        *undecodable_counts, config_count, record_count, other_count = (
            outcome_counts.get(stream, [0] * 6)
        )
        valid_bytes = byte_counts[stream, True]
        skipped_bytes = byte_counts[stream, False]
        expected.append(
            (
                stream,
                valid_bytes + skipped_bytes,
                valid_bytes,
                skipped_bytes,
                config_count,
                record_count,
                pmu_row_counts[stream],
                sum(undecodable_counts),
                other_count,
            )
        )

    measurements.ingest_captures(
        chunks_df.filter("length(stream_id) < 6"), str(tmp_path)
    )
    assert_same_rows(measurements.ingest_captures(chunks_df, str(tmp_path)), expected)


def test_measurements_are_overwritten_and_rejects_quarantined(spark, tmp_path):
    for channels in (False, True):
        written_df = measurements.write_measurements(
            make_dataframe(spark, "frames", SESSION_ROWS), str(tmp_path), channels
        )
    (row,) = written_df.collect()
    assert (row.freq_hz, row.voltages[0].magnitude, len(row.currents)) == (49.975, 5, 1)
    store = Store(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "measurements")).count() == 1
    assert all("/event_date=2024-01-01/" in file for file in written_df.inputFiles())
    assert_same_rows(
        store.read("quarantine"),
        [("s", 0, DATA, "no_config"), ("s", 3, flip_bit(DATA), "bad_crc")],
    )


def test_frequency_export_is_standard_csv(spark, tmp_path):
    sessions_df = make_dataframe(
        spark, "device_sessions", [("s", "north", 0, None, None)]
    )
    for _ in range(2):
        measurements.export_frequency_csv(
            make_dataframe(spark, "frames", SESSION_ROWS), sessions_df, str(tmp_path)
        )
    (csv_path,) = (tmp_path / "frequency").rglob("*.csv")
    assert csv_path.parent == tmp_path / "frequency" / "endpoint=north"
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert list(row.values()) == [
        "north",
        "s",
        "2",
        "1",
        PMU.station,
        "2024-01-01T00:00:00.000000Z",
        "49.975",
    ]


def test_snapshot_writes_configuration_and_readings(spark, tmp_path):
    snapshot.session_snapshot(
        make_dataframe(spark, "frames", SESSION_ROWS), str(tmp_path)
    )
    store = Store(spark, str(tmp_path))
    assert (
        dict(
            collect_rows(store.read("configuration").select("field_key", "field_value"))
        )["1-FNOM"]
        == "50 Hz."
    )
    assert collect_rows(store.read("readings").select("seq", "station", "freq_hz")) == [
        (2, PMU.station, 49.975)
    ]


def test_incremental_ingest_matches_full_recompute_after_each_day(
    spark, tmp_path, stop_before_commit
):
    frames = edge_case_rows("frames")
    for index, day in enumerate(sorted({row[3] // DAY for row in frames})[1:4]):
        cumulative_rows = [row for row in frames if row[3] // DAY <= day]
        job_args = make_dataframe(spark, "frames", cumulative_rows), str(tmp_path)
        if index == 1:
            stop_before_commit(daily.incremental_ingest, *job_args)
        assert_same_rows(
            daily.incremental_ingest(*job_args),
            run_reference_sql("incremental_ingest", frames=cumulative_rows),
        )

    store = Store(spark, str(tmp_path))
    assert list(tmp_path.glob(f"_replaced/*/{daily.DECODED.name}"))
    parquet_df = spark.read.parquet(store.folder(daily.DECODED.name)).drop(
        *PARTITION_COLUMNS
    )
    assert_same_rows(
        parquet_df, run_reference_sql("incremental_ingest", frames=cumulative_rows)
    )
    daily.incremental_ingest(*job_args)
    assert Store(spark, str(tmp_path)).number == store.number


def test_day_with_new_rows_is_reprocessed(spark, tmp_path):
    frames = edge_case_rows("frames")
    sessions = edge_case_rows("device_sessions")
    for rows in (frames[::3], frames):
        tables = make_dataframe(spark, "frames", rows), make_dataframe(
            spark, "device_sessions", sessions
        )
        decoded_df = daily.incremental_ingest(
            tables[0], str(tmp_path / "decoded"), max_loads=1
        )
        catalog_df = daily.device_catalog_upsert(
            *tables, str(tmp_path / "catalog"), max_loads=1
        )
    assert_same_rows(decoded_df, run_reference_sql("incremental_ingest", frames=frames))
    assert_same_rows(
        catalog_df,
        run_reference_sql(
            "device_catalog_upsert", frames=frames, device_sessions=sessions
        ),
    )


def test_late_data_does_not_overwrite_newer_catalog_settings(spark, tmp_path):
    frames = edge_case_rows("frames")
    sessions = edge_case_rows("device_sessions")
    for rows in ([row for row in frames if row[3] >= MIDNIGHT], frames, frames):
        tables = make_dataframe(spark, "frames", rows), make_dataframe(
            spark, "device_sessions", sessions
        )
        catalog_df = daily.device_catalog_upsert(*tables, str(tmp_path), max_loads=1)
    assert_same_rows(
        catalog_df,
        run_reference_sql(
            "device_catalog_upsert", frames=frames, device_sessions=sessions
        ),
    )


def test_backfill_merge_is_order_independent_and_idempotent(
    spark, tmp_path, stop_before_commit
):
    readings = edge_case_rows("readings")
    backfills = edge_case_rows("reading_backfills")

    def merge(rows):
        tables = make_dataframe(spark, "readings", readings), make_dataframe(
            spark, "reading_backfills", rows
        )
        return archive.backfill_merge(*tables, str(tmp_path))

    merge(backfills[::2])
    initial_files = set(tmp_path.glob("archive/*/*.parquet"))
    stop_before_commit(merge, backfills[1::2])
    merge(backfills[1::2])
    merged_df = merge(backfills[::2])

    expected = run_reference_sql(
        "backfill_merge", readings=readings, reading_backfills=backfills
    )
    columns = [
        "pmu_id",
        "event_time",
        "action",
        "backfill_id",
        "received_at",
        "stat",
        "freq_hz",
        "rocof_hz_s",
    ]
    assert_same_rows(
        merged_df.select(*columns, get("voltages", 0)["magnitude"]), expected
    )
    assert len({file.parent for file in initial_files if not file.exists()}) == 2


def test_backfill_merge_archives_late_arriving_readings(spark, tmp_path):
    readings = edge_case_rows("readings")
    backfills = edge_case_rows("reading_backfills")
    for reading_rows, backfill_rows in ((readings[::2], backfills), (readings, [])):
        tables = make_dataframe(spark, "readings", reading_rows), make_dataframe(
            spark, "reading_backfills", backfill_rows
        )
        merged_df = archive.backfill_merge(*tables, str(tmp_path))
    expected = run_reference_sql(
        "backfill_merge", readings=readings, reading_backfills=backfills
    )
    provenance_df = merged_df.select("pmu_id", "event_time", "action", "backfill_id")
    assert_same_rows(provenance_df, [row[:4] for row in expected])


def test_deduplicates_readings_from_redundant_streams(spark, tmp_path):
    delays = {"slow": 9, "quick": 1, "stray": 0}
    frames = [
        (stream_id, seq, data, received_at + delay)
        for stream_id, delay in delays.items()
        for _, seq, data, received_at in SESSION_ROWS
    ]
    tables = (
        make_dataframe(spark, "readings", []),
        make_dataframe(spark, "frames", frames),
        make_dataframe(
            spark,
            "device_sessions",
            [(stream_id, "e", 0, None, None) for stream_id in ("slow", "quick")],
        ),
        make_dataframe(
            spark, "pmu_sites", [(77, "e", PMU.idcode, None, None, None, None)]
        ),
    )
    for _ in range(2):
        (reading,) = archive.archive_frames_merge(*tables, str(tmp_path)).collect()
        store = Store(spark, str(tmp_path))
        assert (reading.pmu_id, reading.stream_id, reading.currents[0].magnitude) == (
            77,
            "quick",
            5,
        )
        assert collect_rows(store.read("set_aside").select("stream_id", "reason")) == [
            ("stray", "unknown_stream")
        ]


def test_retention_keeps_configs_for_retained_and_future_frames(
    spark, tmp_path, stop_before_commit
):
    config = config_frame(PMU)
    old_time = MIDNIGHT + HOUR
    cutoff = MIDNIGHT + 2 * DAY + HOUR
    retained = [
        ("open", 2, config, old_time, "in_force"),
        ("open", 70_000, DATA, cutoff, "recent"),
        ("open", 70_001, config, old_time, "latest"),
        ("closed", 3, None, cutoff + 2 * DAY, "recent"),
        ("closed", 4, flip_bit(DATA), cutoff + 2 * DAY, "recent"),
        ("unknown", 0, config, old_time, "latest"),
    ]
    expired = [
        ("open", 1, config, old_time),
        ("open", 3, flip_bit(config), old_time),
        ("open", 4, DATA, cutoff - 1),
        ("closed", 0, config, old_time + DAY),
    ]
    close_times = {"open": None, "closed": cutoff - 1}
    sessions = [
        (stream_id, "e", MIDNIGHT, closed_at, None)
        for stream_id, closed_at in close_times.items()
    ]
    job_args = make_dataframe(spark, "device_sessions", sessions), str(tmp_path)
    rows = [row[:4] for row in retained] + expired
    for batch_rows in (rows[::2], rows * 2):
        stored_df = retention.store_frames(
            make_dataframe(spark, "frames", batch_rows), str(tmp_path), 1
        )
    stop_before_commit(retention.frame_retention, *job_args)
    assert stored_df.count() == len(rows)

    retention.frame_retention(*job_args)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "frames")).drop("received_date"), retained
    )
    files = set(tmp_path.glob("frames/*/*.parquet"))
    assert len(files) == len(list(tmp_path.glob("frames/received_date=*"))) == 3
    retention.frame_retention(*job_args)
    assert files == set(tmp_path.glob("frames/*/*.parquet"))
    short_retention_df = retention.frame_retention(*job_args, retention_hours=1)
    assert_same_rows(short_retention_df.drop("received_date"), retained[2:])
