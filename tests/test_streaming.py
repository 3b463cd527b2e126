"""Tests that streaming results match batch results for any batching, arrival order or restart."""

import hashlib
import random
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from phasorlake.functions.clock import HOUR, SECOND
from phasorlake.jobs import progress
from phasorlake.jobs.progress import PARTITION_COLUMNS, PROGRESS
from phasorlake.queries import streams as queries
from phasorlake.sources.store import Store
from phasorlake.sources.tables import load, stream_table
from phasorlake.streaming import chunks, cutting, frames, readings, runner
from phasorlake.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests import builders
from tests.builders import Pmu, config_frame, data_frame, frame
from tests.odd_rows import edge_case_rows
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reference_frame_rows,
    land,
    collect_rows,
    run_reference_sql,
)


class StreamingJobHarness:
    """Writes input batches and processes all available data, restarting the job on each run."""

    def __init__(self, spark, folder, table, job, *static_tables):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job = job
        self.static = [
            make_dataframe(spark, name, edge_case_rows(name)) for name in static_tables
        ]
        self.output = str(folder / "output")

    def run(self, checkpoint="checkpoint", **options):
        stream_df = stream_table(
            self.spark, self.table, str(self.folder / "input"), files_per_batch=1
        )
        locations = self.output, str(self.folder / checkpoint)
        self.job(
            stream_df, *self.static, *locations, TRIGGER_AVAILABLE_NOW, **options
        ).awaitTermination()
        return Store(self.spark, self.output)

    def deliver(self, *batches, **options):
        for rows in batches:
            land(self.folder / "input", self.table, rows)
        return self.run(**options)

    def deliver_shuffled(self):
        """Process the edge-case rows in three out-of-order batches, restarting before the last."""
        rows = edge_case_rows(self.table)
        self.deliver(rows[::3], rows[1::3])
        return self.deliver(rows[2::3])

    def plain(self, table):
        """Read a table directly from Parquet, dropping its storage partition columns."""
        return self.spark.read.parquet(f"{self.output}/{table.name}").drop(
            *PARTITION_COLUMNS, "hour"
        )

    @contextmanager
    def readable_only(self, *patterns):
        """Temporarily corrupt output Parquet files outside the progress table and `patterns`."""
        root = Path(self.output)
        readable_files = {
            file
            for pattern in (PROGRESS, *patterns)
            for file in root.glob(f"{pattern}/*.parquet")
        }
        backups = {
            file: file.read_bytes()
            for file in set(root.rglob("*.parquet")) - readable_files
        }
        assert backups
        for file, content in backups.items():
            file.write_bytes(bytes(len(content)))
        yield
        for file, content in backups.items():
            file.write_bytes(content)


def run_reference_sql_on_edge_cases(query, *tables):
    return run_reference_sql(
        query, **{table: edge_case_rows(table) for table in tables}
    )


def test_frequency_stream_matches_reference_on_sample_data(spark, data_dir):
    frame_rows = reference_frame_rows(collect_rows(load(spark, data_dir, "chunks")))
    assert_same_rows(
        queries.frequency_stream(spark, data_dir),
        run_reference_sql("frequency_series", frames=frame_rows),
    )


def test_bind_stream_emits_frames_with_their_config(spark, data_dir):
    frame_rows = reference_frame_rows(collect_rows(load(spark, data_dir, "chunks")))
    frame_bytes = {row[:2]: row[2] for row in frame_rows}
    digests = {
        key: hashlib.sha256(value).hexdigest() for key, value in frame_bytes.items()
    }
    expected = [
        (
            stream_id,
            seq,
            frame_bytes[stream_id, seq].hex().upper(),
            config_seq,
            digests.get((stream_id, config_seq)),
        )
        for stream_id, seq, _, config_seq, *_ in run_reference_sql(
            "bind_config", frames=frame_rows
        )
    ]
    assert_same_rows(queries.bind_stream(spark, data_dir), expected)


@pytest.mark.parametrize("task_bytes", [cutting.TASK_BYTES, 2000])
def test_frequency_stream_handles_out_of_order_chunks(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(cutting, "TASK_BYTES", task_bytes)
    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    harness.deliver_shuffled()
    expected = run_reference_sql(
        "frequency_series", frames=reference_frame_rows(edge_case_rows("chunks"))
    )
    assert_same_rows(harness.plain(chunks.FREQUENCY), expected)


def test_skewed_backlog_is_written_to_size_limited_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(progress, "WRITE_BYTES", 20_000)
    pmu = Pmu(format=0)
    data = [data_frame(pmu.measure(freq=n)) for n in range(3_000)]
    chunk_rows = [
        (stream_id, 0, config_frame(pmu) + b"".join(data[:100]), 0)
        for stream_id in "abc"
    ]
    chunk_rows.append(("long", 0, config_frame(pmu) + b"".join(data), 0))
    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    store = harness.deliver(chunk_rows)
    expected = run_reference_sql(
        "frequency_series", frames=reference_frame_rows(chunk_rows)
    )
    assert_same_rows(chunks.FREQUENCY.read(store), expected)
    files = Path(harness.output, chunks.FREQUENCY.name).rglob("*.parquet")
    assert (
        max(pq.read_metadata(file).num_rows for file in files) * len(data[0]) < 24_000
    )


def test_arrow_batch_limit_is_scoped_to_streaming_session(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limits = []
    session = spark.newSession()
    harness = StreamingJobHarness(session, tmp_path, "chunks", chunks.split_stream)
    harness.deliver(
        [("s", 0, config_frame(Pmu()), 0)],
        sink=lambda batch_df, _: limits.append(
            batch_df.sparkSession.conf.get(conf_key, None)
        ),
    )
    assert limits == [str(2 << 20)] and session.conf.get(conf_key, None) is None


def test_in_order_batches_skip_history_and_duplicates_skip_reparsing(
    spark, tmp_path, monkeypatch
):
    pmu, rng = Pmu(format=0), random.Random(3)
    data = b"".join(
        config_frame(Pmu(format=0, nominal_hz=rng.choice([50, 60])))
        + b"\xaa\x01\x7f" * (segment == 1)
        + b"".join(data_frame(pmu.measure(freq=n)) for n in range(30))
        for segment in range(3)
    )
    chunk_rows = [
        ("s", *chunk, 0) for chunk in builders.split_into_chunks(data, [700, 901], rng)
    ]
    chunk_rows.append(("s", 1 << 33, data[-100:], 0))
    monkeypatch.delattr(chunks, "Recut")
    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    harness.deliver(chunk_rows[:1])
    for row in chunk_rows[1:-1]:
        with harness.readable_only():
            harness.deliver([row])
    with harness.readable_only("chunks/*/block=0"):
        store = harness.deliver([chunk_rows[1], chunk_rows[-1]], chunk_rows[:1])
    expected = run_reference_sql(
        "frequency_series", frames=reference_frame_rows(chunk_rows)
    )
    assert_same_rows(chunks.FREQUENCY.read(store), expected)


@pytest.mark.parametrize("task_bytes", [cutting.TASK_BYTES, 2000])
def test_late_chunks_read_only_affected_partitions(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(chunks, "HISTORY_BYTE_BITS", 18)
    pmu_50hz, pmu_60hz = (Pmu(format=0, analogs=500, nominal_hz=hz) for hz in (50, 60))
    segment = data_frame(pmu_50hz.measure(freq=5)) * 4
    prefix = (
        config_frame(pmu_50hz)
        + segment
        + config_frame(pmu_60hz)
        + segment
        + config_frame(pmu_50hz)
    )
    gap_start = len(config_frame(pmu_50hz) + segment) + 50
    byte_chunks = [
        (0, prefix[:gap_start]),
        (gap_start, prefix[gap_start : gap_start + 9]),
        (gap_start + 9, prefix[gap_start + 9 :]),
    ]
    byte_chunks += builders.split_into_chunks(
        segment * 370, [30_000], random.Random(1), len(prefix)
    )
    chunk_rows = [
        (stream_id, *chunk, 0) for chunk in byte_chunks for stream_id in "abcd"
    ]
    late_rows = [chunk_rows[4], chunk_rows[-4]]

    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    store = harness.deliver([row for row in chunk_rows if row not in late_rows])
    buckets = dict(collect_rows(store.read(PROGRESS).select("stream_id", "bucket")))
    assert len(set(buckets.values())) > 1
    monkeypatch.setattr(cutting, "TASK_BYTES", task_bytes)
    # The gap is in block 0, and the stream resumes in block 5.
    with harness.readable_only(f"*/bucket={buckets['a']}/block=[05]"):
        harness.deliver(late_rows)
    expected = [
        (stream_id, seq, 60.005 if gap_start < seq < len(prefix) else 50.005)
        for stream_id, seq, data, _ in reference_frame_rows(chunk_rows)
        if data[1] == builders.DATA
    ]
    assert_same_rows(harness.plain(chunks.FREQUENCY).drop("event_time"), expected)


def test_gap_backfill_uses_historical_config_without_reparsing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(chunks, "HISTORY_BYTE_BITS", 19)
    monkeypatch.delattr(chunks, "Recut")
    pmus = [Pmu(format=0, analogs=500, nominal_hz=hz) for hz in (50, 60)]
    segments = [
        config_frame(pmu) + data_frame(pmu.measure(freq=5)) * 150 for pmu in pmus
    ] * 7
    byte_chunks = list(
        builders.split_into_chunks(b"".join(segments), [20_000], random.Random(1))
    )
    chunk_rows = [
        (stream_id, *chunk, 0)
        for stream_id in ("early", "recent")
        for chunk in byte_chunks
    ]
    # One gap is in block 0 and the other near the end, in block 4. Both streams also get new data.
    late_rows = [
        chunk_rows[13],
        chunk_rows[len(byte_chunks) - 2],
        chunk_rows[-4],
        chunk_rows[-2],
    ]
    final_rows = [chunk_rows[len(byte_chunks) - 1], chunk_rows[-1]]

    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    harness.deliver([row for row in chunk_rows if row not in late_rows + final_rows])
    with harness.readable_only("*/*/block=[034]"):
        harness.deliver(late_rows, final_rows)
    expected = [
        (stream_id, seq, 60.005 if seq // len(segments[0]) % 2 else 50.005)
        for stream_id, seq, data, _ in reference_frame_rows(chunk_rows)
        if data[1] == builders.DATA
    ]
    assert_same_rows(harness.plain(chunks.FREQUENCY).drop("event_time"), expected)


def test_random_gaps_with_noise_embedded_frames_and_overlaps(spark, tmp_path):
    rng, batches = random.Random(8), [[], [], []]
    pmus = [Pmu(format=0, nominal_hz=hz) for hz in (50, 60)]
    data = [data_frame(pmus[0].measure(freq=n)) for n in range(12)]
    # Mix in synthetic noise: false headers, zero padding and frames embedded in other frames.
    segments = [*data, *map(config_frame, pmus), b"\xaa\x01\x00\x40", bytes(30)]
    segments += [
        frame(builders.HEADER, data[0] * 3),
        frame(builders.HEADER, bytes(50_000)),
    ]
    for stream_id in map(str, range(30)):
        content = b"".join(rng.choices(segments, k=rng.randrange(5, 120)))
        nonzero_offsets = [offset for offset, byte in enumerate(content) if byte]
        boundaries = sorted({0, *rng.choices(nonzero_offsets, k=12)})
        for start, end in zip(boundaries, [*boundaries[1:], len(content)]):
            batch_index = min(
                2 * start // len(content) + rng.choice([0] * 8 + [1, 2]), 2
            )
            overlap = rng.choice([b""] * 8 + [content[end : end + 9], b"\x07"])
            batches[batch_index].append(
                (stream_id, start, content[start:end] + overlap, 0)
            )
    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    harness.deliver(*batches)
    frame_rows = reference_frame_rows(row for rows in batches for row in rows)
    assert_same_rows(
        harness.plain(chunks.FRAMES).drop("destination"),
        [row[:3] for row in frame_rows],
    )
    assert_same_rows(
        harness.plain(chunks.FREQUENCY),
        run_reference_sql("frequency_series", frames=frame_rows),
    )


@pytest.mark.parametrize("task_bytes", [cutting.TASK_BYTES, 420_000])
def test_gap_backfill_reads_stored_chunk_spanning_many_blocks(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(cutting, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(chunks, "HISTORY_BYTE_BITS", 16)
    data = frame(builders.HEADER, bytes(984)) * 400
    chunk_rows = [("s", 0, data[:390_500], 0), ("s", 390_600, data[390_600:], 0)]
    late_rows = [("s", 390_500, data[390_500:390_600], 0)]
    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.split_stream)
    harness.deliver(chunk_rows)
    harness.deliver(late_rows)
    assert_same_rows(
        harness.plain(chunks.FRAMES).select("seq"), [(1000 * n,) for n in range(400)]
    )


def test_reparsing_continues_until_frame_boundaries_realign(
    spark, tmp_path, monkeypatch
):
    # Large enough to append to these streams in one task, but not to backfill their gaps.
    monkeypatch.setattr(cutting, "TASK_BYTES", 210_000)
    regular_frames = frame(builders.HEADER, bytes(984)) * 300
    streams = {
        "plain": regular_frames,
        "interlocked": builders.overlapping_frames(4000),
    }
    batches = [
        [(stream_id, start, data[start:end], 0) for stream_id, data in streams.items()]
        for start, end in ((30, 200_500), (0, 30), (200_500, None))
    ]
    change_counts = Counter()

    def sink(batch_df, batch_id):
        change_counts.update(
            (batch_id, stream_id)
            for (stream_id,) in collect_rows(batch_df.select("stream_id"))
        )

    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.split_stream)
    for rows in batches:
        store = harness.deliver(rows, sink=sink)
    expected = [
        row[:3] for row in reference_frame_rows(row for rows in batches for row in rows)
    ]
    assert_same_rows(chunks.FRAMES.read(store).drop("destination"), expected)
    assert change_counts[1, "plain"] == 1 and change_counts[1, "interlocked"] > 3000

    combined_harness = StreamingJobHarness(
        spark, tmp_path / "at once", "chunks", chunks.split_stream
    )
    combined_harness.deliver(batches[0])
    combined_harness.deliver(batches[1] + batches[2])
    assert_same_rows(
        combined_harness.plain(chunks.FRAMES).drop("destination"), expected
    )


def test_frequencies_are_emitted_once_and_retracted_only_by_late_chunks(
    spark, tmp_path
):
    pmu_50hz = Pmu(format=0)
    pmu_60hz = Pmu(format=0, nominal_hz=60)
    config = config_frame(pmu_50hz)
    data = data_frame(pmu_50hz.measure(freq=500))
    config_size = len(config)
    steady_bytes = config + b"\xaa\x01\xff\xff" + data * 3
    embedded_bytes = config + frame(builders.HEADER, data)
    first_batch = [
        ("steady", 0, steady_bytes[: -len(data) - 5], 0),
        ("reconfigured", 0, config, 0),
        ("reconfigured", 900_000 + config_size, data, 0),
        ("requoted", 0, config, 0),
        ("requoted", config_size + 4, embedded_bytes[config_size + 4 :], 0),
    ]
    second_batch = [
        first_batch[0],
        ("steady", len(first_batch[0][2]), steady_bytes[-len(data) - 5 :], 0),
        ("reconfigured", 900_000, config_frame(pmu_60hz), 0),
        ("requoted", config_size, embedded_bytes[config_size : config_size + 4], 0),
    ]
    emitted_rows = []

    def sink(batch_df, batch_id):
        emitted_rows.extend(
            (batch_id, *row)
            for row in collect_rows(
                batch_df.select("stream_id", "freq_hz", "retracted")
            )
        )

    harness = StreamingJobHarness(spark, tmp_path, "chunks", chunks.frequency_stream)
    harness.deliver(first_batch, sink=sink)
    harness.deliver(second_batch, sink=sink)
    assert sorted(emitted_rows) == [
        (0, "reconfigured", 50.5, False),
        (0, "requoted", 50.5, False),
        (0, "steady", 50.5, False),
        (1, "reconfigured", 50.5, True),
        (1, "reconfigured", 60.5, False),
        (1, "requoted", 50.5, True),
        (1, "steady", 50.5, False),
        (1, "steady", 50.5, False),
    ]


def test_records_and_config_report_match_reference(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.record_stream)
    store = harness.deliver_shuffled()
    fields_df = harness.plain(frames.RECORDS).selectExpr(
        "stream_id", "seq", "inline(fields)"
    )
    assert_same_rows(
        fields_df, run_reference_sql_on_edge_cases("record_stream", "frames")
    )
    assert_same_rows(
        store.read("configurations"),
        run_reference_sql_on_edge_cases("config_report", "frames"),
    )


def test_batches_without_config_frame_use_active_config(spark, tmp_path):
    narrow_pmu, wide_pmu = Pmu(format=0), Pmu()
    raw_frames = [
        config_frame(narrow_pmu),
        *[data_frame(narrow_pmu.measure(freq=7))] * 4,
    ]
    raw_frames += [config_frame(wide_pmu), *[data_frame(wide_pmu.measure())] * 4]
    rows = [("s", seq, data, 0) for seq, data in enumerate(raw_frames)]
    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.record_stream)
    harness.deliver([rows[0], rows[1], rows[5]])
    with harness.readable_only():
        harness.deliver([rows[7], rows[7], ("unconfigured", *rows[8][1:])])
    store = harness.deliver(rows[1:])
    fields_df = frames.RECORDS.read(store).selectExpr(
        "stream_id", "seq", "inline(fields)"
    )
    assert_same_rows(fields_df, run_reference_sql("record_stream", frames=rows))
    assert_same_rows(
        store.read("configurations"), run_reference_sql("config_report", frames=rows)
    )


def test_late_frame_reads_only_adjacent_configs(spark, tmp_path):
    narrow_pmu, wide_pmu = Pmu(format=0), Pmu()
    raw_frames = [
        config_frame(narrow_pmu),
        config_frame(wide_pmu),
        data_frame(wide_pmu.measure()),
    ]
    blocks_by_stream = {"often": range(10), "seldom": (-7, 4, 12)}
    rows = [
        (stream_id, (block << 20) + 1000 * n, data, 0)
        for stream_id in blocks_by_stream
        for block in blocks_by_stream[stream_id]
        for n, data in enumerate(raw_frames)
    ]
    late_row, isolated_rows = rows[13], rows[-6:-3]
    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.record_stream)
    harness.deliver([row for row in rows if row not in (late_row, *isolated_rows)])
    with harness.readable_only("*/*/block=[345]"):
        harness.deliver([late_row])
    store = harness.deliver(isolated_rows[2:])
    fields_df = frames.RECORDS.read(store).selectExpr(
        "stream_id", "seq", "inline(fields)"
    )
    delivered_rows = [row for row in rows if row not in isolated_rows[:2]]
    assert_same_rows(
        fields_df, run_reference_sql("record_stream", frames=delivered_rows)
    )


def test_frame_counts_recover_from_failure_before_or_after_commit(spark, tmp_path):
    def failing_sink(*_):
        raise InterruptedError

    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.frame_counts_stream)
    rows = edge_case_rows("frames")
    harness.deliver(rows[::3])
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*0*"):
        commit_file.unlink()
    with pytest.raises(StreamingQueryException):
        harness.deliver(rows[1::3], sink=failing_sink)
    store = harness.deliver(rows[2::3])
    assert_same_rows(
        frames.read_throughput(store),
        run_reference_sql_on_edge_cases("frame_counts_stream", "frames"),
    )
    with pytest.raises(ValueError, match="checkpoint"):
        harness.run(checkpoint="another")


def test_frame_count_updates_and_reads_prune_hour_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MERGE_EVERY", 4)
    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.frame_counts_stream)
    harness.deliver([("a", hour, b"x", hour * HOUR) for hour in range(3)])
    new_rows = [("b", 0, b"yy", 2 * HOUR + 5), ("b", 1, None, 2 * HOUR + 9)]
    with harness.readable_only("*/hour=1970-01-01T02"):
        store = harness.deliver(
            new_rows[:1], new_rows, [("a", 3, b"z", 2 * HOUR + SECOND)]
        )
        time_range = (datetime(1970, 1, 1, 2, minute, tzinfo=UTC) for minute in (0, 1))
        last_minute_rows = collect_rows(frames.read_throughput(store, *time_range))
    assert_same_rows(
        last_minute_rows,
        [(2 * HOUR, 3, 0, 3, 2, 3), (2 * HOUR + SECOND, 1, 0, 1, 1, 1)],
    )
    assert len(list(tmp_path.glob("output/arrivals/*/*.parquet"))) == 3
    assert store.read("arrivals").count() == 6


def test_routing_writes_each_frame_once_and_unchanged(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "frames", frames.route_frames_stream)
    harness.deliver_shuffled()
    routed_df = frames.read_routed_frames(spark, harness.output)
    assert_same_rows(
        routed_df.drop("zone", "destination"), list(set(edge_case_rows("frames")))
    )
    assert_same_rows(
        frames.summarize_routing(routed_df),
        run_reference_sql_on_edge_cases("route_frames_stream", "frames"),
    )
    assert (tmp_path / "output/routed/zone=quarantine" / "destination=bad_crc").is_dir()


def test_late_readings_correct_frequency_alarms(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "readings", readings.frequency_alarm_stream, "pmu_sites"
    )
    rows = sorted(edge_case_rows("readings"), key=lambda row: row[1])
    rng = random.Random(6)
    late_rows = [rows.pop(rng.randrange(len(rows) // 3, len(rows))) for _ in range(500)]
    harness.deliver(rows[:2_000])
    with harness.readable_only():
        harness.deliver([row for row in rows[2_000:] if row not in rows[1_900:2_000]])
    harness.deliver(late_rows + rows[1_900:2_100])
    alarms_df = harness.plain(readings.FREQUENCY_ALARMS)
    assert_same_rows(
        alarms_df,
        run_reference_sql_on_edge_cases(
            "frequency_alarm_stream", "readings", "pmu_sites"
        ),
    )


def test_line_endpoint_readings_are_joined_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "readings", readings.angle_alarm_stream, "grid_lines"
    )
    harness.deliver_shuffled()
    expected = run_reference_sql_on_edge_cases(
        "angle_alarm_stream", "readings", "grid_lines"
    )
    assert_same_rows(harness.plain(readings.ANGLE_ALARMS), expected, tolerance=1e-9)


def test_reporting_session_extends_without_scanning_stored_readings(spark, tmp_path):
    def make_readings(*times_us):
        return [(1, time_us, 0, 0, 50.0, None, None, None) for time_us in times_us]

    harness = StreamingJobHarness(
        spark, tmp_path, "readings", readings.reporting_spells_stream
    )
    harness.deliver(make_readings(0, 400_000))
    harness.deliver(make_readings(200_000))
    with harness.readable_only("spells/*/block=0"):
        harness.deliver(make_readings(650_000, 650_000, 599_900_000))
        store = harness.deliver(make_readings(600_000_000, 600_250_001))
    sessions = [
        (0, 650_000, 4, 4),
        (599_900_000, 600_000_000, 2, 2),
        (600_250_001,) * 2 + (1, 1),
    ]
    assert_same_rows(
        readings.SPELLS.read(store), [(1, *session) for session in sessions]
    )


def test_latest_state_retains_pmus_missing_from_batch(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "readings", readings.latest_state_stream
    )
    harness.deliver_shuffled()
    store = harness.deliver(edge_case_rows("readings")[:1])
    assert_same_rows(
        store.read(readings.LATEST_STATE_TABLE),
        run_reference_sql_on_edge_cases("latest_state_stream", "readings"),
    )
