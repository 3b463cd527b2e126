"""Test that the landing stream delivers each row exactly once and tracks one offset per writer."""

import json

import pyarrow as pa

from phasorlake import cli
from phasorlake.sources import landing
from phasorlake.sources.client import LANDING_SCHEMAS
from phasorlake.sources.landing import (
    LandingReader,
    LandingWriter,
    read_landed,
    stream_landed,
)
from tests.builders import Pmu, config_frame, data_frame
from tests.support import assert_same_rows, collect_rows


def land(writer, stream_id, offsets, payload=b"x"):
    """Write one landing file per chunk and return the rows written."""
    rows = [(stream_id, offset, payload, 7) for offset in offsets]
    schema = LANDING_SCHEMAS["chunks"]
    for row in rows:
        writer.land(
            "chunks", pa.Table.from_pylist([dict(zip(schema.names, row))], schema)
        )
    return rows


def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path):
    landing_dir = (tmp_path / "a landing").as_posix()
    batches = {}

    def run_stream():
        writer = stream_landed(spark, landing_dir).writeStream
        writer.foreachBatch(
            lambda batch_df, batch_id: batches.update(
                {batch_id: collect_rows(batch_df)}
            )
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()

    first_writer, retry_writer = (
        LandingWriter(f"file:{landing_dir}", name) for name in ("run-1", "run-2")
    )
    run_stream()
    assert batches == {0: []}
    initial_rows = land(first_writer, "a", range(150))
    run_stream()
    # Simulate a crash before the last batch commits; it must be replayed with the same rows.
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    del batches[1]
    new_rows = land(first_writer, "a", range(150, 153)) + land(
        retry_writer, "b", range(2)
    )
    run_stream()
    assert_same_rows(batches[1], initial_rows)
    assert_same_rows(batches[2], new_rows)
    assert_same_rows(read_landed(spark, landing_dir), initial_rows + new_rows)
    offset_json = (
        (tmp_path / "checkpoint" / "offsets" / "2").read_text().splitlines()[-1]
    )
    assert json.loads(offset_json) == {"run-1": 153, "run-2": 2}


def test_reader_skips_listing_known_writers_and_tolerates_expired_files(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_FOLDER", 10)
    landing_uri = f"file:{tmp_path}"
    writer = LandingWriter(landing_uri, "w")
    reader = LandingReader(f"{landing_uri}/chunks")
    land(writer, "a", range(25))
    for expired_file in tmp_path.glob("chunks/w/0/*"):
        expired_file.unlink()
    start_offset = reader.latestOffset()
    assert start_offset == {"w": 25}

    listed_paths, list_names = [], landing._names
    monkeypatch.setattr(
        landing,
        "_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    expected = land(writer, "a", range(25, 125))
    partitions = reader.partitions(start_offset, reader.latestOffset())
    assert listed_paths == [f"{tmp_path}/chunks"] and len(partitions) == 2
    batches = [batch for partition in partitions for batch in reader.read(partition)]
    assert collect_rows(pa.Table.from_batches(batches)) == expected


def test_frequency_stream_processes_landing_backlog(spark, tmp_path):
    payload = config_frame(Pmu()) + data_frame(Pmu().measure(freq=50.25))
    land(LandingWriter(f"file:{tmp_path}", "w"), "s", [0], payload)
    path_args = [
        "--output",
        str(tmp_path / "output"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    cli.main(
        [
            "frequency_stream",
            "--chunks",
            f"landing:{tmp_path}",
            *path_args,
            "--catch-up",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "output" / "frequency"))
    assert collect_rows(result_df.select("freq_hz")) == [(50.25,)]
