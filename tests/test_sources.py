"""Tests for capture directories and the device client. Devices are faked; no socket is opened."""

import itertools
import os
import socket
import time
from binascii import crc_hqx
from collections import defaultdict
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException

from phasorlake.operators.fleet import endpoint_outages
from phasorlake.sources import captures, endpoints
from phasorlake.sources.client import Client, Endpoint, TcpConnection
from phasorlake.sources.store import Store
from phasorlake.streaming import fleet
from tests.builders import CONFIG_2, Pmu, config_frame, flip_bit, data_frame, frame
from tests.odd_rows import STREAMS
from tests.support import assert_same_rows, make_dataframe, collect_rows

CONFIG = config_frame(Pmu())
DATA = data_frame(Pmu().measure(freq=50.25))


def test_captures_round_trip_in_batch_and_streaming(spark, tmp_path):
    capture_dir = tmp_path / "my captures"
    large_offset = (1 << 40) - 2
    stream_ids = [
        *STREAMS,
        ".",
        "..",
        "%",
        "%25",
        "a:b",
        "a\nb",
        "*?[]{}\\",
        "x._COPYING_",
        "ü" * 40,
    ]
    captures.write_captures(
        make_dataframe(
            spark, "chunks", [(name, large_offset, b"abcde", 0) for name in stream_ids]
        ),
        str(capture_dir),
    )
    for ignored_path in (
        "7.bin",
        "odd-5/notes.txt",
        "odd-5/x.bin",
        f"odd-5/{1 << 70}.bin",
        "odd-5/deeper/7.bin",
    ):
        (capture_dir / ignored_path).parent.mkdir(exist_ok=True)
        (capture_dir / ignored_path).write_bytes(b"stray")

    expected = [
        (name, *chunk)
        for name in stream_ids
        for chunk in ((large_offset, b"ab"), (large_offset + 2, b"cde"))
    ]
    assert_same_rows(
        captures.read_captures(spark, str(capture_dir)).drop("received_at"), expected
    )
    streamed_rows = []
    writer = (
        captures.stream_captures(spark, str(capture_dir), files_per_batch=20)
        .drop("received_at")
        .writeStream
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_rows(batch_df))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(streamed_rows, expected)


def test_captures_are_never_overwritten(spark, tmp_path):
    original_df, conflicting_df = (
        make_dataframe(spark, "chunks", [("s", 0, data, 0)])
        for data in (b"one", b"two")
    )
    for _ in range(2):
        captures.write_captures(original_df, str(tmp_path))
    with pytest.raises(Py4JJavaError, match="holds other bytes"):
        captures.write_captures(conflicting_df, str(tmp_path))
    assert (tmp_path / "s" / "0.bin").read_bytes() == b"one"


class ScriptedFleet:
    """Fake devices that replay one list of reads per connection and record received commands."""

    def __init__(self, **scripts):
        self.scripts = scripts
        self.heard = defaultdict(list)
        self.endpoints = [Endpoint(name, "device.invalid", 4712, 7) for name in scripts]

    def connect(self, endpoint):
        script = self.scripts[endpoint.endpoint_id]
        events = self.heard[endpoint.endpoint_id]
        if not script:
            events.append("refused")
            raise ConnectionRefusedError

        def record_command(command):
            assert crc_hqx(command, 0xFFFF) == 0 and command[:6] == bytes.fromhex(
                "AA4100120007"
            )
            events.append(command[15])

        connection = mock.Mock(
            stream_id=f"{endpoint.endpoint_id}{len(script)}",
            first_offset=0,
            send=record_command,
        )
        connection.receive.side_effect, connection.close = script.pop(
            0
        ), lambda: events.append("closed")
        return connection

    def run(self, should_stop=lambda: False, **settings):
        client = Client(self.connect, pause_s=0.001, **settings)
        self.landed = defaultdict(list)
        for table, rows in client.receive(self.endpoints, should_stop, flush_s=0.05):
            self.landed[table] += rows.to_pylist()
        return sorted(tuple(row.values())[:3] for row in self.landed["chunks"])

    def endings(self, endpoint_id):
        attempts = (
            row for row in self.landed["attempts"] if row["endpoint_id"] == endpoint_id
        )
        return [
            (row["close_reason"], row["byte_count"])
            for row in attempts
            if row["closed_at"]
        ]


def test_client_reconnects_and_isolates_endpoint_failures():
    devices = ScriptedFleet(
        a=[[b"ab", None, b"c", ConnectionResetError()], [b"d", b""]],
        dead=[],
        mute=[[b""], [b"e", b""]],
    )
    assert devices.run(max_failures=2, answer_s=None) == [
        ("a1", 0, b"d"),
        ("a2", 0, b"ab"),
        ("a2", 2, b"c"),
        ("mute1", 0, b"e"),
    ]
    assert devices.heard["a"] == [1, 5, 2, "closed"] * 2 + ["refused"] * 2
    assert devices.heard["dead"] == ["refused"] * 2
    assert devices.endings("a") == [
        ("io_error", 3),
        ("io_error", 1),
        *[("refused", 0)] * 2,
    ]


def test_client_retries_config_request_until_response_is_valid():
    # The first two config responses are deliberately corrupted and malformed, respectively.
    malformed = frame(CONFIG_2, CONFIG[14:-3])
    devices = ScriptedFleet(
        clean=[[CONFIG[:3], CONFIG[3:] + DATA, flip_bit(CONFIG), b""]],
        spoiled=[[flip_bit(CONFIG), DATA, malformed, b"\xaa" + CONFIG, b""]],
        never=[[DATA, b""]],
    )
    devices.run(max_failures=1, answer_s=60)
    assert devices.heard["clean"] == [1, 5, 2, "closed", "refused"]
    assert devices.heard["spoiled"] == [1, 5, 5, 5, 2, "closed", "refused"]
    assert devices.heard["never"] == [1, 5, "closed", "refused"]
    devices = ScriptedFleet(slow=[[None, None, CONFIG, b""]])
    devices.run(max_failures=1, answer_s=0)
    assert devices.heard["slow"] == [1, 5, 5, 5, 2, "closed", "refused"]


def test_unexpected_error_propagates_while_other_sessions_are_active():
    devices = ScriptedFleet(broken=[[KeyError()]], idle=[lambda: time.sleep(0.01)])
    with pytest.raises(KeyError):
        devices.run()


def test_client_stops_all_connected_devices_on_shutdown():
    devices = ScriptedFleet(
        busy=[lambda: b"x"], idle=[lambda: time.sleep(0.01)], dead=[]
    )
    busy_events = devices.heard["busy"]
    idle_events = devices.heard["idle"]
    assert devices.run(lambda: len(busy_events) == len(idle_events) == 3, answer_s=None)
    assert busy_events == idle_events == [1, 5, 2, 1, "closed"]
    assert devices.endings("idle") == [("stopped", 0)]


def test_client_stops_devices_when_generator_is_closed():
    devices = ScriptedFleet(busy=[lambda: CONFIG])
    batches = Client(devices.connect).receive(
        devices.endpoints, lambda: False, flush_s=0.05
    )
    next(batches)
    batches.close()
    assert devices.heard["busy"] == [1, 5, 2, 1, "closed"]


def test_client_reconnects_after_idle_timeout():
    devices = ScriptedFleet(a=[lambda: time.sleep(0.01), [b"x", b""]])
    assert devices.run(max_failures=2, silence_s=0.5) == [("a1", 0, b"x")]


def test_tcp_connection_distinguishes_timeout_from_disconnect():
    with mock.patch.object(socket, "create_connection") as connect:
        connect.return_value.recv.side_effect = [b"x", TimeoutError(), b""]
        first, second = (
            TcpConnection(Endpoint("e", "device.invalid", 4712, 7)) for _ in range(2)
        )
    assert connect.call_args.args[0] == ("device.invalid", 4712)
    assert [first.receive() for _ in range(3)] == [b"x", None, b""]
    assert first.stream_id != second.stream_id


@pytest.fixture
def live(spark, tmp_path):
    """Return a live job runner with 60 fake devices that answer commands and stream continuously."""

    class FakeDevice:
        first_offset = 0

        def __init__(self, endpoint):
            if endpoint.host == "down.invalid":
                raise ConnectionRefusedError
            self.stream_id = f"{endpoint.endpoint_id}:{endpoint.idcode}"
            self.reads = iter([])

        def send(self, data):
            fragments = itertools.cycle([DATA[:9], DATA[9:]])
            self.reads = {5: iter([CONFIG]), 2: fragments, 1: iter([])}[data[15]]

        def receive(self):
            time.sleep(0.1)
            return next(self.reads, None)

        def close(self):
            pass

    endpoint_rows = [(f"e{n}", "up.invalid", 1, n - 1) for n in range(60)]
    endpoint_rows += [("down", "down.invalid", 1, 7), ("unlisted", None, 1, 7)]
    paths = [str(tmp_path / name) for name in ("landing", "output", "checkpoint")]

    def run_ingest(**options):
        endpoints_df = make_dataframe(spark, "endpoints", endpoint_rows)
        return fleet.live_fleet_ingest(
            endpoints_df, *paths, Client(FakeDevice), **options
        )

    return run_ingest


def test_ingests_more_endpoints_than_cores_without_gaps(spark, live, tmp_path):
    landing_dir = str(tmp_path / "landing")
    streams_per_batch = []
    station_names = []

    def sink(batch_df, _):
        streams_per_batch.append(
            {stream for (stream,) in collect_rows(batch_df.select("stream_id"))}
        )
        if [len(streams) for streams in streams_per_batch].count(60) == 3:
            endpoints.stop_collecting(spark, landing_dir)

    def config_sink(batch_df, _):
        station_names.extend(
            collect_rows(batch_df.filter("field_key = '1-STN'").select("field_value"))
        )

    result_df = live(frequency=True, sink=sink, config_sink=config_sink, per_task=1)
    log = fleet.connection_log(spark, landing_dir).collect()
    connected = [row for row in log if row.endpoint_id != "down"]
    assert {(row.attempt, *row[-2:]) for row in connected} == {(1, "clean", "stopped")}
    assert {row.close_reason for row in log if row.endpoint_id == "down"} == {"refused"}
    assert {"e0:1001", "e8:7"} < {row.stream_id for row in connected} and len(
        connected
    ) == 60
    expected = [
        (row.endpoint_id, seq, 50.25)
        for row in connected
        for seq in range(len(CONFIG), row.byte_count - len(DATA) + 1, len(DATA))
    ]
    assert_same_rows(result_df.select("endpoint_id", "seq", "freq_hz"), expected)
    assert station_names == [("NORTH",)] * 60
    assert not list((tmp_path / "checkpoint").glob("sources/*/*"))
    assert "configurations" in Store(spark, str(tmp_path / "output"))
    assert endpoint_outages(fleet.load_collected_sessions(spark, landing_dir)).isEmpty()


def test_streaming_query_failure_stops_devices_and_raises(spark, live, tmp_path):
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        live(sink=lambda *_: 1 / 0)
    sessions_df = fleet.load_collected_sessions(spark, str(tmp_path / "landing"))
    assert sessions_df.filter("close_reason = 'stopped'").count() == 60


def test_unscheduled_collector_tasks_raise_timeout(live, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4 * (os.cpu_count() or 1))
    with pytest.raises(TimeoutError, match="collector tasks"):
        live(per_task=1, start_timeout_s=3)
