"""Device client: connect, handshake, receive, reconnect and shut down gracefully.

This runs inside Spark tasks and only transfers bytes. Framing, validation and decoding are left to
the operators, which distribute that work regardless of the load on any one connection.
"""

import logging
import queue
import socket
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa

from phasorlake.operators.commands import STOP_DATA
from phasorlake.sources.handshake import Handshake, build_command_frame

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

# Schemas of the client's output tables. An attempt that connects emits one row when it opens and
# another when it ends; ``first_offset`` is null if it never connected.
LANDING_SCHEMAS = {
    "attempts": pa.schema(
        {
            "stream_id": pa.string(),
            "endpoint_id": pa.string(),
            "opened_at": _TIMESTAMP_TYPE,
            "closed_at": _TIMESTAMP_TYPE,
            "close_reason": pa.string(),
            "error": pa.string(),
            "first_offset": pa.int64(),
            "byte_count": pa.int64(),
            "config_requests": pa.int32(),
        }
    ),
    "chunks": pa.schema(
        {
            "stream_id": pa.string(),
            "byte_offset": pa.int64(),
            "payload": pa.binary(),
            "received_at": _TIMESTAMP_TYPE,
        }
    ),
}

_POLL_INTERVAL_S = 0.1
_READ_BYTES = 1 << 16
_MAX_QUEUED_READS = 256
_BATCH_BYTES = 16 << 20


class Endpoint(NamedTuple):
    """A device's address and the IDCODE used to send it commands."""

    endpoint_id: str
    host: str
    port: int
    idcode: int


class Connection(Protocol):
    """An open device connection with its own ``stream_id``, starting at byte ``first_offset``."""

    stream_id: str
    first_offset: int

    def send(self, data: bytes) -> None:
        """Send all of ``data``."""

    def receive(self) -> bytes | None:
        """Return the next bytes, empty bytes if the device disconnected, or None on timeout."""

    def close(self) -> None:
        """Close the connection."""


# Opens a connection or raises ``OSError``. It is pickled and sent to the executors.
Transport = Callable[[Endpoint], Connection]


class TcpConnection:
    """The default transport. Every connection is a new stream."""

    first_offset = 0

    def __init__(self, endpoint: Endpoint, connect_timeout_s: float = 5.0) -> None:
        self.stream_id = f"{endpoint.endpoint_id}-{uuid.uuid4().hex}"
        self._socket = socket.create_connection(
            (endpoint.host, endpoint.port), connect_timeout_s
        )
        self._socket.settimeout(_POLL_INTERVAL_S)

    def send(self, data: bytes) -> None:
        """Send all of ``data``."""
        self._socket.sendall(data)

    def receive(self) -> bytes | None:
        """Return the next bytes, empty bytes if the device disconnected, or None on timeout."""
        try:
            return self._socket.recv(_READ_BYTES)
        except TimeoutError:
            return None

    def close(self) -> None:
        """Close the connection."""
        self._socket.close()


def _now_us() -> int:
    return time.time_ns() // 1000


@dataclass(frozen=True)
class Client:
    """A device client with a configurable transport and retry policy.

    An attempt fails if it receives no bytes. Retries back off exponentially from ``pause_s`` up to
    ``max_pause_s``. An endpoint is abandoned after ``max_failures`` consecutive failures; None
    retries forever. ``silence_s`` is the idle timeout after which a connection counts as broken,
    and ``answer_s`` is the ``Handshake`` response timeout.
    """

    transport: Transport = TcpConnection
    max_failures: int | None = None
    pause_s: float = 0.5
    max_pause_s: float = 30.0
    silence_s: float = 60.0
    answer_s: float | None = 2.0

    def receive(
        self,
        endpoints: Sequence[Endpoint],
        should_stop: Callable[[], bool],
        flush_s: float = 1.0,
    ) -> Iterator[tuple[str, pa.Table]]:
        """Receive from all endpoints concurrently until stopped or all retries are exhausted.

        Yields new rows for the ``LANDING_SCHEMAS`` tables about every ``flush_s`` seconds. The
        queue is bounded, so a slow consumer applies backpressure instead of exhausting memory. Any
        error other than a connection error stops all workers and is re-raised.
        """
        row_queue = queue.Queue(_MAX_QUEUED_READS)
        stop_event = threading.Event()
        with ThreadPoolExecutor(max(len(endpoints), 1)) as pool:
            futures = [
                pool.submit(self._talk, endpoint, row_queue.put, stop_event)
                for endpoint in endpoints
            ]

            def is_finished() -> bool:
                return all(future.done() for future in futures) and row_queue.empty()

            try:
                while not is_finished():
                    if should_stop() or any(
                        future.done() and future.exception() for future in futures
                    ):
                        stop_event.set()
                    for table, rows in _collect_batch(
                        row_queue, is_finished, flush_s
                    ).items():
                        if rows:
                            yield table, pa.Table.from_pylist(
                                rows, LANDING_SCHEMAS[table]
                            )
            finally:
                stop_event.set()
                while not is_finished():
                    _collect_batch(row_queue, is_finished, flush_s)
        for future in futures:
            future.result()

    def _pause_after(self, failures: int) -> float:
        exponent = min(failures - 1, 32)
        return min(self.pause_s * 2**exponent, self.max_pause_s) if failures else 0

    def _talk(
        self,
        endpoint: Endpoint,
        emit: Callable[[tuple], None],
        stop_event: threading.Event,
    ) -> None:
        failures, opened_at = 0, 0
        while failures != self.max_failures and not stop_event.wait(
            self._pause_after(failures)
        ):
            opened_at = max(_now_us(), opened_at + 1)
            attempt = {
                "stream_id": f"{endpoint.endpoint_id}-{uuid.uuid4().hex}",
                "endpoint_id": endpoint.endpoint_id,
                "opened_at": opened_at,
                "close_reason": "refused",
                "byte_count": 0,
            }
            try:
                with closing(self.transport(endpoint)) as connection:
                    self._session(
                        endpoint.idcode, connection, attempt, emit, stop_event
                    )
            except (OSError, ValueError, OverflowError) as error:
                # ValueError and OverflowError come from an invalid host or port.
                attempt["error"] = repr(error)
                logging.getLogger(__name__).info("%s: %s", endpoint.endpoint_id, error)
            emit(("attempts", attempt | {"closed_at": _now_us()}))
            failures = 0 if attempt["byte_count"] else failures + 1

    def _session(
        self,
        idcode: int,
        connection: Connection,
        attempt: dict,
        emit: Callable[[tuple], None],
        stop_event: threading.Event,
    ) -> None:
        """Receive until the connection is lost or the client stops, updating ``attempt`` in place."""
        attempt |= {
            "stream_id": connection.stream_id,
            "first_offset": connection.first_offset,
        }
        emit(("attempts", attempt | {"close_reason": None}))
        attempt["close_reason"] = "io_error"
        handshake = Handshake(
            lambda code: connection.send(build_command_frame(idcode, code)),
            self.answer_s,
        )
        handshake.open()
        last_received_at = time.monotonic()
        while (
            not stop_event.is_set()
            and time.monotonic() - last_received_at < self.silence_s
        ):
            attempt["config_requests"] = handshake.requests
            data = connection.receive()
            if data == b"":
                return
            if data:
                offset = connection.first_offset + attempt["byte_count"]
                chunk = connection.stream_id, offset, data, _now_us()
                emit(("chunks", dict(zip(LANDING_SCHEMAS["chunks"].names, chunk))))
                attempt["byte_count"] += len(data)
                last_received_at = time.monotonic()
            handshake.hear(data or b"")
        if stop_event.is_set():
            attempt["close_reason"] = "stopped"
        with suppress(OSError):
            connection.send(build_command_frame(idcode, STOP_DATA))


def _collect_batch(
    row_queue: queue.Queue, is_finished: Callable[[], bool], timeout_s: float
) -> dict[str, list]:
    """Collect rows by table for ``timeout_s``, stopping early at the size limit or end of input."""
    rows = {table: [] for table in LANDING_SCHEMAS}
    batch_bytes = 0
    deadline = time.monotonic() + timeout_s
    while batch_bytes < _BATCH_BYTES and time.monotonic() < deadline:
        try:
            table, row = row_queue.get(timeout=_POLL_INTERVAL_S)
        except queue.Empty:
            if is_finished():
                break
        else:
            rows[table].append(row)
            batch_bytes += len(row.get("payload", b""))
    return rows
