"""Persistent connections to a fleet of live devices, held by tasks on the executors.

The collector writes received data to a landing folder as Parquet files, which streaming jobs read:

    <landing>/chunks/      the received bytes, one stream per connection
    <landing>/attempts/    a row when a connection opens, and one when any attempt ends

This keeps connections open regardless of batch duration and lets a failed batch be replayed.
"""

import math
import time
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark import InheritableThread, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from phasorlake.operators.commands import resolve_idcode
from phasorlake.sources.client import LANDING_SCHEMAS, Client, Endpoint
from phasorlake.sources.files import Folder, arrow_location, create_file
from phasorlake.sources.landing import LandingWriter, stream_landed

# Target number of endpoints per task, given enough cores. Each uses one thread and one connection.
ENDPOINTS_PER_TASK = 256

_STOPS, _STARTS = "_STOP", "_started"
_STOP_POLL_INTERVAL_S = 0.2
_STOP_GRACE_S = 30.0


def _collect_partition(
    share: Iterator[Row],
    client: Client,
    landing: str,
    run: str,
    stop: str,
    flush_s: float,
) -> None:
    fs, base_path = arrow_location(landing)
    endpoints = [Endpoint(*row) for row in share]
    create_file(
        fs, f"{base_path}/{_STARTS}/{run}/{TaskContext.get().partitionId()}", b""
    )

    def should_stop() -> bool:
        return fs.get_file_info(f"{base_path}/{stop}").is_file

    writer = LandingWriter(landing, f"{run}-{TaskContext.get().taskAttemptId()}")
    for table, rows in client.receive(endpoints, should_stop, flush_s):
        writer.land(table, rows)


class Collector:
    """Context manager that connects to all endpoints with a host and port and stops them on exit.

    Its tasks are long-running, so it uses at most half of the cluster's cores regardless of fleet
    size. If an executor is lost, Spark reschedules its task, which reconnects; only bytes not yet
    written to the landing folder are lost.
    """

    def __init__(
        self,
        endpoints: DataFrame,
        landing: str,
        client: Client = Client(),
        flush_s: float = 1.0,
        per_task: int = ENDPOINTS_PER_TASK,
        start_timeout_s: float = 120.0,
    ) -> None:
        self._spark = endpoints.sparkSession
        self._start_timeout_s = start_timeout_s
        self._root = Folder(self._spark, landing)
        self._run = uuid.uuid4().hex
        self._stop = f"{_STOPS}/{len(self._root.names(_STOPS))}"
        valid_endpoints = endpoints.dropna(subset=["host", "port"]).select(
            *Endpoint._fields[:-1], resolve_idcode(col("idcode")).alias("idcode")
        )
        cores = self._spark.sparkContext.defaultParallelism
        self._slots = cores // int(self._spark.conf.get("spark.task.cpus", "1"))
        self._tasks = max(
            min(math.ceil(valid_endpoints.count() / per_task), self._slots // 2), 1
        )
        self._shares = valid_endpoints.repartition(self._tasks, "endpoint_id")
        path_kwargs = {"landing": self._root.path, "run": self._run, "stop": self._stop}
        self._collect = partial(
            _collect_partition, client=client, flush_s=flush_s, **path_kwargs
        )
        self._thread = InheritableThread(
            self._run_tasks, session=self._spark, daemon=True
        )
        self._failure: Exception | None = None

    def _run_tasks(self) -> None:
        self._spark.sparkContext.addJobTag(self._run)
        try:
            self._shares.foreachPartition(self._collect)
        except Exception as error:
            self._failure = error

    def __enter__(self) -> "Collector":
        for table in LANDING_SCHEMAS:
            Folder(self._spark, f"{self._root.path}/{table}").create()
        self._thread.start()
        return self

    def __exit__(self, *_: object) -> None:
        if self._thread.is_alive() and not self._root.has(self._stop):
            self._root.create_text(self._stop, "")
        self._thread.join(_STOP_GRACE_S)
        if self._thread.is_alive():
            self._spark.sparkContext.cancelJobsWithTag(self._run)
            self._thread.join()

    def chunks(self) -> DataFrame:
        """Return a stream of all existing and future chunks in the landing folder."""
        return stream_landed(self._spark, self._root.path)

    def wait(self, query: StreamingQuery | None = None) -> None:
        """Block until ``stop_collecting`` is called or retries are exhausted for all endpoints.

        A ``query`` over ``chunks``, if given, then processes its backlog and is stopped. Raises as
        soon as the query or the collector fails, or if any task does not start in time.
        """
        try:
            if query and self._tasks >= self._slots:
                raise RuntimeError(
                    "collecting and decoding together need at least two cores"
                )
            self._watch(query)
            if query:
                query.processAllAvailable()
        finally:
            if query:
                query.stop()

    def _watch(self, query: StreamingQuery | None) -> None:
        deadline = time.monotonic() + self._start_timeout_s
        started_tasks = 0
        while self._thread.is_alive():
            if query and not query.isActive:
                raise query.exception() or RuntimeError(
                    "decoding was stopped before collecting"
                )
            if started_tasks < self._tasks:
                started_tasks = len(self._root.names(f"{_STARTS}/{self._run}"))
                if started_tasks < self._tasks and time.monotonic() > deadline:
                    raise TimeoutError(
                        f"{self._tasks - started_tasks} collector tasks found no core"
                    )
            self._thread.join(_STOP_POLL_INTERVAL_S)
        if self._failure:
            raise self._failure


def collect_endpoints(
    endpoints: DataFrame, landing: str, client: Client = Client()
) -> None:
    """Write every endpoint's bytes to ``landing`` for downstream jobs, until ``stop_collecting``."""
    with Collector(endpoints, landing, client) as collector:
        collector.wait()


def stop_collecting(spark: SparkSession, landing: str) -> None:
    """Signal the collector running on ``landing`` to stop its devices and shut down."""
    root = Folder(spark, landing)
    root.create_text(f"{_STOPS}/{len(root.names(_STOPS))}", "")
