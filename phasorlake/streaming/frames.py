"""Streaming jobs over frames that a collector has already split from the byte stream."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from phasorlake.functions import clock
from phasorlake.jobs.progress import HistoryTable, IncrementalLoad
from phasorlake.jobs.rebinding import HISTORY_SEQ_BITS, DecodeSpec, decode_load
from phasorlake.operators.binding import DAMAGED, select_records
from phasorlake.operators.frames import with_destination
from phasorlake.operators.records import to_key_value_records
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.store import Commit, Store
from phasorlake.streaming.runner import (
    TRIGGER_EVERY_SECOND,
    Sink,
    Trigger,
    start_exactly_once_query,
)
from phasorlake.streaming.windows import WindowedTable

RECORDS = HistoryTable("records")
RECORDS_DECODING = DecodeSpec(
    RECORDS,
    lambda bound_frames: to_key_value_records(select_records(bound_frames)),
    lists_configs=True,
)
ROUTED_TABLE = "routed"
THROUGHPUT = WindowedTable(
    "throughput", ("window_start",), "window_start", "arrivals", (*FRAME_KEY,)
)

_SEEN_FRAMES = HistoryTable("seen")


def record_stream(
    frames: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Decode each data frame into a key-value record and write it to ``sink`` and ``RECORDS``.

    Configurations are added to the ``configurations`` table as they arrive. Frames received before
    their configuration are emitted once it arrives.
    """
    process_batch = partial(decode_load, decoding=RECORDS_DECODING)
    return start_exactly_once_query(
        frames, process_batch, output, checkpoint, trigger, sink
    )


def _counts_per_second(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("window_start").agg(
        count("*").alias("frame_count"),
        count_if(col("destination") == "Data").alias("data_frames"),
        count_if(col("destination").isin(*DAMAGED)).alias("damaged_frames"),
        count_distinct("stream_id").alias("stream_count"),
        F.sum("size").alias("byte_count"),
    )


def frame_counts_stream(
    frames: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Monitor the collector's throughput; query the counts at any time with ``read_throughput``.

    A one-second window is emitted on its first frame and upserted whenever a batch adds to it, so
    windows never need to be finalized.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> DataFrame:
        arrivals = with_destination(batch_df).select(
            *FRAME_KEY,
            "destination",
            clock.period_start("received_at", clock.SECOND).alias("window_start"),
            expr("coalesce(length(frame), 0) AS size"),
        )
        return THROUGHPUT.update(commit, arrivals.distinct(), _counts_per_second)

    return start_exactly_once_query(
        frames, process_batch, output, checkpoint, trigger, sink
    )


def read_throughput(
    store: Store, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Read the per-second frame, stream and byte counts written by ``frame_counts_stream``.

    If a time range is given, only the matching hourly partitions are scanned.
    """
    return THROUGHPUT.read(store, since, until)


def route_frames_stream(
    frames: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
) -> StreamingQuery:
    """Route each frame, unchanged and exactly once, to a partition of a Parquet table.

    Intact frames go to ``routed/zone=intact/destination=<type>`` and all other rows to
    ``routed/zone=quarantine/destination=<reason>``. Both are subpartitioned by ``received_date``.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> DataFrame:
        load = IncrementalLoad(commit, batch_df, _SEEN_FRAMES, HISTORY_SEQ_BITS)
        load.remember()
        zone = when(col("destination").isin(*DAMAGED), "quarantine").otherwise("intact")
        new_frames = with_destination(load.rows.dropDuplicates(FRAME_KEY)).withColumns(
            {"zone": zone, "received_date": clock.utc_date("received_at")}
        )
        routed = commit.append(
            ROUTED_TABLE, new_frames, ["zone", "destination", "received_date"]
        )
        load.append(_SEEN_FRAMES, routed.select(FRAME_KEY))
        return routed

    return start_exactly_once_query(frames, process_batch, output, checkpoint, trigger)


def read_routed_frames(spark: SparkSession, output: str) -> DataFrame:
    """Read the frames committed by ``route_frames_stream``."""
    return Store(spark, output).read(ROUTED_TABLE).drop("received_date")


def summarize_routing(routed: DataFrame) -> DataFrame:
    """Return the frame count, byte count and sequence range per stream and destination."""
    return routed.groupBy("stream_id", "destination").agg(
        count("*").alias("frame_count"),
        zeroifnull(F.sum(length("frame"))).alias("byte_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
