"""Streaming jobs over raw device bytes.

Frames are emitted as soon as their last byte arrives, even after a gap. Late data is never dropped:
any rows that it invalidates are replaced. Redelivered chunks have no effect.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phasorlake.functions import header
from phasorlake.jobs.progress import HistoryTable, IncrementalLoad
from phasorlake.jobs.rebinding import (
    CONFIG_FRAMES,
    FRAMES,
    DecodeSpec,
    rebind,
    record_configs,
)
from phasorlake.operators.binding import BYTE_BLOCK_BITS, bind_spans, select_records
from phasorlake.operators.records import frequency_series
from phasorlake.plans.groups import configure_arrow_batch_size
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.changes import as_inserts
from phasorlake.sources.scratch import materialize, materialize_and_observe
from phasorlake.sources.store import Commit
from phasorlake.streaming.cutting import (
    STARTS_WITH_CONFIG_EXPR,
    CARRYOVER_TYPE,
    CHUNKS,
    HISTORY_BYTE_BITS,
    Recut,
    split_incrementally,
    with_lookback,
)
from phasorlake.streaming.runner import (
    TRIGGER_EVERY_SECOND,
    Sink,
    Trigger,
    start_exactly_once_query,
)

FREQUENCY = HistoryTable("frequency")
BOUND_FRAMES = HistoryTable("bound_frames")


def _extract_carryover(spans: DataFrame) -> DataFrame:
    return spans.filter("carry IS NOT NULL").select("stream_id", "carry")


def _extract_frames(spans: DataFrame) -> DataFrame:
    frames = spans.selectExpr("stream_id", "inline(frames)")
    return frames.withColumn("destination", header.frame_type())


def _reprocess_streams(
    load: IncrementalLoad,
    spans: DataFrame,
    decoding: DecodeSpec | None,
    needs_resplit: bool,
) -> DataFrame:
    """Finish a micro-batch in which some streams must be rebound, and possibly re-split first."""
    completed_spans = spans.filter("is_reconfigured IS NOT TRUE")
    keys = load.keys.join(_extract_carryover(completed_spans), "stream_id", "left_anti")
    carryovers = _extract_carryover(spans.filter("is_reconfigured")).select(
        "stream_id", "carry.*"
    )
    if needs_resplit:
        resplit = Recut(
            load, load.keys.join(_extract_carryover(spans), "stream_id", "left_anti")
        )
        changes = load.correct(
            FRAMES, as_inserts(_extract_frames(spans)).unionByName(resplit.changes)
        )
        carryovers = carryovers.unionByName(
            resplit.tails(changes), allowMissingColumns=True
        )
    else:
        changes = load.correct(FRAMES, as_inserts(_extract_frames(spans)))
    if decoding:
        load.commit.meanwhile(record_configs, load, changes, decoding)
        keys = materialize(with_lookback(keys))
        changes_to_rebind = changes.join(keys, "stream_id", "left_semi")
        corrections, last_configs = rebind(
            load, keys, changes_to_rebind, decoding, BYTE_BLOCK_BITS
        )
        carryovers = carryovers.drop("config").join(last_configs, "stream_id", "left")
    carryover_expr = f"(tail_offset, tail, config)::{CARRYOVER_TYPE}"
    load.remember(
        _extract_carryover(completed_spans).union(
            carryovers.selectExpr("stream_id", carryover_expr)
        )
    )
    if not decoding:
        return changes
    inserts = as_inserts(decoding.decode(bind_spans(completed_spans)))
    return load.correct(decoding.results, inserts.unionByName(corrections))


def _split_and_decode(
    commit: Commit, batch: DataFrame, decoding: DecodeSpec | None
) -> DataFrame:
    """Process a micro-batch and return the changes to the results, or to ``FRAMES`` if not decoding."""
    configure_arrow_batch_size(batch.sparkSession)
    chunks = batch.selectExpr("*", "byte_offset + length(payload) - 1 AS last_byte")
    non_empty_chunks = chunks.filter("last_byte >= byte_offset")
    load = IncrementalLoad(
        commit, non_empty_chunks, CHUNKS, HISTORY_BYTE_BITS, "last_byte", CARRYOVER_TYPE
    )
    commit.meanwhile(load.append, CHUNKS, load.rows)
    spans, (needs_resplit, is_reconfigured, has_config_frames) = (
        materialize_and_observe(
            split_incrementally(load),
            "any(frames IS NULL)",
            "any(is_reconfigured)",
            f"any({STARTS_WITH_CONFIG_EXPR})",
        )
    )
    if needs_resplit or is_reconfigured:
        return _reprocess_streams(load, spans, decoding, needs_resplit)

    load.remember(_extract_carryover(spans))
    frames = _extract_frames(spans)
    commit.meanwhile(load.append, FRAMES, frames)
    if not decoding:
        return as_inserts(frames)
    if has_config_frames or CONFIG_FRAMES.name not in commit.store:
        commit.meanwhile(record_configs, load, as_inserts(frames), decoding)
    return as_inserts(load.append(decoding.results, decoding.decode(bind_spans(spans))))


def decode_stream(
    chunks: DataFrame,
    decoding: DecodeSpec | None,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start a query that splits bytes into frames, binds them and stores the ``decoding`` results."""
    process_batch = partial(_split_and_decode, decoding=decoding)
    return start_exactly_once_query(
        chunks, process_batch, output, checkpoint, trigger, sink
    )


def split_stream(
    chunks: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start a query that splits bytes into intact frames of any type, written to ``FRAMES``."""
    return decode_stream(chunks, None, output, checkpoint, trigger, sink)


def frequency_decoding(pmu_index: int = 1) -> DecodeSpec:
    """Return the spec that decodes one PMU's frequency from each record into ``FREQUENCY``."""
    return DecodeSpec(
        FREQUENCY,
        lambda bound_df: frequency_series(select_records(bound_df), pmu_index),
    )


def frequency_stream(
    chunks: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
    pmu_index: int = 1,
) -> StreamingQuery:
    """Start a query that decodes one PMU's per-frame frequency from raw bytes into ``FREQUENCY``."""
    return decode_stream(
        chunks, frequency_decoding(pmu_index), output, checkpoint, trigger, sink
    )


def bind_stream(
    chunks: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start a query that writes each data frame with its raw config frame to ``BOUND_FRAMES``."""

    def decode(bound_df: DataFrame) -> DataFrame:
        return bound_df.select(*FRAME_KEY, "frame", "config_seq", "config_frame")

    return decode_stream(
        chunks, DecodeSpec(BOUND_FRAMES, decode), output, checkpoint, trigger, sink
    )
