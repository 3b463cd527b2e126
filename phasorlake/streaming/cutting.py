"""Split byte streams into frames incrementally, with the same result as a single batch run.

Most micro-batches only append a few bytes to a stream. A single task then splits them, resuming
from the incomplete tail of the previous batch. A few late bytes that only fill a gap are also
split by a single task, together with the surrounding stored bytes.

Large backlogs, and late bytes that invalidate a frame, fall back to ``split_frames``, which
distributes a stream across many tasks. It re-splits from just before the new bytes to just after
them, by which point the frame boundaries have almost always realigned with the stored ones.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from phasorlake.functions import header
from phasorlake.functions.header import FRAME_TYPES, MAX_FRAME_BYTES
from phasorlake.jobs.progress import (
    UNBOUNDED_POSITION,
    IS_LATE,
    HistoryTable,
    IncrementalLoad,
)
from phasorlake.jobs.rebinding import (
    CONFIG_FRAMES,
    FRAMES,
    LAST_CONFIG_SCHEMA,
    get_last_loaded_configs,
)
from phasorlake.operators.splitting import (
    split_run,
    split_frames,
    find_incomplete_frame_start,
)
from phasorlake.plans.groups import group_slices, map_groups, map_sorted_groups
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.changes import as_inserts, merge_changes, compute_changes
from phasorlake.sources.scratch import materialize, materialize_and_observe

CHUNKS = HistoryTable("chunks", position="byte_offset")
# Each history table block covers 16 MiB of a stream.
HISTORY_BYTE_BITS = 24
CARRYOVER_TYPE = f"struct<tail_offset: bigint, tail: binary, {LAST_CONFIG_SCHEMA}>"

# A stream is processed in a single task if its new chunks take at most this much memory.
TASK_BYTES = 8 << 20
_CHUNK_OVERHEAD_BYTES = 100
_NEW_BYTES_EXPR = f"extent + row_count * {_CHUNK_OVERHEAD_BYTES}"

_INCREMENTAL_SPLIT_SCHEMA = (
    "stream_id string, config_seq bigint, config_frame binary, "
    f"frames array<struct<seq: bigint, frame: binary>>, carry {CARRYOVER_TYPE}"
)
# True if the frames in a row of the schema above start with their Config-2 frame.
STARTS_WITH_CONFIG_EXPR = "config_seq = get(frames, 0).seq"
_SPAN_TYPE = "struct<start: bigint, until: bigint, first_offset: bigint>"
_CONFIG_2 = FRAME_TYPES.index("Config-2")


def _is_config(frame: bytes) -> bool:
    return frame[1] >> 4 & 7 == _CONFIG_2


def _assemble_runs(
    start: int, tail: bytes, chunks: Iterable[tuple[int, bytes]]
) -> list[tuple[int, bytes]]:
    """Merge a tail and the sorted chunks after it into contiguous ``(offset, bytes)`` runs."""
    runs = [(start, bytearray(tail))]
    for offset, payload in chunks:
        run_offset, data = runs[-1]
        if offset > run_offset + len(data):
            runs.append((offset, bytearray(payload)))
        else:
            data += payload[run_offset + len(data) - offset :]
    return [(run_offset, bytes(data)) for run_offset, data in runs]


def _resume_stream(carryover: dict, chunks: Iterable[tuple[int, bytes]]) -> list[tuple]:
    """Return a stream's new frames grouped by configuration, with the next carryover in the last row.

    Returns a single row of nulls if a newly completed frame contains frames already emitted.
    """
    tail = carryover["tail"]
    config = carryover["config"] and tuple(carryover["config"].values())
    num_emitted = len(split_run(tail)[0])
    spans = [(config, [])]
    for run_offset, data in _assemble_runs(carryover["tail_offset"], tail, chunks):
        starts, ends = split_run(data)
        if num_emitted and np.count_nonzero(ends <= len(tail)) < num_emitted:
            return [(None,) * 4]
        for start, end in zip(
            starts[num_emitted:].tolist(), ends[num_emitted:].tolist()
        ):
            frame = run_offset + start, data[start:end]
            if _is_config(frame[1]):
                spans.append((frame, []))
            spans[-1][1].append(frame)
        num_emitted = 0
        tail_start = find_incomplete_frame_start(data, starts, ends)
    carryovers = [None] * (len(spans) - 1) + [
        (run_offset + tail_start, data[tail_start:], spans[-1][0])
    ]
    return [
        (*(span[0] or (None, None)), span[1], state)
        for span, state in zip(spans, carryovers)
    ]


def _spans_to_columns(spans: list[tuple]) -> dict:
    columns = "stream_id", "config_seq", "config_frame", "frames", "carry"
    return {name: [row[i] for row in spans] for i, name in enumerate(columns)}


def _resume_streams(rows: pa.Table, streams: np.ndarray) -> dict:
    stream_ids, offsets, payloads, carryovers = rows.to_pydict().values()
    output_rows = []
    for group in group_slices(streams):
        spans = _resume_stream(
            carryovers[group.start], zip(offsets[group][1:], payloads[group][1:])
        )
        output_rows += [(stream_ids[group.start], *span) for span in spans]
    return _spans_to_columns(output_rows)


def _split_appended_chunks(carryovers: DataFrame, chunks: DataFrame) -> DataFrame:
    rows = chunks.select("stream_id", "byte_offset", "payload").unionByName(
        carryovers.select("stream_id", "carry"), allowMissingColumns=True
    )
    return map_groups(
        rows,
        ["stream_id"],
        _resume_streams,
        _INCREMENTAL_SPLIT_SCHEMA,
        order=["byte_offset"],
    )


def _backfill_stream(
    gap: dict, stored_frames: dict[int, bytes], chunks: list[tuple]
) -> list[tuple]:
    """Run ``_resume_stream`` from the ``start`` of a gap, excluding frames in ``stored_frames``.

    Returns an empty list if the late bytes invalidate a stored frame.
    """
    start, until, carryover = gap.values()
    gap_carryover = {"tail_offset": start, "tail": b"", "config": None}
    for seq, frame in stored_frames.items():
        if seq < start:
            gap_carryover["tail_offset"] = max(start, seq + len(frame))
            if _is_config(frame):
                gap_carryover["config"] = {"seq": seq, "frame": frame}
    gap_chunks = [chunk for chunk in chunks if chunk[0] < until + MAX_FRAME_BYTES]
    spans = _resume_stream(gap_carryover, gap_chunks)
    resplit_frames = {
        seq: frame for span in spans for seq, frame in span[2] if seq < until
    }
    new_seqs = resplit_frames.keys() - stored_frames.keys()
    if any(
        resplit_frames.get(seq) != frame
        for seq, frame in stored_frames.items()
        if seq >= start
    ):
        return []
    spans = [
        (*span[:2], [entry for entry in span[2] if entry[0] in new_seqs], span[3])
        for span in spans
    ]
    if until < UNBOUNDED_POSITION:
        spans = [(*span[:3], None) for span in spans]
        spans += _resume_stream(carryover, chunks[len(gap_chunks) :])
    return [span for span in spans if span[2] or span[3]] if spans[-1][3] else []


def _backfill_streams(rows: pa.Table, streams: np.ndarray) -> dict:
    stream_ids, offsets, payloads, frames, gaps = rows.to_pydict().values()
    output_rows = []
    for group in group_slices(streams):
        stored_frames, chunks = (
            [
                (offset, data)
                for offset, data in zip(offsets[group], column[group])
                if data
            ]
            for column in (frames, payloads)
        )
        spans = _backfill_stream(gaps[group.start], dict(stored_frames), chunks)
        output_rows += [(stream_ids[group.start], *span) for span in spans]
    return _spans_to_columns(output_rows)


def _split_late_chunks(load: IncrementalLoad) -> DataFrame:
    """Return the ``split_incrementally`` rows for streams whose late bytes only add frames."""
    late_keys = load.keys.filter(f"{IS_LATE} AND {_NEW_BYTES_EXPR} <= {TASK_BYTES}")
    is_small = f"first_offset = -{UNBOUNDED_POSITION} AND least(until, reach) - start <= {TASK_BYTES}"
    precedes_last_config = "lowest < start AND start <= carry.config.seq"
    gaps = _find_spans_to_split(late_keys, load.rows).filter(is_small)
    gaps, (needs_configs,) = materialize_and_observe(
        gaps.join(late_keys.select("stream_id", "carry"), "stream_id"),
        f"any({precedes_last_config})",
    )
    frames = load.stored(FRAMES, gaps, f"start - {MAX_FRAME_BYTES}", "until").drop(
        "destination"
    )
    frames = frames.unionByName(
        get_last_loaded_configs(gaps.filter("carry.config.seq < start"))
    )
    if needs_configs and CONFIG_FRAMES.name in load.store:
        lookup_gaps = gaps.filter(precedes_last_config)
        frames = frames.unionByName(
            load.nearest(CONFIG_FRAMES, lookup_gaps, "start", backwards=True)
        )
    chunks = load.stored(CHUNKS, gaps, "start - longest", f"until + {MAX_FRAME_BYTES}")
    new_chunks = load.rows.join(gaps, "stream_id", "left_semi")
    rows = new_chunks.unionByName(chunks).select("stream_id", "byte_offset", "payload")
    gap_metadata = gaps.selectExpr("stream_id", "struct(start, until, carry) AS hole")
    for extra_df in (frames.withColumnRenamed("seq", "byte_offset"), gap_metadata):
        rows = rows.unionByName(extra_df, allowMissingColumns=True)
    # Stored chunks may be tiny or overlap, so a narrow span alone doesn't bound a task's memory.
    size_expr = f"sum(length(nvl(payload, frame)) + {_CHUNK_OVERHEAD_BYTES}) OVER (PARTITION BY stream_id)"
    within_limit_df = (
        rows.selectExpr("*", f"{size_expr} AS size")
        .filter(f"size <= {TASK_BYTES}")
        .drop("size")
    )
    sorted_df = within_limit_df.sortWithinPartitions("stream_id", "byte_offset")
    return map_sorted_groups(
        sorted_df, ["stream_id"], _backfill_streams, _INCREMENTAL_SPLIT_SCHEMA
    )


def split_incrementally(load: IncrementalLoad) -> DataFrame:
    """Split the streams whose new bytes are a small append or fill a gap, and skip the rest.

    Each row holds a stream's new ``frames`` for one configuration, either starting at its Config-2
    frame or continuing an earlier one. A stream's last row holds its next ``carry``. A skipped
    stream gets a single row of nulls. If late bytes set ``is_reconfigured``, the stream's frames and
    tail are correct, but it must be rebound.
    """
    empty_carryover = f"(low, X'', NULL)::{CARRYOVER_TYPE}"
    is_small_append = f"{_NEW_BYTES_EXPR} <= {TASK_BYTES} AND NOT {IS_LATE}"
    append_keys = load.keys.filter(is_small_append)
    remaining_df = load.keys.filter(f"NOT ({is_small_append})").select(
        "stream_id", "reach"
    )
    is_reconfigured = "false"
    if load.is_late:
        remaining_df = remaining_df.join(_split_late_chunks(load), "stream_id", "left")
        is_reconfigured = f"any({STARTS_WITH_CONFIG_EXPR} AND config_seq <= reach) OVER (PARTITION BY stream_id)"
    remaining_df = remaining_df.selectExpr(
        "* EXCEPT (reach)", f"{is_reconfigured} AS is_reconfigured"
    )
    carryovers = append_keys.selectExpr(
        "stream_id", f"coalesce(carry, {empty_carryover}) AS carry"
    )
    appended_df = _split_appended_chunks(
        carryovers, load.rows.join(append_keys, "stream_id", "left_semi")
    )
    return appended_df.unionByName(remaining_df, allowMissingColumns=True)


def with_lookback(keys: DataFrame) -> DataFrame:
    """Move each stream's ``low`` back to the earliest offset where its frames may have changed."""
    return keys.withColumn("low", col("low") - MAX_FRAME_BYTES)


def _align_to_frame_boundary(
    spans: DataFrame, frames: DataFrame, boundary_col: str
) -> DataFrame:
    """Move each span's ``boundary_col`` to the end of the frame that crosses it, if any."""
    crossing_frames = frames.join(
        spans.select("stream_id", boundary_col), "stream_id"
    ).filter(f"seq < {boundary_col} AND {boundary_col} < seq + length(frame)")
    frame_ends = crossing_frames.selectExpr(
        "stream_id", boundary_col, "seq + length(frame) AS exit"
    )
    joined_df = spans.join(frame_ends, ["stream_id", boundary_col], "left")
    return joined_df.withColumn(boundary_col, coalesce("exit", boundary_col)).select(
        spans.columns
    )


def _find_spans_to_split(keys: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Return each stream's byte ranges ``[start, until)`` to split, using chunks from ``first_offset``.

    Late bytes far from the end of their stream get a separate span, to avoid reading the data
    between them and the newly appended bytes.
    """
    high_water_marks = keys.select("stream_id", "reach")
    late_chunks = new_chunks.join(high_water_marks, "stream_id").filter(
        "byte_offset <= reach"
    )
    backfill_ends = late_chunks.groupBy("stream_id").agg(
        (F.max("last_byte") + MAX_FRAME_BYTES).alias("end")
    )
    start = f"low - {MAX_FRAME_BYTES}"
    full_span, backfill_span = (
        f"({start}, {until}, -{UNBOUNDED_POSITION})::{_SPAN_TYPE}"
        for until in (UNBOUNDED_POSITION, "end")
    )
    append_span = f"(reach + 1 - {MAX_FRAME_BYTES}, {UNBOUNDED_POSITION}, end + {MAX_FRAME_BYTES})::{_SPAN_TYPE}"
    spans_expr = f"""CASE WHEN (reach - end > {MAX_FRAME_BYTES}) IS NOT TRUE THEN array({full_span})
        WHEN high > reach THEN array({backfill_span}, {append_span}) ELSE array({backfill_span}) END"""
    return keys.join(backfill_ends, "stream_id", "left").selectExpr(
        "* EXCEPT (carry, end)", f"inline({spans_expr})"
    )


class Recut:
    """Computes the ``changes`` to ``FRAMES`` for the streams that ``split_incrementally`` skipped."""

    def __init__(self, load: IncrementalLoad, keys: DataFrame) -> None:
        keys = materialize(keys)
        self._load = load
        self._keys = keys
        self._chunks = load.rows
        self._spans, (has_history, has_bounded_spans) = materialize_and_observe(
            _find_spans_to_split(keys, load.rows),
            "any(reach >= start)",
            f"any(until < {UNBOUNDED_POSITION})",
        )
        self._old: DataFrame | None = None
        self.changes = (
            self._corrections(has_bounded_spans)
            if has_history
            else as_inserts(self._cut())
        )

    def _within(self, frames: DataFrame) -> DataFrame:
        joined_df = frames.join(
            self._spans.select("stream_id", "start", "until"), "stream_id"
        )
        return joined_df.filter("start <= seq AND seq < until").select(frames.columns)

    def _cut(self) -> DataFrame:
        chunks = self._chunks.join(self._spans, "stream_id").filter(
            f"first_offset <= byte_offset AND byte_offset < until + {MAX_FRAME_BYTES}"
        )
        intact_frames = split_frames(
            chunks.withColumnRenamed("start", "skip_below")
        ).filter("intact")
        typed_frames = intact_frames.select(
            *FRAME_KEY, "frame", header.frame_type().alias("destination")
        )
        return self._within(typed_frames)

    def _cut_again(self) -> DataFrame:
        """Re-split each span's stored and new bytes, aligning its start to the stored frames."""
        load, spans = self._load, self._spans
        self._old = load.stored(FRAMES, spans, f"start - {MAX_FRAME_BYTES}", "until")
        stored_chunks = load.stored(
            CHUNKS, spans, "start - longest", f"until + {MAX_FRAME_BYTES}"
        )
        self._chunks = load.rows.unionByName(stored_chunks)
        self._spans = materialize(_align_to_frame_boundary(spans, self._old, "start"))
        return self._cut()

    def _corrections(self, has_bounded_spans: bool) -> DataFrame:
        """Diff re-split and stored frames, extending spans that don't realign to the stream's end."""
        new_frames = self._cut_again()
        if has_bounded_spans:
            new_frames = materialize(new_frames)
            bounded = self._spans.filter(f"until < {UNBOUNDED_POSITION}")
            misaligned = _align_to_frame_boundary(bounded, self._old, "until").subtract(
                _align_to_frame_boundary(bounded, new_frames, "until")
            )
            if not misaligned.isEmpty():
                aligned = self._spans.join(misaligned, "stream_id", "left_anti")
                unbounded = misaligned.withColumn("until", lit(UNBOUNDED_POSITION))
                self._spans = materialize(aligned.union(unbounded))
                new_frames = self._cut_again()
        return compute_changes(self._within(self._old), new_frames, FRAME_KEY)

    def tails(self, written_changes: DataFrame) -> DataFrame:
        """Return each stream's ``tail_offset`` and ``tail`` after applying ``written_changes``."""
        frames = (
            written_changes
            if self._old is None
            else merge_changes(self._old, written_changes, FRAME_KEY)
        )
        tail_start = expr(
            f"greatest(start, greatest(reach, high) + 1 - {MAX_FRAME_BYTES})"
        )
        tail_spans = self._spans.filter(f"until = {UNBOUNDED_POSITION}").withColumn(
            "start", tail_start
        )
        tail_spans = materialize(_align_to_frame_boundary(tail_spans, frames, "start"))
        carryovers = tail_spans.selectExpr(
            "stream_id", f"(start, X'', NULL)::{CARRYOVER_TYPE} AS carry"
        )
        tail_chunks = self._chunks.join(tail_spans, "stream_id").filter(
            "last_byte >= start"
        )
        tail_chunks = tail_chunks.select(
            "stream_id", "byte_offset", "payload"
        ).distinct()
        updated_df = _split_appended_chunks(carryovers, tail_chunks).filter(
            "carry IS NOT NULL"
        )
        unchanged_df = self._keys.join(tail_spans, "stream_id", "left_anti")
        tail_cols = "stream_id", "carry.tail_offset", "carry.tail"
        return updated_df.select(*tail_cols).union(unchanged_df.select(*tail_cols))
