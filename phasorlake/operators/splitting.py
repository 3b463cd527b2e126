"""Split byte streams into frames, in parallel even within a single stream.

Parsing is inherently sequential: starting at the first byte of a contiguous run, consume an intact
frame if one starts at the current offset and ends within the run, and otherwise skip a byte. A
segment's entry offset therefore depends on all preceding bytes. Three steps remove that dependency
while keeping the result exact:

1. Each segment whose last run crosses its boundary computes a transition that maps every possible
   entry offset to an exit offset. This nearly always reduces to a single exit offset.
2. These transitions, one small row per segment, are chained along each stream.
3. Each segment is split starting at its entry offset, which is now known.

Steps 1 and 3 reuse the same shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from phasorlake.functions.checksum import check_span_crcs
from phasorlake.functions.header import MAX_FRAME_BYTES, MIN_FRAME_BYTES, SYNC
from phasorlake.operators.runs import (
    SEGMENT_KEY,
    Runs,
    segment_window,
    slice_into_segments,
    remove_overlaps,
)
from phasorlake.plans.groups import map_sorted_groups

SEGMENT_BYTES = 2 << 20

# A segment emits the rows that start before its last LOOKAHEAD bytes. The lookahead covers the
# longest row plus the longest frame that could start inside it.
LOOKAHEAD = 2 * MAX_FRAME_BYTES

SPLIT_FRAMES_SCHEMA = "stream_id string, seq bigint, intact boolean, frame binary"
_TRANSITIONS_SCHEMA = (
    "stream_id string, segment bigint, run_start bigint, "
    "passage struct<border: bigint, up_to: array<bigint>, exits: array<bigint>, barrier: bigint>"
)


class _BoundaryTransition(NamedTuple):
    """Mapping from an entry offset to the offset of the first row at or after ``border``.

    An entry offset up to ``up_to[i]`` maps to ``exits[i]``. For later entry offsets no frame starts
    before the boundary, so bytes are skipped in maximum-length rows until ``barrier``: the start of
    the next frame, or the end of the run.
    """

    border: int
    up_to: list[int]
    exits: list[int]
    barrier: int

    def exit_from(self, entry_offset: int) -> int:
        idx = bisect_left(self.up_to, entry_offset)
        if idx < len(self.up_to):
            return self.exits[idx]
        if entry_offset >= self.border:
            return entry_offset
        return min(
            self.border + (entry_offset - self.border) % MAX_FRAME_BYTES, self.barrier
        )


def _find_valid_frame_spans(
    data: bytes, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of every intact frame contained in a run, including overlaps."""
    octets = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(octets[: 1 - MIN_FRAME_BYTES] == SYNC)
    ends = starts + (octets[starts + 2].astype(np.int64) << 8 | octets[starts + 3])
    limits = run_ends[np.searchsorted(run_ends, starts, "right")]
    is_valid = (ends - starts >= MIN_FRAME_BYTES) & (ends <= limits)
    if is_valid.any():
        is_valid[is_valid] = check_span_crcs(data, starts[is_valid], ends[is_valid])
    return starts[is_valid], ends[is_valid]


def _compute_transition(
    data: bytes, base_offset: int, border: int
) -> _BoundaryTransition:
    """Compute the transition for every possible entry into ``data``, located at ``base_offset``."""
    starts, ends = (
        (offsets + base_offset).tolist()
        for offsets in _find_valid_frame_spans(data, np.array([len(data)]))
    )
    count = bisect_left(starts, border)
    transition = _BoundaryTransition(
        border, starts[:count], [0] * count, [*starts, base_offset + len(data)][count]
    )
    for idx in reversed(range(count)):
        transition.exits[idx] = transition.exit_from(ends[idx])
    last_idx = min(bisect_left(starts, base_offset + MAX_FRAME_BYTES), count - 1)
    change_points = [
        i
        for i in range(last_idx + 1)
        if i == last_idx or transition.exits[i] != transition.exits[i + 1]
    ]
    return transition._replace(
        up_to=[starts[i] for i in change_points],
        exits=[transition.exits[i] for i in change_points],
    )


def _compute_run_transition(
    data: bytes, start: int, border: int
) -> _BoundaryTransition:
    """Compute a run's transition, using only its tail if all entries there share one exit."""
    tail_start = border - LOOKAHEAD
    if tail_start > start:
        transition = _compute_transition(data[tail_start - start :], tail_start, border)
        if (
            len(transition.up_to) == 1
            and transition.up_to[0] >= tail_start + MAX_FRAME_BYTES
        ):
            return transition
    return _compute_transition(data, start, border)


def _compute_segment_transitions(pieces: pa.Table, segments: np.ndarray) -> dict:
    """Compute the transition of every run that crosses its segment's boundary."""
    runs = Runs.of(pieces, segments)
    borders = pieces["border"].to_numpy()[runs.rows]
    crosses_border = (runs.starts < borders) & (
        borders < runs.starts + np.diff(runs.bounds)
    )
    crossing_runs = runs.sliced(runs.bounds).filter(crosses_border).to_pylist()
    starts = runs.starts[crosses_border].tolist()
    return {
        **{key: pieces[key].take(runs.rows[crosses_border]) for key in SEGMENT_KEY},
        "run_start": starts,
        "passage": list(
            map(
                _compute_run_transition,
                crossing_runs,
                starts,
                borders[crosses_border].tolist(),
            )
        ),
    }


def _chain_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply sorted transitions in sequence, yielding the next segment's ``entry`` for each."""
    next_segment_key, entry_offset = None, None
    for batch in batches:
        entry_offsets = []
        for stream_id, segment, run_start, transition in zip(
            *batch.to_pydict().values()
        ):
            first_row_offset = (
                max(entry_offset, run_start)
                if next_segment_key == (stream_id, segment)
                else run_start
            )
            entry_offset = _BoundaryTransition(**transition).exit_from(first_row_offset)
            next_segment_key = (stream_id, segment + 1)
            entry_offsets.append(entry_offset)
        yield batch.select(SEGMENT_KEY).append_column(
            "entry", pa.array(entry_offsets, pa.int64())
        )


def _compute_entry_offsets(pieces: DataFrame) -> DataFrame:
    """Return the first row's offset for each segment that continues a run from the previous one."""
    full_segment_window = segment_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_border = F.max(expr("start < border AND border <= end")).over(
        full_segment_window
    )
    candidates = remove_overlaps(pieces.withColumn("reaches_border", reaches_border))
    return (
        map_sorted_groups(
            candidates.filter("reaches_border"),
            SEGMENT_KEY,
            _compute_segment_transitions,
            _TRANSITIONS_SCHEMA,
        )
        .repartition("stream_id")
        .sortWithinPartitions(*SEGMENT_KEY)
        .mapInArrow(
            _chain_transitions, "stream_id string, segment bigint, entry bigint"
        )
        .withColumn("segment", col("segment") + 1)
    )


def _non_overlapping_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping frames from left to right."""
    overlaps_earlier = starts < np.append(0, np.maximum.accumulate(ends))[:-1]
    selected, last_selected_end = ~overlaps_earlier, 0
    for idx in np.flatnonzero(overlaps_earlier):
        if selected[idx - 1]:
            last_selected_end = ends[idx - 1]
        selected[idx] = starts[idx] >= last_selected_end
    return selected


def split_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the frames parsed from a single run."""
    starts, ends = _find_valid_frame_spans(data, np.array([len(data)]))
    selected = _non_overlapping_mask(starts, ends)
    return starts[selected], ends[selected]


def find_incomplete_frame_start(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> int:
    """Return the offset of a run's first skipped byte that could start a frame given more data."""
    octets = np.frombuffer(data[1 - MAX_FRAME_BYTES :] + b"\xff" * 3, np.uint8)
    sync_offsets = np.flatnonzero(octets == SYNC)
    sizes = octets[sync_offsets + 2].astype(np.int64) << 8 | octets[sync_offsets + 3]
    sync_offsets += len(data) + 3 - len(octets)
    is_skipped = (
        np.append(0, ends)[np.searchsorted(starts, sync_offsets, "right")]
        <= sync_offsets
    )
    return int(
        sync_offsets[is_skipped & (sync_offsets + sizes > len(data))].min(
            initial=len(data)
        )
    )


def _split_segments(pieces: pa.Table, segments: np.ndarray) -> dict:
    """Return the rows that start between each segment's entry offset and its boundary."""
    runs = Runs.of(pieces, segments)
    run_ends = runs.bounds[1:]
    offset_deltas = runs.starts - runs.bounds[:-1]
    entry_offsets, borders = (
        np.clip(
            pieces[name].to_numpy()[runs.rows] - offset_deltas,
            runs.bounds[:-1],
            run_ends,
        )
        for name in ("entry", "border")
    )
    starts, ends = _find_valid_frame_spans(runs.data, run_ends)
    selected = starts >= entry_offsets[np.searchsorted(run_ends, starts, "right")]
    selected[selected] = _non_overlapping_mask(starts[selected], ends[selected])

    is_split_point = np.zeros(len(runs.data) + 1, bool)
    is_split_point[
        np.concatenate([runs.bounds, entry_offsets, starts[selected], ends[selected]])
    ] = True
    bounds = np.flatnonzero(is_split_point)
    for idx in np.flatnonzero(np.diff(bounds) > MAX_FRAME_BYTES):
        is_split_point[bounds[idx] : bounds[idx + 1] : MAX_FRAME_BYTES] = True

    bounds = np.flatnonzero(is_split_point)
    row_starts = bounds[:-1]
    run_ids = np.searchsorted(run_ends, row_starts, "right")
    in_segment = (entry_offsets[run_ids] <= row_starts) & (
        row_starts < borders[run_ids]
    )
    return {
        "stream_id": pieces["stream_id"].take(runs.rows[run_ids[in_segment]]),
        "seq": (row_starts + offset_deltas[run_ids])[in_segment],
        "intact": np.isin(row_starts[in_segment], starts[selected], kind="table"),
        "frame": runs.sliced(bounds).filter(in_segment),
    }


def split_frames(chunks: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Split each stream's chunks into frames, resynchronizing after noise and corruption.

    Returns ``stream_id``, ``seq`` (the byte offset), ``intact`` and ``frame``. Skipped bytes become
    non-intact rows of at most 65,535 bytes, so every input byte appears in exactly one row.
    ``segment_bytes`` limits how many bytes a task holds at once and does not affect the result.
    """
    if segment_bytes < MAX_FRAME_BYTES:
        raise ValueError(
            f"a segment must hold the longest frame, {MAX_FRAME_BYTES} bytes"
        )
    pieces = (
        slice_into_segments(chunks, segment_bytes, LOOKAHEAD)
        .repartition(*SEGMENT_KEY)
        .withColumn("border", (col("segment") + 1) * segment_bytes - LOOKAHEAD)
    )
    # A shuffle hash join on the segment key lets both passes reuse the same shuffle output.
    entry_offsets = _compute_entry_offsets(pieces).hint("shuffle_hash")
    joined = pieces.join(entry_offsets, SEGMENT_KEY, "left")
    deduplicated = remove_overlaps(
        joined.withColumn("entry", coalesce("entry", "start"))
    )
    return map_sorted_groups(
        deduplicated, SEGMENT_KEY, _split_segments, SPLIT_FRAMES_SCHEMA
    )
