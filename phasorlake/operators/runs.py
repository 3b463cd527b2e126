"""Chunk reassembly. A *run* is a maximal contiguous byte range of a stream.

Chunks may be duplicated, overlapping or out of order. Where they overlap, the lower ``byte_offset``
takes precedence. Streams are reassembled in fixed-size segments, never as a whole.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, sequence

from phasorlake.functions import clock, wire
from phasorlake.plans.copies import deduplicate_within_batches
from phasorlake.plans.groups import map_sorted_groups

SEGMENT_KEY = ["stream_id", "segment"]


class Runs(NamedTuple):
    """The runs of one or more segments, concatenated in ``data``.

    Run i is ``data[bounds[i]:bounds[i + 1]]``. It begins with the fragment in row ``rows[i]``, at
    stream offset ``starts[i]``.
    """

    rows: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: bytes

    @classmethod
    def of(cls, fragments: pa.Table, segment_ids: np.ndarray) -> "Runs":
        """Merge the contiguous fragments of complete segments from ``remove_overlaps``."""
        starts = fragments["start"].to_numpy()
        ends = fragments["end"].to_numpy()
        is_run_boundary = (starts[1:] != ends[:-1]) | (
            segment_ids[1:] != segment_ids[:-1]
        )
        start_rows = np.flatnonzero(np.append(True, is_run_boundary))
        bounds = np.append(0, np.cumsum(np.add.reduceat(ends - starts, start_rows)))
        return cls(
            start_rows,
            starts[start_rows],
            bounds,
            b"".join(fragments["payload"].to_numpy()),
        )

    def sliced(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def segment_window() -> WindowSpec:
    """Return a window over each segment's fragments, ordered by precedence."""
    return Window.partitionBy(*SEGMENT_KEY).orderBy("byte_offset")


def slice_into_segments(
    chunks: DataFrame, segment_bytes: int, overlap_bytes: int = 0
) -> DataFrame:
    """Split chunks into fragments from ``start`` to ``end``, each within one ``segment``.

    Segment k ends at ``(k + 1) * segment_bytes`` and shares its first ``overlap_bytes`` bytes with
    the previous segment. If chunks have a ``skip_below`` column, bytes before that offset are
    dropped.
    """
    start = (
        "greatest(byte_offset, skip_below)"
        if "skip_below" in chunks.columns
        else "byte_offset"
    )
    end = "byte_offset + length(payload)"
    segments = sequence(
        clock.floor_div(expr(start), segment_bytes),
        clock.floor_div(expr(f"{end} - 1 + {overlap_bytes}"), segment_bytes),
    )
    bounds = wire.columns(
        start=f"greatest({start}, segment * {segment_bytes} - {overlap_bytes})",
        end=f"least({end}, (segment + 1) * {segment_bytes})",
    )
    payload_cols = wire.columns(
        payload=wire.field("payload", "int(start - byte_offset)", "int(end - start)")
    )
    return (
        deduplicate_within_batches(
            chunks.filter(f"{start} < {end}"), "stream_id", "byte_offset"
        )
        .withColumn("segment", explode(segments))
        .select("*", *bounds)
        .select(*SEGMENT_KEY, "byte_offset", "start", "end", *payload_cols)
    )


def remove_overlaps(fragments: DataFrame) -> DataFrame:
    """Partition fragments by segment, sort them, and trim overlaps so each byte appears once."""
    preceding_window = segment_window().rowsBetween(Window.unboundedPreceding, -1)
    trimmed_payload = wire.field(
        "payload", "int(new_from - start)", "int(end - new_from)"
    )
    return (
        fragments.withColumn(
            "new_from", greatest("start", F.max("end").over(preceding_window))
        )
        .filter("new_from < end")
        .withColumns({"start": col("new_from"), "payload": expr(trimmed_payload)})
        .drop("new_from")
        .sortWithinPartitions(*SEGMENT_KEY, "byte_offset")
    )


def assemble_runs(chunks: DataFrame, segment_bytes: int) -> DataFrame:
    """Reassemble chunks into contiguous runs, split at multiples of ``segment_bytes``."""

    def merge_fragments(fragments: pa.Table, segment_ids: np.ndarray) -> dict:
        runs = Runs.of(fragments, segment_ids)
        return {
            "stream_id": fragments["stream_id"].take(runs.rows),
            "byte_offset": runs.starts,
            "payload": runs.sliced(runs.bounds),
        }

    fragments = remove_overlaps(slice_into_segments(chunks, segment_bytes))
    return map_sorted_groups(
        fragments,
        SEGMENT_KEY,
        merge_fragments,
        "stream_id string, byte_offset bigint, payload binary",
    )
