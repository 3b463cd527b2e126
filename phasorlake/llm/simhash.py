"""Near-duplicate text detection with SimHash, blocking on per-segment fingerprint popcounts.

The popcounts of its segments map a fingerprint to a point on an integer grid. Flipping a bit moves
the point one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Each fingerprint is replicated to the grid cells within half
the maximum distance, so every matching pair shares a cell, where its Hamming distance is verified.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from phasorlake.llm.graph import build_spanning_forest, with_component
from phasorlake.llm.joins import join_lookup, null_safe_join, make_temp_column_name
from phasorlake.llm.texts import ascii_lower, let, words
from phasorlake.llm.tiles import TILE_KEYS, assign_tiles
from phasorlake.plans.groups import map_groups
from phasorlake.sources.scratch import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_ROWS = 1024

# Number of shingle hashes unpacked into bits at a time.
_VOTE_BATCH_SIZE = 1 << 15
# Estimated cost of shuffling a fingerprint to one cell, measured in comparisons.
_COMPARISONS_PER_ROW = 100


def _majority_bits(lists: pa.Array) -> pa.Array:
    hashes = lists.flatten().to_numpy()
    parent_indices = lists.value_parent_indices().to_numpy()
    votes = np.zeros((len(lists), BITS), np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(offset, offset + _VOTE_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, BITS)
        starts = np.flatnonzero(np.diff(parent_indices[batch], prepend=-1))
        # Sum four 16-bit counters per 64-bit word. No counter can overflow into the next.
        lanes = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), starts)
        votes[parent_indices[batch][starts]] += lanes.view(np.uint16)
    is_set = 2 * votes > lists.value_lengths().to_numpy()[:, None]
    return pa.array(np.packbits(is_set).view(np.int64))


def _compute_fingerprints(
    docs: DataFrame, row_id: Column, text_col: str, shingle_words: int
) -> DataFrame:
    """Return a materialized DataFrame with each row's ``id`` and its fingerprint as ``node``."""

    def hash_shingle(word: Column, index: Column) -> Column:
        next_words = (
            get("words", index + offset) for offset in range(1, shingle_words)
        )
        return xxhash64(concat_ws(" ", word, *next_words))

    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    hashes = transform(F.slice("words", 1, num_shingles), hash_shingle)
    tokenized = docs.select(
        row_id.alias("id"), words(ascii_lower(text_col)).alias("words")
    )
    fingerprint = arrow_udf(_majority_bits, "long")(hashes)
    return materialize(tokenized.select("id", fingerprint.alias("node")))


def _moves(segments: int, radius: int) -> tuple[list[int], set[int]]:
    """Return the stride of each grid axis and the cell id offsets within ``radius`` steps."""
    strides = [(BITS // segments + 1) ** segment for segment in range(segments)]
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    return strides, offsets


def _radius(max_distance: int) -> int:
    return (max_distance + 1) // 2


def choose_segment_count(
    num_fingerprints: int, max_distance: int = MAX_DISTANCE
) -> int:
    """Return the segment count with the lowest estimated cost for this many distinct fingerprints.

    On a fixed grid, false candidates per cell grow linearly with the corpus and comparisons grow
    quadratically. Beyond a few billion fingerprints, a finer grid is worth its larger shuffle.
    """

    def estimate_cost(segments: int) -> float:
        width = BITS // segments
        num_cells = len(_moves(segments, _radius(max_distance))[1])
        collision_prob = (math.comb(2 * width, width) / 4**width) ** segments
        return num_cells * (
            _COMPARISONS_PER_ROW + num_fingerprints * num_cells * collision_prob / 2
        )

    return min((16, 32), key=estimate_cost)


def _nearby_cells(fingerprint: Column, segments: int, radius: int) -> Column:
    """Return the ids of the grid cells within ``radius`` steps of a fingerprint's point."""
    width, (strides, offsets) = BITS // segments, _moves(segments, radius)
    point = lit(0).cast("long")
    for segment, stride in enumerate(strides):
        popcount = bit_count(
            shiftright(fingerprint, segment * width).bitwiseAND((1 << width) - 1)
        )
        point += popcount.cast("long") * stride
    return let(
        point,
        lambda centre: transform(lit(sorted(offsets)), lambda offset: centre + offset),
    )


def _find_verified_links(rows: pa.Table, tiles: np.ndarray, max_distance: int) -> dict:
    """Return a spanning forest of the candidate pairs within ``max_distance``.

    For every lag, each row is compared with the one ``lag`` rows ahead, vectorized across tiles.
    """
    nodes = rows["node"].to_numpy()
    sides = rows["side"].to_numpy()
    src, dst = nodes[:0], nodes[:0]
    left, lag = np.arange(len(nodes)), 1
    tile_ends = np.searchsorted(tiles, tiles, "right")
    while len(left := left[left + lag < tile_ends[left]]):
        distances = np.bitwise_count((nodes[left] ^ nodes[left + lag]).view(np.uint64))
        matches = left[
            (distances <= max_distance) & (sides[left] == -sides[left + lag])
        ]
        if len(matches):
            src = np.append(src, nodes[matches])
            dst = np.append(dst, nodes[matches + lag])
        if len(src) > 2 * len(nodes):
            src, dst = build_spanning_forest(src, dst)
        lag += 1
    return dict(zip("ab", build_spanning_forest(src, dst)))


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting distinct ``node`` fingerprints within ``max_distance``.

    More ``segments`` mean more cells per fingerprint and fewer false candidates per cell. The
    connected components are the same for any count, so it defaults to ``choose_segment_count``.
    """
    if segments is None:
        segments = choose_segment_count(nodes.count(), max_distance)
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    cells = _nearby_cells(col("node"), segments, _radius(max_distance))
    members = assign_tiles(
        nodes.select("node", explode(cells).alias("cell")), block_rows
    )
    verify = partial(_find_verified_links, max_distance=max_distance)
    return map_groups(members, TILE_KEYS, verify, "a long, b long")


def _assign_components(
    fingerprints: DataFrame, max_distance: int, segments: int | None
) -> DataFrame:
    """Add ``component`` and ``component_id`` to ``id``, ``node`` rows; null for singletons."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    nodes = with_component(nodes, link_fingerprints(nodes, max_distance, segments))
    duplicate_groups = nodes.filter("copies > 1 OR component IS NOT NULL").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return join_lookup(fingerprints, duplicate_groups, ["node"], "id")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its component.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces; a shorter
    text is a single shingle. The fingerprint is a long with the bits that are set in more than half
    of the shingles' XXH64 hashes, including repeated shingles.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. Texts without words share fingerprint 0 and are linked like any other. Null ids are
    ignored in the minimum, so ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, col(id_col), text_col, shingle_words)
    return _assign_components(fingerprints, max_distance, segments).select(
        col("id").alias(id_col),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to the one row with the minimum id.

    Null ids sort last. Ties are broken by a hash of the text, and among rows with the same id and
    text an arbitrary one is kept. The columns are unchanged.
    """
    row_id = struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("content"),
    )
    fingerprints = _compute_fingerprints(docs, row_id, text_col, shingle_words)
    duplicates = _assign_components(fingerprints, max_distance, segments).filter(
        "component IS NOT NULL"
    )
    key_col = make_temp_column_name("identity")
    keep_col = make_temp_column_name("stays")
    keep_flags = duplicates.groupBy(col("id").alias(key_col)).agg(
        bool_or(col("id") == col("component_id")).alias(keep_col),
        count("*").alias("rows"),
    )
    keep_flags = materialize(
        keep_flags.filter(~col(keep_col) | (col("rows") > 1)).drop("rows")
    )
    keyed = docs.withColumn(key_col, row_id)
    deduped = null_safe_join(keyed, keep_flags, [key_col], "left_anti")
    if not (tied_keys := keep_flags.filter(keep_col)).isEmpty():
        deduped = deduped.unionByName(
            null_safe_join(
                keyed.dropDuplicates([key_col]), tied_keys, [key_col], "left_semi"
            )
        )
    return deduped.drop(key_col)
