"""Near-duplicate embedding detection: lattice LSH candidates, verified by cosine similarity.

Exact duplicates are collapsed first. Only cell ids are shuffled to detect hash collisions, and
vectors are shuffled only for the resulting candidates. Each cell emits link counts and a spanning
forest instead of all its pairs. A pair that shares several cells is assigned to the lowest one, so
it is counted once. Near-duplicates in oversized cells are grouped, and the links within each group
are computed once, separately from the cells.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from phasorlake.llm.cliques import build_large_groups
from phasorlake.llm.graph import with_component
from phasorlake.llm.joins import join_lookup
from phasorlake.llm.lattice import LatticeHash
from phasorlake.llm.tiles import (
    TILE_KEYS,
    find_oversized_cells,
    assign_tiles_with_groups,
)
from phasorlake.plans.components import find_component_roots
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.sources.scratch import materialize

BLOCK_ROWS = 256
# Block size multiplier for groups, whose rows are smaller because they carry no cell arrays.
GROUP_BLOCKS = 8

_LINKS_SCHEMA = "a long, b long, links long"
_HASH_BATCH_SIZE = 1024
# Equal-sized tiles are compared in batches of up to this many array elements.
_MAX_BATCH_ELEMENTS = 1 << 21


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension in float64, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_to_cells(hash_family: LatticeHash) -> Column:
    """Hash ``vector`` to its cell ids. Different labels or dimensions map to different cells."""

    def hash_vectors(vectors: pa.Array, label_hashes: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cells = np.zeros(
            (len(vectors), hash_family.tables * hash_family.probes), np.int64
        )
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for batch in np.array_split(indices, -(-len(indices) // _HASH_BATCH_SIZE)):
                cells[batch] = hash_family.cells(_unit_vectors(vectors.take(batch)))
        cells = np.sort(cells + label_hashes.to_numpy()[:, None])
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        return pa.ListArray.from_arrays(offsets, cells.ravel())

    return arrow_udf(hash_vectors, "array<long>")("vector", xxhash64("label"))


def _shares_earlier_cell(earlier_cells: pa.Array, size: int) -> np.ndarray:
    """Return a mask of the row pairs that share a lower cell id, for each tile of ``size`` rows."""
    rows = earlier_cells.value_parent_indices().to_numpy()
    tiles = rows // size
    cells = earlier_cells.flatten().to_numpy()
    order = np.lexsort((cells, tiles))
    rows = rows[order]
    tiles = tiles[order]
    cells = cells[order]
    ranks = np.cumsum(np.diff(cells, prepend=0) != 0)
    ranks -= ranks[np.searchsorted(tiles, tiles)]
    incidence = np.zeros(
        (len(earlier_cells) // size, size, ranks.max(initial=0) + 1), np.float32
    )
    incidence[tiles, rows % size, ranks] = 1
    return incidence @ incidence.transpose(0, 2, 1) > 0


def _owned_links(rows: pa.RecordBatch, size: int, min_cosine: float) -> np.ndarray:
    """Return a mask of the linked row pairs in each tile of ``size`` rows.

    Pairs that share a group or an earlier cell are excluded because they are counted there.
    """
    normalised = _unit_vectors(rows["vector"]).reshape(len(rows) // size, size, -1)
    sides, groups = (
        rows[name].to_numpy().reshape(-1, size) for name in ("side", "group")
    )
    linked = np.triu(normalised @ normalised.transpose(0, 2, 1) >= min_cosine, 1)
    linked &= groups[:, :, None] != groups[:, None, :]
    return (
        linked
        & (sides[:, :, None] == -sides[:, None, :])
        & ~_shares_earlier_cell(rows["earlier"], size)
    )


def _compare_tiles(
    table: pa.Table, tiles: np.ndarray, min_cosine: float, cells: int
) -> dict:
    """Return each linked node's component root and link count per tile, weighted by ``copies``."""
    rows = table.to_batches()[0]
    sizes = np.bincount(tiles)
    copies = rows["copies"].to_numpy()
    counts = np.zeros(len(rows))
    roots = np.arange(len(rows))
    shapes = np.stack([sizes[tiles], rows["dimensions"].to_numpy()], axis=1)
    for size, dimensions in np.unique(shapes, axis=0):
        indices = np.flatnonzero((shapes == (size, dimensions)).all(axis=1))
        batch_size = size * max(_MAX_BATCH_ELEMENTS // (size * size * cells), 1)
        for batch in (
            indices[i : i + batch_size] for i in range(0, len(indices), batch_size)
        ):
            tile, a, b = np.nonzero(_owned_links(rows.take(batch), size, min_cosine))
            a, b = tile * size + a, tile * size + b
            for src, dst in ((a, b), (b, a)):
                counts[batch] += np.bincount(src, copies[batch][dst], len(batch))
            roots[batch] = batch[find_component_roots(a, b, len(batch))]
    nodes, mask = rows["node"].to_numpy(), counts > 0
    return {
        "a": nodes[mask],
        "b": nodes[roots[mask]],
        "links": counts[mask].astype(np.int64),
    }


def _compare_group_tiles(table: pa.Table, tiles: np.ndarray, min_cosine: float) -> dict:
    """Compare the tiles of large groups in row chunks, with output as in ``_compare_tiles``."""
    sides, nodes, copies = (
        table[name].to_numpy() for name in ("side", "node", "copies")
    )
    counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for tile in group_slices(tiles):
        normalised = _unit_vectors(table["unit"][tile].combine_chunks())
        offset = tile.start
        left = np.flatnonzero(sides[tile] <= 0)
        right = np.flatnonzero(sides[tile] >= 0)
        forest = np.arange(len(normalised))
        num_chunks = len(left) * len(right) // _MAX_BATCH_ELEMENTS + 1
        for chunk in np.array_split(left, num_chunks):
            linked = normalised[chunk] @ normalised[right].T >= min_cosine
            linked &= (sides[offset] != 0) | (chunk[:, None] < right)
            counts[offset + chunk] += linked @ copies[offset + right].astype(float)
            counts[offset + right] += copies[offset + chunk].astype(float) @ linked
            a, b = np.nonzero(linked & (forest[chunk, None] != forest[right]))
            forest = find_component_roots(
                forest[chunk[a]], forest[right[b]], len(normalised)
            )[forest]
        roots[tile] = offset + forest
    mask = counts > 0
    return {
        "a": nodes[mask],
        "b": nodes[roots[mask]],
        "links": counts[mask].astype(np.int64),
    }


def _find_cross_group_links(
    nodes: DataFrame,
    oversized_cells: DataFrame,
    cells: int,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Find links between nodes that are not in the same ``group``."""
    members = nodes.select("node", "group", explode("cells").alias("cell"))
    members = assign_tiles_with_groups(members, oversized_cells, block_rows)
    group = coalesce("group", "node")
    tile_window = Window.partitionBy(*TILE_KEYS)
    has_multiple_groups = F.min(group).over(tile_window) != F.max(group).over(
        tile_window
    )
    members = members.withColumn("is_mixed", has_multiple_groups).filter("is_mixed")
    candidates = members.join(nodes.drop("group"), "node").select(
        *TILE_KEYS,
        "label",
        F.size("vector").alias("dimensions"),
        "side",
        "node",
        group.alias("group"),
        "copies",
        "vector",
        F.filter("cells", lambda other: other < col("cell")).alias("earlier"),
    )
    compare = partial(_compare_tiles, min_cosine=min_cosine, cells=cells)
    return map_groups(
        candidates, [*TILE_KEYS, "label", "dimensions"], compare, _LINKS_SCHEMA
    )


def _find_links(
    nodes: DataFrame, hash_family: LatticeHash, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return edges from node ``a`` to ``b``. Summing ``links`` by ``a`` gives its link count."""
    exploded_cells = explode("cells").alias("cell")
    oversized_cells = materialize(
        find_oversized_cells(nodes.select(exploded_cells), block_rows)
    )
    link_args = (
        oversized_cells,
        hash_family.tables * hash_family.probes,
        min_cosine,
        block_rows,
    )
    if oversized_cells.isEmpty():
        ungrouped = nodes.withColumn("group", lit(None).cast("long"))
        return materialize(_find_cross_group_links(ungrouped, *link_args))
    groups = build_large_groups(
        nodes, oversized_cells, min_cosine, GROUP_BLOCKS * block_rows
    )
    compare = partial(_compare_group_tiles, min_cosine=min_cosine)
    intra_group = map_groups(
        groups.tiles, ["group", "tile"], compare, _LINKS_SCHEMA
    ).union(groups.settled)
    cross_group = _find_cross_group_links(
        nodes.join(groups.members, "node", "left"), *link_args
    )
    return materialize(cross_group.union(intra_group))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    min_cosine: float = 0.98,
    recall: float = 0.9999,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and flag the rows to keep.

    Returns each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component)
    and ``kept``.

    Two rows are linked if their labels are equal and their cosine similarity is at least
    ``min_cosine``. There are no false positives. A pair at the threshold is found with probability
    ``recall``, closer pairs with higher probability, and exact duplicates always. Without a
    ``label_col`` all rows are compared.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions never link. Duplicate rows link to each
    other and get the same result. A null id never identifies a component and is never kept.
    """
    label = col(label_col) if label_col else lit(0)
    vector = col(vector_col)
    # 128-bit hash of (label, vector), used as the key to join results back to the input rows.
    digest = struct(*(xxhash64(lit(seed), "label", "vector") for seed in range(2)))
    rows = vectors.select(
        col(id_col).alias("id"), label.alias("label"), vector.alias("vector")
    )
    is_valid = col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    hash_family = LatticeHash.for_recall(min_cosine, recall, rows.count())
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"cells": _hash_to_cells(hash_family), "digest": digest})
        .withColumn("node", monotonically_increasing_id())
    )
    links = _find_links(nodes, hash_family, min_cosine, block_rows)
    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = (
        with_component(nodes, links)
        .join(link_counts, "node", "left")
        .fillna({"links": 0})
    )
    components = components.select(
        "digest",
        (col("links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    keyed_rows = rows.select("id", when(is_valid, digest).alias("digest"))
    component_id = coalesce("component_id", "id")
    return join_lookup(
        keyed_rows, components.filter("n_links > 0"), ["digest"], "id"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )
