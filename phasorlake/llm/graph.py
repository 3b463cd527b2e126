"""Connected components for near-duplicate graphs of any size and shape."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from phasorlake.llm.joins import join_lookup
from phasorlake.plans.components import find_component_roots
from phasorlake.sources.scratch import materialize

# The graph is contracted until it has at most this many edges, then resolved in a single task.
MAX_EDGES_PER_TASK = 500_000


def _find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        nodes,
        nodes[
            find_component_roots(
                endpoints[: len(src)], endpoints[len(src) :], len(nodes)
            )
        ],
    )


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component's root, preserving connectivity."""
    nodes, roots = _find_roots(src, dst)
    return nodes[nodes != roots], roots[nodes != roots]


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(list(_find_roots(*endpoints)), ["node", "component"])


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("label"))
    labelled = join_lookup(df, lookup, [column], spread_by)
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def find_connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another node.

    Nodes are longs, and a component is identified by one of its nodes. Each round merges every node
    into its representative, which is expected to remove a constant fraction of the nodes of any
    graph, including chains (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, rounds = _deduplicate_edges(edges), []
    while edges.count() > task_links:
        representatives = materialize(
            _find_min_hash_neighbours(edges, seed=len(rounds))
        )
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives, "b"),
                "b",
                representatives,
                "a",
            )
        )
        rounds.append(representatives)
    labels = edges.coalesce(1).mapInArrow(
        _label_local_components, "node long, component long"
    )
    for representatives in reversed(rounds):
        labels = _relabel_nodes(representatives, "component", labels, "node")
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and its minimum ID, ``component_id``, to rows of ``node`` and ``first_id``.

    Both are null for a node without edges.
    """
    components = materialize(
        find_connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = join_lookup(components.drop("first_id"), min_ids, ["component"], "node")
    return nodes.join(labelled, "node", "left")
