"""Connected components of graphs whose nodes are (second, PMU) pairs.

A node is a struct of ``second`` (Unix seconds) and ``pmu_id``; a link joins nodes ``a`` and ``b``.
Each component is identified by its smallest node. Links follow the grid's lines, so the number of
links in a bounded time range is limited by the registry, regardless of the size of the archive.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, shiftright, struct

from phasorlake.plans.groups import map_groups
from phasorlake.sources.scratch import materialize

_NODE_TYPE = "struct<second: bigint, pmu_id: bigint>"
# Each pass merges 2 ** 8 time buckets from the previous pass.
_BITS_PER_PASS = 8
# Makes every representable timestamp's second positive, so all buckets eventually merge into one.
_SECOND_OFFSET = 1 << 44


def make_node(second: Column | str = "second", pmu_id: str = "pmu_id") -> Column:
    """Build the node struct for a PMU at a given second."""
    second = col(second) if isinstance(second, str) else second
    return struct(second.alias("second"), col(pmu_id).alias("pmu_id"))


def factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pairs as integers in sort order; return the codes and one row index per code."""
    codes = (
        pd.DataFrame({"first": first, "second": second})
        .groupby(["first", "second"])
        .ngroup()
    )
    row_indices = np.empty(codes.max() + 1, np.int64)
    row_indices[codes] = np.arange(len(codes))
    return codes.to_numpy(), row_indices


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components(links: pa.Table, _: np.ndarray) -> dict:
    nodes = pa.concat_arrays(
        [links[node_col].combine_chunks() for node_col in ("a", "b")]
    )
    node_ids, row_indices = factorize_pairs(
        *(field.to_numpy() for field in nodes.flatten())
    )
    roots = find_component_roots(*node_ids.reshape(2, -1), len(row_indices))
    is_non_root = roots != np.arange(len(row_indices))
    return {
        "node": nodes.take(row_indices[is_non_root]),
        "root": nodes.take(row_indices[roots[is_non_root]]),
    }


def _time_bucket(node_col: str, bits: int) -> Column:
    return shiftright(col(f"{node_col}.second") + _SECOND_OFFSET, bits)


def _find_roots_per_bucket(links: DataFrame, bits: int) -> DataFrame:
    bucketed_links = links.select(
        col("a").cast(_NODE_TYPE),
        col("b").cast(_NODE_TYPE),
        _time_bucket("a", bits).alias("stretch"),
    )
    return map_groups(
        bucketed_links,
        ["stretch"],
        _label_components,
        f"node {_NODE_TYPE}, root {_NODE_TYPE}",
    )


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)


def with_component_per_second(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` to (``second``, ``pmu_id``) rows, given links within a single second."""
    return _replace_with_root(
        nodes.withColumn("component", make_node()),
        "component",
        _find_roots_per_bucket(links, 0),
    )


def with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` to (``second``, ``pmu_id``) rows, given links between nearby seconds.

    A component may span years. Each pass contracts the components within each time bucket and
    forwards only cross-bucket links to the next pass, whose buckets are 256 times as wide. No task
    has to hold an entire component, and six passes cover any time span.
    """
    nodes = nodes.withColumn("component", make_node())
    bits = 0
    while True:
        links = materialize(links)
        bits = bits + _BITS_PER_PASS
        in_same_bucket = _time_bucket("a", bits) == _time_bucket("b", bits)
        roots = _find_roots_per_bucket(links.where(in_same_bucket), bits)
        cross_bucket_links = links.where(~in_same_bucket)
        if cross_bucket_links.isEmpty():
            return _replace_with_root(nodes, "component", roots)
        roots = materialize(roots)
        nodes = _replace_with_root(nodes, "component", roots)
        links = _replace_with_root(
            _replace_with_root(cross_bucket_links, "a", roots), "b", roots
        ).distinct()
