"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted on Spark.

A byte is encoded as eight binary decisions. Each bit prefix has its own tree, which branches on the
preceding bytes. A node weights the Krichevsky-Trofimov (KT) estimate from its own counts against
the product of its children, by how well each explains the training bits. This averages over all
prunings of the tree, and therefore over all context lengths.

Counts are keyed by n-gram: a long that packs the most recent context byte first, then the older
ones, then the predicted byte. N-grams that share their two most recent context bytes form complete
subtrees, which a single task processes. Byte pairs with a large share of all n-grams are split
further by the third byte. Only the nodes above the subtrees are collected to the driver: at most
255 for each byte and for each byte pair that is split.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, shiftright, when

from phasorlake.llm.texts import flatten_bytes
from phasorlake.plans.groups import map_groups

DEPTH = 4
# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY = 0xFF

_SHARD_DEPTH = 2
_MAX_DEPTH = 6
# Shards holding more than this share of the n-grams are split, so at most 1,024 shards qualify.
_HEAVY_SHARE = 1 / 1024
_SUM_COLUMNS = ("zeros", "ones", "log_children")


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return an n-gram for each byte and end-of-text marker, along with the index of its text."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets) + 1
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    starts = offsets[:-1] + np.arange(len(texts))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    context = symbols
    ngrams[:, 0] = symbols
    for lag in range(depth):
        context = np.roll(context, 1)
        context[starts] = BOUNDARY
        ngrams[:, depth - lag] = context
    return pa.array(ngrams.view("<i8").ravel()), np.repeat(
        np.arange(len(texts)), lengths
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _log_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma(counts[0] + 0.5) + _log_gamma(counts[1] + 0.5)
    return log_numerator - _log_gamma(counts.sum(axis=0) + 1) - math.log(math.pi)


class _Level(NamedTuple):
    """Nodes at one depth, each encoded as a context followed by a byte for the bit prefix."""

    nodes: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray

    def estimates(self) -> np.ndarray:
        """Return each node's KT probabilities of a zero and of a one."""
        return (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)

    def weigh(self) -> tuple[np.ndarray, "_Level", np.ndarray]:
        """Return the weight of each node's KT estimate, the parent level and the parent indices."""
        log_kt = _log_estimate(self.counts)
        log_total = np.logaddexp(log_kt, self.log_children)
        nodes, parents = np.unique(
            self.nodes >> 16 << 8 | self.nodes & 0xFF, return_inverse=True
        )
        *counts, log_children = (
            np.bincount(parents, values, len(nodes))
            for values in (*self.counts, log_total - math.log(2))
        )
        weights = np.exp(-np.logaddexp(0, self.log_children - log_kt))
        return weights, _Level(nodes, np.array(counts), log_children), parents


def _weight_bit_subtrees(rows: pa.Table, depth: int, top_depth: int) -> Iterator[tuple]:
    """Weight the subtrees of complete shards bottom-up, for each of the eight bit positions.

    Yields each n-gram's bit, that bit's partial probability, the shards' contributions to the nodes
    at ``top_depth``, and each n-gram's index into those nodes.
    """
    ngrams = rows["item"].to_numpy()
    counts = rows["trained"].to_numpy()
    for shift in reversed(range(8)):
        bits, prefixes = ngrams >> shift & 1, (0x100 | ngrams & 0xFF) >> shift + 1
        nodes, node_idx = np.unique(ngrams >> 8 << 8 | prefixes, return_inverse=True)
        bit_counts = np.array(
            [
                np.bincount(node_idx, counts * (bits == bit), len(nodes))
                for bit in (0, 1)
            ]
        )
        level = _Level(nodes, bit_counts, _log_estimate(bit_counts))
        probs = level.estimates()[bits, node_idx]
        for _ in range(depth, top_depth, -1):
            kt_probs = level.estimates()[bits, node_idx]
            weights, level, parents = level.weigh()
            probs += weights[node_idx] * (kt_probs - probs)
            node_idx = parents[node_idx]
        yield bits, probs, level, node_idx


def _split_by_top_depth(rows: pa.Table) -> dict[int, pa.Table]:
    """Separate rows by ``top_depth``: 1 for unsplit shards and 2 for split shards."""
    return {
        top_depth: rows.filter(pc.field("top_depth") == top_depth)
        for top_depth in (1, 2)
    }


def _compute_top_sums(rows: pa.Table, _: np.ndarray, depth: int) -> dict:
    levels = [
        (
            np.full(len(level.nodes), top_depth),
            level.nodes,
            *level.counts,
            level.log_children,
        )
        for top_depth, subset in _split_by_top_depth(rows).items()
        for _, _, level, _ in _weight_bit_subtrees(subset, depth, top_depth)
    ]
    return dict(
        zip(["top_depth", "node", *_SUM_COLUMNS], map(np.concatenate, zip(*levels)))
    )


def _sum_levels(*levels: _Level) -> _Level:
    nodes, counts, log_children = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*levels)
    )
    nodes, inverse = np.unique(nodes, return_inverse=True)
    *counts, log_children = (
        np.bincount(inverse, v, len(nodes)) for v in (*counts, log_children)
    )
    return _Level(nodes, np.array(counts), log_children)


def _mix_estimates(
    level: _Level, weights: np.ndarray, parent_mixture: np.ndarray
) -> np.ndarray:
    """Return the weighted bit estimates summed from the root to each node, and the weight left."""
    return np.vstack(
        [
            parent_mixture[:2] + parent_mixture[2] * weights * level.estimates(),
            parent_mixture[2] * (1 - weights),
        ]
    )


def _compute_top_mixtures(sums: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the sorted nodes above the shards and their ``_mix_estimates`` results, by depth."""

    def to_level(table: pa.Table) -> _Level:
        _, nodes, *counts, log_children = (
            column.to_numpy() for column in table.columns
        )
        return _Level(nodes, np.array(counts), log_children)

    unsplit, split = map(to_level, _split_by_top_depth(sums.sort_by("node")).values())
    split_weights, split_parent_level, split_parents = split.weigh()
    first_level = _sum_levels(unsplit, split_parent_level)
    weights, roots, parents = first_level.weigh()
    root_mixture = _mix_estimates(roots, roots.weigh()[0], np.array([[0], [0], [1]]))
    first_mixture = _mix_estimates(first_level, weights, root_mixture[:, parents])
    split_parent_mixture = first_mixture[
        :, np.searchsorted(first_level.nodes, split_parent_level.nodes)[split_parents]
    ]
    return {
        1: (first_level.nodes, first_mixture),
        2: (split.nodes, _mix_estimates(split, split_weights, split_parent_mixture)),
    }


def _compute_shard_log_probabilities(
    rows: pa.Table, _: np.ndarray, depth: int, top: Broadcast
) -> dict:
    log_probs = np.zeros(len(rows))
    for top_depth, subset in _split_by_top_depth(rows).items():
        (nodes, mixture), row_mask = (
            top.value[top_depth],
            rows["top_depth"].to_numpy() == top_depth,
        )
        for bits, probs, level, node_idx in _weight_bit_subtrees(
            subset, depth, top_depth
        ):
            top_idx = np.searchsorted(nodes, level.nodes)[node_idx]
            log_probs[row_mask] += np.log10(
                mixture[bits, top_idx] + mixture[2, top_idx] * probs
            )
    return {
        "item": rows["item"],
        "occurrences": rows["occurrences"],
        "value": log_probs,
    }


def _assign_shards(counts: DataFrame, depth: int) -> DataFrame:
    """Add each n-gram's ``shard``, and the ``top_depth`` directly above that shard's subtrees."""
    pair = shiftright("item", 8 * (depth + 1 - _SHARD_DEPTH))
    if depth == _SHARD_DEPTH:
        return counts.withColumns({"shard": pair, "top_depth": lit(1)})
    shard_sizes = counts.groupBy(pair.alias("pair")).count()
    skewed_shards = shard_sizes.filter(
        col("count") > counts.count() * _HEAVY_SHARE
    ).collect()
    is_split = pair.isin([row.pair for row in skewed_shards])
    triple = shiftright("item", 8 * (depth - _SHARD_DEPTH))
    shard = when(is_split, bitwise_not(triple)).otherwise(pair)
    return counts.withColumns(
        {"shard": shard, "top_depth": when(is_split, 2).otherwise(1)}
    )


def validate_depth(depth: int) -> None:
    """Raise ``ValueError`` unless an n-gram of this depth can be sharded and fits in a long."""
    if not _SHARD_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"the depth must be {_SHARD_DEPTH} to {_MAX_DEPTH} bytes")


def compute_ngram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram ``item``, its ``occurrences`` and its byte's log10 probability ``value``.

    ``counts`` is a materialized table that also holds each n-gram's training count in ``trained``,
    which is 0 for n-grams that are only scored. A task holds at most 256 ** (depth - 1) n-grams at
    a time.
    """
    shards = _assign_shards(counts, depth)
    sums = map_groups(
        shards,
        ["shard"],
        partial(_compute_top_sums, depth=depth),
        "top_depth int, node long, zeros double, ones double, log_children double",
    )
    sums = sums.groupBy("top_depth", "node").sum(*_SUM_COLUMNS).toArrow()
    top = counts.sparkSession.sparkContext.broadcast(_compute_top_mixtures(sums))
    score_shards = partial(_compute_shard_log_probabilities, depth=depth, top=top)
    return map_groups(
        shards, ["shard"], score_shards, "item long, occurrences long, value double"
    )
