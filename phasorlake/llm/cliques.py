"""Find large near-duplicate groups and the edges that can be inferred without comparing pairs.

A group spans many hot cells. Its members are collected from all of them, so they are compared once
rather than once per cell. Angles obey the triangle inequality: vectors within half the threshold
angle of a centre form a *clique*, and the centres and radii of two cliques often prove that all or
none of their members are linked. Only pairs left unresolved by these bounds are assigned to tiles.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from phasorlake.llm.joins import join_lookup
from phasorlake.llm.texts import let
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.sources.scratch import materialize

_HOT_CELL_KEY = ("cell", "label", "dimensions")
# Centres are chosen from a sample of this size per group. They affect cost, never the edges found.
_SCOUTS, _MAX_CLIQUES = 256, 16
# Part ID for group members that belong to no clique.
_UNASSIGNED_PART = -1
# Exceeds any rounding error in an angle, so the bounds never misclassify a pair.
_MARGIN = 1e-6


class Groups(NamedTuple):
    """The ``members`` of large groups, their inferred edges, and ``tiles`` for the remaining pairs.

    ``members`` maps each ``node`` to its ``group``. ``settled`` holds the inferred edges from ``a``
    to ``b`` and counts the ``links`` of ``a``. Within a ``tile`` of a ``group``, ``side`` -1 must
    be compared with side 1, and side 0 with itself.
    """

    members: DataFrame
    settled: DataFrame
    tiles: DataFrame


def _dot(a: Column | str, b: Column | str) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _angle(a: Column | str, b: Column | str) -> Column:
    return acos(greatest(least(_dot(a, b), lit(1.0)), lit(-1.0)))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda scale: transform(vector, lambda x: x / scale))


def _normalize_vector(vector: Column) -> Column:
    """Scale the vector to unit length, avoiding overflow."""
    doubles = vector.cast("array<double>")
    scaled = _divide_vector(doubles, greatest(array_max(doubles), -array_min(doubles)))
    return let(scaled, lambda vec: _divide_vector(vec, sqrt(_dot(vec, vec))))


def _assign_primary_cells(hashed: DataFrame, hot_cells: DataFrame) -> DataFrame:
    """Assign each ``node`` in a hot cell the largest ``cell`` of any member of its hot cells.

    Even a group's largest cell misses members that fall outside its boundaries. This extra hop
    assigns them to that cell too.
    """

    def get_largest_cell(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.max("home").alias("home"))

    members = hashed.select("node", explode("cells").alias("cell"))
    members = join_lookup(members, hot_cells, ["cell"], "node").filter(
        "size IS NOT NULL"
    )
    members = materialize(
        members.selectExpr("node", "cell", "struct(size, cell) AS home")
    )
    candidates = get_largest_cell(
        members.drop("home").join(get_largest_cell(members, "node"), "node"), "cell"
    )
    return get_largest_cell(
        join_lookup(members, candidates, ["cell"], "node"), "node"
    ).select("node", "home.cell")


def _select_greedy_centres(unit_vectors: np.ndarray, limit: float) -> list[np.ndarray]:
    """Greedily select the centres that cover the most vectors within half the angle ``limit``."""
    centres = []
    while len(unit_vectors) and len(centres) < _MAX_CLIQUES:
        neighbour_masks = [
            unit_vectors @ unit_vectors.T >= math.cos(radius)
            for radius in (limit, limit / 2)
        ]
        means = np.array(
            [
                unit_vectors[mask[mask.sum(axis=1).argmax()]].sum(axis=0)
                for mask in neighbour_masks
            ]
        )
        means /= np.linalg.norm(means, axis=1, keepdims=True)
        covered = means @ unit_vectors.T >= math.cos(limit / 2)
        best = covered.sum(axis=1).argmax()
        if covered[best].sum() < 2:
            break
        centres.append(means[best])
        unit_vectors = unit_vectors[~covered[best]]
    return centres


def _find_centres(scouts: pa.Table, groups: np.ndarray, limit: float) -> dict:
    spans = group_slices(groups)
    unit_vectors = scouts["unit"].to_numpy()
    return {
        "group": scouts["group"].take([span.start for span in spans]),
        "centres": [
            _select_greedy_centres(np.stack(unit_vectors[span]), limit)
            for span in spans
        ],
    }


def _split_into_parts(members: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """Return the members with their assigned ``part`` of the group, and a summary of each part."""
    # Spark applies a rank limit this small in each map task, before the shuffle.
    rank = row_number().over(Window.partitionBy("group").orderBy(xxhash64("node")))
    sample = members.withColumn("rank", rank).filter(col("rank") <= _SCOUTS)
    find_centres = partial(_find_centres, limit=limit)
    centres = map_groups(
        sample, ["group"], find_centres, "group long, centres array<array<double>>"
    )
    centres = materialize(centres)

    def score_centre(centre: Column, part: Column) -> Column:
        return struct(_angle("unit", centre).alias("angle"), part.alias("part"))

    assigned = join_lookup(members, centres, ["group"], "node")
    assigned = assigned.withColumn(
        "nearest", array_min(transform("centres", score_centre))
    )
    is_close = col("nearest.angle") <= limit / 2 - _MARGIN
    part = when(is_close, col("nearest.part")).otherwise(_UNASSIGNED_PART).alias("part")
    assigned = materialize(assigned.select(*members.columns, "nearest.angle", part))
    parts = assigned.groupBy("group", "part").agg(
        count("*").alias("size"),
        F.sum("copies").alias("total"),
        F.min("node").alias("leader"),
        F.max("angle").alias("radius"),
    )
    parts_with_centres = parts.join(centres, "group").withColumn(
        "centre", get("centres", col("part"))
    )
    return assigned, materialize(parts_with_centres.drop("centres"))


def _classify_part_pairs(parts: DataFrame, limit: float, block_rows: int) -> DataFrame:
    """Classify the pairs of parts within each group using their angle bounds.

    For each part, return the representatives (``leaders``) and total row count (``linked``) of the
    parts proven to be linked to it, and the parts that remain unresolved (``open``).
    """
    parts = parts.withColumn("blocks", ceil(col("size") / block_rows))
    other_parts = parts.select("group", struct("*").alias("other"))
    centre_angle = _angle("centre", "other.centre")
    radius_sum = expr("radius + other.radius") + _MARGIN
    are_cliques = (col("part") != _UNASSIGNED_PART) & (
        col("other.part") != _UNASSIGNED_PART
    )
    is_linked = are_cliques & (centre_angle + radius_sum <= limit)
    is_unresolved = ~is_linked & ~(are_cliques & (centre_angle - radius_sum > limit))
    return (
        parts.join(other_parts, "group")
        .groupBy("group", "part", "blocks")
        .agg(
            collect_list(when(is_linked, col("other.leader"))).alias("leaders"),
            F.sum(when(is_linked, col("other.total"))).alias("linked"),
            collect_list(
                when(is_unresolved, struct("other.part", "other.blocks"))
            ).alias("open"),
        )
    )


def build_large_groups(
    hashed: DataFrame, hot_cells: DataFrame, min_cosine: float, block_rows: int
) -> Groups:
    """Build ``Groups`` from ``hot_cells``, a materialized table of ``cell`` and ``size``.

    ``hashed`` holds each ``node``'s ``label``, ``vector``, ``cells`` and the number of ``copies``
    it represents. A tile holds at most two blocks of about ``block_rows`` members.
    """
    limit = math.acos(min_cosine)
    vector_cols = {
        "dimensions": size("vector"),
        "unit": _normalize_vector(col("vector")),
    }
    assigned = hashed.join(
        _assign_primary_cells(hashed, hot_cells), "node"
    ).withColumns(vector_cols)
    assigned = materialize(assigned.select(*_HOT_CELL_KEY, "node", "copies", "unit"))
    group_ids = assigned.groupBy(*_HOT_CELL_KEY).agg(F.min("node").alias("group"))
    members, parts = _split_into_parts(
        join_lookup(assigned, group_ids, _HOT_CELL_KEY, "node").drop(*_HOT_CELL_KEY),
        limit,
    )
    classified = join_lookup(
        members,
        _classify_part_pairs(parts, limit, block_rows),
        ["group", "part"],
        "node",
    )
    inferred_edges = classified.selectExpr(
        "*", "posexplode(leaders) AS (place, b)"
    ).selectExpr("node AS a", "b", "if(place = 0, linked - copies, 0) AS links")
    tiles = (
        classified.selectExpr("*", "explode(open) AS other")
        .selectExpr("*", "explode(sequence(0, other.blocks - 1)) AS block")
        .selectExpr(
            "*",
            "shiftleft(bigint(part), 40) + pmod(xxhash64(node), blocks) AS own",
            "shiftleft(bigint(other.part), 40) + block AS theirs",
        )
        .selectExpr(
            "group",
            "concat_ws(':', least(own, theirs), greatest(own, theirs)) AS tile",
            "tinyint(signum(own - theirs)) AS side",
            *("node", "copies", "unit"),
        )
    )
    return Groups(members.select("node", "group"), inferred_edges, tiles)
