"""Partition the pairwise comparisons within a cell into bounded units of work.

An oversized cell is hash-partitioned into blocks, and each pair of blocks gets its own tile. No
task holds more than two blocks of a cell, and every pair of members is still compared exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from phasorlake.llm.joins import join_lookup

TILE_KEYS = ("cell", "tile")


def find_oversized_cells(members: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``cell`` with more than ``block_rows`` members, and its ``size``."""
    return (
        members.groupBy("cell")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_rows)
    )


def _add_tile_columns(
    members: DataFrame, block_rows: int, num_resolved: Column, is_resolved: Column
) -> DataFrame:
    """Assign tiles. A cell's resolved members get blocks that are never paired with each other."""
    unresolved_blocks = coalesce(
        ceil((col("size") - num_resolved) / block_rows), lit(1)
    )
    resolved_blocks = ceil(num_resolved / block_rows)
    node_hash = xxhash64("node")
    total_blocks = unresolved_blocks + resolved_blocks
    block = when(is_resolved, unresolved_blocks + pmod(node_hash, resolved_blocks))
    block = block.otherwise(pmod(node_hash, unresolved_blocks))
    other_block = col("other")
    num_pairings = when(is_resolved, unresolved_blocks).otherwise(total_blocks)
    other_block_ids = when(num_pairings > 0, sequence(lit(0), num_pairings - 1))
    return members.withColumn("other", explode(other_block_ids)).withColumns(
        {
            "tile": least(block, other_block) * total_blocks
            + greatest(block, other_block),
            "side": signum(block - other_block).cast("byte"),
        }
    )


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each ``cell``, ``node`` row once per ``tile`` it belongs to.

    ``side`` is 0 when a block is paired with itself. Otherwise, compare side -1 with side 1.
    """
    with_sizes = join_lookup(
        members, find_oversized_cells(members, block_rows), ["cell"], "node"
    )
    return _add_tile_columns(with_sizes, block_rows, lit(0), lit(False)).drop("size")


def assign_tiles_with_groups(
    members: DataFrame, oversized_cells: DataFrame, block_rows: int
) -> DataFrame:
    """Like ``assign_tiles``, but members may belong to a ``group`` whose internal edges are known.

    In each cell from ``find_oversized_cells``, members of the largest group are paired with all
    other members but not with each other. Two members of any other group may still be paired.
    """
    group_sizes = members.filter("group IS NOT NULL").groupBy("cell", "group").count()
    largest_groups = group_sizes.groupBy("cell").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    with_sizes = join_lookup(
        members, oversized_cells.join(largest_groups, "cell", "left"), ["cell"], "node"
    )
    num_resolved = zeroifnull("largest.count")
    is_resolved = expr("group = largest.group")
    return _add_tile_columns(with_sizes, block_rows, num_resolved, is_resolved).drop(
        "size", "largest"
    )
