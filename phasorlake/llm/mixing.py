"""Mix sources to target weights with hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash (``draw``). A source reaches its target with full
passes over its documents, plus the documents whose hash is below a threshold. The threshold comes
from a histogram of sizes by source and hash bucket, refining only the bucket in which the budget is
exhausted. Because the hashes are deterministic, mixes are nested: the mix for a larger budget is a
superset of the mix for a smaller one.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from phasorlake.llm.joins import join_lookup, null_safe_join
from phasorlake.llm.texts import word_count
from phasorlake.sources.scratch import materialize

MAX_PASSES = 3

_DRAW_BITS = 60
_BUCKET_BITS = 12


def draw(id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> Column:
    """Return a deterministic sampling hash. Rows with the same id and text are sampled together."""
    return shiftrightunsigned(xxhash64(lit(seed), id_col, text_col), 64 - _DRAW_BITS)


def measure(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Materialize each row's id, ``source``, ``size`` and ``draw`` so that planning reads no text.

    The size defaults to the word count. Null or negative sizes are treated as 0.
    """
    size = word_count(text_col) if size is None else greatest(size.cast("long"), lit(0))
    return materialize(
        docs.select(
            id_col,
            col(source_col).alias("source"),
            size.alias("size"),
            draw(id_col, text_col, seed).alias("draw"),
        )
    )


def assign_cyclic_weights(sizes_df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are sorted in code point order, with nulls last.
    """
    order = asc_nulls_last("source")
    sources_df = sizes_df.select("source").distinct().repartitionByRange(order)
    sources_df = materialize(sources_df.withColumn("range", spark_partition_id()))
    counts = dict(sources_df.groupBy("range").count().collect())
    partition_sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    partition_offset = get(lit(list(accumulate(partition_sizes, initial=0))), "range")
    rank = (
        partition_offset
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in cycle]), (rank % len(cycle)).cast("int")
    )
    return sources_df.select("source", weight.alias("weight"))


def _solve_size_per_weight(
    sources_df: DataFrame, budget: float, max_passes: int
) -> float:
    """Solve for the size per unit weight, redistributing excess from capped to uncapped sources."""
    max_size = col("source_size") * max_passes
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = max_size <= col("weight") * scale
        num_capped, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(scale, (budget - (capped_size or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _build_histogram(sizes_df: DataFrame, bits: int) -> DataFrame:
    bucket = shiftright("draw", _DRAW_BITS - bits).alias("bucket")
    return sizes_df.groupBy("source", bucket).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("least"),
        F.max("draw").alias("most"),
    )


def _find_boundary_buckets(
    histogram_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Narrow each boundary to the first sub-bucket whose cumulative size exceeds ``wanted``."""
    buckets_df = null_safe_join(
        histogram_df.withColumn("parent", shiftright("bucket", _BUCKET_BITS)),
        boundaries_df.withColumnRenamed("bucket", "parent").drop(
            "held", "least", "most"
        ),
        ["source", "parent"],
    )
    running_total = F.sum("held").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    buckets_df = buckets_df.withColumn(
        "wanted", col("wanted") - (running_total - col("held"))
    )
    return materialize(
        buckets_df.filter("wanted >= 0 AND wanted < held").drop("parent")
    )


def plan_mix(
    sizes_df: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Build a sampling plan with one row per ``source`` and ``share``.

    Each row holds ``source_size``, ``target``, ``passes`` and ``threshold``.

    Each share sets a budget as a fraction of the total size. The budget is split across sources by
    ``weight``, capped at ``max_passes`` times each source's size; any excess is redistributed to
    the others by weight. Null is treated as a regular source, and sources without a positive weight
    get nothing. A source misses its target by at most half the size of the document at its
    threshold.
    """
    histogram_df = materialize(_build_histogram(sizes_df, _BUCKET_BITS))
    sources_df = null_safe_join(
        histogram_df.groupBy("source").agg(F.sum("held").alias("source_size")),
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    sources_df = materialize(
        sources_df.withColumn("weight", greatest("weight", lit(0.0)))
    )
    total = sources_df.agg(F.sum("source_size")).first()[0] or 0
    targets = [
        struct(
            lit(float(share)).alias("share"),
            least(
                col("weight")
                * _solve_size_per_weight(sources_df, share * total, max_passes),
                col("source_size") * max_passes,
            ).alias("target"),
        )
        for share in set(shares)
    ]
    plan_df = sources_df.select(
        "source", "source_size", inline(array(*targets))
    ).withColumn("passes", coalesce(floor(try_divide("target", "source_size")), lit(0)))
    remainder = (col("target") - col("passes") * col("source_size")).alias("wanted")
    boundaries_df = plan_df.select(
        "source", "share", remainder, lit(0).alias("bucket")
    ).filter("wanted > 0")
    boundaries_df = _find_boundary_buckets(histogram_df, boundaries_df)
    bits = _BUCKET_BITS
    while not boundaries_df.filter("least < most").isEmpty():
        bucketed_df = sizes_df.withColumn(
            "bucket", shiftright("draw", _DRAW_BITS - bits)
        )
        candidates_df = null_safe_join(
            bucketed_df, boundaries_df, ["source", "bucket"], "left_semi"
        )
        bits += _BUCKET_BITS
        boundaries_df = _find_boundary_buckets(
            _build_histogram(candidates_df.drop("bucket"), bits), boundaries_df
        )
    threshold = col("least") + (2 * col("wanted") >= col("held")).cast("long")
    thresholds_df = boundaries_df.select(
        "source", "share", threshold.alias("threshold")
    )
    return null_safe_join(plan_df, thresholds_df, ["source", "share"], "left").fillna(
        {"threshold": 0}
    )


def with_copy_counts(
    df: DataFrame, plan_df: DataFrame, share: float = 1.0
) -> DataFrame:
    """Join the plan for ``share`` to rows with ``source`` and ``draw``, and compute ``copies``."""
    joined_df = join_lookup(
        df, plan_df.filter(col("share") == share), ["source"], "draw"
    )
    is_sampled = col("draw") < col("threshold")
    return joined_df.withColumn(
        "copies", (col("passes") + is_sampled.cast("long")).cast("int")
    )


def apply_mix(
    docs: DataFrame,
    plan_df: DataFrame,
    share: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as the plan specifies, with its columns unchanged.

    The arguments must match those passed to ``measure``. Null and empty texts have size 0 and are
    sampled like any other; a source containing only such texts is excluded.
    """
    df = docs.select(
        struct("*").alias("row"),
        col(source_col).alias("source"),
        draw(id_col, text_col, seed).alias("draw"),
    )
    return with_copy_counts(df, plan_df, share).select(
        inline(array_repeat("row", "copies"))
    )
