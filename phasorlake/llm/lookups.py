"""Sum lookup values over the items of each text, for lookup tables too large for one machine.

The most frequent items (the head) are broadcast, up to a fixed byte limit, and summed map-side. The
remaining items (the tail) are joined against the full table. Results are exact, most items are
never shuffled, and the hot keys that would skew the join never reach it.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct

from phasorlake.llm.texts import factorise, group_into_lists, apply_text_kernel

HEAD_BYTES = 16 << 20
# Every batch of texts scans the entire head table, so use larger batches than usual.
BATCH_BYTES = 2 << 20

_ENTRY_BYTES = 24
_MAX_HEAD_ITEM_BYTES = 1024

# Returns all items in a batch of texts, in order, and the index of the text each came from.
ItemExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _collect_frequent_items(lookup_df: DataFrame, head_bytes: int) -> pa.Table:
    """Collect the rows with the most ``occurrences`` that fit within ``head_bytes``.

    Sizes are first aggregated by count; n occurrences yield at most sqrt(2n) distinct counts.
    """
    length = F.length("item") if dict(lookup_df.dtypes)["item"] == "binary" else lit(0)
    lookup_df = lookup_df.filter(length <= _MAX_HEAD_ITEM_BYTES)
    sizes = lookup_df.groupBy("occurrences").agg(
        F.sum(length + _ENTRY_BYTES).alias("bytes")
    )
    sizes = sizes.toArrow().sort_by([("occurrences", "descending")])
    cutoff_index = np.searchsorted(
        np.cumsum(sizes["bytes"].to_numpy()), head_bytes, "right"
    )
    cutoff_count = (
        sizes["occurrences"][cutoff_index].as_py() if cutoff_index < len(sizes) else 0
    )
    return (
        lookup_df.filter(col("occurrences") > cutoff_count)
        .select("item", "value")
        .toArrow()
    )


def _sum_item_values(
    texts: pa.Array, extractor: ItemExtractor, head: pa.Table
) -> pa.Array:
    items, text_indices = extractor(texts)
    unique_items, codes = factorise(items)
    # Build the hash table on the batch, since it has fewer distinct items than the head.
    matches = pc.index_in(head["item"], unique_items.cast(head["item"].type))
    values = np.full(len(unique_items), np.nan)
    values[matches.drop_null().to_numpy()] = (
        head["value"].filter(matches.is_valid()).to_numpy()
    )
    missing = np.flatnonzero(np.isnan(values)[codes])
    tail = group_into_lists(
        items.take(missing).cast(head["item"].type), text_indices[missing], len(texts)
    )
    counts = np.bincount(text_indices, minlength=len(texts))
    totals = np.bincount(text_indices, np.nan_to_num(values)[codes], len(texts))
    sums = [counts, counts - tail.value_lengths().to_numpy(), totals, tail]
    return pa.StructArray.from_arrays(sums, ["items", "found", "total", "rest"])


def sum_head_values(
    text: Column | str,
    lookups: Mapping[str, tuple[DataFrame, ItemExtractor]],
    head_bytes: int,
) -> Column:
    """Sum the values of each text's frequent items using broadcast lookups.

    Each named lookup table has ``item``, ``occurrences`` and ``value`` columns. For each name, the
    returned struct holds the item count (``items``), the match count (``found``), the sum of the
    matched values (``total``) and the unmatched items (``rest``) for ``add_tail_values``.
    """
    heads, fields = {}, []
    for name, (lookup_df, extractor) in lookups.items():
        head = _collect_frequent_items(lookup_df, head_bytes).combine_chunks()
        heads[name] = extractor, lookup_df.sparkSession.sparkContext.broadcast(head)
        tail_type = f"array<{dict(lookup_df.dtypes)['item']}>"
        fields.append(
            f"{name}: struct<items: long, found: long, total: double, rest: {tail_type}>"
        )

    def sum_batch(texts: pa.Array) -> pa.Array:
        sums = [
            _sum_item_values(texts, extractor, head.value)
            for extractor, head in heads.values()
        ]
        return pa.StructArray.from_arrays(sums, list(heads))

    return apply_text_kernel(
        text, lambda: sum_batch, f"struct<{', '.join(fields)}>", BATCH_BYTES
    )


def add_tail_values(
    df: DataFrame, key: str, sums_col: str, lookup_df: DataFrame
) -> DataFrame:
    """Add tail item values to the partial sums, returning ``key`` and the final sums.

    ``df`` must be materialized, with a unique key and ``sum_head_values`` output in ``sums_col``.
    """
    tail_df = df.select(key, explode(f"{sums_col}.rest").alias("item")).join(
        lookup_df, "item"
    )
    tail_sums_df = tail_df.groupBy(key).agg(
        count("*").alias("found"), F.sum("value").alias("total")
    )
    sums = [
        (col(f"{sums_col}.{name}") + coalesce(name, lit(0))).alias(name)
        for name in ("found", "total")
    ]
    joined_df = df.select(key, sums_col).join(tail_sums_df, key, "left")
    return joined_df.select(key, struct(f"{sums_col}.items", *sums).alias(sums_col))
