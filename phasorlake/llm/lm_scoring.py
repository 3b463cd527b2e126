"""Score text likelihood under context-tree and unigram language models trained on the corpus."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    monotonically_increasing_id,
)

from phasorlake.llm.context_tree import (
    DEPTH,
    extract_byte_ngrams,
    validate_depth,
    compute_ngram_log_probabilities,
)
from phasorlake.llm.lookups import (
    BATCH_BYTES,
    HEAD_BYTES,
    ItemExtractor,
    sum_head_values,
    add_tail_values,
)
from phasorlake.llm.texts import (
    byte_batches,
    unflatten_bytes,
    factorise,
    flatten_bytes,
    limit_arrow_batches,
    lower_bytes,
    split_words,
    utf8,
)
from phasorlake.sources.scratch import materialize


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize each text into lowercase words followed by an empty end-of-text token."""
    words, text_indices = split_words(lower_bytes(texts))
    data, offsets = flatten_bytes(words)
    all_text_indices = np.arange(len(texts))
    end_positions = np.searchsorted(text_indices, all_text_indices, "right")
    tokens = unflatten_bytes(
        data, np.insert(offsets, end_positions, offsets[end_positions])
    )
    return tokens, np.insert(text_indices, end_positions, all_text_indices)


def _extract_lowercase_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.Array, np.ndarray]:
    return extract_byte_ngrams(lower_bytes(texts), depth)


def _count_items(df: DataFrame, extractor: ItemExtractor, item_type: str) -> DataFrame:
    """Materialize the total (``occurrences``) and training (``trained``) counts per ``item``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            for texts in byte_batches(batch["text"], BATCH_BYTES):
                items, text_indices = extractor(texts)
                items, codes = factorise(items)
                train_counts = np.bincount(
                    codes[is_training[text_indices]], minlength=len(items)
                )
                is_training = is_training[len(texts) :]
                items = items.cast(pa.binary()) if item_type == "binary" else items
                yield pa.record_batch(
                    [items, np.bincount(codes), train_counts], ["item", "n", "m"]
                )

    counts_df = df.drop("id").mapInArrow(
        count_batches, f"item {item_type}, n long, m long"
    )
    return materialize(
        counts_df.groupBy("item").agg(
            F.sum("n").alias("occurrences"), F.sum("m").alias("trained")
        )
    )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = DEPTH,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Both models lowercase ASCII letters and append an end-of-text marker. Returns the id and:

    - ``held_out``: whether the row was excluded from training.
    - ``n_tokens``: the number of words, plus one for the end-of-text marker.
    - ``n_known``: how many of those tokens occur in the training data.
    - ``train_tokens``: the total number of tokens in the training data.
    - ``base_score``: the unigram log10 probability of the tokens, with add-one smoothing and one
      extra class for out-of-vocabulary tokens.
    - ``score``: the log10 probability of the bytes under context-tree weighting over ``depth``
      bytes.
    - ``bits_per_byte``: the code length per byte, including the end-of-text marker.

    A null or empty text consists of the marker alone. Training rows are not deduplicated. With no
    training rows, each byte costs 8 bits. ``head_bytes`` limits the size of each broadcast and does
    not affect the results.
    """
    validate_depth(depth)
    limit_arrow_batches()
    df = docs.select(
        col(id_col).alias("id"),
        utf8(text_col).alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    extract_ngrams = partial(_extract_lowercase_ngrams, depth=depth)
    ngrams_df = materialize(
        compute_ngram_log_probabilities(_count_items(df, extract_ngrams, "long"), depth)
    )
    tokens_df = _count_items(df, _tokens, "binary").filter("trained > 0")
    train_tokens, vocab_size = (
        tokens_df.agg(F.sum("trained"), count("*")).fillna(0).first()
    )
    tokens_df = tokens_df.select(
        "item", "occurrences", log10(col("trained") + 1).alias("value")
    )
    sums = sum_head_values(
        "text",
        {"tokens": (tokens_df, _tokens), "grams": (ngrams_df, extract_ngrams)},
        head_bytes,
    )
    row_id = monotonically_increasing_id().alias("row")
    head_sums_df = materialize(
        df.withColumn("sums", sums).select(row_id, "id", "is_training", "sums.*")
    )
    totals_df = (
        head_sums_df.select("row", "id", "is_training")
        .join(add_tail_values(head_sums_df, "row", "tokens", tokens_df), "row")
        .join(add_tail_values(head_sums_df, "row", "grams", ngrams_df), "row")
    )
    log_denominator = math.log10(train_tokens + vocab_size + 1)
    return totals_df.select(
        col("id").alias(id_col),
        (~col("is_training")).alias("held_out"),
        col("tokens.items").alias("n_tokens"),
        col("tokens.found").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("tokens.total") - col("tokens.items") * log_denominator).alias(
            "base_score"
        ),
        col("grams.total").alias("score"),
        (col("grams.total") * -math.log2(10) / col("grams.items")).alias(
            "bits_per_byte"
        ),
    )
