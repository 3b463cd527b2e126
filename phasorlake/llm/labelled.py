"""Build classifier training sets from all labelled documents or from a bounded sample."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from phasorlake.llm.texts import utf8
from phasorlake.sources.scratch import materialize

# Broadcast the labels for up to this many ids to avoid shuffling unlabelled texts.
_MAX_BROADCAST_IDS = 1_000_000


def _average_labels_by_id(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    label = col(label_col).cast("double")
    valid_df = labels.filter(label.isin(0, 1)).select(
        col(id_col).alias("id"), label.alias("label")
    )
    return valid_df.groupBy("id").agg(avg("label").alias("label"))


def _average_labels_by_text(texts_df: DataFrame, id_labels_df: DataFrame) -> DataFrame:
    grouped = texts_df.join(id_labels_df, "id").groupBy(
        xxhash64("text").alias("key"), "text"
    )
    return grouped.agg(avg("label").alias("label"))


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize all labelled texts as ``key``, binary ``text`` and ``label`` columns.

    Rows must have an id and a label of 0 or 1 to be included. Identical texts are deduplicated and
    their labels averaged, so a heavily duplicated text counts only once.
    """
    id_labels_df = materialize(_average_labels_by_id(labels, label_col, id_col))
    if id_labels_df.count() <= _MAX_BROADCAST_IDS:
        id_labels_df = broadcast(id_labels_df)
    texts_df = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    return materialize(_average_labels_by_text(texts_df, id_labels_df))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize up to ``max_examples`` rows of ``key``, binary ``text`` and ``label``.

    Sampling takes the ids with the lowest hashes, so it is deterministic. Rows must have an id and
    a label of 0 or 1 to be included. Identical texts are deduplicated and their labels averaged, so
    a heavily duplicated text counts only once. ``key`` provides a stable sort order.
    """
    texts_df = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    sampled_labels_df = (
        _average_labels_by_id(labels, label_col, id_col)
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    examples_df = _average_labels_by_text(
        texts_df, broadcast(materialize(sampled_labels_df))
    )
    examples_df = materialize(examples_df.repartition(num_partitions, "key"))
    if examples_df.count() <= max_examples:
        return examples_df
    # Some ids map to multiple texts, so apply the limit again.
    keys_df = examples_df.select("key").orderBy("key").limit(max_examples)
    return examples_df.join(broadcast(keys_df), "key", "left_semi")


def limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Truncate a ``sample_labelled_examples`` result, in key order, to ``max_bytes`` of text."""
    sample_df = sample_df.filter(length("text") <= max_bytes)
    sizes = sorted(sample_df.select("key", length("text")).collect())
    for (key, _), cumulative_bytes in zip(sizes, accumulate(size for _, size in sizes)):
        if cumulative_bytes > max_bytes:
            return sample_df.filter(col("key") < key)
    return sample_df
