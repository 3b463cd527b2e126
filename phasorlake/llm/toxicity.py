"""A toxicity classifier that deobfuscates texts before scoring them.

Three components are trained on all labelled documents: a character model for deobfuscation, a
lexicon of words and prefixes that indicate toxicity, and a logistic regression model over that
lexicon. Training examples stay on the executors, and only counts and gradients are collected.
Scoring broadcasts the model and requires no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_if,
    explode,
    when,
)

from phasorlake.llm.character_model import CharacterModel, count_character_ngrams
from phasorlake.llm.deobfuscation import Deobfuscator
from phasorlake.llm.descent import minimise
from phasorlake.llm.labelled import (
    build_labelled_examples,
    sample_labelled_examples,
    limit_by_bytes,
)
from phasorlake.llm.texts import (
    Kernel,
    factorise,
    hash_bytes,
    group_into_lists,
    apply_text_kernel,
    split_words,
)
from phasorlake.sources.scratch import materialize

# Prefixes of these byte lengths are also terms, so that unseen forms of a toxic word still match.
_STEM_BYTES = (5, 7)
_TERMS_SCHEMA = "array<struct<term: long, uses: int>>"
_LOSSES_SCHEMA = "loss double, gradient array<double>, curvature array<double>"
# A lexicon term's minimum number of toxic examples, and its minimum lift over clean examples.
_LEAST_EXAMPLES, _LEAST_LIFT = 2, 4.0
# Prior log odds that a term is toxic, and the fraction of texts with a toxic term that are toxic.
_PRIOR_LOG_ODDS, _PURITY = -7.0, 0.95
# Regularization: L1 on term weights, L2 on all weights, and per-example L2 on the length weight.
_SPARSITY = 0.3
_RIDGE = 0.01
_LENGTH_RIDGE = 0.001
# Below this many examples, task startup takes longer than computing the loss.
_EXAMPLES_PER_TASK = 20_000
# A lattice needs many times more memory than its text, so batches are smaller than the default.
_RESTORE_BATCH_BYTES = 512 << 10

# A sparse matrix in COO format: row indices, column indices and values.
_Features = tuple[np.ndarray, np.ndarray, np.ndarray]


class Lexicon(NamedTuple):
    """Term hashes, their toxic and clean document frequencies, and the toxic base rate."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    chance: float


class ToxicityModel(NamedTuple):
    """The character model, the lexicon, and a weight for each of the lexicon's features."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_terms(restored: pa.Array) -> pa.Array:
    """Return hashes and frequencies of each restored text's distinct words and their prefixes."""
    words, text_indices = split_words(restored)
    vocabulary, word_indices = factorise(words)
    packed_pairs, counts = np.unique(
        text_indices << 32 | word_indices, return_counts=True
    )
    prefix_hashes = (
        hash_bytes(pc.binary_slice(vocabulary, 0, size)) + 1 for size in _STEM_BYTES
    )
    hashes = np.stack([hash_bytes(vocabulary), *prefix_hashes], axis=1).view(np.int64)
    text_indices, word_indices = packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
    term_mask = (pc.binary_length(vocabulary).to_numpy()[:, None] > (0, *_STEM_BYTES))[
        word_indices
    ]
    text_indices, counts = (
        np.repeat(values, term_mask.sum(axis=1)) for values in (text_indices, counts)
    )
    terms = pc.make_struct(
        hashes[word_indices][term_mask], np.int32(counts), field_names=["term", "uses"]
    )
    return group_into_lists(terms, text_indices, len(restored))


def _with_term_counts(restored: pa.Array) -> pa.Array:
    return pc.make_struct(
        restored, _extract_terms(restored).value_lengths(), field_names=["text", "size"]
    )


def _build_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of the terms that meet the minimum toxic document frequency and lift."""
    is_toxic = col("label") >= 0.5
    toxic = col("toxic")
    clean = col("clean")
    term_totals = examples.agg(
        F.sum(when(is_toxic, col("size"))), F.sum("size")
    ).first()
    base_rate = ((term_totals[0] or 0) + 1) / ((term_totals[1] or 0) + 2)
    counts = (
        examples.select(explode(array_distinct("terms.term")).alias("term"), "label")
        .groupBy("term")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .filter(
            (toxic >= _LEAST_EXAMPLES)
            & (toxic / base_rate >= _LEAST_LIFT * clean / (1 - base_rate))
        )
    )
    term_table = counts.toArrow().sort_by("term")
    return Lexicon(*(column.to_numpy() for column in term_table.columns), base_rate)


def _filter_lexicon_terms(examples: DataFrame, lexicon: Lexicon) -> Column:
    """Filter each example's ``terms`` to those in the lexicon."""
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(lexicon.terms)

    def filter_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for term_lists in batches:
            terms = term_lists.flatten()
            in_lexicon = pc.is_in(terms.field("term"), pa.array(broadcast_terms.value))
            text_indices = (
                term_lists.value_parent_indices().filter(in_lexicon).to_numpy()
            )
            yield group_into_lists(
                terms.filter(in_lexicon), text_indices, len(term_lists)
            )

    return arrow_udf(filter_terms, _TERMS_SCHEMA)("terms")


def _build_features(
    term_lists: pa.Array,
    sizes: np.ndarray,
    lexicon: Lexicon,
    labels: np.ndarray | None = None,
) -> _Features:
    """Build sparse features: an indicator per lexicon term, pooled frequency, length and intercept.

    The pooled feature lets rare terms borrow strength from the rest. It weights each occurrence by
    the probability that its term is toxic, leaving out the text's own label if it has one.
    """
    terms, counts = term_lists.flatten().flatten()
    columns = pc.index_in(terms, pa.array(lexicon.terms)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(columns >= 0)
    rows = term_lists.value_parent_indices().to_numpy()[matches]
    columns = columns[matches]
    toxic = lexicon.toxic[columns]
    clean = lexicon.clean[columns]
    if labels is not None:
        toxic = toxic - (labels[rows] >= 0.5)
        clean = clean - (labels[rows] < 0.5)
    log_likelihood_ratio = toxic * math.log(_PURITY / lexicon.chance)
    log_likelihood_ratio += clean * math.log((1 - _PURITY) / (1 - lexicon.chance))
    weighted_counts = (
        _sigmoid(_PRIOR_LOG_ODDS + log_likelihood_ratio) * counts.to_numpy()[matches]
    )
    pooled = np.bincount(rows, weighted_counts, len(term_lists))
    dense = np.stack(
        [np.log1p(pooled), np.log1p(sizes / 100), np.ones(len(term_lists))]
    )
    packed_pairs, (dense_columns, dense_rows) = np.unique(
        rows << 32 | columns
    ), np.indices(dense.shape)
    return (
        np.append(packed_pairs >> 32, dense_rows),
        np.append(packed_pairs & 0xFFFFFFFF, len(lexicon.terms) + dense_columns),
        np.append(np.ones(len(packed_pairs)), dense),
    )


def _predict_probabilities(features: _Features, weights: np.ndarray) -> np.ndarray:
    rows, columns, values = features
    return _sigmoid(np.bincount(rows, weights[columns] * values))


def _sum_losses(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per partition with its total log loss, gradient and Hessian diagonal."""
    loss, (gradient, hessian_diag) = 0.0, np.zeros((2, len(weights)))
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = _build_features(
            batch["hits"], batch["size"].to_numpy(), lexicon.value, labels
        )
        rows, columns, values = features
        log_odds = np.bincount(rows, weights[columns] * values)
        probs = _sigmoid(log_odds)
        loss += np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        gradient += np.bincount(columns, (probs - labels)[rows] * values, len(weights))
        hessian_diag += np.bincount(
            columns, (probs * (1 - probs))[rows] * values**2, len(weights)
        )
    yield pa.record_batch(
        {"loss": [loss], "gradient": [gradient], "curvature": [hessian_diag]}
    )


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a logistic regression with non-negative term weights, scanning all examples per step."""
    sc = examples.sparkSession.sparkContext
    num_terms = len(lexicon.terms)
    num_examples = examples.count()
    num_partitions = min(1 + num_examples // _EXAMPLES_PER_TASK, sc.defaultParallelism)
    matched_terms = _filter_lexicon_terms(examples, lexicon).alias("hits")
    training = examples.select("key", "label", "size", matched_terms)
    # Fix the summation order so that training is reproducible.
    training = materialize(
        training.repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .drop("key")
    )
    training, broadcast_lexicon = training.coalesce(num_partitions), sc.broadcast(
        lexicon
    )
    l1_reg = np.append(np.full(num_terms, _SPARSITY), np.zeros(3))
    l2_reg = np.full(num_terms + 3, _RIDGE)
    l2_reg[num_terms + 1] += _LENGTH_RIDGE * num_examples

    def evaluate_loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        partial_sums = training.mapInArrow(
            partial(_sum_losses, lexicon=broadcast_lexicon, weights=weights),
            _LOSSES_SCHEMA,
        )
        penalty = (
            weights @ (l1_reg + l2_reg * weights / 2),
            l1_reg + l2_reg * weights,
            l2_reg,
        )
        return tuple(
            np.sum(parts, axis=0) for parts in zip(penalty, *partial_sums.collect())
        )

    return minimise(
        evaluate_loss, np.append(np.zeros(num_terms + 1), [-np.inf, -np.inf])
    )


def _map_restored_texts(
    docs: DataFrame,
    char_model: CharacterModel,
    text_col: str,
    postprocess: Kernel,
    return_type: str,
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

    def create_kernel() -> Kernel:
        deobfuscator = Deobfuscator(broadcast_model.value)
        return lambda texts: postprocess(deobfuscator.restore(texts))

    return apply_text_kernel(text_col, create_kernel, return_type, _RESTORE_BATCH_BYTES)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int | None = None,
    max_bytes: int | None = None,
    max_grams: int | None = None,
) -> ToxicityModel:
    """Fit a model on ``build_labelled_examples``, using every text, term and n-gram by default.

    The character model uses at most 150 bytes per distinct n-gram. For a quick experiment or a
    smaller model, ``max_examples`` and ``max_bytes`` limit training to a sample (see
    ``sample_labelled_examples``), and ``max_grams`` limits the character model to as many examples
    as fit within that number of n-grams.
    """
    if max_examples is None:
        texts = build_labelled_examples(docs, labels, label_col, id_col, text_col)
    else:
        texts = sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        )
    if max_bytes is not None:
        texts = limit_by_bytes(texts, max_bytes)
    char_model = CharacterModel(count_character_ngrams(texts, max_grams))
    restored_struct = _map_restored_texts(
        docs, char_model, "text", _with_term_counts, "text binary, size int"
    )
    # Terms take more than twice the space of their text, so they are recomputed instead of stored.
    restored = materialize(texts.select("key", "label", restored_struct.alias("read")))
    terms = apply_text_kernel("read.text", lambda: _extract_terms, _TERMS_SCHEMA)
    examples = restored.select("key", "label", "read.size", terms.alias("terms"))
    lexicon = _build_lexicon(examples)
    return ToxicityModel(char_model, lexicon, _fit_weights(examples, lexicon))


def restore_texts(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    restored_col: str = "restored",
) -> DataFrame:
    """Add ``restored_col`` with the deobfuscated text that the classifier scores."""
    restored = _map_restored_texts(
        docs,
        model.characters,
        text_col,
        lambda texts: texts.cast(pa.string()),
        "string",
    )
    return docs.withColumn(restored_col, restored)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the probability that each full text is toxic.

    Texts with no letters after deobfuscation, including null and empty ones, score 0. A model
    trained on no examples scores all other texts 0.5. Time and memory are linear in text length,
    even for very long texts with or without spaces.
    """
    char_model, lexicon, weights = model

    def score_batch(restored: pa.Array) -> pa.Array:
        terms = _extract_terms(restored)
        sizes = terms.value_lengths().to_numpy()
        return pa.array(
            _predict_probabilities(_build_features(terms, sizes, lexicon), weights)
            * (sizes > 0)
        )

    return docs.withColumn(
        score_col,
        _map_restored_texts(docs, char_model, text_col, score_batch, "double"),
    )
