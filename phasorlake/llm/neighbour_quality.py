"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a vector of hashed terms, reduced to a few dimensions by latent semantic
analysis of the labelled sample. The sample's latent vectors are broadcast, and every document is
compared with all of them in blocks, so the neighbour search is exact and no text is shuffled.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phasorlake.llm.labelled import sample_labelled_examples
from phasorlake.llm.texts import (
    Kernel,
    factorise,
    flatten_bytes,
    hash_bytes,
    lower_bytes,
    apply_text_kernel,
    mix64,
    split_words,
)

MAX_EXAMPLES = 10_000
WORD_TERMS = 512

# Byte classes used for word shape features; all other bytes share one additional class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
)
_KINDS = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = np.array(
    [
        next((k for k, kind in enumerate(_BYTE_KINDS) if b in kind), _KINDS - 1)
        for b in range(256)
    ]
)
_LENGTH_TERMS, _REPEAT_TERMS = 4, 8
_SHAPE_TERMS = _KINDS * _KINDS * _LENGTH_TERMS
_NON_WORD_TERMS = _SHAPE_TERMS + _REPEAT_TERMS

_BLOCK_ROWS = 128
# Cosines within this tolerance count as tied, so floating-point summation order does not matter.
_TIE_TOLERANCE = 1e-9


def _repeat_terms(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each word's log-scaled distance to the previous occurrence of its trigram.

    The result is 0 if the trigram does not occur earlier in the same text.
    """
    trigrams = mix64(hashes + text_indices.astype(np.uint64))
    for lag in (1, 2):
        trigrams[lag:] = mix64(
            trigrams[lag:] + hashes[:-lag] * (text_indices[lag:] == text_indices[:-lag])
        )
    order = np.argsort(trigrams, kind="stable")
    is_repeat = trigrams[order[1:]] == trigrams[order[:-1]]
    terms = np.zeros(len(hashes), np.int64)
    terms[order[1:][is_repeat]] = 1 + np.log2(np.diff(order)[is_repeat]) // 2
    return np.minimum(terms, _REPEAT_TERMS - 1)


def term_vectors(texts: pa.Array, word_terms: int = WORD_TERMS) -> np.ndarray:
    """Return a term vector for each text, with entries of sqrt(term count / word count).

    Every word contributes three terms: its hash bucket (one of ``word_terms``), its shape, and a
    trigram repetition feature.
    """
    words, text_indices = split_words(texts)
    unique_words, codes = factorise(words)
    data, offsets = flatten_bytes(unique_words)
    hashes = hash_bytes(lower_bytes(unique_words))
    edge_classes = (
        _KIND_OF_BYTE[data[offsets[:-1]]] * _KINDS
        + _KIND_OF_BYTE[data[offsets[1:] - 1]]
    )
    shapes = edge_classes * _LENGTH_TERMS + np.searchsorted(
        [2, 6, 20], np.diff(offsets), "right"
    )
    terms = np.stack(
        [
            (hashes % word_terms).astype(np.int64)[codes],
            word_terms + shapes[codes],
            word_terms + _SHAPE_TERMS + _repeat_terms(hashes[codes], text_indices),
        ]
    )
    num_terms = word_terms + _NON_WORD_TERMS
    counts = np.bincount(
        (terms + text_indices * num_terms).ravel(), minlength=len(texts) * num_terms
    )
    word_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    return np.sqrt(counts.reshape(-1, num_terms) / word_counts[:, None]).astype(
        np.float32
    )


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    ]


class QualityModel(NamedTuple):
    """A projection from terms to latent space, with the embedded examples and their labels."""

    mean: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "QualityModel":
        """Fit the leading singular vectors of the centred examples, skipping any without words."""
        labels = labels[terms.any(axis=1)]
        terms = terms[terms.any(axis=1)]
        mean = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
        centred = terms - mean
        eigvals, eigvecs = np.linalg.eigh(centred.T @ centred)
        model = cls(
            mean,
            eigvecs[:, eigvals > _TIE_TOLERANCE][:, -dimensions:],
            terms[:0],
            labels,
        )
        return model._replace(examples=model.embed(terms))

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Return unit-length latent vectors, or a zero vector for a text without words."""
        latent = (terms - self.mean) @ self.basis * terms.any(axis=1)[:, None]
        return latent / np.maximum(
            np.linalg.norm(latent, axis=1, keepdims=True), _TIE_TOLERANCE
        )

    def vote(self, terms: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
        """Average the labels of each row's nearest neighbours, weighted by a power of the cosine."""
        if not len(self.labels):
            return np.where(terms.any(axis=1), 0.5, 0.0)
        cosines = self.embed(terms) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoffs = np.maximum(
            np.partition(cosines, kth)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        rows, cols = np.divmod(
            np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
        )
        weights = cosines[rows, cols] ** sharpness
        weight_sums = np.bincount(rows, weights, len(terms))
        scores = np.where(terms.any(axis=1), self.labels.mean(), 0.0)
        weighted_label_sums = np.bincount(rows, weights * self.labels[cols], len(terms))
        return np.divide(
            weighted_label_sums, weight_sums, out=scores, where=weight_sums > 0
        )


def _build_term_lists(texts: pa.Array, word_terms: int) -> pa.Array:
    terms = np.concatenate(
        [term_vectors(block, word_terms) for block in _split_into_blocks(texts)]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * terms.shape[1]
    return pa.ListArray.from_arrays(offsets, terms.ravel())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 32,
    word_terms: int = WORD_TERMS,
) -> QualityModel:
    """Fit a quality model on the output of ``sample_labelled_examples``.

    ``max_examples`` limits how much data is collected and broadcast. Increasing ``word_terms``
    reduces hash collisions, at a cost of four bytes per term per example.
    """
    sample_df = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    vectorize = partial(_build_term_lists, word_terms=word_terms)
    terms = apply_text_kernel("text", lambda: vectorize, "array<float>").alias("terms")
    examples = sample_df.select("key", "label", terms).toArrow().sort_by("key")
    matrix = examples["terms"].combine_chunks().flatten().to_numpy()
    matrix = matrix.reshape(-1, word_terms + _NON_WORD_TERMS)
    return QualityModel.fit(matrix, examples["label"].to_numpy(), dimensions)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
    neighbours: int = 15,
    sharpness: float = 4.0,
) -> DataFrame:
    """Add ``score_col``, the weighted mean label (0 to 1) of the ``neighbours`` nearest examples.

    Each neighbour is weighted by its cosine similarity to the power of ``sharpness``, and all
    examples tied at the cutoff are included. A text without words scores 0. A text with no similar
    examples gets the mean label, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    vectorize = partial(term_vectors, word_terms=len(model.mean) - _NON_WORD_TERMS)

    def make_kernel() -> Kernel:
        vote = QualityModel(*broadcast_model.value).vote
        return lambda texts: pa.array(
            np.concatenate(
                [
                    vote(vectorize(b), neighbours, sharpness)
                    for b in _split_into_blocks(texts)
                ]
            )
        )

    return docs.withColumn(
        score_col, apply_text_kernel(text_col, make_kernel, "double")
    )
