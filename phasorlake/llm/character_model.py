"""A Witten-Bell character n-gram language model, stored as an array-backed automaton.

A state is the longest suffix of the input so far that the model has seen as a context. Costs are
negative log probabilities in integer units, ``COST_SCALE`` per nat, so sums and ties are exact.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from phasorlake.llm.texts import flatten_bytes
from phasorlake.sources.scratch import materialize

ORDER = 5
COST_SCALE = 1 << 16
# Symbols are code points. ``NOTHING`` leaves the state unchanged, and ``GAP`` ends a word.
NOTHING, GAP = 0, ord(" ")
UNSEEN_LETTER_PROBABILITY = 1e-3

_COUNT_POWER = 0.8
_SYMBOL_BITS = 21
# Limits on precomputed transitions and their symbols. Other transitions are computed on demand.
_COMMON_STEPS, _COMMON_SYMBOLS = 1 << 22, 64
_ROOT = 0


def quantize_costs(nats: np.ndarray | float) -> np.ndarray:
    """Convert costs in nats to fixed-point integers."""
    return np.rint(np.multiply(nats, COST_SCALE)).astype(np.int64)


def count_character_ngrams(
    examples: DataFrame, max_grams: int | None = None
) -> pa.Table:
    """Return each ``gram`` of ``ORDER`` characters in the texts' padded words, with its ``weight``.

    Word weights are sublinear in word counts, so rare words also influence the model. All examples
    are used unless ``max_grams`` is set, in which case they are taken in ``key`` order for as long
    as the number of distinct n-grams stays within that limit.
    """
    word = explode(split(lower(col("text").cast("string")), r"\P{L}+")).alias("word")
    padded = concat(lit(" " * (ORDER - 1)), "word", lit(" "))
    ngram = explode(regexp_extract_all(padded, lit(f"(?=(.{{{ORDER}}})).")))

    def aggregate_ngrams(texts: DataFrame) -> DataFrame:
        words = texts.select("key", word).filter("word != ''").groupBy("word")
        weight = ceil(F.pow(count("*"), _COUNT_POWER)).alias("weight")
        grams = words.agg(weight, F.min("key").alias("key")).withColumn("gram", ngram)
        return grams.groupBy("gram").agg(
            F.sum("weight").alias("weight"), F.min("key").alias("key")
        )

    grams = materialize(aggregate_ngrams(examples))
    if max_grams is not None and grams.count() > max_grams:
        first_keys = grams.select("key").orderBy("key").limit(max_grams + 1)
        (cutoff_key,) = first_keys.agg(F.max("key")).first()
        grams = aggregate_ngrams(examples.filter(col("key") < cutoff_key))
    return grams.select("gram", "weight").toArrow()


def _get_top_k_indices(counts: np.ndarray, most: int) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[: min(most, np.count_nonzero(counts))]


class CharacterModel:
    """A model built from ``count_character_ngrams``, with at most five entries per n-gram."""

    def __init__(self, grams: pa.Table) -> None:
        # Include the empty word to guarantee that a start-of-word state exists.
        encoded = flatten_bytes(grams["gram"].combine_chunks().cast(pa.large_binary()))[
            0
        ]
        encoded = (" " * ORDER + encoded.tobytes().decode()).encode("utf-32-le")
        targets, *history = (
            np.frombuffer(encoded, "<u4").reshape(-1, ORDER).T[::-1].astype(np.int64)
        )
        weights = np.append(1, grams["weight"].to_numpy())

        # States are numbered by context length and then by key, so keys are sorted across levels.
        contexts = [np.full(len(targets), _ROOT)]
        context_keys = np.full(1, -1)
        for symbols in history:
            keys, inverse = np.unique(
                contexts[-1] << _SYMBOL_BITS | symbols, return_inverse=True
            )
            contexts.append(len(context_keys) + inverse)
            context_keys = np.append(context_keys, keys)
        self.start = int(contexts[-1][0])
        self._shorter = (context_keys >> _SYMBOL_BITS).astype(np.int32)

        probs, next_states, levels = (
            np.full(len(targets), UNSEEN_LETTER_PROBABILITY),
            contexts[0],
            [],
        )
        for states, oldest in zip(contexts, [targets, *history[:-1], None]):
            if oldest is not None:
                next_states = np.searchsorted(
                    context_keys, next_states << _SYMBOL_BITS | oldest
                )
            keys, first_idx, inverse = np.unique(
                states << _SYMBOL_BITS | targets, True, True
            )
            counts = np.bincount(inverse, weights)
            state_idx = states[first_idx] - states.min()
            totals, n_distinct = np.bincount(state_idx, counts), np.bincount(state_idx)
            smoothed = (counts + n_distinct[state_idx] * probs[first_idx]) / (
                totals + n_distinct
            )[state_idx]
            probs = smoothed[inverse]
            costs = (
                quantize_costs(nats)
                for nats in (-np.log(smoothed), np.log1p(totals / n_distinct))
            )
            levels.append(
                [
                    keys,
                    *(
                        array.astype(np.int32)
                        for array in (next_states[first_idx], *costs)
                    ),
                ]
            )
        self._keys, self._following, self._costs, self._backoffs = map(
            np.concatenate, zip(*levels)
        )
        state_counts = np.bincount(np.concatenate(contexts), np.tile(weights, ORDER))
        top_symbols = _get_top_k_indices(np.bincount(targets, weights), _COMMON_SYMBOLS)
        self._common_symbols = np.union1d(top_symbols, [NOTHING, GAP])
        self._common_states = _get_top_k_indices(
            state_counts, _COMMON_STEPS // len(top_symbols)
        )

    def _look_up(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_noop = (symbols == NOTHING) | (symbols == GAP) & (states == self.start)
        next_states = np.where(is_noop, states, _ROOT)
        costs = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(~is_noop)
        states = states[~is_noop]
        while len(pending):
            keys = states << _SYMBOL_BITS | symbols[pending]
            indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            is_seen = self._keys[indices] == keys
            next_states[pending[is_seen]] = self._following[indices[is_seen]]
            costs[pending] += np.where(
                is_seen, self._costs[indices], self._backoffs[states]
            )
            costs[pending[~is_seen & (states == _ROOT)]] += quantize_costs(
                -math.log(UNSEEN_LETTER_PROBABILITY)
            )
            needs_backoff = ~is_seen & (states != _ROOT)
            pending = pending[needs_backoff]
            states = self._shorter[states[needs_backoff]].astype(np.int64)
        return np.where(symbols == GAP, self.start, next_states), costs

    @cached_property
    def _common_steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The transition table, with a row per common symbol and a column per common state.

        Each entry packs a cost and the next state's column into one integer. States are ordered by
        descending frequency for cache locality. All other symbols and states map to the first row
        or column, which contain 0 and act as a sink state.
        """
        states = self._common_states
        symbols = self._common_symbols
        transitions = np.zeros((len(symbols) + 1, len(states) + 1), np.int64)
        row_offsets = np.zeros(symbols[-1] + 2, np.intp)
        columns = np.zeros(len(self._shorter), np.intp)
        row_offsets[symbols] = np.arange(1, len(symbols) + 1) * transitions.shape[1]
        columns[states] = np.arange(1, len(states) + 1)
        sorted_states = np.sort(states)
        for row, symbol in zip(transitions[1:], symbols):
            next_states, costs = self._look_up(
                sorted_states, np.full_like(states, symbol)
            )
            row[columns[sorted_states]] = costs << 32 | columns[next_states]
        return transitions.ravel(), row_offsets, columns

    def advance(
        self, states: np.ndarray, *symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each symbol array to the states in turn; return the final states and total costs.

        A second consecutive gap has zero cost.
        """
        transitions, row_offsets, columns = self._common_steps
        current = columns.take(states, mode="clip")
        costs = np.zeros(len(states), np.int64)
        for step_symbols in symbols:
            current += row_offsets.take(step_symbols, mode="clip")
            current = transitions.take(current, mode="clip")
            costs += current
            current &= 0xFFFFFFFF
        costs >>= 32
        next_states = self._common_states.take(current - 1, mode="clip")
        if not current.all():
            misses = np.flatnonzero(current == 0)
            next_states[misses], costs[misses] = states[misses], 0
            fallback = self.advance if len(symbols) > 1 else self._look_up
            for step_symbols in symbols:
                next_states[misses], step_costs = fallback(
                    next_states[misses], step_symbols[misses]
                )
                costs[misses] += step_costs
        return next_states, costs
