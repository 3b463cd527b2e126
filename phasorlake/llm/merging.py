"""Vectorized byte-pair encoding (BPE) merges over batches of words.

BPE repeatedly merges a word's lowest-ranked adjacent pair, taking the leftmost on ties. Here each
merge step is applied to all words in a batch at once with array operations. The few long words use
a heap instead, to avoid a cost that is quadratic in word length.
"""

import heapq
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from phasorlake.llm.texts import (
    byte_batches,
    unflatten_bytes,
    factorise,
    flatten_bytes,
    hash_slots,
    concat_ranges,
)

_SLICE_BYTES = 4 << 20
_LONG_WORD_THRESHOLD = 128
_SYMBOL_BITS, _PLACE_BITS = 21, 32
_NO_SYMBOL = (1 << _SYMBOL_BITS) - 1
_PLACE = (1 << _PLACE_BITS) - 1
_NO_RANK = 1 << 30
_NO_MERGE = _NO_RANK << _SYMBOL_BITS
_NEVER = _NO_RANK << _PLACE_BITS


class Tokens(NamedTuple):
    """The ``ids`` and end offsets (``ends``) of contiguous tokens covering a byte sequence."""

    ids: np.ndarray
    ends: np.ndarray


class MergeTable:
    """A tokenizer's merge rules, each given as (left symbol, right symbol, rank, merged symbol)."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]) -> None:
        self._by_pair = {
            left << _SYMBOL_BITS | right: rank << _SYMBOL_BITS | merged
            for left, right, rank, merged in merges
        }
        self._bits = len(self._by_pair).bit_length() + 3
        size = (1 << self._bits) + len(self._by_pair) + 1
        self._pairs = np.full(size, -1)
        self._merges = np.full(size, _NO_MERGE)
        pairs, rules = (
            np.array(list(self._by_pair.items()), np.int64).reshape(-1, 2).T.copy()
        )
        order = np.argsort(hash_slots(pairs, self._bits))
        # Linear probing: each pair takes its hash slot or, if occupied, the next free one.
        indices = np.arange(len(pairs))
        slots = (
            np.maximum.accumulate(hash_slots(pairs[order], self._bits) - indices)
            + indices
        )
        self._pairs[slots], self._merges[slots] = pairs[order], rules[order]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _SYMBOL_BITS | right
        slots = hash_slots(pairs, self._bits)
        stored_pairs = self._pairs[slots]
        collisions = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_pairs = self._pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs >= 0)
            ]
        return self._merges[slots]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the non-empty words delimited by ``offsets``.

        Returns the remaining symbols and their positions in the input.
        """
        size = len(symbols)
        symbols = np.append(symbols.astype(np.int64), _NO_SYMBOL)
        next_pos = np.arange(1, size + 2)
        prev_pos = np.arange(-1, size)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[size] = size
        merged, priorities = np.empty((2, size + 1), np.int64)

        def update_candidates(positions: np.ndarray) -> None:
            rules = self._look_up(symbols[positions], symbols[next_pos[positions]])
            merged[positions] = rules & _NO_SYMBOL
            priorities[positions] = rules >> _SYMBOL_BITS << _PLACE_BITS | positions

        update_candidates(np.arange(size + 1))
        word_spans = np.column_stack([offsets[:-1], offsets[1:]])
        is_long = np.diff(offsets) > _LONG_WORD_THRESHOLD
        for start, stop in word_spans[is_long]:
            heap = np.sort(
                priorities[start:stop][priorities[start:stop] < _NEVER]
            ).tolist()
            self._work_off(
                heap,
                *map(memoryview, (symbols, next_pos, prev_pos, merged, priorities))
            )
        word_spans = word_spans[~is_long]
        while len(word_spans):
            min_priorities = np.minimum.reduceat(priorities, word_spans.ravel())[::2]
            active = np.flatnonzero(min_priorities < _NEVER)
            word_spans = word_spans.take(active, 0)
            left = min_priorities[active] & _PLACE
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                merged[left],
                _NO_SYMBOL,
                _NEVER,
            )
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            update_candidates(np.concatenate([left, prev_pos[left]]))
        positions = np.flatnonzero(symbols != _NO_SYMBOL)
        return symbols[positions], positions

    def _work_off(self, heap: list[int], *arrays: memoryview) -> None:
        """Apply one word's merges in priority order, skipping stale heap entries."""
        symbols, next_pos, prev_pos, merged, priorities = arrays
        while heap:
            priority = heapq.heappop(heap)
            left = priority & _PLACE
            if priorities[left] != priority:
                continue
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                merged[left],
                _NO_SYMBOL,
                _NEVER,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (left, prev_pos[left]):
                pair = symbols[pos] << _SYMBOL_BITS | symbols[next_pos[pos]]
                rule = self._by_pair.get(pair, _NO_MERGE)
                merged[pos] = rule & _NO_SYMBOL
                priorities[pos] = rule >> _SYMBOL_BITS << _PLACE_BITS | pos
                if rule != _NO_MERGE:
                    heapq.heappush(heap, priorities[pos])


def encode_words(
    data: np.ndarray,
    offsets: np.ndarray,
    encode: Callable[[np.ndarray, np.ndarray], Tokens],
) -> Tokens:
    """Run ``encode`` in size-limited batches, encoding each distinct word once per batch."""
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int32)]
    for words in byte_batches(unflatten_bytes(data, offsets), _SLICE_BYTES):
        unique_words, codes = factorise(words)
        word_bytes, word_offsets = flatten_bytes(unique_words)
        tokens = encode(word_bytes, word_offsets)
        token_offsets = np.searchsorted(tokens.ends, word_offsets, "right")
        token_indices = concat_ranges(
            token_offsets[codes], np.diff(token_offsets)[codes]
        )
        ids.append(tokens.ids.astype(np.int32)[token_indices])
        lengths.append(np.diff(tokens.ends, prepend=0).astype(np.int32)[token_indices])
    return Tokens(
        np.concatenate(ids), np.cumsum(np.concatenate(lengths), dtype=np.int64)
    )
