"""Exact, vectorised Viterbi decoding of a long lattice under a character model.

No paths are pruned. After an unambiguous gap, or enough unambiguous letters to fill the model's
context, all paths converge to the same state. The lattice therefore splits into independent
segments, which are decoded in batches of thousands. Each step covers one *branch point*: a column
with several candidate readings, plus the following unambiguous columns whose cost still depends on
the choice.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from phasorlake.llm.character_model import (
    GAP,
    NOTHING,
    ORDER,
    CharacterModel,
    quantize_costs,
)
from phasorlake.llm.texts import MemoCache

# Sentinel symbol for a reading that leaves the column's input character unchanged.
IDENTITY_SYMBOL = -1

_SEGMENT_BATCH_SIZE = 2048
# A batch of segments that needs more trellis entries than this is split in half.
_MAX_ENTRIES = 1 << 21
# Vectorisation only pays off with enough segments, so the few longest are decoded individually.
_FEW, _SHORT = 16, 128
_CACHE_SIZE = 50_000


class Readings:
    """Candidate readings for each column kind, given as (symbol, cost in nats) pairs."""

    def __init__(self, kinds: Sequence[Sequence[tuple[int, float]]]) -> None:
        self.by_kind = [
            [(symbol, int(quantize_costs(nats))) for symbol, nats in kind]
            for kind in kinds
        ]
        self.counts = np.array([len(kind) for kind in kinds])
        self.firsts = np.cumsum(self.counts) - self.counts
        self.symbols, self.costs = np.concatenate(self.by_kind).T.copy()


class Lattice(NamedTuple):
    """Input character and ``Readings`` kind per column. Must end with an unambiguous gap."""

    characters: np.ndarray
    kinds: np.ndarray


class Decoder:
    """Finds minimum-cost paths, breaking ties by lowest state and then earliest reading.

    A branch point is stored as a row of its kind, its character and the unambiguous symbols that
    follow it.
    """

    def __init__(self, model: CharacterModel, readings: Readings) -> None:
        self._model, self._readings = model, readings
        self._moves, self._steps = MemoCache(self._move, _CACHE_SIZE), MemoCache(
            self._step, _CACHE_SIZE
        )

    def __call__(self, lattice: Lattice) -> np.ndarray:
        """Return the symbol for each column along the minimum-cost path."""
        decoded = (
            self._readings.symbols[self._readings.firsts]
            .astype(np.int32)
            .take(lattice.kinds)
        )
        decoded += (decoded == IDENTITY_SYMBOL) * (lattice.characters - IDENTITY_SYMBOL)
        positions = np.flatnonzero((self._readings.counts > 1).take(lattice.kinds))
        distances = np.diff(positions, append=len(decoded))
        suffix = [
            np.where(
                step < distances, decoded.take(positions + step, mode="clip"), NOTHING
            )
            for step in range(1, ORDER)
        ]
        branches = np.column_stack(
            [lattice.kinds[positions], lattice.characters[positions], *suffix]
        )

        ends = (
            np.flatnonzero((distances >= ORDER) | np.equal(suffix, GAP).any(axis=0)) + 1
        )
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        initial_states = np.full(len(ends), self._model.start)
        prefix = (
            decoded.take(positions[starts] - i, mode="wrap")
            for i in range(ORDER - 1, 0, -1)
        )
        states, _ = self._model.advance(initial_states, *prefix)
        segments = np.stack([starts, lengths, states]).take(
            np.argsort(-lengths, kind="stable"), 1
        )

        best_symbols = np.empty(len(branches), np.int32)
        num_long = np.count_nonzero(lengths > segments[1, _FEW:].max(initial=_SHORT))
        for start, length, state in segments[:, :num_long].T.tolist():
            span = slice(start, start + length)
            best_symbols[span] = self._decode_alone(branches[span], state)
        for i in range(num_long, len(starts), _SEGMENT_BATCH_SIZE):
            self._decode_together(
                branches, segments[:, i : i + _SEGMENT_BATCH_SIZE], best_symbols
            )
        decoded[positions] = best_symbols
        return decoded

    def _decode_together(
        self, branches: np.ndarray, segments: np.ndarray, out: np.ndarray
    ) -> None:
        """Decode a batch of segments, sorted by descending length, into ``out``.

        Each trellis entry is a (segment, state) pair.
        """
        (starts, lengths, states), readings = segments, self._readings
        segment_ids = np.arange(len(starts))
        costs = np.zeros_like(starts)
        trellis = []
        num_entries = 0
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            # Gather rows once per segment so that per-edge lookups read only small, dense arrays.
            branch_rows = branches.take(starts[:num_active] + step, 0)
            kinds, characters, *suffix = branch_rows.T.astype(np.intp, order="C")
            segment_ids = segment_ids[: np.searchsorted(segment_ids, num_active)]
            kinds = kinds[segment_ids]
            counts = readings.counts[kinds]
            num_entries += counts.sum()
            if num_entries > _MAX_ENTRIES and len(starts) > 1:
                trellis.clear()
                for half in np.array_split(segments, 2, axis=1):
                    self._decode_together(branches, half, out)
                return
            parents = np.repeat(np.arange(len(segment_ids)), counts)
            reading_ids = (readings.firsts[kinds] + counts - np.cumsum(counts))[parents]
            reading_ids += np.arange(len(parents))
            segment_ids = segment_ids[parents]
            symbols = readings.symbols[reading_ids]
            identity_edges = np.flatnonzero(symbols == IDENTITY_SYMBOL)
            symbols[identity_edges] = characters[segment_ids[identity_edges]]
            states, model_costs = self._model.advance(states[parents], symbols)
            costs = costs[parents] + readings.costs[reading_ids] + model_costs

            # Skip empty suffixes, as in runs of ambiguous signs, where edges are most numerous.
            suffix_edges = np.flatnonzero((suffix[0] != NOTHING)[segment_ids])
            suffix_segment_ids = segment_ids[suffix_edges]
            trailing = (column[suffix_segment_ids] for column in suffix)
            states[suffix_edges], model_costs = self._model.advance(
                states[suffix_edges], *trailing
            )
            costs[suffix_edges] += model_costs

            best = _cheapest(segment_ids * (states.max() + 1) + states, costs)
            segment_ids = segment_ids[best]
            states = states[best]
            costs = costs[best]
            trellis.append(
                (num_active, np.int32(parents[best]), np.int32(symbols[best]))
            )

        # Backtrack. Segments ending at a step have one final state each, in its last entries.
        path = np.empty(0, np.intp)
        for step, (num_active, parents, symbols) in reversed(list(enumerate(trellis))):
            path = np.append(
                path, np.arange(len(parents) - num_active + len(path), len(parents))
            )
            out[starts[:num_active] + step], path = symbols[path], parents[path]

    def _move(self, state_and_symbol: tuple[int, int]) -> list[int]:
        return np.concatenate(
            self._model.advance(*np.array(state_and_symbol)[:, None])
        ).tolist()

    def _step(self, paths_and_branch: tuple) -> tuple[tuple, tuple]:
        """Run one Viterbi step, returning the new (state, relative cost) pairs and backpointers."""
        paths, kind, character, *suffix = paths_and_branch
        best = {}
        for parent, (prev_state, path_cost) in enumerate(paths):
            for symbol, edit_cost in self._readings.by_kind[kind]:
                symbol = character if symbol == IDENTITY_SYMBOL else symbol
                state, cost = prev_state, path_cost + edit_cost
                for next_symbol in filter(None, (symbol, *suffix)):
                    state, model_cost = self._moves[state, next_symbol]
                    cost += model_cost
                if state not in best or cost < best[state][0]:
                    best[state] = cost, (parent, symbol)
        min_cost = min(best.values())[0]
        entries = sorted(best.items())
        paths = tuple((state, cost - min_cost) for state, (cost, _) in entries)
        return paths, tuple(backpointer for _, (_, backpointer) in entries)

    def _decode_alone(self, branches: np.ndarray, state: int) -> list[int]:
        """Decode one long segment. Steps are memoised because such text is usually repetitive."""
        paths = ((state, 0),)
        trellis = []
        entry = 0
        decoded = []
        for branch in branches:
            paths, backpointers = self._steps[paths, *branch.tolist()]
            trellis.append(backpointers)
        for backpointers in reversed(trellis):
            entry, symbol = backpointers[entry]
            decoded.append(symbol)
        return decoded[::-1]


def _cheapest(targets: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost edge into each target, ordered by target."""
    edges = np.arange(len(targets))
    bits = len(targets).bit_length()
    sorted_keys = np.sort(targets << bits | edges)
    mask = (1 << bits) - 1
    groups = np.zeros_like(edges)
    np.cumsum(sorted_keys[1:] ^ sorted_keys[:-1] > mask, out=groups[1:])
    group_min = np.full(groups[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, (costs << bits | edges)[sorted_keys & mask])
    return group_min & mask
