"""Byte-pair encoding (BPE) merges compiled into a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if no merge applies across the
boundary of any two adjacent tokens. This defines a small nondeterministic transducer: match bytes
against the vocabulary, branch at each possible token boundary, and continue only with valid
successor tokens. Exactly one hypothesis remains valid at the end of the input.

The determinised transducer tracks all active hypotheses and emits a token as soon as they agree on
it. The required lookahead is bounded by the vocabulary, not by the input (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The full transition table would be very large, so
transitions are built lazily.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from phasorlake.llm.texts import MemoCache, unflatten_bytes, factorise, flatten_bytes

# A hypothesis: the tokens completed but not yet emitted, and the prefix of the next token.
Guess = tuple[tuple[int, ...], bytes]
Merges = dict[int, tuple[int, int]]

ID_BYTES = 4
_END = 256
_SYMBOLS = 257
_START: tuple[Guess, ...] = (((), b""),)
# With fewer active inputs than this, a vectorised step is slower than a scalar loop.
_MIN_VECTORISED_BATCH = 32


def recover_merges(ranks: dict[bytes, int]) -> Merges:
    """Map each multi-byte token to the pair of tokens that merge into it.

    Raises ``ValueError`` unless every byte is a token and every other token is built from
    lower-ranked tokens, which holds for any trained byte-level vocabulary.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[pos : pos + 1] for pos in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(f"no merges of lower rank lead to the token {token!r}")
            pos = pair_ranks.index(min(pair_ranks))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[rank] = ranks[parts[0]], ranks[parts[1]]
    return merges


class _Successors:
    """Index of the valid successors of each token.

    Sets of tokens with the same first byte are stored as integer bitmasks in lexicographic order,
    so tokens that share a prefix occupy a contiguous bit range.
    """

    def __init__(
        self, ranks: dict[bytes, int], merges: Merges, cache_size: int
    ) -> None:
        self._merges = merges
        self._by_first_byte = defaultdict(list)
        self._bit, first_byte = {}, {}
        for token in sorted(filter(None, ranks)):
            self._bit[ranks[token]] = len(self._by_first_byte[token[0]])
            self._by_first_byte[token[0]].append(token)
            first_byte[ranks[token]] = token[0]
        self._extensions = defaultdict(list)
        self._crossings = defaultdict(list)
        for rank, (left, right) in sorted(merges.items()):
            self._extensions[left].append(rank)
            self._crossings[left, first_byte[right]].append(rank)
        self._spans = MemoCache(self._span, cache_size)
        self._preempted = MemoCache(self._preempted_by, cache_size)
        self._allowed = MemoCache(self._allowed_after, cache_size)

    def _span(self, prefix: bytes) -> tuple[int, int]:
        """Return the bit offset and count of the tokens that start with ``prefix``."""
        tokens = self._by_first_byte[prefix[0]]
        start = bisect_left(tokens, prefix)
        return (
            start,
            bisect_right(tokens, prefix, key=lambda token: token[: len(prefix)])
            - start,
        )

    def _preempted_by(self, merge_rank: int) -> int:
        """Return a bitmask of tokens that still start with the merge's right part at its rank."""
        right = self._merges[merge_rank][1]
        mask = 1 << self._bit[right]
        stack = [
            token for token in self._extensions.get(right, ()) if token >= merge_rank
        ]
        while stack:
            token = stack.pop()
            mask |= 1 << self._bit[token]
            stack += self._extensions.get(token, ())
        return mask

    def _allowed_after(self, token_and_byte: int) -> int:
        """Return a bitmask of the token's valid successors that start with the given byte."""
        suffix_token, byte = divmod(token_and_byte, 256)
        invalid_mask, parent_rank = 0, math.inf
        while True:
            for merge_rank in self._crossings.get((suffix_token, byte), ()):
                if merge_rank >= parent_rank:
                    break
                invalid_mask |= self._preempted[merge_rank]
            if suffix_token not in self._merges:
                return ~invalid_mask
            suffix_token, parent_rank = self._merges[suffix_token][1], suffix_token

    def may_start(self, context: tuple[int, ...], prefix: bytes) -> bool:
        """Return whether any token starting with ``prefix`` can follow the ``context`` tokens."""
        start, count = self._spans[prefix]
        if not (context and count):
            return count > 0
        return (
            self._allowed[context[-1] << 8 | prefix[0]] >> start & ((1 << count) - 1)
            != 0
        )

    def may_follow(self, context: tuple[int, ...], token: int, first_byte: int) -> bool:
        """Return whether ``token`` can follow the ``context`` tokens."""
        return (
            not context
            or self._allowed[context[-1] << 8 | first_byte] >> self._bit[token] & 1
        )


class Transducer:
    """BPE encoder that takes one transition per input byte.

    The transition table grows with input diversity. It is cleared between calls once it reaches
    ``max_transitions`` entries, which bounds memory without affecting results.
    """

    def __init__(
        self, ranks: dict[bytes, int], merges: Merges, max_transitions: int = 500_000
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._successors = _Successors(ranks, merges, max_transitions)
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of the alphabet size, so state + symbol is a unique table key.
        self._guesses, self._states = [_START], {_START: 0}
        # Transition ids start at 1, so a cache hit is always truthy.
        self._table: dict[int, int] = {}
        self._targets, self._outputs = [0], [b""]

    def _ended(self, hypotheses: tuple[Guess, ...]) -> tuple[int, ...] | None:
        """Return the tokens of the only hypothesis that allows a token boundary here, if any."""
        for tokens, prefix in hypotheses:
            if not prefix:
                return tokens
            token = self._ranks.get(prefix)
            if token is not None and self._successors.may_follow(
                tokens, token, prefix[0]
            ):
                return *tokens, token
        return None

    def _read(
        self, hypotheses: tuple[Guess, ...], byte: bytes
    ) -> tuple[int, tuple[int, ...]]:
        """Consume one byte and return the next state and the tokens all hypotheses agree on."""
        candidates = [(tokens, prefix + byte) for tokens, prefix in hypotheses]
        if completed := self._ended(hypotheses):
            candidates.append((completed, byte))
        active = [
            candidate
            for candidate in candidates
            if self._successors.may_start(*candidate)
        ]
        num_common = 0
        for alternatives in zip(*[tokens for tokens, _ in active]):
            if len(set(alternatives)) > 1:
                break
            num_common += 1
        next_hypotheses = tuple(
            [(tokens[num_common:], prefix) for tokens, prefix in active]
        )
        state = self._states.setdefault(next_hypotheses, len(self._guesses) * _SYMBOLS)
        if len(self._states) > len(self._guesses):
            self._guesses.append(next_hypotheses)
        return state, active[0][0][:num_common]

    def _build(self, key: int) -> int:
        state_index, symbol = divmod(key, _SYMBOLS)
        if symbol == _END:
            state, tokens = 0, self._ended(self._guesses[state_index])
        else:
            state, tokens = self._read(self._guesses[state_index], bytes([symbol]))
        self._table[key] = len(self._targets)
        self._targets.append(state)
        self._outputs.append(
            b"".join([token.to_bytes(ID_BYTES, "little") for token in tokens])
        )
        return self._table[key]

    def _step_together(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance a batch of inputs by one symbol and return the transition ids and next states."""
        unique_keys, inverse = factorise(pa.array(keys))
        get_cached = self._table.get
        steps = [
            get_cached(key) or self._build(key)
            for key in unique_keys.to_numpy().tolist()
        ]
        return (
            np.array(steps)[inverse],
            np.array([self._targets[step] for step in steps])[inverse],
        )

    def _run_alone(self, state: int, symbols: np.ndarray) -> Iterator[int]:
        for symbol in memoryview(symbols):
            step = self._table.get(state + symbol) or self._build(state + symbol)
            state = self._targets[step]
            yield step

    def trace(self, data: bytes) -> list[bytes]:
        """Return the packed token ids emitted after each byte and at the end of the input."""
        steps = self._run_alone(0, np.array([*data, _END]))
        return [self._outputs[step] for step in steps]

    def encode(self, inputs: pa.Array) -> pa.Array:
        """Encode each binary value as token ids, packed as little-endian 32-bit integers."""
        if len(self._table) >= self._max_transitions:
            self._forget()
        data, offsets = flatten_bytes(inputs)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        steps = np.zeros(len(symbols), np.int32)
        positions = offsets[:-1]
        stops = offsets[1:]
        states = np.zeros(len(inputs), np.int64)
        while len(positions) >= _MIN_VECTORISED_BATCH:
            steps[positions], states = self._step_together(states + symbols[positions])
            is_active = positions + 1 < stops
            positions = positions[is_active] + 1
            stops = stops[is_active]
            states = states[is_active]
        for pos, stop, state in zip(positions, stops, states.tolist()):
            steps[pos:stop] = np.fromiter(
                self._run_alone(state, symbols[pos:stop]), np.int32
            )
        ids, id_offsets = flatten_bytes(
            pa.array(self._outputs, pa.large_binary()).take(steps)
        )
        return unflatten_bytes(ids, id_offsets[offsets])
