"""Vectorised SentencePiece normalisation that tracks each character's source offset.

A model's compiled character map is a double-array trie of byte strings, followed by their
replacements. Text is scanned left to right, replacing the longest match at each position or
copying one character unchanged if there is none. This implementation traverses the trie from all
positions in a batch at once, then drops matches that start inside an earlier one. User-defined
pieces, such as chat markers, take precedence over the map and are left unchanged.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from phasorlake.llm.texts import unflatten_bytes, flatten_bytes, concat_ranges

SPACE_MARK = "▁"

_SPACE = 0x20
_MARK_BYTES = np.frombuffer(SPACE_MARK.encode(), np.uint8)
# Decoding with "surrogateescape" maps each invalid UTF-8 byte to a code point in this range.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Rewrites(NamedTuple):
    """Sorted byte ranges to replace in a batch, with their replacements concatenated in ``new``."""

    starts: np.ndarray
    lengths: np.ndarray
    new: np.ndarray
    new_lengths: np.ndarray


class Matches(NamedTuple):
    """Byte ranges that match trie keys, sorted by start offset, with the associated ``values``."""

    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray

    def at(self, selector: np.ndarray) -> "Matches":
        """Select matches by boolean mask or index array."""
        return Matches(*(field[selector] for field in self))


def _uniform_rewrites(starts: np.ndarray, length: int, replacement: str) -> Rewrites:
    new_bytes = np.frombuffer(replacement.encode(), np.uint8)
    ones = np.ones_like(starts)
    return Rewrites(
        starts, ones * length, np.tile(new_bytes, len(starts)), ones * len(new_bytes)
    )


class Normalised(NamedTuple):
    """A batch's normalised bytes, where text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``source`` maps the first byte of each character to its offset in the original batch.
    ``source_ends`` holds the original end offset of each text's last character.
    """

    data: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Normalised":
        """Return the batch without the bytes at ``positions``, which must be in ascending order."""
        if not len(positions):
            return self
        return self._replace(
            data=np.delete(self.data, positions),
            bounds=self.bounds - np.searchsorted(positions, self.bounds),
            source=np.delete(self.source, positions),
        )

    def rewritten(self, rewrites: Rewrites) -> "Normalised":
        """Return the rewritten batch. New bytes inherit the source offset of the replaced range."""
        starts, lengths, new_bytes, new_lengths = rewrites
        if not len(starts):
            return self
        remaining = self.without(concat_ranges(starts, lengths))
        positions = np.repeat(starts - np.cumsum(lengths) + lengths, new_lengths)
        bound_shifts = np.append(0, np.cumsum(new_lengths))[
            np.searchsorted(starts, self.bounds)
        ]
        return self._replace(
            data=np.insert(remaining.data, positions, new_bytes),
            bounds=remaining.bounds + bound_shifts,
            source=np.insert(
                remaining.source, positions, np.repeat(self.source[starts], new_lengths)
            ),
        )


def _to_identity_batch(texts: pa.Array) -> Normalised:
    data, bounds = flatten_bytes(texts)
    return Normalised(data, bounds, np.arange(len(data), dtype=np.uint32), bounds[1:])


def _find_invalid_bytes(batch: Normalised) -> np.ndarray:
    """Return the positions of invalid UTF-8 bytes."""
    texts = unflatten_bytes(batch.data, batch.bounds)
    try:
        texts.view(pa.large_string()).validate(full=True)
    except pa.ArrowInvalid:
        masked_bytes = b"".join(
            _ESCAPED_BYTE.sub("\0", text.decode(errors="surrogateescape")).encode()
            for text in texts.to_pylist()
        )
        return np.flatnonzero(np.frombuffer(masked_bytes, np.uint8) != batch.data)
    return np.empty(0, np.int64)


def _replace_invalid_bytes(batch: Normalised, positions: np.ndarray) -> Normalised:
    return batch.rewritten(_uniform_rewrites(positions, 1, "\N{REPLACEMENT CHARACTER}"))


def sanitise_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte in an array of binary texts with U+FFFD."""
    batch = _to_identity_batch(texts)
    return unflatten_bytes(
        *_replace_invalid_bytes(batch, _find_invalid_bytes(batch))[:2]
    )


def drop_overlapping_matches(matches: Matches) -> Matches:
    """Select matches left to right, dropping any that start inside an already selected match."""
    starts, ends, _ = matches
    is_selected = starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    last_end = 0
    for i in np.flatnonzero(~is_selected):
        last_end = ends[i - 1] if is_selected[i - 1] else last_end
        is_selected[i] = starts[i] >= last_end
    return matches.at(is_selected)


def _text_end_mask(batch: Normalised) -> np.ndarray:
    is_text_end = np.zeros(len(batch.data) + 1, bool)
    is_text_end[batch.bounds] = True
    return is_text_end


class LiteralTrie:
    """A trie mapping strings to ids. Nodes are numbered breadth-first, so edges are sorted."""

    def __init__(self, ids: Mapping[str, int]) -> None:
        keys = {text.encode(): id_ for text, id_ in ids.items()}
        prefixes = {key[:length] for key in keys for length in range(len(key) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self._edges = np.array(
            [nodes[path[:-1]] << 8 | path[-1] if path else -1 for path in nodes]
        )
        self._ids = np.array([keys.get(prefix, -1) for prefix in nodes])

    def longest_matches(self, batch: Normalised) -> Matches:
        """Return the longest match and its id at each position where a match starts."""
        starts = np.flatnonzero(np.isin(np.arange(256), self._edges)[batch.data])
        matches = Matches(starts, starts.copy(), starts.copy())
        is_text_end = _text_end_mask(batch)
        active = np.arange(len(starts))
        cursors = starts
        nodes = np.zeros_like(starts)
        while len(active):
            edges = nodes << 8 | batch.data[cursors]
            cursors = cursors + 1
            nodes = np.searchsorted(self._edges, edges, "right") - 1
            can_advance = self._edges[nodes] == edges
            is_match = can_advance & (self._ids[nodes] >= 0)
            matches.ends[active[is_match]] = cursors[is_match]
            matches.values[active[is_match]] = self._ids[nodes[is_match]]
            can_advance &= ~is_text_end[cursors]
            active = active[can_advance]
            cursors = cursors[can_advance]
            nodes = nodes[can_advance]
        return matches.at(matches.ends > starts)


class CharacterMap:
    """A compiled character map: the trie size, trie units and null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields according to the Darts-clone layout.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_key = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._zeros = np.flatnonzero(self._replacements == 0)

    def longest_matches(self, batch: Normalised) -> Matches:
        """Return the longest match and its trie node at each position where a match starts."""
        octets, root = np.arange(256), self._children[0]
        is_key_start = (self._labels[root ^ octets] == octets) & (octets > 0)
        starts = np.flatnonzero(is_key_start[batch.data])
        ends = starts.copy()
        last_nodes = np.zeros_like(starts)
        is_text_end = _text_end_mask(batch)
        active = np.arange(len(starts))
        cursors = starts + 1
        nodes = root ^ batch.data[starts]
        while len(active):
            matched = np.flatnonzero(self._ends_key[nodes])
            ends[active[matched]], last_nodes[active[matched]] = (
                cursors[matched],
                nodes[matched],
            )
            octets = batch.data.take(cursors, mode="clip")
            nodes = self._children[nodes] ^ octets
            can_advance = (
                (self._labels[nodes] == octets) & (octets > 0) & ~is_text_end[cursors]
            )
            active = active[can_advance]
            cursors = cursors[can_advance] + 1
            nodes = nodes[can_advance]
        return Matches(starts, ends, last_nodes).at(ends > starts)

    def rewrites(self, matches: Matches) -> Rewrites:
        """Look up the replacements for a non-overlapping subset of ``longest_matches``."""
        starts, ends, nodes = matches
        offsets = self._values[self._children[nodes]]
        lengths = self._zeros[np.searchsorted(self._zeros, offsets)] - offsets
        return Rewrites(
            starts,
            ends - starts,
            self._replacements[concat_ranges(offsets, lengths)],
            lengths,
        )


def _collapse_spaces(batch: Normalised) -> Normalised:
    """Remove leading spaces and collapse repeated ones, except repeats within one replacement."""
    spaces = np.flatnonzero(batch.data == _SPACE)
    is_text_start = np.isin(spaces, batch.bounds)
    is_run_start = is_text_start | (np.diff(spaces, prepend=-2) > 1)
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    is_repeat = batch.source[spaces] != batch.source[spaces[run_starts]]
    return batch.without(spaces[is_text_start[run_starts] | is_repeat])


def _replace_space_marks(batch: Normalised) -> Normalised:
    """Replace each space mark with a plain space, since pieces do not distinguish the two."""
    marks = np.flatnonzero(batch.data == _MARK_BYTES[0])
    for offset in (1, 2):
        marks = marks[batch.data[marks + offset] == _MARK_BYTES[offset]]
    return batch.rewritten(_uniform_rewrites(marks, len(_MARK_BYTES), " "))


def _strip_trailing_spaces(batch: Normalised) -> Normalised:
    """Remove trailing spaces from each text."""
    non_space_ends = np.append(0, np.flatnonzero(batch.data != _SPACE) + 1)
    starts, ends = batch.bounds[:-1], batch.bounds[1:]
    new_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, ends, "right") - 1], starts
    )
    source_ends = batch.source_ends.copy()
    source_ends[new_ends < ends] = batch.source[new_ends[new_ends < ends]]
    return batch.without(concat_ranges(new_ends, ends - new_ends))._replace(
        source_ends=source_ends
    )


def _with_leading_space(
    batch: Normalised, needs_space: np.ndarray, source_starts: np.ndarray
) -> Normalised:
    positions = batch.bounds[:-1][needs_space]
    return batch._replace(
        data=np.insert(batch.data, positions, _SPACE),
        bounds=batch.bounds + np.append(0, np.cumsum(needs_space)),
        source=np.insert(batch.source, positions, source_starts[needs_space]),
    )


class Normaliser:
    """Applies a model's optional character map and space rules, preserving user-defined pieces."""

    def __init__(
        self,
        compiled_map: bytes,
        adds_space: bool,
        squeezes_spaces: bool,
        user_defined: Mapping[str, int],
    ) -> None:
        self._map = CharacterMap(compiled_map) if compiled_map else None
        self._kept = LiteralTrie(user_defined) if user_defined else None
        self.adds_space = adds_space
        self.squeezes_spaces = squeezes_spaces

    def _read(self, batch: Normalised) -> tuple[Matches, Matches]:
        """Match user-defined pieces and character map keys left to right, without overlaps."""
        literals, map_matches = (
            (
                trie.longest_matches(batch)
                if trie
                else Matches(*np.empty((3, 0), np.int64))
            )
            for trie in (self._kept, self._map)
        )
        combined = Matches(
            *map(
                np.append,
                literals._replace(values=np.full_like(literals.values, -1)),
                map_matches,
            )
        )
        selected = drop_overlapping_matches(
            combined.at(np.unique(combined.starts, return_index=True)[1])
        )
        return selected.at(selected.values < 0), selected.at(selected.values >= 0)

    def __call__(self, texts: pa.Array) -> Normalised:
        """Normalise binary texts. Spaces are not escaped, and invalid bytes become U+FFFD."""
        batch = original = _to_identity_batch(texts)
        invalid_offsets = _find_invalid_bytes(batch)
        resized_starts = original.bounds[-1:]
        (starts, ends, _), map_matches = self._read(batch)
        batch.source[concat_ranges(starts, ends - starts)] = np.repeat(
            starts, ends - starts
        )
        if self._map:
            rewrites = self._map.rewrites(map_matches)
            batch = batch.rewritten(rewrites)
            resized_starts = np.append(
                rewrites.starts[rewrites.new_lengths != 1], resized_starts
            )
            invalid_offsets = np.searchsorted(
                batch.source, invalid_offsets.astype(batch.source.dtype)
            )
        batch = _replace_invalid_bytes(batch, invalid_offsets)
        if self.squeezes_spaces:
            batch = _strip_trailing_spaces(
                _replace_space_marks(_collapse_spaces(batch))
            )
            has_text = np.diff(batch.bounds) > 0
            # A text starts at the first character or match that doesn't normalise to one space.
            first_resized = resized_starts[
                np.searchsorted(resized_starts, original.bounds[:-1])
            ]
            source_starts = np.minimum(
                np.append(batch.source, 0)[batch.bounds[:-1]], first_resized
            )
        else:
            batch = _replace_space_marks(batch)
            has_text = np.diff(original.bounds) > 0
            source_starts = original.bounds[:-1]
        return (
            _with_leading_space(batch, has_text, source_starts)
            if self.adds_space
            else batch
        )
