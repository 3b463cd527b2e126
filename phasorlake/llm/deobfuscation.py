"""Restore obfuscated words with a noisy-channel model.

Writers evade filters by replacing letters with look-alikes, spacing them out or repeating them. The
candidate corrections for all three form one lattice over the whole text, with a column per
character. Viterbi decoding finds the path with the lowest combined cost of the edits and of the
resulting text under a character language model.
"""

import math
import sys
import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa

from phasorlake.llm.character_model import GAP, NOTHING, CharacterModel
from phasorlake.llm.viterbi import IDENTITY_SYMBOL, Decoder, Lattice, Readings

# Maps each symbol used in place of a letter to the letters it may represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Maps Cyrillic homoglyphs to the Latin letters they resemble.
_CYRILLIC_HOMOGLYPHS = dict(zip("аеорсухіѕјк", "aeopcyxisjk"))

# Edit costs in nats: replacing a look-alike with a letter, deleting a repetition, deleting a
# filler, treating a symbol as a gap, and treating a look-alike among letters as a gap.
_SWAP = 1.5
_REPEAT = 3.5
_FILLER = 1.0
_SIGN = 3.0
_STRAY = 5.0
# Outside spaced-out letters, about one space in a thousand is assumed to split a word.
_CUT = 7.0
# Longer runs of non-letters are treated as numbers or decoration, not as obfuscated words.
_LETTERLESS = 24

_END_OF_TEXT = "\n"
_CLOSING_PUNCTUATION = ".,:;?!"
_INVISIBLE_CHARACTERS = "\xad\u200b\u200c\u200d\u2060\ufeff"
# Characters with their own readings. The first two represent all other symbols and letters.
_SIGNIFICANT_CHARACTERS = [
    ".",
    "a",
    " ",
    _END_OF_TEXT,
    *LOOK_ALIKES,
    *_CYRILLIC_HOMOGLYPHS,
]


class CharacterContext(IntEnum):
    """Classification of a character based on the surrounding text."""

    PLAIN = 0
    # Equal to the previous character.
    REPEATED = 1
    # Directly between two letters.
    WEDGED = 2
    # A space among single characters, closing punctuation, or part of a word without letters.
    LOOSE = 3
    # Inside a long run of non-letters.
    REMOTE = 4


def _readings(character: str, context: CharacterContext) -> list[tuple[int, float]]:
    """Return a character's candidate readings (a letter, a gap or a deletion) with their costs."""
    if character == _END_OF_TEXT or context == CharacterContext.REMOTE:
        return [(GAP, 0.0)]
    if character == " ":
        return [
            (GAP, 0.0),
            (NOTHING, _FILLER if context == CharacterContext.LOOSE else _CUT),
        ]
    candidates = LOOK_ALIKES.get(character) or _CYRILLIC_HOMOGLYPHS.get(character, "")
    substitutions = [
        (ord(letter), _SWAP + math.log(len(candidates))) for letter in candidates
    ]
    if character.isalpha():
        return [(IDENTITY_SYMBOL, 0.0), *substitutions] + [(NOTHING, _REPEAT)] * (
            context == CharacterContext.REPEATED
        )
    if not candidates:
        return [(GAP, _SIGN), (NOTHING, _FILLER)]
    gap = GAP, (
        _FILLER
        if context == CharacterContext.LOOSE
        else _SIGN if character == "(" else _STRAY
    )
    return [gap, *substitutions] + [(NOTHING, _SIGN)] * (
        context in (CharacterContext.REPEATED, CharacterContext.WEDGED)
    )


def _mask_long_runs(flags: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the runs of at least ``min_length`` consecutive true flags."""
    starts, ends = (
        np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).T
    )
    boundaries = np.zeros(len(flags) + 1, bool)
    boundaries[starts[ends - starts >= min_length]] = boundaries[
        ends[ends - starts >= min_length]
    ] = True
    return np.logical_xor.accumulate(boundaries[:-1])


def _normalize_text(text: bytes) -> str:
    decoded = text.decode(errors="replace")
    for character in _INVISIBLE_CHARACTERS:
        decoded = decoded.replace(character, "")
    return unicodedata.normalize("NFKC", decoded).lower() + _END_OF_TEXT


def _collapse_spaces(characters: np.ndarray) -> np.ndarray:
    """Collapse repeated spaces and trim each line in an array of code points."""
    is_space = characters == GAP
    characters = characters[
        ~(is_space & np.roll(is_space | (characters == ord(_END_OF_TEXT)), 1))
    ]
    return characters[
        (characters != GAP) | np.roll(characters != ord(_END_OF_TEXT), -1)
    ]


class Deobfuscator:
    """Decodes texts into their most likely sequences of lowercase alphabetic words."""

    def __init__(self, model: CharacterModel) -> None:
        self.readings = Readings(
            [
                _readings(c, context)
                for c in _SIGNIFICANT_CHARACTERS
                for context in CharacterContext
            ]
        )
        self._decode = Decoder(model, self.readings)
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._is_letter = np.strings.isalpha(code_points.view("<U1"))
        self._is_space = np.strings.isspace(code_points.view("<U1"))
        self._is_closing = np.isin(code_points, [*map(ord, _CLOSING_PUNCTUATION)])
        self._kinds = self._is_letter.astype(np.uint8)
        self._kinds[[*map(ord, _SIGNIFICANT_CHARACTERS)]] = range(
            len(_SIGNIFICANT_CHARACTERS)
        )

    def _characters(self, texts: pa.Array) -> np.ndarray:
        """Return normalized code points, with one line per text and one space between words."""
        lines = [*map(_normalize_text, texts.to_pylist())]
        characters = np.frombuffer("".join(lines).encode("utf-32-le"), "<i4").copy()
        control_or_non_ascii = np.flatnonzero(
            (characters < ord(" ")) | (characters > ord("~"))
        )
        characters[
            control_or_non_ascii[self._is_space[characters[control_or_non_ascii]]]
        ] = ord(" ")
        characters[np.cumsum([*map(len, lines)], dtype=np.intp) - 1] = ord(_END_OF_TEXT)
        return _collapse_spaces(characters)

    def _is_loose(self, characters: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
        word_ends = np.flatnonzero(
            (characters == ord(" ")) | (characters == ord(_END_OF_TEXT))
        )
        sizes = np.diff(word_ends, prepend=-1)
        punct_idx = np.flatnonzero(self._is_closing[characters])
        word_idx = np.searchsorted(word_ends, punct_idx)
        is_trailing = np.searchsorted(punct_idx, word_ends[word_idx]) - np.arange(
            len(punct_idx)
        )
        is_trailing = is_trailing == word_ends[word_idx] - punct_idx
        is_single_char = (
            sizes - np.bincount(word_idx[is_trailing], minlength=len(word_ends)) <= 2
        )
        has_no_letters = ~np.logical_or.reduceat(is_letter, word_ends - sizes + 1)
        # Three or more consecutive single-character words count as spaced-out text.
        is_spacer = _mask_long_runs(
            is_single_char
            & np.roll(is_single_char, -1)
            & (characters[word_ends] == GAP),
            2,
        )
        is_loose = np.repeat(
            has_no_letters & ~is_spacer & ~np.roll(is_spacer, 1), sizes
        )
        is_loose[punct_idx[is_trailing & (sizes[word_idx] > 2)]] = True
        is_loose[word_ends] = is_spacer
        return is_loose

    def lattice(self, texts: pa.Array) -> Lattice:
        """Build one lowercase lattice for a batch of binary texts, each ending in a terminator."""
        characters = self._characters(texts)
        is_letter = self._is_letter[characters]
        is_between_letters = np.roll(is_letter, 1) & np.roll(is_letter, -1)
        contexts = is_between_letters * np.uint8(CharacterContext.WEDGED)
        contexts[characters == np.roll(characters, 1)] = CharacterContext.REPEATED
        contexts[self._is_loose(characters, is_letter)] = CharacterContext.LOOSE
        is_non_letter = ~is_letter & (characters != ord(_END_OF_TEXT))
        contexts[_mask_long_runs(is_non_letter, _LETTERLESS + 1)] = (
            CharacterContext.REMOTE
        )
        return Lattice(
            characters,
            self._kinds[characters] * np.uint8(len(CharacterContext)) + contexts,
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated words of each binary text, separated by single spaces."""
        lattice = self.lattice(texts)
        decoded = np.where(
            lattice.characters == ord(_END_OF_TEXT),
            np.int32(ord(_END_OF_TEXT)),
            self._decode(lattice),
        )
        lines = (
            _collapse_spaces(decoded[decoded != NOTHING])
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        return pa.array(lines.split(_END_OF_TEXT.encode())[:-1], pa.large_binary())
