"""Byte-level BPE encoding from a tokenizer JSON file, with byte offsets for each token.

Pre-tokenization splits a text into runs of letters, digits or symbols (each with its leading
space), English contractions and whitespace. The splits depend only on the classes of adjacent
characters, so they are vectorized over a whole batch. Character classes are looked up through the
tokenizers library, whose Unicode tables are the source of truth.
"""

import json
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from phasorlake.llm.merging import MergeTable, Tokens, encode_words
from phasorlake.llm.texts import character_starts, code_points

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
# One example character for each class except whitespace.
_CHAR_CLASS_EXAMPLES = "a0!"
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise one from U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    ]


def _classify_character(character: str) -> int:
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        class_id
        for class_id, example in enumerate(_CHAR_CLASS_EXAMPLES)
        if len(split(example + character)) == 1
    )
    return next(matches, _BLANK)


class ByteLevelEncoder:
    """Encodes batches of texts, treating special token strings as ordinary text."""

    def __init__(self, path: str) -> None:
        """Load a local tokenizer file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(
                f"{Path(path).name} is not a plain byte-level BPE tokenizer"
            )
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.size = max(vocab.values()) + 1
        self._merges = MergeTable(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _build_byte_alphabet()]
        )
        self._ascii_classes = np.array(
            [_classify_character(chr(code)) for code in range(0x80)], np.int8
        )
        self._classes: dict[int, int] = {}

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._ascii_classes.take(data, mode="clip")
        non_ascii = np.flatnonzero(data >= 0x80)
        is_lead_byte = data[non_ascii] >= 0xC0
        codes, indices = np.unique(
            code_points(data, non_ascii[is_lead_byte]), return_inverse=True
        )
        codes = codes.tolist()
        self._classes |= {
            code: _classify_character(chr(code))
            for code in codes
            if code not in self._classes
        }
        code_classes = np.array([self._classes[code] for code in codes], np.int8)
        classes[non_ascii] = code_classes[indices][np.cumsum(is_lead_byte) - 1]
        return classes

    def _word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        classes = self._byte_classes(data)
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[bounds] = True
        is_boundary = is_text_end.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        # Split before the last character of a whitespace run so that it can prefix the next word.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_end[1:-1]
        )
        is_boundary[character_starts(data, np.flatnonzero(is_last_whitespace))] = True
        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            match_ends = apostrophes + 1
            for letter in contraction:
                match_ends = (
                    match_ends[
                        ~is_text_end[match_ends]
                        & (data.take(match_ends, mode="clip") == letter)
                    ]
                    + 1
                )
            is_boundary[match_ends - len(contraction)], is_boundary[match_ends] = (
                False,
                True,
            )
        return np.flatnonzero(is_boundary)

    def _encode_words(self, data: np.ndarray, bounds: np.ndarray) -> Tokens:
        ids, starts = self._merges.apply(self._byte_ids[data], bounds)
        return Tokens(ids, np.append(starts[1:], len(data)))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> Tokens:
        """Tokenize the texts delimited by ``bounds``. Each must be valid UTF-8."""
        return encode_words(data, self._word_bounds(data, bounds), self._encode_words)
