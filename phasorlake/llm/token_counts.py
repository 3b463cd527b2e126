"""Token counting with a tokenizer library, using Arrow UDFs that return only the counts.

A space between two visible characters is a safe boundary for tokenizers that work word by word: no
token spans it, and the text on one side doesn't affect the tokens on the other. For most, a line
feed or tab is also safe. Texts are split at these boundaries so that every tokenizer call gets
about the same number of bytes and each distinct word is encoded only once. Pieces that are still
too long are split at word ends that the tokenizer confirms are token boundaries.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from phasorlake.llm.texts import (
    Kernel,
    byte_batches,
    unflatten_bytes,
    factorise,
    flatten_bytes,
    apply_text_kernel,
)

BATCH_BYTES = 4 << 20

_SEPARATORS = " \n\t"
# Bytes per tokenizer call. Smaller than a batch, since tokenizers need far more memory per byte.
_CALL_BYTES = 64 << 10
# Characters of context on each side of a candidate split point, and candidates tried per chunk.
_CONTEXT, _TRIALS = 64, 8
_WORD_END = re.compile(r"(?<=\w)\W|(?<=\S)\s")
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_LENGTH = 64
_PROBE_TEXT = (
    "Of the 1 000 in a row, it's é à la  carte; (so)\nthe end. 中 文 a\u0301 \u0301b !"
)
# A space next to one of these is not a boundary: whitespace, control characters, and characters
# that normalizers drop or treat as a space.
_BLANK = re.compile(r"[\s\x00-\x1f\x7f-\x9f\xad\u180e\u200b-\u200f\u2581\ufeff\ufffd]")


def _load_encoder(
    model: bytes, suffix: str
) -> tuple[Callable[[list[str]], list], bool]:
    """Return a function that encodes texts to token ids, and whether it prepends a space."""
    if suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: [encoding.ids for encoding in encode(texts)], False
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return partial(processor.encode, num_threads=1), processor.normalize("a") != "a"
    raise ValueError(
        "a tokenizer file ends in .json (tokenizers) or .model (sentencepiece)"
    )


class TokenCounter:
    """Counts tokens in binary texts piece by piece, caching the counts of short pieces."""

    def __init__(self, model: bytes, suffix: str) -> None:
        self._encode, self._adds_space = _load_encoder(model, suffix)
        self._known: dict[bytes, int] = {}
        bmp_chars = "".join(map(chr, range(0x10000)))
        self._is_blank = np.zeros(0x10000, bool)
        self._is_blank[[match.start() for match in _BLANK.finditer(bmp_chars)]] = True
        self._separates = np.zeros(256, bool)
        for separator in _SEPARATORS:
            self._separates[ord(separator)] = True
            self._separates[ord(separator)] = self._survives_splitting(separator)

    def _blank_at(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return whether the character at each start offset matches ``_BLANK``."""
        first, second, third = (
            data.take(starts + offset, mode="clip") for offset in range(3)
        )
        two_byte = (first.astype(np.int32) & 0x1F) << 6 | second & 0x3F
        three_byte = (two_byte << 6 | third & 0x3F) & 0xFFFF
        codes = np.select(
            [first < 0x80, first < 0xE0, first < 0xF0],
            [first, two_byte, three_byte],
            0xFFFF,
        )
        return self._is_blank[codes]

    def _boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of separators between two visible characters of the same text."""
        is_inner_separator = np.append(self._separates[data], False)
        is_inner_separator[offsets] = is_inner_separator[offsets - 1] = False
        positions = np.flatnonzero(is_inner_separator)
        prev_starts = positions - 1
        for _ in range(3):
            prev_starts -= data.take(prev_starts, mode="clip") >> 6 == 0b10
        return positions[
            ~(self._blank_at(data, prev_starts) | self._blank_at(data, positions + 1))
        ]

    def _is_cut(self, text: str, position: int) -> bool:
        """Return whether the tokens before ``position`` are unaffected by the text after it."""
        start = position - _CONTEXT
        prefix_ids, full_ids = self._encode(
            [text[start:position], text[start : position + _CONTEXT]]
        )
        return full_ids[: len(prefix_ids)] == prefix_ids

    def _count_long(self, text: str) -> int:
        """Count tokens in chunks, encoding each with left context whose tokens are subtracted."""
        split_points, chunk_size = [0], _CALL_BYTES // 4
        for start in range(chunk_size, len(text), chunk_size):
            word_ends = (
                match.start()
                for match in _WORD_END.finditer(text, start, start + chunk_size)
            )
            split_points += islice(
                (end for end in islice(word_ends, _TRIALS) if self._is_cut(text, end)),
                1,
            )
        total = 0
        for chunk_start, chunk_end in pairwise([*split_points, len(text)]):
            start = max(chunk_start - _CONTEXT, 0)
            context_ids, full_ids = self._encode(
                [text[start:chunk_start], text[start:chunk_end]]
            )
            total += len(full_ids) - len(context_ids)
        return total

    def _lengths(self, pieces: pa.Array) -> np.ndarray:
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        keys = pieces.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.get, keys, repeat(-1)), np.int64, len(keys)
        )
        cache_misses = np.flatnonzero(counts < 0)
        sizes = pc.binary_length(pieces).to_numpy()[cache_misses]
        oversized = cache_misses[sizes > _CALL_BYTES]
        regular = cache_misses[sizes <= _CALL_BYTES]
        counts[regular] = self.count_whole(pieces.take(regular))
        counts[oversized] = [
            self._count_long(piece.decode(errors="replace"))
            for piece in keys[oversized]
        ]
        cacheable = cache_misses[sizes <= _MAX_CACHED_LENGTH]
        self._known.update(zip(keys[cacheable], counts[cacheable].tolist()))
        return counts

    def count_in_pieces(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text by splitting it into pieces and summing their counts."""
        data, offsets = flatten_bytes(texts)
        split_points = self._boundaries(data, offsets)
        if self._adds_space:
            data = np.delete(data, split_points)
            offsets = offsets - np.searchsorted(split_points, offsets)
            split_points = split_points - np.arange(len(split_points))
        starts = np.sort(np.concatenate([split_points, offsets]))
        pieces, piece_indices = factorise(unflatten_bytes(data, starts))
        prefix_sums = np.append(0, np.cumsum(self._lengths(pieces)[piece_indices]))
        return pa.array(np.diff(prefix_sums[np.searchsorted(starts, offsets)]))

    def count_whole(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text without splitting it."""
        counts = []
        for batch in byte_batches(texts, _CALL_BYTES):
            decoded = [text.decode(errors="replace") for text in batch.to_numpy(False)]
            counts += map(len, self._encode(decoded))
        return pa.array(counts, pa.int64())

    def _survives_splitting(self, separator: str) -> bool:
        probe = pa.array(
            [_PROBE_TEXT.replace(" ", separator).encode()], pa.large_binary()
        )
        return self.count_in_pieces(probe).equals(self.count_whole(probe))

    def splits_safely(self) -> bool:
        """Return whether splitting on spaces preserves the token count of a probe text."""
        return bool(self._separates[ord(" ")])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    count_col: str = "n_tokens",
    split: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``count_col`` with the number of tokens the tokenizer produces for each full text.

    ``tokenizer_path`` is a local ``.json`` file for tokenizers or ``.model`` file for
    sentencepiece. No BOS or EOS tokens are added and nothing is truncated or padded; special
    tokens inside a text are counted as the library counts them. Null and empty texts have 0 tokens.
    Very long texts are split even if they have no spaces, but a single word is never split.
    Pass ``split=False`` for a tokenizer whose tokens span spaces; otherwise ``ValueError`` is
    raised if this is detected on a probe text.
    """
    path = Path(tokenizer_path)
    model_bytes = path.read_bytes()
    suffix = path.suffix
    if not TokenCounter(model_bytes, suffix).splits_safely() and split:
        raise ValueError(f"{path.name} doesn't work word by word; pass split=False")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def create_kernel() -> Kernel:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(broadcast_model.value, suffix)
        return counter.count_in_pieces if split else counter.count_whole

    return docs.withColumn(
        count_col, apply_text_kernel(text_col, create_kernel, "long", batch_bytes)
    )
