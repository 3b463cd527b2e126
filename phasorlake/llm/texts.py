"""Word- and byte-level text utilities for Spark expressions and size-bounded Arrow batches."""

import string
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    size,
    split,
    transform,
    translate,
)

# Whitespace word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
BATCH_BYTES = 1 << 20

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 4 << 20

Kernel = Callable[[pa.Array], pa.Array]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def words(text: Column | str) -> Column:
    """Split a text into words on whitespace, preserving order."""
    return array_remove(split(null_to_empty(text), f"[{SPACE}]"), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text."""
    return size(words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batches() -> None:
    """Cap the session's Arrow batch size in bytes, unless the user has already configured it.

    The default batch size is 10,000 rows, which for documents means tens of megabytes in every
    intermediate buffer.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BYTES_SETTING, _ARROW_BYTES)


def byte_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive ``large_binary`` slices of about ``batch_bytes``. No text is split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // batch_bytes, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield unflatten_bytes(*flatten_bytes(texts[start:stop].cast(pa.large_binary())))


def apply_text_kernel(
    text: Column | str,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a kernel to batches of text bytes. Each task builds its own with ``kernel_factory``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, byte_batches(batch, batch_bytes))

    limit_arrow_batches()
    return arrow_udf(process_batches, return_type)(utf8(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``large_binary`` array's bytes and zero-based offsets, including the end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_binary`` array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the character at each byte position in valid UTF-8."""
    starts = positions.copy()
    continuations = np.flatnonzero(data[starts] & 0xC0 == 0x80)
    while len(continuations):
        starts[continuations] -= 1
        continuations = continuations[data[starts[continuations]] & 0xC0 == 0x80]
    return starts


def code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the code point at each start offset in valid UTF-8."""
    codes = data[starts].astype(np.int32)
    multibyte = np.flatnonzero(codes >= 0xC0)
    continuation_counts = np.searchsorted([0xC0, 0xE0, 0xF0], codes[multibyte], "right")
    codes[multibyte] &= 0x3F >> continuation_counts
    for offset in (1, 2, 3):
        pending = multibyte[continuation_counts >= offset]
        codes[pending] = (
            codes[pending] << 6
            | data.take(starts[pending] + offset, mode="clip") & 0x3F
        )
    return codes


def lower_bytes(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters in an Arrow batch, matching ``ascii_lower``."""
    return pc.ascii_lower(texts.view(pa.large_string())).view(pa.large_binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in a batch in order, and the index of the text each one came from."""
    lists = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    tokens = lists.flatten().view(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_word),
        pc.list_parent_indices(lists).filter(is_word).to_numpy(),
    )


def factorise(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit key to a slot in a table of size ``2 ** bits`` using Fibonacci hashing."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value, deterministic across processes."""
    data, offsets = flatten_bytes(values)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(((positions + 1) << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into ``num_lists`` lists. The values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class MemoCache(dict):
    """Memoization cache that is cleared on a miss once it holds ``capacity`` entries."""

    def __init__(self, function: Callable, capacity: int) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value
