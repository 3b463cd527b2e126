"""Byte-level byte-pair encoding (BPE) and decoding of full texts, without a shuffle."""

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from phasorlake.llm.texts import (
    Kernel,
    unflatten_bytes,
    factorise,
    flatten_bytes,
    apply_text_kernel,
)
from phasorlake.llm.transducer import ID_BYTES, Transducer, recover_merges
from phasorlake.llm.utf8 import Utf8Stream

# Standard byte-level pre-tokenization pattern: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for pre-tokenization.
_NEWER_UNICODE_PATTERN = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_NEWER_UNICODE_PREFILTER = re.compile("[\u0558-\U0003fc3f]")
_UNASSIGNED = "\uffff"
# Maximum number of a text's pre-tokens held as Python objects at a time.
_BATCH_SIZE = 1 << 18
# Number of tokens decoded per chunk.
_CHUNK_TOKENS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line holds a base64 token and its rank, which is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _pretokenize(text: str, splitter: "regex.Pattern") -> pa.Array:
    has_newer_chars = (
        not text.isascii()
        and _NEWER_UNICODE_PREFILTER.search(text)
        and _NEWER_UNICODE_PATTERN.search(text)
    )
    if len(text) <= _BATCH_SIZE and not has_newer_chars:
        return pa.array(splitter.findall(text, concurrent=False), pa.large_string())
    matches = splitter.finditer(
        _NEWER_UNICODE_PATTERN.sub(_UNASSIGNED, text) if has_newer_chars else text
    )
    batches = chain(
        [()],
        batched((text[match.start() : match.end()] for match in matches), _BATCH_SIZE),
    )
    return pa.concat_arrays([pa.array(batch, pa.large_string()) for batch in batches])


def encode_batch(
    texts: pa.Array, transducer: Transducer, splitter: "regex.Pattern"
) -> pa.Array:
    """Encode each binary text as a list of token ids. Each distinct pre-token is encoded once."""
    pretokenized = [
        _pretokenize(text.decode(errors="replace"), splitter)
        for text in texts.to_pylist()
    ]
    unique_pretokens, indices = factorise(
        pa.concat_arrays(pretokenized).view(pa.large_binary())
    )
    ids, offsets = flatten_bytes(transducer.encode(unique_pretokens).take(indices))
    offsets = offsets[np.cumsum([0, *map(len, pretokenized)])] // ID_BYTES
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4"))


def _make_encoder_factory(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str
) -> Callable[[], Kernel]:
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    vocab_bc = docs.sparkSession.sparkContext.broadcast((ranks, recover_merges(ranks)))

    def make_encoder() -> Kernel:
        transducer = Transducer(*vocab_bc.value)
        splitter = regex.compile(pattern)
        return lambda texts: encode_batch(texts, transducer, splitter)

    return make_encoder


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``ids_col`` with the token ids of each full text, matching tiktoken's ``encode_ordinary``.

    Each match of ``pattern`` is encoded independently in linear time, with no special tokens. Null
    and empty texts produce an empty list. Invalid UTF-8 bytes are treated as U+FFFD. When merges
    tie, the leftmost is applied first.
    """
    ids = apply_text_kernel(
        text_col, _make_encoder_factory(docs, ranks, pattern), "array<int>"
    )
    return docs.withColumn(ids_col, ids)


def build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table. Unused ids and one extra final entry map to U+FFFD."""
    tokens = ["\ufffd".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def decode_stream(
    chunks: Iterable[Sequence[int]], token_table: pa.Array
) -> Iterator[str]:
    """Yield the characters completed by each chunk of token ids, then flush the decoder."""
    stream = Utf8Stream()
    unknown_id = len(token_table) - 1
    for chunk in chunks:
        ids = np.asarray(chunk, np.int64)
        data, _ = flatten_bytes(
            token_table.take(np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id)))
        )
        yield stream.feed(data.tobytes())
    yield stream.finish()


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
    return id_lists.flatten().fill_null(-1).to_numpy(), np.append(0, ends)


def pack_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of ids as little-endian unsigned 32-bit integers, the token file format."""
    ids, offsets = _flatten_ids(id_lists)
    return unflatten_bytes(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES).cast(
        pa.binary()
    )


def decode_batch(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""

    def decode_ids(ids: np.ndarray) -> str:
        chunks = (
            ids[start : start + _CHUNK_TOKENS]
            for start in range(0, len(ids), _CHUNK_TOKENS)
        )
        return "".join(decode_stream(chunks, token_table))

    ids, offsets = _flatten_ids(id_lists)
    return pa.array(
        [decode_ids(ids[start:stop]) for start, stop in pairwise(offsets)], pa.string()
    )


def decode(
    df: DataFrame,
    ranks: dict[bytes, int],
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add ``text_col`` with the text decoded from each list of token ids.

    Null and empty lists decode to an empty string. Null ids, unknown ids and invalid UTF-8 bytes
    each decode to U+FFFD.
    """
    token_table_bc = df.sparkSession.sparkContext.broadcast(build_token_table(ranks))

    def decode_id_lists(id_lists: pa.Array) -> pa.Array:
        return decode_batch(id_lists, token_table_bc.value)

    return df.withColumn(text_col, arrow_udf(decode_id_lists, "string")(ids_col))


def round_trip(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> Column:
    """Return a struct column of ``token_ids`` from ``encode`` and ``decoded`` text from ``decode``.

    Both steps run in the same Python worker, as does an Arrow UDF applied to the result.
    """
    make_encoder = _make_encoder_factory(docs, ranks, pattern)
    token_table_bc = docs.sparkSession.sparkContext.broadcast(build_token_table(ranks))

    def encode_and_decode(encode_texts: Kernel, texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        arrays = ids, decode_batch(ids, token_table_bc.value)
        return pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

    return_type = "struct<token_ids: array<int>, decoded: string>"
    return apply_text_kernel(
        text_col, lambda: partial(encode_and_decode, make_encoder()), return_type
    )


def encode_and_verify(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, and ``lossless``: whether they decode to the input text.

    ``lossless`` is false if the text contains invalid UTF-8 or parts that the pattern skips.
    """
    make_encoder = _make_encoder_factory(docs, ranks, pattern)
    token_table_bc = docs.sparkSession.sparkContext.broadcast(build_token_table(ranks))

    def make_kernel() -> Kernel:
        encode_texts = make_encoder()

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = encode_texts(texts)
            lossless = pc.equal(
                decode_batch(ids, token_table_bc.value).cast(texts.type), texts
            )
            return pa.StructArray.from_arrays(
                [ids, lossless], ["token_ids", "lossless"]
            )

        return encode_and_verify_batch

    result = apply_text_kernel(
        text_col, make_kernel, "struct<token_ids: array<int>, lossless: boolean>"
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "lossless")})
