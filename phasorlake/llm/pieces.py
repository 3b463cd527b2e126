"""SentencePiece encoding and decoding, with piece offsets into the original text.

Normalisation records each character's source offset. The normalised text is split wherever no
piece can span two adjacent characters, each distinct segment is merged into pieces, and piece
boundaries are mapped back to source offsets. This allows labels on the raw text, such as spans to
mask, to be aligned with the pieces even when normalisation changes lengths.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, inline

from phasorlake.llm.joins import make_temp_column_name
from phasorlake.llm.merging import MergeTable, Tokens, encode_words
from phasorlake.llm.normalising import (
    LiteralTrie,
    Normalised,
    drop_overlapping_matches,
    sanitise_utf8,
)
from phasorlake.llm.piece_model import PieceType, PieceModel
from phasorlake.llm.texts import (
    character_starts,
    code_points,
    unflatten_bytes,
    flatten_bytes,
    limit_arrow_batches,
    apply_text_kernel,
    concat_ranges,
    utf8,
)

BATCH_BYTES = 2 << 20

_ENCODED_SCHEMA = "struct<ids: array<int>, offsets: array<int>>"
_ROUND_TRIP_SCHEMA = "struct<ids: array<int>, offsets: array<int>, decoded: string>"


class PieceEncoder:
    """Encodes batches of texts as pieces. The encoder's size depends only on the model."""

    def __init__(self, model: PieceModel) -> None:
        self.normalise = model.normaliser
        self.size = len(model.pieces)
        self.unknown = model.kinds.index(PieceType.UNKNOWN)
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        vocab = {
            piece: id_ for id_, (piece, kind) in entries if kind == PieceType.NORMAL
        }
        byte_ids = [
            id_
            for _, id_ in sorted((p, i) for i, (p, k) in entries if k == PieceType.BYTE)
        ]
        self._byte_ids = np.array(byte_ids) if model.byte_fallback else None
        user_defined = {
            piece: id_
            for id_, (piece, kind) in entries
            if kind == PieceType.USER_DEFINED
        }
        self._user_defined = LiteralTrie(user_defined) if user_defined else None

        # Characters that only occur inside longer pieces still need symbol ids for merging.
        extra_chars = sorted(set("".join(vocab)) - vocab.keys())
        symbols = vocab | {
            character: self.size + n for n, character in enumerate(extra_chars)
        }
        characters = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        self._symbols = np.full(max(characters, default=0) + 2, self.unknown, np.int32)
        self._symbols[list(characters)] = list(characters.values())

        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1].tolist()
        self._merges = MergeTable(
            (symbols[piece[:split]], symbols[piece[split:]], ranks[id_], id_)
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        # Lookup table indexed by adjacent bytes: True if no piece can span the pair.
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for left, right in {pair for piece in vocab for pair in pairwise(piece)}:
            self._separates[left.encode()[-1], right.encode()[0]] = False

    def _encode_words(self, data: np.ndarray, bounds: np.ndarray) -> Tokens:
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        symbols = self._symbols.take(code_points(data, starts), mode="clip")
        ids, positions = self._merges.apply(symbols, np.searchsorted(starts, bounds))
        ids[ids >= self.size] = self.unknown
        starts = starts[positions]
        is_unknown = ids == self.unknown
        if self._byte_ids is not None:
            repeats = np.where(is_unknown, np.diff(starts, append=len(data)), 1)
            ids = np.repeat(ids, repeats)
            starts = concat_ranges(starts, repeats)
            ids = np.where(ids == self.unknown, self._byte_ids[data[starts]], ids)
        return Tokens(ids, np.append(starts[1:], len(data)))

    def _between_cuts(self, batch: Normalised, is_boundary: np.ndarray) -> Tokens:
        """Encode the segments between boundaries. User-defined pieces are never split or merged."""
        if not self._user_defined:
            return encode_words(
                batch.data, np.flatnonzero(is_boundary), self._encode_words
            )
        starts, stops, literal_ids = drop_overlapping_matches(
            self._user_defined.longest_matches(batch)
        )
        is_boundary[starts] = is_boundary[stops] = True
        ids, ends = encode_words(
            batch.data, np.flatnonzero(is_boundary), self._encode_words
        )
        first_idx = np.searchsorted(ends, starts, "right")
        last_idx = np.searchsorted(ends, stops)
        ids[last_idx], drop_idx = literal_ids, concat_ranges(
            first_idx, last_idx - first_idx
        )
        return Tokens(np.delete(ids, drop_idx), np.delete(ends, drop_idx))

    def segment(self, batch: Normalised) -> Tokens:
        """Split a normalised batch into pieces. Consecutive unknown pieces collapse into one."""
        data = batch.data
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[batch.bounds] = True
        ids, ends = self._between_cuts(batch, is_boundary)
        drop_idx = np.flatnonzero(
            (ids[:-1] == self.unknown) & (ids[1:] == self.unknown)
        )
        drop_idx = drop_idx[~np.isin(ends[drop_idx], batch.bounds)]
        return Tokens(np.delete(ids, drop_idx), np.delete(ends, drop_idx))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each binary text as piece ``ids`` and the byte ``offsets`` of their boundaries."""
        batch = self.normalise(texts)
        ids, ends = self.segment(batch)
        id_bounds = np.searchsorted(ends, batch.bounds, "right")
        starts = character_starts(batch.data, np.append(0, ends)[:-1])
        counts = np.diff(id_bounds)
        non_empty = counts > 0
        offsets = np.insert(
            batch.source[starts], id_bounds[1:][non_empty], batch.source_ends[non_empty]
        )
        offsets -= np.repeat(
            flatten_bytes(texts)[1][:-1].astype(offsets.dtype), counts + non_empty
        )
        lists = (id_bounds, ids), (
            np.append(0, np.cumsum(counts + non_empty)),
            offsets.view(np.int32),
        )
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(bounds.astype(np.int32), values)
                for bounds, values in lists
            ],
            ["ids", "offsets"],
        )


class PieceDecoder:
    """Decodes batches of piece id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        normaliser = model.normaliser
        strip_prefix = normaliser.adds_space or normaliser.squeezes_spaces
        stripped_kinds = (
            (PieceType.NORMAL, PieceType.USER_DEFINED) if strip_prefix else ()
        )
        stripped = [
            surface.removeprefix(b" ") if kind in stripped_kinds else surface
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._size = len(surfaces)
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        self._surfaces = pa.array(surfaces + stripped, pa.large_binary())
        # Models that collapse spaces keep stripping leading spaces until the output is non-empty.
        self._begins_text = np.array(
            [*map(bool, stripped if normaliser.squeezes_spaces else surfaces)]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids into a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown, ids)
        bounds = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        content_idx = np.append(np.flatnonzero(self._begins_text[ids]), len(ids))
        prefix_ends = np.minimum(
            content_idx[np.searchsorted(content_idx, bounds[:-1])] + 1, bounds[1:]
        )
        ids[concat_ranges(bounds[:-1], prefix_ends - bounds[:-1])] += self._size
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        # A UTF-8 character cannot span a control piece, even though that piece decodes to no bytes.
        run_bounds = np.union1d(bounds, np.flatnonzero(np.diff(offsets) == 0))
        data, offsets = flatten_bytes(
            sanitise_utf8(unflatten_bytes(data, offsets[run_bounds]))
        )
        texts = unflatten_bytes(data, offsets[np.searchsorted(run_bounds, bounds)])
        return texts.view(pa.large_string()).cast(pa.string())


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    offsets_col: str = "piece_offsets",
) -> DataFrame:
    """Add piece id and offset columns. Ids match the sentencepiece library's for each full text.

    Piece ``i`` covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If a character
    produces several pieces, the last covers its bytes and the others have empty spans, as does the
    model's dummy prefix space. Null and empty texts produce two empty lists, and invalid UTF-8
    bytes are treated as U+FFFD. Ties between merges are resolved leftmost first. User-defined
    pieces are kept intact wherever they occur, using leftmost-longest matching.
    No shuffle is required. Memory use for a very long text is proportional to its length.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))
    encoded_col = make_temp_column_name("encoded")
    encoding = apply_text_kernel(
        text_col, lambda: encoder.value, _ENCODED_SCHEMA, BATCH_BYTES
    )
    output_cols = {
        ids_col: col(encoded_col)["ids"],
        offsets_col: col(encoded_col)["offsets"],
    }
    return (
        docs.withColumn(encoded_col, encoding)
        .withColumns(output_cols)
        .drop(encoded_col)
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each id list, matching the sentencepiece library.

    Null and empty lists decode to an empty string. Null or out-of-range ids decode as the unknown
    piece, and each byte piece that is not part of a valid UTF-8 character decodes as U+FFFD.
    """
    decoder = df.sparkSession.sparkContext.broadcast(PieceDecoder(model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder.value, batches)

    limit_arrow_batches()
    return df.withColumn(text_col, arrow_udf(decode_batches, "string")(ids_col))


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode a text column, returning a struct of ``ids``, ``offsets`` and ``decoded``.

    Both steps run in the same Python worker, along with any Arrow UDF applied to the result.
    """
    sc = SparkSession.active().sparkContext
    codec_broadcast = sc.broadcast((PieceEncoder(model), PieceDecoder(model)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec_broadcast.value
        ids, offsets = encoder(texts).flatten()
        return pc.make_struct(
            ids, offsets, decoder(ids), field_names=["ids", "offsets", "decoded"]
        )

    return apply_text_kernel(
        text, lambda: encode_and_decode, _ROUND_TRIP_SCHEMA, BATCH_BYTES
    )


def piece_spans(
    docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per piece with ``position``, ``piece_id``, ``begin``, ``end`` and ``surface``.

    Positions are zero-based, and the surface is the original text between the two byte offsets.
    Empty texts produce no rows.
    """
    encoded = encode(
        docs.select(col(id_col).alias("key"), utf8(text_col).alias("text")), model
    )
    spans_sql = """transform(piece_ids, (id, i) -> named_struct(
        'position', i, 'piece_id', id, 'begin', piece_offsets[i], 'end', piece_offsets[i + 1],
        'surface', string(
            substring(text, piece_offsets[i] + 1, piece_offsets[i + 1] - piece_offsets[i]))))"""
    return encoded.select(col("key").alias(id_col), inline(expr(spans_sql)))
