"""Aligning two tokenizers over a corpus, through an inverted index of their token pairs.

Tokens of tokenizer A and of tokenizer B are *linked* where their bytes overlap. How often two ids
are linked tells how to carry embeddings or predictions from one vocabulary to the other, and how
typical a document's links are.

A corpus has about one link for every two bytes, so links never become rows. Each task numbers its
documents in blocks, and keeps for every pair of ids compressed bitmaps of the block's documents.
Plane ``k`` holds those in which bit ``k`` of the pair's multiplicity is set. Then:

- the bitmaps of a block's batches are OR-merged into one per pair and plane;
- a pair's documents are the popcount of its OR-merged planes, and its links the planes' popcounts
  weighted by powers of two;
- walking the postings returns the corpus-wide counts to the documents, without encoding them again.

No row and no group outgrows a block, however frequent a pair is.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phasorlake.llm import bitmaps
from phasorlake.llm.byte_level import ByteLevelEncoder
from phasorlake.llm.joins import join_lookup
from phasorlake.llm.merging import Tokens
from phasorlake.llm.piece_model import read_model
from phasorlake.llm.pieces import PieceEncoder
from phasorlake.llm.texts import (
    byte_batches,
    unflatten_bytes,
    flatten_bytes,
    limit_arrow_batches,
    utf8,
)
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.sources.scratch import materialize

BATCH_BYTES = 2 << 20
# A block ends with the batch that takes its texts beyond this size, or when its slots are used up.
BLOCK_BYTES = 16 << 20

PAIR_KEY = ["a_id", "b_id"]
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

_INDEX_SCHEMA = (
    "block bigint, a_id int, b_id int, planes array<binary>, slot int, "
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
)
_SCORES_SCHEMA = "block bigint, slot int, n_best bigint, count_sum bigint"
_NUM_BIT_PLANES = 32
_PAIR_BATCH_SIZE = 2048


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins; no value is negative."""
    return np.flatnonzero(values != np.append(-1, values)[:-1])


def _filter_tokens_by_text(
    tokens: Tokens, bounds: np.ndarray, is_kept: np.ndarray
) -> Tokens:
    """The tokens that are left when some texts are taken out of a batch."""
    if is_kept.all():
        return tokens
    kept = np.repeat(is_kept, np.diff(np.searchsorted(tokens.ends, bounds, "right")))
    return Tokens(tokens.ids[kept], np.cumsum(np.diff(tokens.ends, prepend=0)[kept]))


class Aligner:
    """Aligns a byte-level BPE tokenizer (A, a ``.json`` file) with a SentencePiece model (B)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a = ByteLevelEncoder(a_path)
        self.b = PieceEncoder(read_model(b_path))
        # Every id in decimal with each of the three marks that can follow it, and with none.
        numbers = range(max(self.a.size, self.b.size))
        spelt = [
            f"{number}{mark}".encode()
            for number in numbers
            for mark in (",", "|", ";", "")
        ]
        self._spelt = pa.array(spelt, pa.large_binary())

    def _tokens(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both tokenizations of a space and each text, and the texts' bounds.

        A text counts as empty unless B's pieces give back just those bytes.
        """
        batch = self.b.normalise(texts)
        pieces = self.b.segment(batch)
        spaced = pc.binary_replace_slice(texts, 0, 0, " ")
        is_kept = pc.equal(unflatten_bytes(batch.data, batch.bounds), spaced).to_numpy(
            False, True
        )
        unknown_ends = pieces.ends[pieces.ids == self.b.unknown]
        is_kept[np.searchsorted(batch.bounds, unknown_ends) - 1] = False
        bounds = np.append(0, np.cumsum(np.diff(batch.bounds) * is_kept))
        tokens = self.a(flatten_bytes(spaced.filter(is_kept))[0], bounds)
        return tokens, _filter_tokens_by_text(pieces, batch.bounds, is_kept), bounds

    def _digests(
        self, a: Tokens, b: Tokens, groups: np.ndarray, texts: np.ndarray
    ) -> list[str]:
        """Each text's digest, given how many A and B tokens precede each group and text border."""
        a_marked, b_marked = a.ids * 4, b.ids * 4
        a_marked[groups[0, 1:] - 1] |= 1
        b_marked[groups[1, 1:] - 1] |= 2
        b_marked[texts[1, texts[1] > 0] - 1] |= 3
        from_b = np.repeat(
            np.tile([False, True], groups.shape[1] - 1), np.diff(groups).T.ravel()
        )
        marked = np.empty(len(from_b), np.int32)
        marked[np.flatnonzero(~from_b)], marked[np.flatnonzero(from_b)] = (
            a_marked,
            b_marked,
        )
        data, offsets = flatten_bytes(self._spelt.take(marked))
        listings = np.split(data, offsets[texts.sum(0)[1:-1]])
        return [
            hashlib.sha256(listing).hexdigest() if len(listing) else ""
            for listing in listings
        ]

    def __call__(self, texts: pa.Array) -> tuple[dict, np.ndarray]:
        """Each text's measures and digest, and all links in order, each as the code of its pair."""
        a, b, bounds = self._tokens(texts)
        # Every stretch between two token ends of either side is one link.
        ended = np.zeros(bounds[-1] + 1, np.uint8)
        ended[a.ends] = 1
        ended[b.ends] += 2
        link_ends = np.flatnonzero(ended > 0)
        sides = ended[link_ends]
        before = np.zeros((2, len(sides) + 1), np.int64)
        np.cumsum([sides & 1, sides >> 1], 1, np.int64, before[:, 1:])
        group_ends = np.append(0, np.flatnonzero(sides == 3) + 1)
        text_ends = np.searchsorted(link_ends, bounds, "right")
        totals = [
            *before[:, text_ends],
            np.searchsorted(group_ends, text_ends),
            text_ends,
        ]
        digests = self._digests(a, b, before.take(group_ends, 1), before[:, text_ends])
        pairs = a.ids[before[0, :-1]] * np.int64(self.b.size) + b.ids[before[1, :-1]]
        return dict(zip(METRIC_COLUMNS, np.diff(totals)), groups_sha256=digests), pairs


def _build_bit_planes(
    pairs: np.ndarray, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Plane by plane, the keys and bitmaps of some links. A key is a pair's code and a plane."""
    links = np.sort(pairs * bitmaps.SLOTS + slots)
    firsts = _find_run_starts(links)
    postings = links[firsts]
    multiplicities = np.diff(firsts, append=len(links))
    for plane in range(int(multiplicities.max(initial=1)).bit_length()):
        in_plane = postings[np.flatnonzero(multiplicities & 1 > 0)]
        pairs = in_plane // bitmaps.SLOTS
        slots = in_plane & bitmaps.SLOTS - 1
        firsts = _find_run_starts(pairs)
        sets = bitmaps.from_members(slots, np.diff(firsts, append=len(pairs)))
        yield pairs[firsts] * _NUM_BIT_PLANES + plane, sets
        more = np.flatnonzero(multiplicities > 1)
        postings = postings[more]
        multiplicities = multiplicities[more] >> 1


def _merge_postings(fragments: list[tuple[np.ndarray, pa.Array]], b_size: int) -> dict:
    """A block's postings from the bitmaps of its batches. A plane without documents is empty."""
    keys = np.concatenate([keys for keys, _ in fragments])
    order = np.argsort(keys, kind="stable")
    firsts = _find_run_starts(keys[order])
    sets = bitmaps.union(
        pa.concat_arrays([sets for _, sets in fragments]).take(order), firsts
    )
    pairs, planes = np.divmod(keys[order[firsts]], _NUM_BIT_PLANES)
    pairs, owners, sizes = np.unique(pairs, return_inverse=True, return_counts=True)
    bounds = np.append(0, np.cumsum(planes[np.cumsum(sizes) - 1] + 1))
    lengths = np.zeros(bounds[-1] + 1, np.int64)
    lengths[bounds[owners] + planes + 1] = pc.binary_length(sets)
    padded = unflatten_bytes(flatten_bytes(sets)[0], np.cumsum(lengths)).cast(
        pa.binary()
    )
    lists = pa.ListArray.from_arrays(bounds.astype(np.int32), padded)
    return dict(zip(PAIR_KEY, np.divmod(pairs, b_size)), planes=lists)


def _assign_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple]:
    """A task's documents in small batches: the block of each, and their slots, keys and texts."""
    block = TaskContext.get().partitionId() << 32
    used = 0
    size = 0
    for batch in batches:
        keys = batch["key"]
        for texts in byte_batches(batch["text"], min(BATCH_BYTES, block_bytes)):
            while len(texts):
                if used == bitmaps.SLOTS or size >= block_bytes:
                    block, used, size = block + 1, 0, 0
                count = min(len(texts), bitmaps.SLOTS - used)
                yield block, np.arange(used, used + count), keys[:count], texts[:count]
                used = used + count
                size = size + texts[:count].nbytes
                keys, texts = keys[count:], texts[count:]


def _build_index_batch(schema: pa.Schema, block: int, columns: dict) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    blank = {field.name: pa.nulls(size, field.type) for field in schema}
    return pa.record_batch(blank | columns | {"block": np.full(size, block)}, schema)


def _flatten_planes(planes: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All bitmaps of some postings, with the row of each and what a member counts for."""
    rows = pc.list_parent_indices(planes).to_numpy()
    bounds = planes.offsets.to_numpy()
    levels = np.arange(bounds[0], bounds[-1], dtype=np.int64) - bounds[rows]
    return planes.flatten(), rows, 1 << levels


def _count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, rows, weights = _flatten_planes(batch["planes"])
        firsts = _find_run_starts(rows)
        links = np.add.reduceat(bitmaps.popcount(sets) * weights, firsts)
        documents = bitmaps.popcount(bitmaps.union(sets, firsts))
        ids = {name: batch[name] for name in PAIR_KEY}
        yield pa.record_batch(ids | {"links": links, "documents": documents})


def _score_blocks(postings: pa.Table, blocks: np.ndarray) -> dict:
    """Walk the postings of whole blocks, adding each pair's count and rank to its documents."""
    spans = group_slices(blocks)
    sums = np.zeros((2, len(spans) * bitmaps.SLOTS), np.int64)
    for first in range(0, len(postings), _PAIR_BATCH_SIZE):
        part = postings.slice(first, _PAIR_BATCH_SIZE)
        sets, rows, weights = _flatten_planes(part["planes"].combine_chunks())
        slots, owners = bitmaps.members(sets)
        places = (blocks[first + rows] * bitmaps.SLOTS)[owners] + slots
        for total, name in zip(sums, ("is_best", "links")):
            np.add.at(total, places, (part[name].to_numpy()[rows] * weights)[owners])
    used = np.flatnonzero(sums[1])
    names = postings["block"].to_numpy()[[span.start for span in spans]]
    return {
        "block": names[used // bitmaps.SLOTS],
        "slot": used % bitmaps.SLOTS,
        "n_best": sums[0, used],
        "count_sum": sums[1, used],
    }


@dataclass(frozen=True)
class PairIndex:
    """A corpus's stored index.

    ``documents`` gives each document's ``block`` and ``slot`` with its ``key``, ``MEASURES`` and
    digest. ``postings`` has the ``planes`` of every ``block``, ``a_id`` and ``b_id``.
    """

    documents: DataFrame
    postings: DataFrame

    def pair_counts(self) -> DataFrame:
        """Each linked pair's ``links`` and ``documents``, and whether it ``is_best`` for its B id.

        All pairs that tie for a B id's most links are best.
        """
        per_block = self.postings.select(*PAIR_KEY, "planes").mapInArrow(
            _count_postings, "a_id int, b_id int, links bigint, documents bigint"
        )
        counts = per_block.groupBy(PAIR_KEY).agg(
            *(F.sum(n).alias(n) for n in ("links", "documents"))
        )
        # A B id has at most one row for each id of A.
        most = F.max("links").over(Window.partitionBy("b_id"))
        return counts.withColumn("is_best", col("links") == most)

    def document_scores(self) -> DataFrame:
        """``documents`` with ``n_best`` and ``count_sum``; see ``align_tokenizers``."""
        rated = join_lookup(
            self.postings, self.pair_counts().drop("documents"), PAIR_KEY, "block"
        )
        scores = map_groups(
            rated.drop(*PAIR_KEY), ["block"], _score_blocks, _SCORES_SCHEMA
        )
        scored = self.documents.join(scores, ["block", "slot"], "left")
        return scored.fillna(0, ["n_best", "count_sum"])


def build_pair_index(
    docs: DataFrame,
    aligner: Aligner,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> PairIndex:
    """Encode every text once with both tokenizers, and store the index without a shuffle.

    One task writes a block's documents and postings together, so they agree even if it is retried.
    """
    texts = docs.select(col(id_col).alias("key"), utf8(text_col).alias("text"))
    row_type = StructType.fromDDL(_INDEX_SCHEMA).add(
        "key", texts.schema["key"].dataType
    )
    schema = to_arrow_schema(row_type)
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in groupby(
            _assign_blocks(batches, block_bytes), itemgetter(0)
        ):
            fragments = []
            for _, slots, keys, part in parts:
                measures, pairs = shared.value(part)
                fragments += _build_bit_planes(
                    pairs, np.repeat(slots, measures["n_links"])
                )
                yield _build_index_batch(
                    schema, block, measures | {"slot": slots, "key": keys}
                )
            yield _build_index_batch(
                schema, block, _merge_postings(fragments, shared.value.b.size)
            )

    limit_arrow_batches()
    rows = materialize(texts.mapInArrow(run, row_type))
    return PairIndex(
        documents=rows.where("slot IS NOT NULL").drop(*PAIR_KEY, "planes"),
        postings=rows.where("slot IS NULL").select("block", *PAIR_KEY, "planes"),
    )


def align_tokenizers(
    docs: DataFrame,
    aligner: Aligner,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """How the two tokenizations of each whole text, with a space in front, line up.

    Gives the id, the numbers of tokens ``n_a`` and ``n_b``, and:

    - ``n_groups``: the stretches between offsets where tokens of both sides end;
    - ``n_links``, and ``count_sum``, the sum of the corpus-wide counts of their pairs;
    - ``n_best``: the links whose pair has the highest count of its B id, ties included;
    - ``groups_sha256``: the digest of the groups' ids, written like ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose bytes B doesn't give back, has zeros and an empty digest.
    Repeated rows each count and each get a row; the id is only passed on, and may be null.
    """
    scores = build_pair_index(
        docs, aligner, id_col, text_col, block_bytes
    ).document_scores()
    results = *METRIC_COLUMNS, "n_best", "count_sum", "groups_sha256"
    return scores.select(col("key").alias(id_col), *results)
