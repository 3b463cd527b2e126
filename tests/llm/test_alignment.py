"""Test tokenizer alignment against a reference implementation built on the two tokenizer libraries."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from phasorlake.llm import bitmaps, queries
from phasorlake.llm.alignment import Aligner, align_tokenizers, build_pair_index
from phasorlake.llm.byte_level import ByteLevelEncoder
from phasorlake.llm.texts import flatten_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    very_long_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def paths():
    return [
        queries.tokenizer_file(n)
        for n in (queries.BYTE_LEVEL_TOKENIZER, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def aligner(paths):
    return Aligner(*paths)


class ReferenceAligner:
    def __init__(self, a_path, b_path):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self.b.is_byte(id_)
                else piece.replace("▁", " ").encode()
            )
            for id_, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))
        ]

    def groups_and_links(self, text):
        b_ids = self.b.encode(text or "")
        if (
            not text
            or b"".join(self.b_bytes[id_] for id_ in b_ids) != f" {text}".encode()
        ):
            return [], []
        encoding = self.a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        a_ends = list(accumulate(map(len, encoding.tokens)))
        b_ends = list(accumulate(len(self.b_bytes[id_]) for id_ in b_ids))
        groups = []
        links = []
        i = 0
        j = 0
        first_a = 0
        first_b = 0
        while i < len(a_ids):
            links.append((a_ids[i], b_ids[j]))
            a_end, b_end = a_ends[i], b_ends[j]
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)
            if a_end == b_end:
                groups.append((a_ids[first_a:i], b_ids[first_b:j]))
                first_a, first_b = i, j
        return groups, links

    def results(self, docs):
        """Return the expected per-document rows and per-token-pair rows."""
        aligned = [(doc_id, *self.groups_and_links(text)) for doc_id, text in docs]
        pair_counts = Counter(link for *_, links in aligned for link in links)
        doc_freqs = Counter(link for *_, links in aligned for link in set(links))
        max_counts = defaultdict(int)
        for (_, b_id), count in pair_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        rows = []
        for doc_id, groups, links in aligned:
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in g) for g in groups
            )
            token_counts = [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            num_best_links = sum(
                pair_counts[link] == max_counts[link[1]] for link in links
            )
            digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
            pair_count_sum = sum(pair_counts[link] for link in links)
            rows.append(
                (
                    doc_id,
                    *token_counts,
                    len(groups),
                    len(links),
                    num_best_links,
                    pair_count_sum,
                    digest,
                )
            )
        return rows, [
            (*pair, n, doc_freqs[pair], n == max_counts[pair[1]])
            for pair, n in pair_counts.items()
        ]


@pytest.fixture(scope="module")
def plain(paths):
    return ReferenceAligner(*paths)


def test_corpus_alignment_matches_reference(spark, corpus_dir, corpus_texts, plain):
    expected, _ = plain.results(corpus_texts.items())
    assert_same_rows(queries.tokenizer_alignment(spark, corpus_dir), expected)


def test_handles_full_blocks_and_duplicate_rows_without_broadcast(
    spark, aligner, plain, no_broadcast
):
    texts = EDGE_CASE_TEXTS + [
        generate_text(n % 700, 3) for n in range(2 * bitmaps.SLOTS + 900)
    ]
    rows = [(None if n == 5 else n // 2, text) for n, text in enumerate(texts)] + [
        (7, "a")
    ] * 2
    docs, (expected, expected_pairs) = table(
        spark, rows, "doc_id long, text string"
    ), plain.results(rows)
    assert_same_rows(align_tokenizers(docs, aligner), expected)
    index = build_pair_index(docs, aligner, block_bytes=20_000)
    assert index.postings.select("block").distinct().count() > 4
    assert_same_rows(index.pair_counts(), expected_pairs)


@pytest.mark.parametrize("texts", [[], [None, "", "▁"], very_long_texts()[1:]], ids=len)
def test_handles_empty_unalignable_and_very_long_texts(spark, aligner, plain, texts):
    expected, _ = plain.results(enumerate(texts))
    assert_same_rows(align_tokenizers(documents(spark, texts), aligner), expected)


def test_byte_level_encoder_matches_tokenizers_library(aligner, plain):
    rng = random.Random(4)
    fragments = [*"   '''stdml\n\t\x1c\x85\u00a0é7٣!\U00010940😀", "re", "ve", "ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(20_000)
    ]
    data, offsets = flatten_bytes(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    ids, ends = aligner.a(data, offsets)
    actual = [
        part.tolist()
        for part in np.split(ids, np.searchsorted(ends, offsets[1:-1], "right"))
    ]
    assert actual == [
        plain.a.encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelEncoder(queries.tokenizer_file(queries.COUNTING_TOKENIZER))


def test_bitmaps_behave_like_sets(monkeypatch):
    monkeypatch.setattr(bitmaps, "_EXPANDED", 7)
    rng = random.Random(8)
    sizes = rng.choices([0, 1, 130, 255, 256, 257, bitmaps.SLOTS], k=60)
    sets = [sorted(rng.sample(range(bitmaps.SLOTS), size)) for size in sizes]
    packed = bitmaps.from_members(np.array(sum(sets, [])), np.array(sizes))
    assert bitmaps.popcount(packed).tolist() == sizes
    assert [len(value) for value in packed.to_pylist()] == [
        min(2 * size, 512) for size in sizes
    ]
    slots, bitmap_indices = bitmaps.members(bitmaps.union(packed, np.arange(0, 60, 2)))
    expected = [
        (n, slot)
        for n in range(30)
        for slot in sorted({*sets[2 * n], *sets[2 * n + 1]})
    ]
    assert sorted(zip(bitmap_indices.tolist(), slots.tolist())) == expected
