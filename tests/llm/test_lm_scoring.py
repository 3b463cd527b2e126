"""Test language model scores against reference context tree and unigram implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from phasorlake.llm import context_tree, queries
from phasorlake.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    very_long_texts,
)
from tests.support import assert_same_rows, collect_rows


def bit_contexts(text, depth):
    """Yield (leaf, bit) pairs, where leaf is the byte's bit prefix, then the preceding bytes."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield (bits[:bit_index], *reversed(data[offset - depth : offset])), int(bit)


class ReferenceContextTree:
    """Context tree trained bit by bit. P(bit) is the ratio of new to old root probability."""

    def __init__(self):
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def after(self, leaf, bit):
        updates, delta = {}, None
        for node in (leaf[:size] for size in range(len(leaf), 0, -1)):
            counts, log_kt, log_children, log_weighted = self.nodes[node]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_kt if delta is None else log_children + delta
            log_max = max(log_kt, log_children)
            log_mixed = log_max + math.log(
                (math.exp(log_kt - log_max) + math.exp(log_children - log_max)) / 2
            )
            updates[node] = (
                (counts[0] + 1 - bit, counts[1] + bit),
                log_kt,
                log_children,
                log_mixed,
            )
            delta = log_mixed - log_weighted
        return updates, delta / math.log(10)


def test_corpus_unigram_scores_match_reference(spark, corpus_dir, corpus_texts):
    tokens = {
        i: [*text.encode().lower().split(), None] for i, text in corpus_texts.items()
    }
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i in tokens if not held_out[i] for token in tokens[i])
    total = counts.total()
    expected = [
        (
            *(
                i,
                held_out[i],
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for i, doc_tokens in tokens.items()
    ]
    rows = collect_rows(queries.language_model_scores(spark, corpus_dir))
    assert_same_rows([row[:6] for row in rows], expected, tolerance=1e-9)
    held_out_scores = sorted(row[7] for row in rows if row[1])
    assert held_out_scores[len(held_out_scores) // 2] < 3


@pytest.mark.parametrize(
    ("depth", "head_bytes", "heavy_share"),
    [(2, 0, 0), (3, 0, 0), (4, 2000, 1 / 200), (6, 1 << 20, 1)],
)
def test_context_tree_matches_reference_across_broadcast_and_shard_settings(
    spark, monkeypatch, depth, head_bytes, heavy_share
):
    monkeypatch.setattr(context_tree, "_HEAVY_SHARE", heavy_share)
    texts = [
        *EDGE_CASE_TEXTS[:-3],
        *(generate_text(seed, 80) for seed in range(6)),
        "abab" * 50,
    ]
    rows = [(None, text, [None, "yes", "yes"][n % 3]) for n, text in enumerate(texts)]
    rows += rows[-2:]
    tree = ReferenceContextTree()
    for text in (text for _, text, is_train in rows if is_train):
        for leaf, bit in bit_contexts(text, depth):
            tree.nodes.update(tree.after(leaf, bit)[0])
    expected = [
        (
            not is_train,
            sum(tree.after(*decision)[1] for decision in bit_contexts(text, depth)),
        )
        for _, text, is_train in rows
    ]
    scores = score_texts(
        table(spark, rows), col("source") == "yes", depth=depth, head_bytes=head_bytes
    )
    assert_same_rows(scores.select("held_out", "score"), expected, tolerance=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "two words", None)]])
def test_empty_training_set(spark, rows):
    expected = [(1, True, 3, 0, 0, 0.0, -80 * math.log10(2), 8.0)] * len(rows)
    assert_same_rows(
        score_texts(table(spark, rows), lit(False)), expected, tolerance=1e-12
    )


def test_splits_skewed_context_across_shards(spark):
    item_expr = "if(id % 3 = 0, 7, id) << 24 | id % 251 << 16 | id AS item"
    ngrams = spark.range(30_000).selectExpr(item_expr)
    sizes = context_tree._assign_shards(ngrams, depth=4).groupBy("shard").count()
    assert sizes.agg(F.max("count")).first()[0] < 50


def test_scores_very_long_texts_without_truncation(spark):
    texts = very_long_texts()
    scores = score_texts(documents(spark, texts), lit(False)).select(
        "n_tokens", "score"
    )
    expected = [
        (len(t.split()) + 1, -8 * (len(t.encode()) + 1) * math.log10(2)) for t in texts
    ]
    assert_same_rows(scores, expected, tolerance=1e-9)
