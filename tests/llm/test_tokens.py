"""Token IDs and counts match the reference tokenizers, and decoding restores the original text."""

import hashlib
import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from phasorlake.llm import bpe, queries
from phasorlake.llm.token_counts import TokenCounter, count_tokens
from phasorlake.llm.transducer import Transducer, recover_merges
from phasorlake.llm.utf8 import Utf8Stream
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    very_long_texts,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("ab's 1\n\t.é\u0301中\u00a0\u2003▁<>|")
    | st.characters(codec="utf-8")
)


def binary(*texts):
    return pa.array([text.encode() for text in texts], pa.large_binary())


def reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))


def test_corpus_round_trip_matches_tiktoken(spark, corpus_dir, corpus_texts, ranks):
    expected, encode = [], reference_encoder(ranks)
    for doc_id, text in corpus_texts.items():
        ids = encode(text)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(part).hexdigest() for part in hash_inputs),
            )
        )
    result = queries.bpe_round_trip(spark, corpus_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_transducer_matches_tiktoken_with_small_transition_cache(ranks):
    transducer = Transducer(ranks, recover_merges(ranks), max_transitions=200)
    splitter = regex.compile(bpe.SPLIT_PATTERN)
    encode = reference_encoder(ranks)

    @settings(deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
    def check(texts):
        actual = bpe.encode_batch(binary(*texts), transducer, splitter)
        assert actual.to_pylist() == list(map(encode, texts))

    check()


@pytest.mark.parametrize("seed", range(10))
def test_tied_and_overlapping_merges_match_tiktoken_on_all_short_inputs(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    while len(ranks) < 280:
        token = b"".join(rng.choices([b"a", b"b", *list(ranks)[256:]], k=2))
        if len(token) < 9 and len(reference_encoder(ranks)(token.decode())) == 2:
            ranks[token] = len(ranks)
    texts = [
        "".join(text)
        for size in range(11)
        for text in itertools.product("ab", repeat=size)
    ]
    actual = bpe.encode_batch(
        binary(*texts), Transducer(ranks, recover_merges(ranks)), regex.compile(".+")
    )
    assert actual.to_pylist() == list(map(reference_encoder(ranks), texts))


def test_tokens_are_emitted_with_bounded_lookahead(ranks):
    transducer = Transducer(ranks, recover_merges(ranks))
    for data in (b"a" * 5000, b"." * 5000, b"internationalisation" * 250):
        emitted_at = [
            offset for offset, ids in enumerate(transducer.trace(data)) if ids
        ]
        assert max(b - a for a, b in itertools.pairwise([0, *emitted_at])) <= 66


def test_recover_merges_rejects_unreachable_tokens():
    with pytest.raises(ValueError, match="no merges"):
        recover_merges({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


@given(
    st.lists(st.binary(max_size=3) | st.characters(codec="utf-8").map(str.encode)),
    st.data(),
)
def test_utf8_stream_is_independent_of_chunk_boundaries(parts, draws):
    data, stream = b"".join(parts), Utf8Stream()
    boundaries = sorted(draws.draw(st.lists(st.integers(0, len(data)))))
    text = "".join(
        stream.feed(data[a:b])
        for a, b in itertools.pairwise([0, *boundaries, len(data)])
    )
    assert text + stream.finish() == data.decode(errors="replace")


def test_decode_stream_buffers_incomplete_characters(ranks):
    chunks = [[ranks[bytes([byte])]] for byte in "a😀é".encode()[:-1]]
    actual = list(bpe.decode_stream(chunks, bpe.build_token_table(ranks)))
    assert actual == ["a", "", "", "", "😀", "", "\ufffd"]


def test_invalid_ids_and_bytes_decode_to_replacement_characters(spark, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -5, 1 << 30],)]
    decoded = bpe.decode(table(spark, rows, "token_ids array<int>"), ranks).select(
        "decoded"
    )
    assert collect_rows(decoded) == [("",), ("",), ("a" + "\ufffd" * 3,)]
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded == "a\ufffdb"
    )
    texts_df = (
        documents(spark, EDGE_CASE_TEXTS).select("text").union(invalid_df).coalesce(1)
    )
    verified = bpe.encode_and_verify(texts_df, ranks).drop("text")
    assert [lossless for _, lossless in collect_rows(verified)] == [True] * len(
        EDGE_CASE_TEXTS
    ) + [False]
    assert get_physical_plan(verified).count("run(") == 1


def test_corpus_token_counts_match_reference(spark, corpus_dir, corpus_texts):
    count = reference_token_counter(queries.tokenizer_file(queries.COUNTING_TOKENIZER))
    counts = {doc_id: count(text) for doc_id, text in corpus_texts.items()}
    expected = [
        (i, len(corpus_texts[i].encode()), n, n > 2048) for i, n in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_preserves_token_counts(name):
    path = queries.tokenizer_file(name)
    with open(path, "rb") as file:
        counter = TokenCounter(file.read(), name[name.index(".") :])
        count = reference_token_counter(path)

    @settings(deadline=None)
    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
            min_size=1,
            max_size=20,
        )
    )
    def check(texts):
        assert counter.count_in_pieces(binary(*texts)).to_pylist() == list(
            map(count, texts)
        )

    assert counter.splits_safely()
    check()


def test_splitting_is_rejected_when_tokens_span_spaces(spark, tmp_path):
    path = str(tmp_path / "whole.json")
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"?": 0}, unk_token="?")).save(
        path
    )
    docs = documents(spark, ["one two three", None])
    with pytest.raises(ValueError, match="split=False"):
        count_tokens(docs, path)
    assert collect_rows(count_tokens(docs, path, split=False).select("n_tokens")) == [
        (1,),
        (0,),
    ]


@pytest.mark.parametrize("rows", [[], [(None, "a b", None)] * 2])
def test_empty_tables_and_duplicate_rows(spark, ranks, rows):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, rows)
    result = count_tokens(bpe.encode(docs, ranks), path)
    assert result.columns == docs.columns
    assert collect_rows(result.selectExpr("size(token_ids)", "n_tokens")) == [
        (2, 2)
    ] * len(rows)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_long_texts_without_single_spaces_are_counted_in_bounded_batches(name):
    path = Path(queries.tokenizer_file(name))
    counter = TokenCounter(path.read_bytes(), path.suffix)
    words = generate_text(4, 16_000).split()
    separators = ["\n", "\t", "\r\n", "  ", ";", "'", "。", "<|endoftext|>"]
    texts = [separator.join(words) for separator in separators] + [
        very_long_texts()[1][:60_000]
    ]
    batch_sizes, encode = [], counter._encode
    counter._encode = lambda batch: batch_sizes.append(sum(map(len, batch))) or encode(
        batch
    )
    counts = counter.count_in_pieces(binary(*texts)).to_pylist()
    assert counts == list(map(reference_token_counter(str(path)), texts))
    assert max(batch_sizes) < 70_000 < len(texts[0])


def test_very_long_texts_are_encoded_and_counted_without_truncation(spark, ranks):
    texts = very_long_texts()[:2]
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    encoded = bpe.encode_and_verify(count_tokens(documents(spark, texts), path), ranks)
    expected = [
        (reference_encoder(ranks)(t), True, reference_token_counter(path)(t))
        for t in texts
    ]
    assert collect_rows(encoded.select("token_ids", "lossless", "n_tokens")) == expected
