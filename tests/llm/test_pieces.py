"""Piece IDs, offsets and decoded text match the sentencepiece library."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from phasorlake.llm import pieces, queries
from phasorlake.llm.piece_model import parse_model, read_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, very_long_texts
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Ordinary characters mixed with ones that normalisation composes, expands, drops or maps to spaces.
EDGE_CASE_FRAGMENTS = [
    *"   aeAthn.\n\t\r\x00\x01▁ﬁ㍿ｱﾞ①中😀",
    "\u1112\u1161\u11ab",
    "<s>",
]
EDGE_CASE_FRAGMENTS += "\u00a8\u0301\u0323\u00a0\u200b\ufeff\ufffd\U00010940"


def field(number: int, value: int | bytes) -> bytes:
    """Serialise a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(number << 3) + encode_varint(value)


def make_model_variant(
    rule: str | None = None, adds_space: bool = True, squeezes: bool = False
) -> bytes:
    """Return the serialised sample model with the given normalisation settings.

    The settings are appended because later protobuf fields override earlier ones.
    """
    model_proto = Path(queries.tokenizer_file(queries.PIECE_MODEL)).read_bytes()
    if rule:
        model_proto += sentencepiece.SentencePieceNormalizer(
            rule_name=rule
        ).serialized_model_proto()
    return model_proto + field(
        3, field(3, adds_space) + field(4, squeezes) + field(5, True)
    )


def reference_spans(processor, text: str) -> list[tuple[int, int]]:
    return processor.encode(text.encode(), out_type="offset_mapping")["offsets"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(11)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def encode_texts(model_proto: bytes, texts: list[bytes]) -> list[dict]:
    return pieces.PieceEncoder(parse_model(model_proto))(
        pa.array(texts, pa.large_binary())
    ).to_pylist()


@pytest.fixture(scope="module")
def model():
    return read_model(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=make_model_variant())


def test_corpus_round_trip_matches_sentencepiece(
    spark, corpus_dir, corpus_texts, library
):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs)
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    result = queries.piece_round_trip(spark, corpus_dir)
    assert_same_rows(result, expected)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("adds_space, squeezes", [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_ids_and_spans_match_across_normalisation_settings(rule, adds_space, squeezes):
    model_proto = make_model_variant(rule, adds_space, squeezes)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + generate_edge_case_texts(
        3000
    )
    for text, row in zip(
        texts, encode_texts(model_proto, [text.encode() for text in texts])
    ):
        assert row["ids"] == processor.encode(text), text
        assert list(zip(row["offsets"], row["offsets"][1:])) == reference_spans(
            processor, text
        ), text


@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_invalid_utf8_is_encoded_as_replacement_characters(rule):
    # Synthetic input with deliberately invalid UTF-8.
    rng = random.Random(2)
    fragments = [bytes([byte]) for byte in b"a \xe2\x96\x81\xff\x01\xc3"]
    texts = [b"".join(rng.choices(fragments, k=6)) for _ in range(500)]
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=make_model_variant(rule)
    )
    assert [
        row["ids"] for row in encode_texts(make_model_variant(rule), texts)
    ] == list(map(processor.encode, texts))


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("adds_space, squeezes", [(1, 0), (1, 1), (0, 0)])
def test_user_defined_pieces_are_neither_normalised_nor_merged(
    rule, adds_space, squeezes
):
    # Synthetic symbols that overlap; some contain characters that normalisation would change.
    symbols = [
        "<Turn>",
        "<turn>",
        "<Turn>\n",
        "\n\n",
        "\n\n\n",
        "ﬁ①",
        "▁<x>",
        "><T",
        "⑬",
        "▁\t",
    ]
    model_proto = make_model_variant(rule, adds_space, squeezes)
    model_proto += b"".join(
        field(1, field(1, symbol.encode()) + field(3, 4)) for symbol in symbols
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(4)
    fragments = [*EDGE_CASE_FRAGMENTS, *symbols, "<Tu", "rn>", "<x>", "＜turn＞"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    rows = encode_texts(model_proto, [text.encode() for text in texts])
    for text, row in zip(texts, rows):
        assert row["ids"] == processor.encode(text), text
        assert list(zip(row["offsets"], row["offsets"][1:])) == reference_spans(
            processor, text
        ), text
    id_lists = [row["ids"] for row in rows if row["ids"]]
    decoded = pieces.PieceDecoder(parse_model(model_proto))(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == list(map(processor.decode, id_lists))


def test_consecutive_unknown_characters_merge_without_byte_fallback():
    # Minimal synthetic vocabulary; "c" occurs only inside a longer piece.
    vocab = [
        ("<unk>", 2),
        ("ab", 1),
        ("bc", 1),
        ("aa", 1),
        ("▁", 1),
        ("a", 1),
        ("b", 1),
    ]
    model_proto = b"".join(
        field(1, field(1, text.encode()) + field(3, piece_type))
        for text, piece_type in vocab
    )
    model_proto += field(2, field(3, 2)) + field(3, field(4, False))
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(5)
    texts = ["".join(rng.choices("aabcé中 ", k=rng.randrange(9))) for _ in range(500)]
    for text, row in zip(
        texts, encode_texts(model_proto, [text.encode() for text in texts])
    ):
        assert row["ids"] == processor.encode(text)
        assert list(zip(row["offsets"], row["offsets"][1:])) == reference_spans(
            processor, text
        )
    with pytest.raises(ValueError, match="another algorithm"):
        parse_model(model_proto + field(2, field(3, 1)))


@pytest.mark.parametrize("adds_space, squeezes", [(1, 0), (1, 1), (0, 0)])
def test_decoding_random_ids_matches_sentencepiece(adds_space, squeezes):
    model_proto = make_model_variant(None, adds_space, squeezes)
    rng = random.Random(3)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    piece_texts = (
        "<unk> <s> </s> ▁ ▁▁ ▁the in <0x20> <0xE2> <0x82> <0xAC> <0xFF>".split()
    )
    ids = list(map(processor.piece_to_id, piece_texts))
    id_lists = [rng.choices(ids, k=rng.randrange(1, 7)) for _ in range(3000)]
    decoded = pieces.PieceDecoder(parse_model(model_proto))(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == list(map(processor.decode, id_lists))


def test_surface_forms_come_from_unnormalised_text(spark):
    docs = documents(spark, ["  ﬁne  ㍿ ", None, ""])
    spans = pieces.piece_spans(
        docs, parse_model(make_model_variant("nmt_nfkc", squeezes=True))
    )
    actual = collect_rows(
        spans.orderBy("position").select("doc_id", "begin", "end", "surface")
    )
    assert actual[0] == (0, 2, 7, "ﬁne") and actual[-1] == (0, 9, 12, "㍿")
    assert "".join(surface for *_, surface in actual) == "ﬁne  ㍿"


def test_round_trip_handles_edge_cases_and_very_long_texts(spark, model, library):
    texts = [None, "", "twice", "twice", *very_long_texts()]
    docs = documents(spark, texts).withColumn("piece_ids", lit("clash"))
    result = pieces.decode(pieces.encode(docs, model), model)
    assert result.columns == [*docs.columns, "piece_offsets", "decoded"]
    actual = collect_rows(result.select("doc_id", "piece_ids", "decoded"))
    assert sorted(actual) == [
        (n, library.encode(t or ""), t or "") for n, t in enumerate(texts)
    ]
    assert (
        pieces.decode(pieces.encode(documents(spark, []), model), model).collect() == []
    )


def test_decode_handles_null_and_out_of_range_ids(spark, model):
    df = table(spark, [(None,), ([],), ([None, 32_000, -1],)], "piece_ids array<int>")
    assert_same_rows(
        pieces.decode(df, model).select("decoded"), [("",), ("",), (" ⁇ " * 3,)]
    )
