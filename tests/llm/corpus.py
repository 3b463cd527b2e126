"""Synthetic edge-case corpus rows and helpers for building test DataFrames from them."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id node cell tile words score size draw row copies label host kept share weight count key "
    "n_tokens token_ids payload content component_id fingerprint vector digest sums"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, averaging about ten per line."""
    rng = random.Random(seed)
    syllables = "an ble ea ed en er he in on re sh st th ti é ß".split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(" " * 9 + "\n")
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "a b a b a b c",
    "same line\n\nsame line\n \nsame line\r\nSame line",
    "it's  we'll I'M don't   \n\n  end ",
    "İSTANBUL Straße ΟΔΟΣ ǅ ﬁn e\u0301 \u0301x",
    "no\u00a0break\u2003em \u00a0 x \u2028 y\x1cz\x85w \x00 nul \ufeff ▁ ▁a",
    "中文没有空格 😀👩\u200d👩\u200d👧 \U00010940\U00011de0 ١٢٣ 12345678901234567890",
    "<|endoftext|> <|startoftext|>x <s> </s> <unk> #*$%&|<>",
    "a" * 3001 + " " * 500 + "!" * 700,
    "spam " * 2000,
    generate_text(0, 30_000),
]

# Each text extends the previous one by a few words.
NEAR_DUPLICATES = [generate_text(1, num_words) for num_words in range(600, 660, 3)]


def very_long_texts() -> list[str]:
    """Return megabytes of text with no spaces: one-word lines, CJK clauses and one very long word."""
    rng = random.Random(9)
    cjk_text = "".join(
        rng.choices([*map(chr, range(0x4E00, 0x4E80)), *"，。" * 8], k=400_000)
    )
    return [generate_text(2, 60_000).replace(" ", "\n") * 8, cjk_text, "ab" * 100_000]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with IDs from 0, cycling through three sources and null."""
    rows = [
        (doc_id, text, ["b", "a", None, "B"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame, adding any missing ``CONFLICTING_COLUMNS`` as dummies."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
