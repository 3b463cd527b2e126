"""Predefined corpus queries. Each takes a SparkSession and a data directory and scans full tables.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode_outer,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import StructType

from phasorlake.llm import bpe, mixing, pieces, web_archives, whitening
from phasorlake.llm.alignment import Aligner, align_tokenizers
from phasorlake.llm.host_rules import apply_host_rules
from phasorlake.llm.lm_scoring import score_texts
from phasorlake.llm.neighbour_quality import QualityModel, fit_quality, score_quality
from phasorlake.llm.piece_model import read_model
from phasorlake.llm.simhash import near_duplicate_groups
from phasorlake.llm.texts import utf8
from phasorlake.llm.token_counts import count_tokens
from phasorlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from phasorlake.llm.vector_dedup import near_duplicate_vectors
from phasorlake.sources.scratch import materialize, new_scratch_path
from phasorlake.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
# Scale (steps per unit) and offset used to convert embeddings to fixed point for whitening.
FIXED_POINT_STEPS = 64
FIXED_POINT_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16
SOURCE_WEIGHTS = (1, 2, 3)
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7
# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)
LANGUAGE_MODEL_FOLD = (2, 7)

_DIGESTS_SCHEMA = (
    StructType()
    .add("n_tokens", "long")
    .add("ids_sha256", "string")
    .add("decoded_sha256", "string")
)
_PIECE_DIGESTS_SCHEMA = StructType([*_DIGESTS_SCHEMA]).add("spanned_bytes", "long")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def equivalent_sql(query: str) -> str:
    """Load the DuckDB equivalent of the named query from the ``sql`` directory."""
    return (Path(__file__).parent / "sql" / f"{query}.sql").read_text()


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts])


def _token_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        ids, decoded = batch.flatten()
        fields = (
            ids.value_lengths().cast("int64"),
            _sha256(bpe.pack_ids(ids)),
            _sha256(decoded),
        )
        yield pa.StructArray.from_arrays(fields, _DIGESTS_SCHEMA.names)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    digests = arrow_udf(_token_digests, _DIGESTS_SCHEMA)(bpe.round_trip(docs, ranks))
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def _load_training_tables(
    spark: SparkSession, data_dir: str, held_out: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*held_out))
    return read_table(spark, data_dir, "documents"), labels


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding its held-out fold."""
    return fit_quality(*_load_training_tables(spark, data_dir, QUALITY_FOLD))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding its held-out fold."""
    return fit_toxicity(*_load_training_tables(spark, data_dir, TOXICITY_FOLD))


def _select_predictions(scored_df: DataFrame, held_out: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(*held_out).alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, quality_model(spark, data_dir)), QUALITY_FOLD
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's host rule metrics and verdict, using ``source`` as the host."""
    return apply_host_rules(read_table(spark, data_dir, "documents"), host="source")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing duplicates as revisits, and read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(pages, new_scratch_path(spark, "archives"))
    records = web_archives.read_records(archives).select(
        col("page_id").cast(pages.schema["page_id"].dataType),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
        "problem",
    )
    return web_archives.with_originals(
        materialize(records), ["page_id", "payload_bytes"]
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    doc_sizes = mixing.measure(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine similarity >= 0.98) and duplicate group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and duplicate group, linked by Hamming distance <= 2."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its text."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, toxicity_model(spark, data_dir)), TOXICITY_FOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, is_training=~in_fold(*LANGUAGE_MODEL_FOLD))


def _piece_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        ids, offsets, decoded = batch.flatten()
        ids_csv = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        span_bytes = [
            row[-1].as_py() - row[0].as_py() if len(row) else 0 for row in offsets
        ]
        fields = (
            ids.value_lengths().cast("int64"),
            _sha256(ids_csv),
            _sha256(decoded),
            span_bytes,
        )
        yield pa.StructArray.from_arrays(fields, _PIECE_DIGESTS_SCHEMA.names)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece count, digests of its ids and decoded text, and byte span."""
    model = read_model(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    digests = arrow_udf(_piece_digests, _PIECE_DIGESTS_SCHEMA)(
        pieces.round_trip("text", model)
    )
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit whitening on distinct fixed-point vectors and return each valid vector's top components.

    Each row also includes the number of training vectors (``n``), the vector's exact squared
    distance from their mean times n squared (``deviation``; null on 64-bit overflow), the
    component's explained variance ratio, and the whitened covariance's distance from the identity.
    Vectors too large for exact fixed-point conversion are treated as non-finite.
    """

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        return when(F.abs(scaled) < 2.0**52, floor(scaled) + FIXED_POINT_OFFSET)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = materialize(
        embeddings.select("vec_id", transform("embedding", quantise).alias("x"))
    )
    distinct_vectors = materialize(vectors.select("x").distinct())
    model = whitening.fit_whitening(distinct_vectors, WHITENED_COMPONENTS, "x")
    # Writing S = n * quotient + remainder gives n * x - S without n * x, which could overflow.
    sum_parts = [divmod(total, model.count) for total in model.sums]
    quotients, remainders = (
        lit(np.array([part[i] for part in sum_parts], np.int64)) for i in (0, 1)
    )

    def squared_deviation(value: Column, index: Column) -> Column:
        scaled = try_multiply(value - quotients[index], lit(model.count))
        diff = try_subtract(scaled, remainders[index])
        return try_multiply(diff, diff)

    deviation = aggregate(
        transform("x", squared_deviation), lit(0).cast("long"), try_add
    )
    whitened = whitening.whiten(vectors.filter(size("x") == len(sum_parts)), model, "x")
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("whitened").alias("place", "whitened"),
        )
        .filter("place IS NOT NULL")
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            lit(model.variances / model.total_variance)[col("place")].alias(
                "explained"
            ),
            lit(whitening.identity_error(distinct_vectors, model, "x")).alias(
                "identity_error"
            ),
        )
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens and pieces, and score how common the links are."""
    paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_LEVEL_TOKENIZER, PIECE_MODEL)
    )
    return align_tokenizers(read_table(spark, data_dir, "documents"), Aligner(*paths))
