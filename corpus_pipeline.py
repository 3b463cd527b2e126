"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
classifiers' training labels. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from phasorlake.llm import bpe, mixing, queries
from phasorlake.llm.joins import make_temp_column_name
from phasorlake.llm.neighbour_quality import score_quality
from phasorlake.llm.simhash import drop_near_duplicates
from phasorlake.llm.toxicity import score_toxicity
from phasorlake.sources.files import Folder
from phasorlake.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    score_col = make_temp_column_name("toxicity")
    scored = score_toxicity(
        docs, queries.toxicity_model(spark, sf_dir), score_col=score_col
    )
    return scored.filter(col(score_col) < queries.DECISION_THRESHOLD).drop(score_col)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Texts without words are also dropped."""
    score_col = make_temp_column_name("quality")
    scored = score_quality(
        docs, queries.quality_model(spark, sf_dir), score_col=score_col
    )
    return scored.filter(col(score_col) >= queries.DECISION_THRESHOLD).drop(score_col)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group.

    Null and empty texts are treated as duplicates of each other, so only one is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving the total size.

    Null and empty texts have size 0, and a null source is treated as a separate source.
    """
    doc_sizes = mixing.measure(docs)
    weights = mixing.assign_cyclic_weights(doc_sizes, queries.SOURCE_WEIGHTS)
    return mixing.apply_mix(docs, mixing.plan_mix(doc_sizes, weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a round-trip verification flag and ``n_tokens``.

    A null text has no tokens.
    """
    encoded = bpe.encode_and_verify(
        docs, bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet.

    A stage's output is released once the next one is written, so at most two exist at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_output:
            previous_output.release()
        docs = spark.read.parquet(output_path)
        previous_output = Folder(spark, output_path)
    return docs
