"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from phasorlake.llm import bpe, queries
from phasorlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_rows


def test_stages_filter_deduplicate_and_resample(spark, corpus_dir):
    sample = queries.read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "source"
    )
    rows = collect_rows(sample)
    docs = table(
        spark, [*rows, *rows[:50], *((None, text, None) for text in EDGE_CASE_TEXTS)]
    )
    id_counts = {"input": Counter(row[0] for row in rows)}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )

    labels = collect_rows(queries.read_table(spark, corpus_dir, "labels"))

    def retention_rate(from_stage, to_stage, label_index, label):
        ids = [
            row[0]
            for row in labels
            if row[label_index] == label and row[0] in id_counts[from_stage]
        ]
        return sum(doc_id in id_counts[to_stage] for doc_id in ids) / len(ids)

    assert retention_rate("input", "toxicity", 2, 1) < 0.15
    assert retention_rate("input", "toxicity", 2, 0) > 0.98
    assert retention_rate("toxicity", "quality", 1, 0) < 0.05
    assert retention_rate("toxicity", "quality", 1, 1) > 0.97
    texts = {doc_id: text for doc_id, text, _ in rows}
    deduplicated = [texts[doc_id] for doc_id in id_counts["near_duplicates"].elements()]
    assert len(set(deduplicated)) == len(deduplicated) > 0.8 * len(id_counts["quality"])
    assert id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
    assert 1 < max(id_counts["mixing"].values()) <= 3


def test_output_decodes_to_original_text(spark, corpus_dir, corpus_texts):
    ranks = bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))
    result = bpe.decode(corpus_pipeline.run(spark, corpus_dir), ranks)
    rows = collect_rows(result.select("doc_id", "decoded", "lossless"))
    assert len(rows) > len(corpus_texts) / 2
    assert all(
        lossless and text == corpus_texts[doc_id] for doc_id, text, lossless in rows
    )


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert docs.isEmpty() and "lossless" in docs.columns
