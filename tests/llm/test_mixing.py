"""Test that source mixes match hash-ordered sampling and grow monotonically with the budget."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from phasorlake.llm import mixing, queries
from tests.llm.corpus import documents, table, very_long_texts
from tests.support import collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining, total_weight = budget - sum(targets.values()), sum(
            weights[s] for s in uncapped
        )
        allocations = {
            s: Fraction(remaining) * weights[s] / (total_weight or 1) for s in uncapped
        }
        capped = {s: 3 * sizes[s] for s in uncapped if allocations[s] > 3 * sizes[s]}
        targets |= capped or allocations
        uncapped -= targets.keys()
    return targets


def test_corpus_mix_meets_source_targets(spark, corpus_dir, corpus_texts):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, corpus_dir).collect():
        assert row.size == len(corpus_texts[row.doc_id].encode().split())
        assert row.taken in [row.size * copies for copies in range(4)]
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(corpus_texts)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        rows = by_source[source]
        assert rows[0][2:4] == (sizes[source], pytest.approx(float(target)))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_thresholds_match_sorted_reference_and_are_monotonic(spark):
    source = "CASE WHEN id < 10 THEN 'tiny' WHEN id < 900 THEN 'small' WHEN id < 2000 THEN 'other'"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        f"{source} WHEN id % 4 > 0 THEN 'hot' END AS source",
    )
    weights = {"tiny": 5, "small": 2, "hot": 1, None: 1}
    fractions = (0.1, 0.7, 2.0, 9.0)
    sized = mixing.measure(docs, size=expr("doc_id % 7 * 3"))
    weights_df = spark.createDataFrame(
        [(s, float(w)) for s, w in weights.items()], WEIGHTS_SCHEMA
    )
    plan = mixing.plan_mix(sized, weights_df, fractions)
    previous_copies = Counter()
    for fraction in fractions:
        rows = mixing.with_copy_counts(sized, plan, fraction).select(
            "draw", "source", "size", "copies"
        )
        rows, sizes, sampled_sizes = sorted(collect_rows(rows)), Counter(), Counter()
        for draw, source, size, copies in rows:
            sizes[source] += size
            sampled_sizes[source] += size * copies
            assert previous_copies[draw] <= copies <= 3
            previous_copies[draw] = copies
        for source, target in reference_targets(
            sizes, Counter(weights), fraction * sizes.total()
        ).items():
            total = target // sizes[source] * sizes[source]
            for size in (row[2] for row in rows if row[1] == source):
                if total + size / 2 > target:
                    break
                total += size
            assert sampled_sizes[source] == total


def test_mix_resamples_rows_and_preserves_columns(spark):
    rows = [(n, "a b", "large") for n in range(20)] + [(None, "a b", None)] * 2
    docs = table(spark, [*rows, (9, None, "void")])
    sized = mixing.measure(docs)
    weights = mixing.assign_cyclic_weights(sized, [1, 2, 3])
    assert dict(collect_rows(weights)) == {"large": 1, "void": 2, None: 3}
    mixed = mixing.apply_mix(docs, mixing.plan_mix(sized, weights))
    assert mixed.columns == docs.columns
    assert Counter(row[2] for row in collect_rows(mixed)) == {"large": 16, None: 6}


def test_empty_table(spark):
    docs = table(spark, [])
    sized = mixing.measure(docs)
    plan = mixing.plan_mix(sized, mixing.assign_cyclic_weights(sized, [1]))
    assert collect_rows(mixing.apply_mix(docs, plan)) == []


def test_measures_very_long_texts_without_truncation(spark):
    sized = mixing.measure(documents(spark, very_long_texts())).orderBy("doc_id")
    assert collect_rows(sized.select("size")) == [
        (len(text.split()),) for text in very_long_texts()
    ]
