"""Test the quality and toxicity classifiers on held-out labels and synthetic obfuscated insults."""

import pickle
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from phasorlake.llm import queries
from phasorlake.llm.character_model import count_character_ngrams
from phasorlake.llm.descent import minimise
from phasorlake.llm.labelled import sample_labelled_examples, limit_by_bytes
from phasorlake.llm.neighbour_quality import fit_quality, score_quality, term_vectors
from phasorlake.llm.texts import hash_bytes
from phasorlake.llm.toxicity import fit_toxicity, restore_texts, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, very_long_texts
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic data: a plain-text insult followed by its obfuscated variants.
INSULTS = [
    "stupid worthless trash and idiot clown",
    "5tup1d w0rthl3$$ tr@sh and 1d10t cl0wn",
    "s t u p i d w.o.r.t.h.l.e.s.s t-r-a-s-h and i d i o t c_l_o_w_n",
    "stuuuupid worthlesssss traaash!!! and iiddiioott CLOOOWN",
    "s 7 u p 1 d w\u043erth\u200bless tr444sh and !d!0000t cl*wn",
]


@pytest.fixture(scope="module")
def toxicity(spark, corpus_dir):
    return queries.toxicity_model(spark, corpus_dir)


@pytest.fixture(scope="module")
def quality(spark, corpus_dir):
    return queries.quality_model(spark, corpus_dir)


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.75),
    ],
)
def test_held_out_accuracy(spark, corpus_dir, corpus_texts, query, label, least_recall):
    rows = collect_rows(query(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(corpus_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    labels = dict(
        collect_rows(
            queries.read_table(spark, corpus_dir, "labels").select("doc_id", label)
        )
    )
    held_out = [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    assert (
        np.mean([predicted for actual, predicted in held_out if actual]) >= least_recall
    )
    assert np.mean([predicted for actual, predicted in held_out if not actual]) <= 0.05


def test_quality_scores_match_brute_force_knn(spark, quality, corpus_texts):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], *list(corpus_texts.values())[:150]]
    expected = []
    for text in texts:
        terms = term_vectors(pa.array([(text or "").encode()], pa.large_binary()))
        cosines = np.array(
            [np.dot(quality.embed(terms)[0], other) for other in quality.examples]
        )
        weights = np.maximum(cosines, 0) ** 4 * (cosines >= sorted(cosines)[-15] - 1e-9)
        expected.append(
            np.average(quality.labels, weights=weights) if weights.any() else 0
        )
    scored = score_quality(documents(spark, texts), quality).select("score")
    assert [score for (score,) in collect_rows(scored)] == pytest.approx(expected)
    assert expected[:3] == [0, 0, 0]


def test_knn_vote_includes_all_tied_neighbours(quality):
    terms = term_vectors(pa.array([b"some words"], pa.large_binary()))
    tied = quality._replace(
        examples=quality.embed(terms).repeat(4, 0), labels=np.eye(4)[0]
    )
    assert tied.vote(terms, neighbours=1, sharpness=4) == pytest.approx([0.25])


def test_restores_obfuscated_insults(spark, toxicity):
    restored = restore_texts(documents(spark, INSULTS), toxicity).select("restored")
    assert collect_rows(restored) == [(INSULTS[0],)] * len(INSULTS)


def test_restores_split_words_and_leading_symbols(spark, toxicity):
    # Synthetic data: fragmented insults, plus inputs that must stay unchanged.
    cases = {
        "id iot": "idiot",
        "st up id": "stupid",
        "s t u pid": "stupid",
        "1d 10t": "idiot",
        "w0rth l3ss": "worthless",
        "idi0 t": "idiot",
        "i*d*i*o*t": "idiot",
        "(lown": "clown",
        "stu pid worth less tr ash and i diot (lown!!!": INSULTS[0],
        "(stupid idiot)": "stupid idiot",
        "id": "id",
        "iot": "iot",
    }
    restored = restore_texts(documents(spark, cases), toxicity).orderBy("doc_id")
    assert [row.restored for row in restored.collect()] == list(cases.values())


def test_toxicity_scores_match_reference_formula(spark, toxicity, corpus_texts):
    texts = [*INSULTS, *EDGE_CASE_TEXTS[:-1], *list(corpus_texts.values())[:40]]
    docs = score_toxicity(restore_texts(documents(spark, texts), toxicity), toxicity)
    _, (terms, toxic, clean, base_rate), weights = toxicity
    columns = {
        term: column for column, term in enumerate(terms.view(np.uint64).tolist())
    }
    odds = np.exp(
        -7 + toxic * np.log(0.95 / base_rate) + clean * np.log(0.05 / (1 - base_rate))
    )

    def hash_term(token):
        return int(hash_bytes(pa.array([token], pa.large_binary()))[0])

    for restored, score in collect_rows(docs.select("restored", "score")):
        term_counts = [
            (term, count)
            for word, count in Counter(restored.encode().split()).items()
            for term in [
                hash_term(word),
                *(hash_term(word[:n]) + 1 for n in (5, 7) if len(word) > n),
            ]
        ]
        hits = [
            (columns[term], count) for term, count in term_counts if term in columns
        ]
        pooled = sum(
            count * odds[column] / (1 + odds[column]) for column, count in hits
        )
        log_odds = sum(weights[column] for column in {column for column, _ in hits})
        log_odds += weights[-3:] @ [
            np.log1p(pooled),
            np.log1p(len(term_counts) / 100),
            1,
        ]
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)) if term_counts else 0)


def test_flags_obfuscated_insults_but_not_edge_case_texts(
    spark, toxicity, corpus_texts
):
    clean = corpus_texts[1][:600]
    texts = [*(f"{clean} {insult}" for insult in INSULTS), *EDGE_CASE_TEXTS, None]
    docs = documents(spark, texts)
    scored = score_toxicity(docs, toxicity)
    scores = [score for (score,) in collect_rows(scored.select("score"))]
    assert scored.columns == docs.columns
    assert min(scores[: len(INSULTS)]) >= 0.7 > max(scores[len(INSULTS) :])
    assert scores[-1] == 0


def test_model_retains_all_toxic_terms_and_ngrams(spark):
    # Synthetic data: random strings represent 1,500 unrelated insults and the clean words.
    rng = random.Random(1)
    words = ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(31_500)]
    insults, clean_words = words[:1500], words[1500:]
    texts = [" ".join(rng.sample(insults[n % 30 :: 30], 50)) for n in range(150)]
    texts += [" ".join(clean_words[n::600]) for n in range(600)]
    labels = table(
        spark, [(n, 1, int(n < 150)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels)
    assert len(model.lexicon.terms) >= len(insults)
    examples = documents(spark, texts).selectExpr("doc_id AS key", "text")
    ngrams = set(count_character_ngrams(examples)["gram"].to_pylist())
    assert all(word[i : i + 5] in ngrams for word in words for i in range(5))
    regrouped = [" ".join(insults[i : i + 50]) for i in range(0, len(insults), 50)]
    assert (
        score_toxicity(documents(spark, regrouped), model)
        .filter("score < 0.7")
        .isEmpty()
    )


def test_lexicon_counts_all_labelled_texts(spark):
    # Synthetic data: 27,000 distinct texts, one in ten containing an insult.
    df = spark.range(27_000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    text_expr = "if(toxic = 1, 'clown ', 'hello ') || translate(doc_id, '0123456789', 'abcdefghij')"
    lexicon = fit_toxicity(df.selectExpr("doc_id", f"{text_expr} AS text"), df).lexicon
    insult_hash = hash_bytes(pa.array([b"clown"], pa.large_binary())).view(np.int64)
    assert lexicon.toxic[lexicon.terms == insult_hash].tolist() == [2700]


def test_counts_ngrams_in_all_texts_by_default(spark):
    # Synthetic data: random ideographs make nearly every n-gram unique.
    rng = random.Random(3)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x5A00)) for _ in range(99))
        for _ in range(4200)
    ]
    ngrams = count_character_ngrams(
        documents(spark, texts).selectExpr("doc_id AS key", "text")
    )
    assert ngrams["weight"].to_numpy().sum() == 420_000


def test_minimise_converges_to_constrained_optimum():
    rng = np.random.default_rng(4)
    features = np.c_[rng.random((2000, 30)) < 0.1, np.ones(2000)]
    labels = rng.logistic(size=2000) < features @ np.append(rng.normal(size=30), -1)
    lower_bounds = np.append(np.zeros(30), -np.inf)

    def objective(weights):
        log_odds = features @ weights
        probs = 1 / (1 + np.exp(-log_odds))
        loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        return loss, (probs - labels) @ features, probs * (1 - probs) @ features**2

    weights = minimise(objective, lower_bounds)
    gradient = objective(weights)[1]
    at_bound = weights == lower_bounds
    assert (
        (weights >= lower_bounds).all()
        and at_bound.any()
        and (gradient[at_bound] > 0).all()
    )
    assert gradient[~at_bound] == pytest.approx(0, abs=0.1)


def test_model_size_is_bounded_for_high_cardinality_ngrams(spark):
    # Synthetic data: random ideographs make nearly every n-gram unique.
    rng = random.Random(2)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x5A00)) for _ in range(999))
        for _ in range(200)
    ]
    examples = documents(spark, texts).selectExpr(
        "doc_id AS key", "binary(text) AS text"
    )
    expected_ngrams = {
        f"    {text} "[i : i + 5] for text in texts[:5] for i in range(1000)
    }
    assert (
        set(count_character_ngrams(examples, 5500)["gram"].to_pylist())
        == expected_ngrams
    )
    assert collect_rows(limit_by_bytes(examples, 7000).select("key")) == [(0,), (1,)]
    labels = table(spark, [(n, 1, n % 2) for n in range(len(texts))], LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, texts), labels, max_grams=5500)
    assert len(pickle.dumps(model.characters)) < 150 * 5500


def test_very_long_texts_are_not_truncated(spark, toxicity, quality):
    docs = documents(spark, [f"{text}\n{INSULTS[1]}" for text in very_long_texts()])
    scored = score_quality(restore_texts(docs, toxicity), quality)
    for suffix, score in collect_rows(
        scored.selectExpr("right(restored, 31)", "score")
    ):
        assert suffix == INSULTS[0][-31:] and 0 <= score <= 1


def test_word_feature_dimension_is_configurable(spark):
    docs = documents(spark, ["red green blue", "one two six"])
    model = fit_quality(
        docs, table(spark, [(0, 1, 0), (1, 0, 0)], LABELS_SCHEMA), word_terms=40
    )
    assert len(model.mean) < 512
    assert collect_rows(score_quality(docs, model).select("score")) == [(1.0,), (0.0,)]


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = table(
        spark,
        [(n % 40, f"no. {n // 2}", None) for n in range(200)] + [(None, "x", None)],
    )
    labels = [(n, n % 2, None) for n in range(99)] + [
        (None, 1, 1),
        (0, None, 0),
        (1, 7, 0),
    ]
    labels = table(spark, labels, LABELS_SCHEMA)
    full_sample = collect_rows(
        sample_labelled_examples(docs, labels, "quality", 1000).select("label")
    )
    assert full_sample == [(0.5,)] * 100
    assert sample_labelled_examples(docs, labels, "quality", 10).count() == 10


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_empty_training_set_and_empty_input(spark, fit, score):
    model = fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    scored = score(documents(spark, ["some text", None]), model).select("score")
    assert collect_rows(scored) == [(0.5,), (0.0,)]
    assert collect_rows(score(table(spark, []), model)) == []
