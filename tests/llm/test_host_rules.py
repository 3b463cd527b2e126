"""Test rule metrics against SQL and manual counts, and failure-rate smoothing for small hosts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from phasorlake.llm import queries
from phasorlake.llm.host_rules import (
    apply_host_rules,
    extract_domain,
    fit_prior,
    compute_text_metrics,
)
from tests.llm.corpus import documents, generate_text, table, very_long_texts
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_query_matches_equivalent_sql(spark, corpus_dir, corpus_duck):
    result = queries.host_quality(spark, corpus_dir)
    expected = corpus_duck.sql(queries.equivalent_sql("host_quality")).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected, tolerance=1e-9)


def reference_text_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for n in range(3)
    }
    characters, symbols = len(b"".join(words).decode()), sum(
        map(text.count, "#*$%&|<>")
    )
    return len(words), characters, symbols, len(lines) - len(set(lines)), len(repeated)


def test_metrics_and_filter_results_match_python_reference(spark, corpus_texts):
    metrics = {
        text: reference_text_metrics(text)
        for text in [*corpus_texts.values(), *very_long_texts()]
    }
    fails = {
        text: words < 50 or 2 * rest[-1] > words
        for text, (words, *rest) in metrics.items()
    }
    hosts = {
        text: f"host {n % (3 if fails[text] else 40)}" for n, text in enumerate(metrics)
    }
    outcomes = defaultdict(list)
    for text, host in hosts.items():
        outcomes[host].append(fails[text])
    rates, inv_sizes = np.array(
        [(np.mean(flags), 1 / len(flags)) for flags in outcomes.values()]
    ).T
    mean = rates.mean()
    correlation = (rates.var(ddof=1) / (mean * (1 - mean)) - inv_sizes.mean()) / (
        1 - inv_sizes.mean()
    )
    strength = 1 / min(correlation, 1 / 3) - 1
    smoothed = {
        h: (sum(f) + mean * strength) / (len(f) + strength) for h, f in outcomes.items()
    }
    trusted = {host for host, rate in smoothed.items() if rate <= 0.5}
    assert trusted and trusted != set(outcomes)

    docs = table(
        spark, [(n, text, host) for n, (text, host) in enumerate(hosts.items())]
    )
    expected = [
        (n, *metrics[text], fails[text], not fails[text] and host in trusted)
        for n, (text, host) in enumerate(hosts.items())
    ]
    assert_same_rows(
        [row[:8] for row in collect_rows(apply_host_rules(docs))], expected
    )


def test_metrics_match_manual_counts_without_python_udfs(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "x a b c y z a b c": (9, 9, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "😀#\n\n😀#\n \n \n😀#\r\n<": (4, 7, 4, 1, 0),
    }
    metrics = (
        documents(spark, cases)
        .select(compute_text_metrics("text").alias("m"))
        .select("m.*")
    )
    assert collect_rows(metrics) == list(cases.values())
    assert "EvalPython" not in get_physical_plan(metrics)


def test_drops_passing_documents_from_bad_hosts_but_not_small_hosts(spark):
    good_text, host_counts = generate_text(1, 60), {
        "bad": (40, 10),
        "small": (2, 1),
        None: (9, 1),
    }
    host_counts |= {f"fine{n}": (n % 4, 20) for n in range(30)}
    rows = [
        (None, text, host and f"https://WWW.{host}.example/{i}")
        for host, (failing, passing) in host_counts.items()
        for i, text in enumerate([None] * failing + [good_text] * passing)
    ]
    result = apply_host_rules(table(spark, rows), extract_domain("source"))
    kept_by_host = dict(
        collect_rows(result.filter("NOT base_failed").select("host", "kept"))
    )
    assert [host for host, kept in kept_by_host.items() if not kept] == ["bad.example"]
    assert kept_by_host["small.example"] and kept_by_host[None]
    assert collect_rows(
        result.selectExpr("count(*)", "count_if(base_failed AND kept)")
    ) == [(len(rows), 0)]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 4000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = fit_prior(
        spark.createDataFrame(counts, "host_docs long, host_failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_empty_table(spark):
    assert collect_rows(apply_host_rules(table(spark, []))) == []
