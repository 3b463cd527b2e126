"""Document-level and host-level quality filters, using only built-in Spark functions.

If most of a host's documents fail the rules, its other documents are rejected too. A few failures
are weak evidence for a small host, so each host's failure rate is shrunk towards the mean across
hosts, using a beta prior fitted to all hosts by the method of moments.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from phasorlake.llm.joins import join_lookup
from phasorlake.llm.texts import SPACE, let, null_to_empty, words
from phasorlake.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# A window's sort key packs its position into this many low bits, and its word hash above them.
_POSITION_BITS = 31
# These bounds keep the prior proper when variance between hosts is no more than chance, or maximal.
_LEAST_CORRELATION = 1e-6
_MOST_CORRELATION = 1 / 3


class BetaPrior(NamedTuple):
    """A prior for failure rates, expressed as failure and pass pseudocounts added to every host."""

    failures: float
    passes: float


def _filter_duplicate_keys(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def keep_duplicates(array: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(array, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(element) == prev_key) | (key_fn(element) == next_key)

        return F.filter(array, is_duplicate)

    return let(sorted_array, keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by any word window that occurs more than once.

    Sorting hashes rules out most windows cheaply. The rest are compared by their words.
    """

    def get_window(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def make_sort_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), _POSITION_BITS).bitwiseOR(start)

    def decode_sort_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    keys = transform(sequence(lit(0), size(tokens) - WINDOW_WORDS), make_sort_key)
    candidates = _filter_duplicate_keys(
        sort_array(keys), lambda k: shiftright(k, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        sort_array(transform(candidates, decode_sort_key)),
        lambda candidate: candidate["words"],
    )
    count = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(tokens) > WINDOW_WORDS, count).otherwise(0)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of text quality metrics as longs; all are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: words, and the code points in them;
    - ``n_symbols``: characters that match ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any three-word window that occurs twice or more.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def build_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda array: size(array) - size(array_distinct(array))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(words(text), build_metrics)


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase hostname without ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host failure rates, ``host_failures`` / ``host_docs``.

    Uses Kleinman's moment estimator (1973). Hosts are weighted equally, so a very large host cannot
    dominate the prior. Returns a uniform prior if the dispersion cannot be estimated.
    """
    rate = col("host_failures") / col("host_docs")
    n_hosts, mean, variance, mean_inverse_size = hosts.agg(
        F.count("*"), avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    if n_hosts < 2 or mean_inverse_size == 1 or not 0 < mean < 1:
        return BetaPrior(1.0, 1.0)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    concentration = 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1
    return BetaPrior(mean * concentration, (1 - mean) * concentration)


def evaluate_hosts(docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's counts, smoothed failure rate and rejection flag.

    ``docs`` must have ``host`` and ``base_failed`` columns.
    """
    counts = (
        docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            count_if("base_failed").alias("host_failures"),
        )
    )
    counts = materialize(counts)
    prior = fit_prior(counts)
    rate = (col("host_failures") + prior.failures) / (col("host_docs") + sum(prior))
    return counts.withColumns(
        {"host_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ID, ``compute_text_metrics``, ``base_failed``, ``kept`` and host stats.

    A document fails if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of
    them are in repeated windows; null and empty texts fail. It is kept if it passes and its host's
    smoothed failure rate is at most ``max_failure_rate``. Documents with a null host are unrelated,
    so each is evaluated individually. Every row counts towards its host, including duplicates.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    doc_metrics = docs.select(
        id_col,
        inline(F.array(compute_text_metrics(text_col))),
        coalesce(host).alias("host"),
    ).withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
    doc_metrics = materialize(doc_metrics)
    host_stats = evaluate_hosts(doc_metrics, max_failure_rate)
    joined = join_lookup(doc_metrics, host_stats, ["host"], id_col).fillna(
        {"host_rejected": False}
    )
    passes_filters = ~col("base_failed") & ~col("host_rejected")
    return joined.select(
        *doc_metrics.drop("host").columns,
        passes_filters.alias("kept"),
        *host_stats.columns,
    )
