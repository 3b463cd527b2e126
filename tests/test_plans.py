"""Test that skew-tolerant plans match naive single-task reference implementations."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from phasorlake.plans.components import with_component
from phasorlake.plans.copies import deduplicate_within_batches
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.plans.ranges import join_to_ranges
from phasorlake.plans.ranks import exact_percentile
from phasorlake.plans.series import (
    Series,
    filter_with_previous_row,
    sessionize,
    with_max_before,
    with_sum_before,
)
from tests.support import assert_same_rows, reference_connected_components, collect_rows

_RNG = random.Random(3)
ROWS = [
    (key, position, _RNG.choice([0] * 12 + [1, None]), _RNG.randrange(1_000))
    for key, count in (("busy", 900), ("sparse", 30), ("single", 1))
    for position in sorted(_RNG.sample(range(-600, 600), count))
]
UNBUCKETED_WINDOW_SPEC = "PARTITION BY key ORDER BY place"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        ROWS, "key string, place bigint, label int, value bigint"
    )


@pytest.fixture(params=[[3], [7, 2]], ids=["blocks", "nested blocks"])
def series(spark, request):
    return Series(
        ["key"], "place", [shiftright("place", bits) for bits in request.param]
    )


def test_filter_with_previous_row_matches_lag(rows, series):
    actual_df = filter_with_previous_row(
        rows, series, ["value"], expr("(value < previous.value) IS NOT TRUE")
    )
    reference_df = rows.selectExpr(
        "*", f"lag(value) OVER ({UNBUCKETED_WINDOW_SPEC}) AS before"
    )
    assert_same_rows(
        actual_df.select(*rows.columns, col("previous.value").alias("before")),
        reference_df.filter("(value < before) IS NOT TRUE"),
    )


def test_running_aggregates_match_window_functions(rows, series):
    preceding_window = f"OVER ({UNBUCKETED_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    for running_agg, reference_expr in (
        (with_sum_before, f"coalesce(sum(label) {preceding_window}, 0)"),
        (with_max_before, f"max(label) {preceding_window}"),
    ):
        assert_same_rows(
            running_agg(rows, series, "total", col("label")),
            rows.selectExpr("*", reference_expr),
        )


def test_sessionize_groups_consecutive_labels(rows, series):
    sessions = [
        list(session) for _, session in groupby(ROWS, lambda row: (row[0], row[2]))
    ]
    expected = []
    for session, next_session in zip(sessions, [*sessions[1:], [(None, None)]]):
        (key, start, label, _), total = session[0], sum(row[3] for row in session)
        next_start = next_session[0][1] if next_session[0][0] == key else None
        expected += [(key, label, start, session[-1][1], next_start, total)] * (
            total > 500
        )
    assert_same_rows(
        sessionize(rows, series, "label", {"value": F.sum}, keep=col("value") > 500),
        expected,
    )


def test_map_groups_passes_complete_sorted_groups(spark):
    def summarize_groups(table, groups):
        ids = table["id"].to_numpy()
        ids_by_group = [ids[group_slice] for group_slice in group_slices(groups)]
        return {
            "size": list(map(len, ids_by_group)),
            "ascends": [(g[1:] > g[:-1]).all() for g in ids_by_group],
        }

    numbers_df = spark.range(1, 8_192).selectExpr("id", "length(bin(id)) AS bits")
    summary_df = map_groups(
        numbers_df,
        ["bits"],
        summarize_groups,
        "size bigint, ascends boolean",
        order=["id"],
    )
    assert_same_rows(summary_df, [(1 << bits, True) for bits in range(13)])


def test_map_groups_processes_large_groups_in_separate_batches(spark):
    def count_rows(table, _):
        return {"rows": [len(table)]}

    large_df = spark.range(24).selectExpr(
        "id", "cast(repeat('x', 3000000) AS binary) AS data"
    )
    assert (
        collect_rows(map_groups(large_df, ["id"], count_rows, "rows bigint"))
        == [(1,)] * 24
    )


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "'s' AS key", "if(id < 10, id, 10) AS place"
    )
    positions = [
        position
        for _, position in collect_rows(
            deduplicate_within_batches(duplicates_df, "key", "place")
        )
    ]
    assert set(positions) == set(range(11))
    assert len(positions) < 200


def test_range_join_handles_any_interval_length(spark):
    rng = random.Random(4)
    timestamps = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 52)) for _ in range(300)
    ]
    intervals = [(n, rng.choice(timestamps), rng.choice(timestamps)) for n in range(60)]
    points_df = spark.createDataFrame(
        [(t,) for t in timestamps], "t bigint"
    ).selectExpr("1 AS key", "timestamp_micros(t) AS time")
    ranges_df = spark.createDataFrame(
        intervals, "n int, a bigint, b bigint"
    ).selectExpr(
        "1 AS key", "n", "timestamp_micros(a) AS start", "timestamp_micros(b) AS stop"
    )
    joined_df = join_to_ranges(points_df, ranges_df, ["key"], "time", "start", "stop")
    assert_same_rows(
        joined_df.select("n", "time"),
        [(n, t) for n, a, b in intervals for t in timestamps if a <= t < b],
    )


@pytest.mark.parametrize("percent", [0, 70, 100])
def test_exact_percentile(spark, percent):
    values = sorted(
        [-(1 << 60), *range(0, 7_000_000, 7_001), *[5_000_000] * 300, 1 << 55]
    )
    df = spark.createDataFrame([(value,) for value in values], "v bigint").coalesce(2)
    assert (
        exact_percentile(df, "v", percent)
        == values[max(math.ceil(len(values) * percent / 100) - 1, 0)]
    )
    assert exact_percentile(df.limit(0), "v", percent) is None


def test_connected_components_requiring_multiple_passes(spark):
    rng = random.Random(5)
    nodes = [(second, pmu) for second in range(-400, 400) for pmu in range(4)]
    edges = [
        ((s, p), (s + 1, q))
        for s, p in nodes[:-4]
        for q in range(4)
        if rng.random() < 0.2 or p == q == 3
    ]
    node_type = "struct<second: bigint, pmu_id: bigint>"
    labelled_df = with_component(
        spark.createDataFrame(nodes, "second bigint, pmu_id bigint"),
        spark.createDataFrame(edges, f"a {node_type}, b {node_type}"),
    )
    expected = [
        (*node, min(component))
        for component in reference_connected_components(nodes, edges)
        for node in component
    ]
    assert_same_rows(labelled_df, expected)
