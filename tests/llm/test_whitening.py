"""Whitening matches a dense eigendecomposition and is more accurate on ill-conditioned data."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phasorlake.llm import queries
from phasorlake.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalise,
    compute_right_singular_vectors,
    compute_squared_singular_values,
)
from phasorlake.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [1.0, math.inf, 0.0],
    [1.0, -math.inf, 0.0],
]


def matrix_with_singular_values(values, seed=0, rows=None):
    """Return a random matrix with the given singular values."""
    rng = np.random.default_rng(seed)
    size = len(values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, size)))[0] for n in (rows or size, size)
    )
    return left * values @ right


def reference_whitening(rows):
    quantised = {
        vec_id: tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)
        for vec_id, vector in rows
        if vector
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    }
    distinct_vectors = np.array(list(set(quantised.values())))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
    eigvecs = eigvecs * np.sign(eigvecs[np.abs(eigvecs).argmax(0), range(len(eigvals))])
    return [
        (
            vec_id,
            k + 1,
            n,
            int(centred @ centred),
            centred @ eigvecs[:, k] / n / variance**0.5,
            variance_ratio,
            0.0,
        )
        for vec_id, centred in (
            (vec_id, n * np.array(x) - sums) for vec_id, x in quantised.items()
        )
        for k, (variance, variance_ratio) in enumerate(
            zip(eigvals[:16], eigvals / eigvals.sum())
        )
        if variance > 1e-9
    ]


def run_whitening_query(spark, folder, rows):
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    data = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(data, folder / "embeddings.parquet")
    return queries.whitened_embeddings(spark, str(folder))


@pytest.mark.parametrize("count", [500, 5])
def test_matches_reference_with_duplicate_and_invalid_vectors(
    spark, sample_dir, tmp_path, count
):
    vectors = pq.read_table(sample_dir / "embeddings.parquet")["embedding"].to_pylist()[
        :count
    ]
    rows = list(
        enumerate(
            vectors
            + vectors[:3] * 40
            + INVALID_EMBEDDINGS
            + [[math.nan] + vectors[0][1:]]
        )
    )
    assert_same_rows(
        run_whitening_query(spark, tmp_path, rows),
        reference_whitening(rows),
        tolerance=1e-8,
    )


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS, [[0.5, 0.25]] * 3])
def test_zero_variance_returns_no_rows(spark, tmp_path, vectors):
    assert (
        run_whitening_query(spark, tmp_path, list(enumerate(vectors))).collect() == []
    )


@pytest.mark.parametrize(
    "matrix",
    [
        matrix_with_singular_values(np.linspace(3, 1, 64)),
        matrix_with_singular_values([2.0] * 5 + [1.0] * 7),
        matrix_with_singular_values([1 + 1e-15 * n for n in range(9)]),
        matrix_with_singular_values([1 + 1e-11 * n for n in range(9)]),
        matrix_with_singular_values([4.0, 3.0, 0.0, 0.0, 0.0]),
        np.eye(4),
        np.diag([0.0, 2.0, 0.0, 2.0]),
        np.ones((3, 3)),
        np.full((1, 1), -3.0),
    ],
)
def test_svd_handles_repeated_and_zero_singular_values(matrix):
    bidiagonal = bidiagonalise(matrix)
    squared_values = compute_squared_singular_values(bidiagonal)
    assert squared_values == pytest.approx(np.linalg.svd(matrix)[1] ** 2, abs=1e-12)
    leading = squared_values[squared_values > 1e-20]
    vectors = compute_right_singular_vectors(bidiagonal, leading)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(leading)), abs=1e-13)
    assert matrix.T @ matrix @ vectors == pytest.approx(vectors * leading, abs=1e-11)


def test_tiny_singular_values_retain_relative_precision():
    diagonal = 10.0 ** -np.arange(0, 60, 4)
    squared_values = compute_squared_singular_values(
        Bidiagonal(diagonal, diagonal[:-1] / 3, np.eye(15))
    )
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_deep_tree_reduction_preserves_low_variance_components(spark):
    points = matrix_with_singular_values(10.0 ** -np.arange(0, 12, 2), rows=400)
    df = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA).repartition(9)
    model = fit_whitening(df, fan_in=2)
    expected_variances = np.linalg.svd(points - points.mean(0))[1] ** 2 / 400
    assert model.variances / expected_variances == pytest.approx(np.ones(6), rel=1e-5)
    assert identity_error(df, model) < 1e-4


def test_whiten_handles_equal_variances_and_returns_null_for_invalid_vectors(spark):
    corners = [[x, y, z] for x in (0.0, 2.0) for y in (0.0, 2.0) for z in (0.0, 2.0)]
    df = table(
        spark,
        list(enumerate(corners * 2 + INVALID_EMBEDDINGS + [[1.0, 2.0]])),
        VECTORS_SCHEMA,
    )
    model = fit_whitening(df)
    assert (model.count, model.variances) == (16, pytest.approx([1, 1, 1]))
    result = whiten(df, model, result_col="vector")
    assert result.columns == df.columns and identity_error(df, model) < 1e-12
    squared_norms = [
        v and round(math.hypot(*v) ** 2, 9)
        for (v,) in collect_rows(result.select("vector"))
    ]
    assert squared_norms == [3] * 16 + [None] * 7
