"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Uses tall-skinny QR (TSQR) to avoid forming the covariance matrix. Each task reduces its centred
rows, block by block, to the R factor of their QR factorisation, and these factors are tree-reduced
to one. The final R has the same singular values and right singular vectors as the centred rows,
and ``bidiagonal`` computes them. Only d x d matrices are shuffled or collected, where d is the
vector dimension, regardless of the row count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from phasorlake.llm.bidiagonal import (
    bidiagonalise,
    compute_right_singular_vectors,
    compute_squared_singular_values,
)
from phasorlake.llm.texts import limit_arrow_batches
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.sources.scratch import materialize

# Number of R factors that one task merges in the tree reduction.
FAN_IN = 16

_R_FACTORS_SCHEMA = "part bigint, triangle binary"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors. ``sums`` is exact for integer vectors.

    ``variances`` is sorted in descending order. ``directions`` has one unit-norm column per
    variance, signed so that its largest-magnitude entry is positive. Variances are population
    variances (divided by ``count``), and ``total_variance`` covers all dimensions.
    """

    count: int
    sums: tuple[int | float, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return np.array([total / self.count for total in self.sums])


def is_usable(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers; false for null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)


def _column_sums(vectors: DataFrame) -> tuple[int, tuple]:
    """Return the count and column sums for the most common vector dimension (largest on ties)."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    dim_counts = vectors.groupBy(size("vector").alias("width")).count()
    count, dim = dim_counts.agg(F.max(struct("count", "width"))).first()[0] or (0, 0)
    elements = vectors.filter(size("vector") == dim).select(posexplode("vector"))
    sum_expr = F.sum(col("col").cast("decimal(38)" if is_integral else "double"))
    sums = elements.groupBy("pos").agg(sum_expr)
    return count, tuple(
        int(total) if is_integral else total for _, total in sorted(sums.collect())
    )


def _compute_r_factor(blocks: Iterable[np.ndarray], dim: int) -> bytes:
    """Return the square R factor of the vertically stacked blocks, as bytes."""
    r_factor = np.zeros((dim, dim))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), "r")
    return r_factor.tobytes()


def _tree_reduce_qr(vectors: DataFrame, mean: np.ndarray, fan_in: int) -> np.ndarray:
    """Compute the R factor of all centred vectors by tree-reducing QR factorisations."""
    dim = len(mean)

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = _compute_r_factor(
            (_to_matrix(batch[0], dim) - mean for batch in batches), dim
        )
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "triangle": [r_factor]}
        )

    def merge_r_factors(table: pa.Table, groups: np.ndarray) -> dict:
        matrices = [
            np.frombuffer(r).reshape(dim, dim) for r in table["triangle"].to_pylist()
        ]
        spans = group_slices(groups)
        return {
            "part": table["parent"].take([span.start for span in spans]),
            "triangle": [_compute_r_factor(matrices[span], dim) for span in spans],
        }

    r_factors = materialize(vectors.mapInArrow(factorise_partition, _R_FACTORS_SCHEMA))
    max_part_id = r_factors.agg(F.max("part")).first()[0]
    while max_part_id:
        children = r_factors.withColumn("parent", expr(f"part div {fan_in}"))
        r_factors = map_groups(
            children, ["parent"], merge_r_factors, _R_FACTORS_SCHEMA, ["part"]
        )
        max_part_id //= fan_in
    (root,) = r_factors.collect()
    return np.frombuffer(root.triangle).reshape(dim, dim)


def fit_whitening(
    df: DataFrame,
    num_components: int | None = None,
    vector_col: str = "embedding",
    fan_in: int = FAN_IN,
) -> WhiteningModel:
    """Fit a whitening model with the top ``num_components`` components (all by default).

    Scans the input three times. Vectors that are null, empty, non-finite or not of the most common
    dimension are excluded; duplicates each count. Zero-variance components cannot be whitened and
    are dropped, so fewer than two distinct vectors yield no components. Components with equal
    variances get an arbitrary orthonormal basis.
    """
    if fan_in < 2:
        raise ValueError("a task must stack at least two triangles")
    limit_arrow_batches()
    vectors = df.select(col(vector_col).alias("vector")).filter(is_usable("vector"))
    count, sums = _column_sums(vectors)
    empty_model = WhiteningModel(
        count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0
    )
    if not count:
        return empty_model
    r_factor = _tree_reduce_qr(
        vectors.filter(size("vector") == len(sums)), empty_model.mean, fan_in
    )
    scale = np.abs(r_factor).max() or 1.0
    bidiagonal = bidiagonalise(r_factor / scale)
    squared_singular_values = compute_squared_singular_values(bidiagonal)
    variances = squared_singular_values * (scale**2 / count)
    # Rounding in the mean and rows gives a zero-variance component about this standard deviation.
    noise_floor = (
        4
        * np.finfo(float).eps
        * (np.linalg.norm(empty_model.mean) + len(sums) * variances[0] ** 0.5)
    )
    top_indices = np.flatnonzero(variances > noise_floor**2)[:num_components]
    directions = compute_right_singular_vectors(
        bidiagonal, squared_singular_values[top_indices]
    )
    directions *= np.sign(directions[np.abs(directions).argmax(0), top_indices])
    return WhiteningModel(
        count, sums, directions, variances[top_indices], float(variances.sum())
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    result_col: str = "whitened",
) -> DataFrame:
    """Add each vector's centred projection onto the model's components, in standard deviations.

    The result is null for vectors that fail ``is_usable`` or do not match the fitted dimension.
    """
    mean = model.mean
    output_dim = len(model.variances)
    projection = model.directions / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null()
        offsets = np.append(0, np.cumsum(~is_null.to_numpy(False))).astype(np.int32)
        centred = vectors.flatten().to_numpy().reshape(offsets[-1], len(mean)) - mean
        return pa.ListArray.from_arrays(
            offsets * output_dim, (centred @ projection).ravel(), mask=is_null
        )

    limit_arrow_batches()
    valid_vector = when(
        is_usable(vector_col) & (size(vector_col) == len(mean)), col(vector_col)
    )
    return df.withColumn(result_col, arrow_udf(project, "array<double>")(valid_vector))


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On training data this validates the fit; on new data it measures drift. Returns 0 if there are
    no components or no usable rows.
    """
    dim = len(model.variances)
    if not dim:
        return 0.0

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.insert(_to_matrix(batch[0], dim), 0, 1.0, axis=1) for batch in batches
        )
        sums = sum(
            (block.T @ block for block in blocks), np.zeros((dim + 1, dim + 1))
        ).ravel()
        yield pa.record_batch({"entry": np.arange(len(sums)), "total": sums})

    whitened = whiten(df.select(vector_col), model, vector_col).select("whitened")
    partial_sums = whitened.mapInArrow(sum_moments, "entry bigint, total double")
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("entry").sum("total").collect())
        ]
    )
    if not sums.any():
        return 0.0
    means = sums.reshape(dim + 1, dim + 1) / sums[0]
    return float(
        np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(dim)).max()
    )
