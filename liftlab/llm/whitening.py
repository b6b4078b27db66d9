"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

Decomposing the covariance matrix squares the condition number of the data, which loses precision in exactly the
low-variance components that whitening amplifies. Instead, the centred data matrix ``A`` is factored as ``QR``. The
first pass computes the Gram matrix, and a small diagonal shift ensures that its Cholesky factor exists however
ill-conditioned ``A`` is. The next pass applies the inverse of that factor to every row, bringing the matrix much closer
to orthonormal, and this repeats until convergence. The product of the factors is ``R``, which has the same singular
values and right singular vectors as ``A``.

``Q`` is never materialized and no input rows are shuffled. Each pass scans the table and collects one ``d x d`` matrix,
where ``d`` is the vector dimension. Well-conditioned data takes two such passes, and singular data three or four.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from liftlab.functions.expressions import is_finite, aliased_columns, sum_columns

_MAX_PASSES = 8
# Once the Gram matrix is this close to the identity, its Cholesky factor orthonormalizes the data up to rounding error.
_ORTHONORMAL_TOLERANCE = 0.1
_ENTRIES_PER_BLOCK = 1 << 20


class ShiftedMean(NamedTuple):
    """The mean of ``rows`` vectors, stored as a reference vector plus a mean offset to preserve precision far from 0."""

    rows: int
    origin: np.ndarray
    offset: np.ndarray

    def subtracted_from(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``matrix`` with the mean subtracted from each row."""
        return (matrix - self.origin) - self.offset


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``axes`` holds the components as unit columns, by descending population variance."""

    centre: ShiftedMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _cast_to_double_array(column: str) -> Column:
    return expr(f"CAST(`{column}` AS array<double>) AS vector")


def _iter_matrix_blocks(
    vectors: pa.ListArray, dim: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the finite vectors of length ``dim`` in blocks of bounded size, as ``(row_indices, matrix)`` pairs."""
    matching_indices = np.flatnonzero(
        vectors.value_lengths().fill_null(-1).to_numpy() == dim
    )
    for row_indices in np.array_split(
        matching_indices, 1 + len(matching_indices) * dim // _ENTRIES_PER_BLOCK
    ):
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(row_indices), dim)
        )
        finite_mask = np.isfinite(matrix).all(axis=1)
        yield row_indices[finite_mask], matrix[finite_mask]


def _sum_over_blocks(
    vectors: DataFrame, dim: int, block_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the 1-D output of ``block_func`` over all blocks in one pass, aggregating per partition and then globally."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_func(matrix)
            for batch in batches
            for _, matrix in _iter_matrix_blocks(batch["vector"], dim)
        )
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total)), "total": total})

    totals = (
        vectors.mapInArrow(sum_partition, "entry long, total double")
        .groupBy("entry")
        .agg(*sum_columns("total"))
    )
    return totals.toArrow().sort_by("entry")["total"].to_numpy()


def _compute_mean(vectors: DataFrame) -> ShiftedMean:
    finite_vectors = vectors.filter(
        f"size(vector) > 0 AND forall(vector, x -> {is_finite('x')})"
    )
    most_common_dim = (
        finite_vectors.groupBy(*aliased_columns(width="size(vector)"))
        .count()
        .orderBy("count", "width", ascending=False)
        .first()
    )
    if not most_common_dim:
        return ShiftedMean(0, np.zeros(0), np.zeros(0))
    dim, num_rows = most_common_dim
    origin = np.array(finite_vectors.filter(f"size(vector) = {dim}").first().vector)
    return ShiftedMean(
        num_rows,
        origin,
        _sum_over_blocks(vectors, dim, lambda matrix: (matrix - origin).sum(axis=0))
        / num_rows,
    )


def _solve_triangular(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """Solve ``X @ triangle = rows`` for an upper triangular matrix, by recursive block substitution."""
    half = len(triangle) // 2
    if not half:
        return rows / triangle
    left = _solve_triangular(rows[:, :half], triangle[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ triangle[:half, half:], triangle[half:, half:]
            ),
        ]
    )


def _compute_gram_matrix(
    vectors: DataFrame, mean: ShiftedMean, factors: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows, after applying the inverse of each of the ``factors`` in order."""
    dim = len(mean.origin)
    broadcast_factors = vectors.sparkSession.sparkContext.broadcast(list(factors))

    def compute_block_gram(matrix: np.ndarray) -> np.ndarray:
        transformed = reduce(
            _solve_triangular, broadcast_factors.value, mean.subtracted_from(matrix)
        )
        return (transformed.T @ transformed)[np.triu_indices(dim)]

    gram = np.zeros((dim, dim))
    gram[np.triu_indices(dim)] = _sum_over_blocks(vectors, dim, compute_block_gram)
    if not np.isfinite(gram).all():
        raise OverflowError(
            "the squares of the vectors' entries are too large for doubles"
        )
    return gram + np.triu(gram, 1).T


def _cholesky(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Return the upper Cholesky factor, increasing the diagonal shift until the factorization succeeds.

    The shift starts at the estimated summation rounding error if ``shifted`` is true, and at zero otherwise.
    """
    rounding_error = (
        np.sqrt(rows) * np.finfo(float).eps * np.trace(gram) + np.finfo(float).tiny
    )
    shift = rounding_error if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)
        except np.linalg.LinAlgError:
            shift = max(10 * shift, rounding_error)


def _compute_r_factor(
    vectors: DataFrame, mean: ShiftedMean, weakest: float
) -> np.ndarray:
    """Compute the ``R`` factor of the centred rows.

    Zero-variance directions cannot be orthonormalized, so the convergence check excludes them.
    """
    gram = _compute_gram_matrix(vectors, mean)
    if not gram.any():
        return gram
    factors = [r_factor := _cholesky(gram, mean.rows, shifted=True)]
    while len(factors) < _MAX_PASSES:
        directions, singular_values, _ = np.linalg.svd(r_factor)
        directions = directions[:, singular_values > weakest * singular_values[0]]
        gram = _compute_gram_matrix(vectors, mean, factors)
        factors.append(_cholesky(gram, mean.rows, shifted=False))
        r_factor = factors[-1] @ r_factor
        if (
            np.abs(np.linalg.eigvalsh(directions.T @ gram @ directions) - 1).max()
            < _ORTHONORMAL_TOLERANCE
        ):
            return r_factor
    raise ArithmeticError(
        f"the rows are not orthonormal after {_MAX_PASSES} passes; raise `weakest`"
    )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    weakest: float = 1e-12,
) -> Whitening:
    """Fit the top ``components`` (all by default) on the valid vectors in ``column``. Scans ``df`` several times.

    A vector is invalid if it is null or empty, contains a null or non-finite element, or does not have the most common
    length (ties go to the greater length). Duplicate rows are all counted, and other columns are ignored.

    Directions whose standard deviation is at most ``weakest`` times the largest cannot be whitened and are dropped, so
    empty input, a single row or identical rows produce no components. Each component's largest-magnitude element is
    positive. Components with equal variance form an arbitrary orthonormal basis of their shared subspace.
    """
    if not 0 < weakest < 1 or (components is not None and components < 1):
        raise ValueError("components must be positive, and weakest between 0 and 1")
    vectors = df.select(_cast_to_double_array(column))
    mean = _compute_mean(vectors)
    if not mean.rows:
        return Whitening(mean, np.zeros((0, 0)), np.zeros(0), 0.0)
    _, singular_values, axes = np.linalg.svd(_compute_r_factor(vectors, mean, weakest))
    variances = singular_values**2 / mean.rows
    axes = axes[singular_values > weakest * singular_values[0]][:components]
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return Whitening(mean, axes.T, variances[: len(axes)], float(variances.sum()))


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add ``output_column`` with each vector centred, projected onto the components and scaled to unit variance.

    The result is null for invalid vectors. Other columns are preserved, but an existing ``output_column`` is replaced.
    """
    if not model.centre.rows:
        return df.withColumn(output_column, lit(None).cast("array<double>"))
    broadcast_projection = df.sparkSession.sparkContext.broadcast(
        model.axes / np.sqrt(model.variances)
    )
    mean, (dim, num_components) = model.centre, model.axes.shape

    def project(vectors: pa.Array) -> pa.Array:
        output_indices = np.full(len(vectors), -1)
        blocks = []
        for row_indices, matrix in _iter_matrix_blocks(vectors, dim):
            output_indices[row_indices] = sum(map(len, blocks)) + np.arange(
                len(row_indices)
            )
            blocks.append(mean.subtracted_from(matrix) @ broadcast_projection.value)
        projected = np.vstack(blocks)
        list_array = pa.ListArray.from_arrays(
            num_components * np.arange(len(projected) + 1, dtype=np.int32),
            projected.ravel(),
        )
        return list_array.take(pa.array(output_indices, mask=output_indices < 0))

    return df.withColumn(
        output_column,
        arrow_udf(project, "array<double>")(_cast_to_double_array(column)),
    )


def compute_identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance matrix and the identity; 0 if no vector is valid."""
    vectors = df.select(_cast_to_double_array(column))
    mean = _compute_mean(vectors)
    if not mean.rows:
        return 0.0
    return float(
        np.abs(
            _compute_gram_matrix(vectors, mean) / mean.rows - np.eye(len(mean.origin))
        ).max()
    )
