"""Regression of a target series on its control series.

Each control is a vector of its standardised pre-period values, followed by the sum of its standardised post-period
values. That last entry is sufficient to predict the post-period total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_matrices(vectors: pa.ListArray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row of an ``array<array<double>>`` column as a matrix of the given width."""
    end_offsets = np.cumsum(
        vectors.value_lengths().fill_null(0).to_numpy() * widths.astype(np.int64)
    )
    flat_matrices = np.split(
        vectors.flatten().flatten().to_numpy(zero_copy_only=False), end_offsets[:-1]
    )
    return (values.reshape(-1, width) for values, width in zip(flat_matrices, widths))


def ridge_shift(pre_values: pa.Array, controls: pa.Array) -> pa.Array:
    """Return the ridge regression (penalty 1) adjustment to the post-period total predicted by the pre-period mean."""
    widths = pre_values.value_lengths().to_numpy() + 1
    shifts = []
    for values, vectors in zip(pre_values, iter_matrices(controls, widths)):
        y, x = values.values.to_numpy(), vectors[:, :-1]
        shifts.append(
            vectors[:, -1]
            @ np.linalg.solve(x @ x.T + np.eye(len(x)), x @ (y - y.mean()))
        )
    return pa.array(shifts, pa.float64(), from_pandas=True)


def equivalent_controls(controls: pa.Array) -> pa.Array:
    """Compress each row's controls to at most ``d`` vectors of length ``d`` without changing ridge predictions.

    The R factor of the QR decomposition has the same Gram matrix (inner products between days) as the original
    vectors, and the regression depends only on that matrix.
    """
    widths = np.array([len(vectors[0]) for vectors in controls])
    r_factors = [
        list(np.linalg.qr(vectors, mode="r"))
        for vectors in iter_matrices(controls, widths)
    ]
    return pa.array(r_factors, pa.list_(pa.list_(pa.float64())))
