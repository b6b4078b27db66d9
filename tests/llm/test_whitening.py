"""Test whitening against an in-memory singular value decomposition (SVD) of the full matrix."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from liftlab.llm.whitening import fit_whitening, compute_identity_error, whiten

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_df(spark, vectors):
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    columns = {
        "vec_id": pa.array(range(len(embeddings)), pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_vectors_with_stddevs(
    stddevs, num_rows: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-mean rows with exactly these standard deviations along random orthonormal axes, and the axes as columns."""
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(num_rows, len(stddevs)))
    axes = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))[0]
    return (
        np.linalg.qr(noise - noise.mean(axis=0))[0]
        * np.sqrt(num_rows)
        * stddevs
        @ axes.T,
        axes,
    )


def collect_whitened_rows(df, model) -> list:
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


def test_components_match_numpy_svd_despite_large_offset(spark):
    matrix = np.floor(make_vectors_with_stddevs(np.linspace(900, 40, 9))[0])
    df = make_vectors_df(spark, matrix + 1e12)
    model = fit_whitening(df, components=5)
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert model.variances == approx(singular_values[:5] ** 2 / 600, rel=1e-12)
    assert model.explained == approx(
        singular_values[:5] ** 2 / (singular_values**2).sum(), rel=1e-12
    )
    whitened = np.array(collect_whitened_rows(df, model))
    assert whitened * np.sign(whitened[0]) == approx(
        left_vectors[:, :5] * np.sign(left_vectors[0, :5]) * np.sqrt(600), abs=1e-10
    )


def test_recovers_low_variance_components_lost_by_covariance_method(spark):
    stddevs = np.logspace(0, -10, 11)
    matrix, axes = make_vectors_with_stddevs(stddevs)
    df = make_vectors_df(spark, matrix)
    model = fit_whitening(df)
    assert np.sqrt(model.variances) == approx(stddevs, rel=1e-5, abs=0)
    assert np.abs((model.axes * axes).sum(axis=0)) == approx(np.ones(11), abs=1e-9)
    assert compute_identity_error(whiten(df, model)) < 1e-4
    assert np.linalg.eigvalsh(np.cov(matrix.T, ddof=0))[0] != approx(
        1e-20, rel=0.5, abs=0
    )


def test_drops_zero_variance_directions(spark):
    independent_cols = (
        np.random.default_rng(0).integers(-50, 50, (200, 3)).astype(float)
    )
    df = make_vectors_df(
        spark,
        np.column_stack(
            [
                independent_cols,
                independent_cols.sum(axis=1),
                np.full(200, 0.1),
                independent_cols[:, 0],
            ]
        )
        + 1e6,
    )
    model = fit_whitening(df)
    assert model.axes.shape == (6, 3) and model.explained.sum() == approx(1)
    assert compute_identity_error(whiten(df, model)) < 1e-12
    assert (
        len(
            fit_whitening(
                make_vectors_df(spark, np.random.default_rng(0).normal(size=(4, 20)))
            ).variances
        )
        == 3
    )


def test_handles_invalid_vectors_tied_variances_and_column_name_collisions(spark):
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [NAN, 1.0],
        [1.0, -INFINITY],
    ]
    df = make_vectors_df(spark, invalid_vectors + valid_vectors).selectExpr(
        "*", "'mine' AS vector", "'old' AS whitened", "1 AS `a.b`"
    )
    model = fit_whitening(df.withColumn("vec_id", df.vec_id * None))
    assert (model.centre.rows, list(model.variances)) == (8, approx([0.5, 0.5]))
    whitened = collect_whitened_rows(df, model)
    assert whitened[:7] == [None] * 7 and np.cov(
        np.array(whitened[7:]).T, ddof=0
    ) == approx(np.eye(2))
    assert (
        whiten(df, model).columns == df.columns
        and whiten(df, model).first().vector == "mine"
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.1, 7.0]], [[0.1, 7.0]] * 9])
def test_input_without_variance_yields_no_components(spark, vectors):
    df = make_vectors_df(spark, vectors)
    model = fit_whitening(df)
    assert len(model.explained) == 0 and compute_identity_error(whiten(df, model)) == 0
    assert collect_whitened_rows(df, model) == [
        [] if vector else None for vector in vectors
    ]
