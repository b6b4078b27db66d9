"""Brute-force reference implementations of the statistical models, sharing no code or optimisations with the library."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np

from liftlab.periods import Period
from liftlab.plans.shared_sql import SERIES_VALUES
from tests.support import run_duckdb_sql

Points = dict[date, float]

_Z_GRID = np.linspace(-9, 9, 18001)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _Z_GRID])


def read_all_series(data_dir: str) -> dict[tuple, Points]:
    """Read every series in ``metric_readings``, including those with no valid values."""
    series = defaultdict(dict)
    for row in run_duckdb_sql(
        data_dir, "SELECT DISTINCT app_id, metric FROM metric_readings"
    ).to_pylist():
        series[row["app_id"], row["metric"]] = {}
    for row in run_duckdb_sql(data_dir, f"{SERIES_VALUES} ORDER BY day").to_pylist():
        series[row["app_id"], row["metric"]][row["day"]] = row["value"]
    return dict(series)


def slice_period(points: Points, period: Period) -> Points:
    return {
        day: value
        for day, value in sorted(points.items())
        if period.first <= day <= period.last
    }


def get_series_status(pre: Points, post: Points) -> str:
    return (
        "short"
        if len(pre) < 3
        else "constant" if len(set(pre.values())) == 1 else "ok" if post else "no_post"
    )


def to_day_ordinals(days) -> np.ndarray:
    return np.array([day.toordinal() for day in days], dtype=float)


def student_t_p_value(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Compute the two-sided p-value by Gauss-Legendre quadrature of the Student's t density."""
    nodes, weights = np.polynomial.legendre.leggauss(100)
    t, df = np.atleast_1d(t, df)
    angle = np.arctan(np.abs(t) / np.sqrt(df))
    area = (
        np.cos(angle[:, None] * (nodes + 1) / 2) ** (df[:, None] - 1)
        @ weights
        * angle
        / 2
    )
    log_gamma = np.vectorize(math.lgamma)
    return (
        1
        - 2
        * np.exp(log_gamma((df + 1) / 2) - log_gamma(df / 2))
        / math.sqrt(math.pi)
        * area
    )


def find_root(func, low: float, high: float) -> float:
    """Find the root of an increasing function by bisection."""
    for _ in range(42):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) < 0 else (low, mid)
    return mid


def simulate_p_values(
    a: np.ndarray, b: np.ndarray, size: int, iterations: int = 20_000
) -> np.ndarray:
    """Return Welch's t-test p-values for subsamples drawn without replacement; NaN where both are constant."""
    rng = np.random.default_rng(1)
    a, b = (
        rng.permuted(np.tile(values, (iterations, 1)), axis=1)[:, :size]
        for values in (a, b)
    )
    squared_errors = np.array(
        [
            np.where(np.ptp(x, axis=1) > 0, x.var(axis=1, ddof=1) / size, 0)
            for x in (a, b)
        ]
    )
    diff_variance = np.where(
        squared_errors.any(axis=0), squared_errors.sum(axis=0), np.nan
    )
    t = (a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(diff_variance)
    return student_t_p_value(
        t, diff_variance**2 * (size - 1) / (squared_errors**2).sum(axis=0)
    )


class GaussianMixture:
    """A mixture of normal distributions."""

    def __init__(self, weight: np.ndarray, means: np.ndarray, variances: np.ndarray):
        self._parts = weight, means, np.sqrt(variances)
        self.mean = weight @ means
        self.sd = math.sqrt(weight @ (variances + (means - self.mean) ** 2))
        bracket = self.mean - 7 * self.sd, self.mean + 7 * self.sd
        self.lower, self.upper = (
            find_root(lambda x: self.share(x) - q, *bracket) for q in (0.025, 0.975)
        )
        self.width = self.upper - self.lower

    def share(self, x: float) -> float:
        weight, means, sds = self._parts
        return weight @ np.interp((x - means) / sds, _Z_GRID, _NORMAL_CDF)

    def tail(self, x: float) -> float:
        return min(self.share(x), 1 - self.share(x))

    def matches(self, mean: float, lower: float, upper: float) -> bool:
        """Check that the mean and bounds match this mixture's to within 0.5% of the interval width."""
        return np.allclose(
            [mean, lower, upper],
            [self.mean, self.lower, self.upper],
            rtol=0,
            atol=0.005 * self.width,
        )


class DenseLocalLevel:
    """Local-level model fitted by conditioning a dense joint Gaussian at each cell of a grid over both variances."""

    def __init__(self, pre: Points, prior_step_sd: float = 0.01):
        values = np.array(list(pre.values()))
        self.mean = values.mean()
        self.sd = values.std(ddof=1)
        self._days = to_day_ordinals(pre)
        # Differences from the first value do not depend on the initial level, which makes its flat prior exact.
        self._first = (values[0] - self.mean) / self.sd
        diffs = (values[1:] - values[0]) / self.sd
        elapsed = self._days[1:] - self._days[0]
        whitening = np.linalg.inv(np.linalg.cholesky(np.eye(len(diffs)) + 1))
        eigenvalues, eigenvectors = np.linalg.eigh(
            whitening @ np.minimum.outer(elapsed, elapsed) @ whitening.T
        )
        self._rotation = eigenvectors.T @ whitening
        self._changes = self._rotation @ diffs

        grid = np.meshgrid(
            np.arange(2 * math.log(prior_step_sd) - 2, 2, 0.1), np.arange(-12, 14, 0.1)
        )
        step_var, noise_var = (np.exp(axis.ravel()) for axis in grid)
        variances = step_var[:, None] * eigenvalues + noise_var[:, None]
        log_weight = -(np.log(variances) + self._changes**2 / variances).sum(axis=1) / 2
        log_weight -= 16 * (
            np.log(step_var) + prior_step_sd**2 / step_var
        ) + 0.005 * (np.log(noise_var) + 1 / noise_var)
        is_likely = log_weight > log_weight.max() - 13
        weight = np.exp(log_weight[is_likely] - log_weight.max())
        self._weight = weight / weight.sum()
        self._step = step_var[is_likely]
        self._noise = noise_var[is_likely]
        self._spreads = variances[is_likely]

    def median_deviations(self) -> tuple[float, float]:
        """Return the posterior medians of the step and noise standard deviations."""

        def median_sd(variances: np.ndarray) -> float:
            log_variances, inverse = np.unique(np.log(variances), return_inverse=True)
            mass = np.bincount(inverse, self._weight)
            return self.sd * math.exp(
                np.interp(0.5, mass.cumsum() - mass / 2, log_variances) / 2
            )

        return median_sd(self._step), median_sd(self._noise)

    def predict_sum(self, days) -> GaussianMixture:
        offsets = to_day_ordinals(days) - self._days[0]
        num_days = len(days)
        shared_steps = np.minimum.outer(self._days[1:] - self._days[0], offsets).sum(
            axis=1
        )
        cross_cov = np.outer(self._step, self._rotation @ shared_steps)
        cross_cov += np.outer(self._noise, num_days * self._rotation.sum(axis=1))
        prior_var = self._step * np.minimum.outer(
            offsets, offsets
        ).sum() + self._noise * (num_days + num_days**2)
        means = num_days * self._first + (cross_cov / self._spreads) @ self._changes
        variances = prior_var - (cross_cov**2 / self._spreads).sum(axis=1)
        return GaussianMixture(
            self._weight, num_days * self.mean + self.sd * means, self.sd**2 * variances
        )

    def paths(self, days, num_paths: int) -> np.ndarray:
        """Sample joint posterior predictive paths over ``days``, one path per row."""
        rng = np.random.default_rng(0)
        offsets = to_day_ordinals(days) - self._days[0]
        paths = []
        shared_steps = np.minimum.outer(self._days[1:] - self._days[0], offsets)
        for cell, num_draws in zip(
            *np.unique(
                rng.choice(len(self._weight), num_paths, p=self._weight),
                return_counts=True,
            )
        ):
            step_var = self._step[cell]
            noise_var = self._noise[cell]
            cross_cov = (self._rotation @ (step_var * shared_steps + noise_var)).T
            prior_cov = step_var * np.minimum.outer(offsets, offsets) + noise_var * (
                np.eye(len(offsets)) + 1
            )
            chol = np.linalg.cholesky(
                prior_cov - (cross_cov / self._spreads[cell]) @ cross_cov.T
            )
            means = self._first + (cross_cov / self._spreads[cell]) @ self._changes
            paths.append(means + rng.normal(size=(num_draws, len(offsets))) @ chol.T)
        return self.mean + self.sd * np.vstack(paths)

    def predict_next(self, history: Points, day: date) -> GaussianMixture:
        """Predict a pre-period day from ``history`` alone, using the variance posterior of the whole pre-period."""
        values = np.array(list(history.values()))
        days = to_day_ordinals([*history, day])
        elapsed = days[1:] - days[0]
        step_cov = np.minimum.outer(elapsed, elapsed)
        noise_cov = np.eye(len(elapsed)) + 1
        joint_cov = np.multiply.outer(self._step, step_cov) + np.multiply.outer(
            self._noise, noise_cov
        )
        coefs = np.linalg.solve(joint_cov[:, :-1, :-1], joint_cov[:, :-1, -1:])[..., 0]
        variances = joint_cov[:, -1, -1] - (coefs * joint_cov[:, -1, :-1]).sum(axis=1)
        return GaussianMixture(
            self._weight,
            values[0] + coefs @ (values[1:] - values[0]),
            self.sd**2 * variances,
        )


def compute_simultaneous_band(paths: np.ndarray) -> np.ndarray:
    """Return daily lower and upper quantiles, at a common level chosen so 95% of paths stay inside on all days."""
    quantile_ranks = (paths.argsort(axis=0).argsort(axis=0) + 0.5) / len(paths)
    level = np.quantile(
        np.minimum(quantile_ranks, 1 - quantile_ranks).min(axis=1), 0.05
    )
    return np.quantile(paths, [level, 1 - level], axis=0)


class StructuralPosterior(NamedTuple):
    """Per-model weights, included controls and Student's t forecasts (daily values, then cumulative sums)."""

    weight: np.ndarray
    used: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    df: float

    @property
    def inclusion(self) -> np.ndarray:
        return self.weight @ self.used

    @property
    def means(self) -> np.ndarray:
        return self.weight @ self.centre

    def shares_below(self, bounds: np.ndarray) -> np.ndarray:
        t = (bounds - self.centre) / self.scale
        tail = (
            student_t_p_value(t.ravel(), np.full(t.size, self.df)).reshape(t.shape) / 2
        )
        return self.weight @ np.where(t < 0, tail, 1 - tail)


def compute_structural_posterior(
    days: np.ndarray, values: np.ndarray, controls: np.ndarray
) -> StructuralPosterior:
    """Fit the structural model with one dense solve per candidate; standardised ``values`` cover a prefix of ``days``."""
    projection = np.vstack(
        [np.eye(len(days) - len(values)), np.tri(len(days) - len(values))]
    )
    n, elapsed = len(values), days - days[0]
    t_min = np.minimum.outer(elapsed, elapsed)
    t_max = np.maximum.outer(elapsed, elapsed)
    slope_cov = t_min * t_max + t_min**2 * (3 * t_max - t_min) / 600
    seasonal_cov = (((t_max - t_min) % 7 == 0) - 1 / 7) * np.exp((t_min - t_max) / 1000)
    inclusion_prior = 3 / max(len(controls), 6)
    shape = 0.005 + (n - 1) / 2
    models = []
    grid = (
        (0.002, 0.05, 0.5, 5),
        (1e-4, 1e-2, 1),
        (0.02, 1, 10, 100),
        (4, 64),
        *[(False, True)] * len(controls),
    )
    for a, b, c, slab, *included in product(*grid):
        cov = (
            np.eye(len(elapsed))
            + 1e6
            + a * t_min
            + b * slope_cov
            + c * seasonal_cov
            + slab * controls[included].T @ controls[included]
        )
        solution = np.linalg.solve(cov[:n, :n], np.column_stack([values, cov[:n, n:]]))
        scale = 0.005 + values @ solution[:, 0] / 2
        means = values @ solution[:, 1:]
        log_weight = (
            np.log(np.where(included, inclusion_prior, 1 - inclusion_prior)).sum()
            - np.linalg.slogdet(cov[:n, :n])[1] / 2
        )
        scale_matrix = (
            projection
            @ (cov[n:, n:] - cov[n:, :n] @ solution[:, 1:])
            @ projection.T
            * scale
            / shape
        )
        models.append(
            (
                log_weight - shape * math.log(scale),
                included,
                projection @ means,
                np.sqrt(np.diag(scale_matrix)),
            )
        )
    log_weights, *fields = map(np.array, zip(*models))
    return StructuralPosterior(
        np.exp(log_weights - np.logaddexp.reduce(log_weights)), *fields, 2 * shape
    )


def level_log_likelihood(points: Points, step_var: float, noise_var: float) -> float:
    """Return the local-level log-likelihood of a series, conditional on its first value."""
    values = np.array(list(points.values()))
    days = to_day_ordinals(points)
    diffs = values[1:] - values[0]
    elapsed = days[1:] - days[0]
    covariance = step_var * np.minimum.outer(elapsed, elapsed) + noise_var * (
        np.eye(len(diffs)) + 1
    )
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + diffs @ np.linalg.solve(covariance, diffs)
        )
        / 2
    )
