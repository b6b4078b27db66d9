"""Kalman (1960) filter for a local level model: a daily Gaussian random walk observed with noise.

The initial level has a flat prior. The filter is vectorised over all series in a batch and all candidate variances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from liftlab.kernels.series import Series, to_struct_array

# Initial search grid for step variance as a fraction of total variance: 0, 1, and evenly spaced log odds in between.
_STEP_VARIANCE_FRACTIONS = np.concatenate(
    [[0], 1 / (1 + np.exp(-np.arange(-16, 8, 0.2))), [1]]
)
_ZOOMS, _SHARES_PER_ZOOM = 3, 11


class FilterState(NamedTuple):
    """Filter state after the last day of each series, with one column per pair of step and noise variances."""

    level: np.ndarray
    variance: np.ndarray
    # Data-dependent log-likelihood terms: sums of squared standardised innovations and of log innovation variances.
    squares: np.ndarray
    log_spreads: np.ndarray


def run_filter(
    series: Series,
    step_var: np.ndarray,
    noise_var: np.ndarray,
    trace: np.ndarray | None = None,
) -> FilterState:
    """Run the filter for each column of variances. ``trace`` records levels and variances from the second day on."""
    first_idx = series.first
    level = np.repeat(series.value[first_idx, None], step_var.shape[1], axis=1)
    variance = noise_var.copy()
    sum_squares = np.zeros(step_var.shape)
    sum_log_var = np.zeros(step_var.shape)
    for position in range(1, series.length.max()):
        rows = np.flatnonzero(series.length > position)
        idx = first_idx[rows] + position
        predicted_var = (
            variance[rows]
            + (series.day[idx] - series.day[idx - 1])[:, None] * step_var[rows]
        )
        innovation_var = predicted_var + noise_var[rows]
        innovation = series.value[idx, None] - level[rows]
        level[rows] += innovation * predicted_var / innovation_var
        variance[rows] = noise_var[rows] * predicted_var / innovation_var
        sum_squares[rows] += innovation * innovation / innovation_var
        sum_log_var[rows] += np.log(innovation_var)
        if trace is not None:
            trace[:, idx] = level[rows], variance[rows]
    return FilterState(level, variance, sum_squares, sum_log_var)


def track_level(series: Series, step_ratio: float) -> pa.Array:
    """Return each day's one-step forecast, filtered level and smoothed level (Rauch-Tung-Striebel smoother)."""
    ones = np.ones((len(series.length), 1))
    filtered, variance = trace = np.stack([series.value, np.ones(len(series.value))])
    run_filter(series, step_ratio * ones, ones, trace[..., None])

    forecast = np.roll(filtered, 1)
    smoothed = filtered.copy()
    last_idx = series.last
    forecast[series.first] = np.nan
    for offset in range(1, series.length.max()):
        idx = last_idx[series.length > offset] - offset
        gain = variance[idx] / (
            variance[idx] + (series.day[idx + 1] - series.day[idx]) * step_ratio
        )
        smoothed[idx] += gain * (smoothed[idx + 1] - filtered[idx])
    return series.per_day(forecast=forecast, filtered=filtered, smoothed=smoothed)


def likeliest_variances(series: Series) -> pa.Array:
    """Fit variances by maximum likelihood. Their sum has a closed form, so only the step fraction is grid-searched."""
    rows = np.arange(len(series.length))
    num_innovations = series.length[:, None] - 1
    candidates = np.tile(_STEP_VARIANCE_FRACTIONS, (len(rows), 1))
    for _ in range(1 + _ZOOMS):
        fractions = candidates
        state = run_filter(series, fractions, 1 - fractions)
        total_var = state.squares / num_innovations
        log_likelihood = (
            -(num_innovations * (np.log(2 * np.pi * total_var) + 1) + state.log_spreads)
            / 2
        )
        best_idx = log_likelihood.argmax(axis=1)
        lower_idx = np.maximum(best_idx - 1, 0)
        upper_idx = np.minimum(best_idx + 1, fractions.shape[1] - 1)
        candidates = np.linspace(
            fractions[rows, lower_idx],
            fractions[rows, upper_idx],
            _SHARES_PER_ZOOM,
            axis=1,
        )
    fraction = fractions[rows, best_idx]
    total_var = total_var[rows, best_idx]
    return to_struct_array(
        step_var=total_var * fraction,
        noise_var=total_var * (1 - fraction),
        log_likelihood=log_likelihood[rows, best_idx],
    )
