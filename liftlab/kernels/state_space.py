"""Kalman filter for a local linear trend with weekly seasonality, vectorised over a grid of variances.

The state holds the level, the slope and seven weekday effects; the observation noise has variance 1. Time and memory
are linear in the number of days. Kalman gains do not depend on the observed values, so all studies share the gains for
their first weeks. In that period a missing day is treated as an additive outlier of unknown size and regressed out
(Gomez, Maravall and Pena, 1999).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

# Uniform prior over the variances of the daily level step, the slope and a weekday effect, relative to the noise.
_VARIANCE_GRID = np.array(
    list(product((0.002, 0.05, 0.5, 5.0), (1e-4, 1e-2, 1.0), (0.02, 1.0, 10.0, 100.0)))
)
NUM_GRID_CELLS = len(_VARIANCE_GRID)

# The initial level has a diffuse prior. Slope and seasonality drift by their own magnitude in about this many days.
_INITIAL_LEVEL_VARIANCE = 1e6
_SLOPE_TIMESCALE_DAYS = 100
_SEASON_TIMESCALE_DAYS = 1000

# One row per weekday, selecting the state components observed on that day.
_OBSERVATION_MATRIX = np.column_stack([np.ones(7), np.zeros(7), np.eye(7)])
# Filters are cached for up to this many consecutive days, which takes 7 MB.
_SHARED_DAYS = 56


def _compute_grid_variances(
    level: float, slope: list[list[float]] | np.ndarray, season: float
) -> np.ndarray:
    components = np.zeros((3, 9, 9))
    components[0, 0, 0], components[1, :2, :2], components[2, 2:, 2:] = (
        level,
        slope,
        season * (np.eye(7) - 1 / 7),
    )
    return components.T @ _VARIANCE_GRID.T


def _step(gap_days: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition matrix and process noise covariance for a step of ``gap_days``."""
    decay = np.exp(-gap_days / _SEASON_TIMESCALE_DAYS)
    transition = np.diag([1, 1, *[decay] * 7])
    transition[0, 1] = gap_days
    slope_cov = (
        np.array([[gap_days**3 / 3, gap_days**2 / 2], [gap_days**2 / 2, gap_days]])
        / _SLOPE_TIMESCALE_DAYS
    )
    return transition, _compute_grid_variances(gap_days, slope_cov, 1 - decay**2)


_DAILY_STEP = _step(1)


class _FilterUpdate(NamedTuple):
    """One filter step. ``move`` is the transition matrix and ``spread`` is the innovation variance."""

    move: np.ndarray
    weekday: int
    gain: np.ndarray
    spread: np.ndarray

    def apply(
        self, state: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state (component, series, cell) and standardised errors for a column of one day's values."""
        state = (self.move @ state.reshape(9, -1)).reshape(state.shape)
        errors = values - (state[0] + state[2 + self.weekday])
        state += self.gain * errors
        return state, errors / np.sqrt(self.spread)


def _updates(
    cov: np.ndarray, days: Iterable[float], start_day: float
) -> Iterator[tuple[_FilterUpdate, np.ndarray]]:
    """Yield each day's update and the resulting state covariance, starting from ``cov`` on ``start_day``."""
    for prev_day, day in pairwise([start_day, *days]):
        (transition, process_cov), weekday = (
            _DAILY_STEP if day == prev_day + 1 else _step(day - prev_day)
        ), int(day) % 7
        cov = transition @ (transition @ cov.reshape(9, -1)).reshape(cov.shape)
        cov += process_cov
        cross_cov = cov[0] + cov[2 + weekday]
        innovation_var = cross_cov[0] + cross_cov[2 + weekday] + 1
        gain = (cross_cov / innovation_var)[:, None]
        cov -= gain * cross_cov
        yield _FilterUpdate(transition, weekday, gain, innovation_var), cov


class _GaplessFilter(NamedTuple):
    """Precomputed filter for consecutive days. It is linear, so ``errors`` and ``state`` have one row per input day."""

    log_determinant: np.ndarray
    variance: np.ndarray
    errors: np.ndarray
    state: np.ndarray

    def responses(self, series: np.ndarray) -> np.ndarray:
        """Return the nine final state components followed by each day's error, indexed by (series, output, cell)."""
        return np.concatenate(
            [series @ self.state, series @ self.errors], axis=1
        ).reshape(len(series), -1, NUM_GRID_CELLS)


_gapless_filter_cache: list[_GaplessFilter] = []


def _get_gapless_filter(days: int) -> _GaplessFilter:
    if not _gapless_filter_cache:
        prior = _compute_grid_variances(0, [[0, 0], [0, 1]], 1)
        max_days = _SHARED_DAYS
        filters = []
        prior[0, 0] = _INITIAL_LEVEL_VARIANCE
        log_determinant = 0
        errors = np.zeros((max_days, max_days, NUM_GRID_CELLS))
        state = np.zeros((9, max_days, NUM_GRID_CELLS))
        for day, (update, cov) in enumerate(_updates(prior, range(max_days), 0)):
            state, errors[:, day] = update.apply(state, np.eye(max_days)[:, [day]])
            log_determinant = log_determinant + np.log(update.spread)
            snapshot = errors.reshape(max_days, -1)[
                : day + 1, : (day + 1) * NUM_GRID_CELLS
            ], np.hstack(state[:, : day + 1])
            filters.append(_GaplessFilter(log_determinant, cov, *snapshot))
        _gapless_filter_cache[:] = filters
    return _gapless_filter_cache[days - 1]


def _regress_out(outlier: np.ndarray, responses: np.ndarray) -> None:
    """Project ``outlier`` out of each of the ``responses`` in place. The outlier's errors must have unit norm."""
    responses -= (
        np.einsum("sdc,dc->sc", responses[:, 9:], outlier[9:])[:, None] * outlier
    )


class FilteredSeries(NamedTuple):
    """Standardised one-step ``errors`` and post-period forecast residuals (``surprises``), by (cell, series, day).

    When days are missing, the errors are expressed in a different basis that preserves their inner products.
    Gaps are linearly interpolated. For each interpolated post-period day, ``doubts`` holds the imputation variance,
    which is the variance of the series' first differences.
    """

    errors: np.ndarray
    surprises: np.ndarray
    doubts: np.ndarray


class StateSpaceFilter:
    """Kalman filter for one study's ``days``, of which the first ``early`` form the pre-period.

    The grid cell is the first axis of every result, but the last axis internally.
    """

    def __init__(self, days: np.ndarray, early: int):
        # The prior is symmetric across weekdays, so they can be numbered from the study's first day.
        self._days = days - days[0]
        self._updates = []
        self._outliers = []
        # The shared filter saves one step per observed day and costs one per missing day.
        first_weeks = self._days[
            : min(early, self._days.searchsorted(_SHARED_DAYS))
        ].astype(int)
        self._shared = first_weeks[
            : (2 * np.arange(len(first_weeks)) - first_weeks).argmax() + 1
        ]
        num_shared = len(self._shared)
        last_shared_day = int(self._shared[-1])
        self._start = _get_gapless_filter(last_shared_day + 1)
        self.log_determinant, self.variance = (
            self._start.log_determinant,
            self._start.variance,
        )
        if num_shared <= last_shared_day:
            self._outliers = self._start.responses(
                np.eye(last_shared_day + 1)[np.bincount(self._shared) == 0]
            )
        for next_idx, outlier in enumerate(self._outliers, 1):
            squared_norm = np.einsum("dc,dc->c", outlier[9:], outlier[9:])
            outlier /= np.sqrt(squared_norm)
            _regress_out(outlier, self._outliers[next_idx:])
            self.log_determinant = self.log_determinant + np.log(squared_norm)
            self.variance = self.variance + outlier[:9, None] * outlier[:9]
        for update, cov in _updates(
            self.variance, self._days[num_shared:early].tolist(), last_shared_day
        ):
            self._updates.append(update)
            self.log_determinant = self.log_determinant + np.log(update.spread)
            self.variance = cov

        # Forecast design matrix: each row maps the final pre-period state to one post-period day.
        horizon = days[early:] - days[early - 1]
        self.outlook = (
            _OBSERVATION_MATRIX[self._days[early:].astype(int) % 7]
            * np.exp(horizon / -_SEASON_TIMESCALE_DAYS)[:, None]
        )
        self.outlook[:, 0], self.outlook[:, 1] = 1, horizon

    def filter(self, series: np.ndarray) -> FilteredSeries:
        """Filter the pre-period and forecast the post-period. ``series`` has one row per series, with NaN for gaps."""
        is_missing = np.isnan(series)
        num_shared = len(self._shared)
        pre_days = len(self._shared) + len(self._updates)
        imputation_var = np.zeros((len(series), len(self.outlook)))
        if is_missing.any():
            series = series.copy()
            for row in np.flatnonzero(is_missing.any(axis=1)):
                series[row] = np.interp(
                    self._days,
                    self._days[~is_missing[row]],
                    series[row][~is_missing[row]],
                )
            imputation_var = is_missing[:, pre_days:] * np.diff(series).var(
                axis=1, keepdims=True
            )

        dense_values = np.zeros((len(series), len(self._start.errors)))
        dense_values[:, self._shared] = series[:, :num_shared]
        responses = self._start.responses(dense_values)
        for outlier in self._outliers:
            _regress_out(outlier, responses)
        state = responses[:, :9].swapaxes(0, 1)
        errors = [responses[:, 9:]]
        for day, update in enumerate(self._updates, num_shared):
            state, day_errors = update.apply(state, series[:, day, None])
            errors.append(day_errors[:, None])
        errors = np.concatenate(errors, axis=1)
        residuals = series[:, pre_days:, None] - self.outlook @ state.swapaxes(0, 1)
        return FilteredSeries(
            errors.transpose(2, 0, 1), residuals.transpose(2, 0, 1), imputation_var
        )


def forecast_variances(
    filters: Sequence[StateSpaceFilter], targets: np.ndarray
) -> np.ndarray:
    """Return forecast variances indexed by (study, target, cell).

    Each row of ``targets`` indexes into that study's post-period days followed by their cumulative sums.
    """
    post_days = np.array([[len(kf.outlook)] for kf in filters])
    padded_idx = (
        post_days.cumsum(axis=0)
        - post_days
        + np.minimum(np.arange(post_days.max()), post_days - 1)
    )
    design = np.concatenate([kf.outlook for kf in filters])[padded_idx]
    horizon = design[..., 1:2]
    scaled_horizon = horizon / _SEASON_TIMESCALE_DAYS
    weekday_mask = horizon % 7 == np.arange(7)
    season_var = -np.expm1(-2 * scaled_horizon)
    squares = horizon * horizon
    cubes = horizon * horizon * horizon
    # Per weekday, the seasonal drift covariance of a day with all days up to it. Log space avoids overflow on far days.
    season_cov = np.exp(
        np.logaddexp.accumulate(
            np.where(weekday_mask, scaled_horizon + np.log(season_var), -np.inf), axis=1
        )
        - scaled_horizon
    )

    # Per unit of each grid variance: the variance of a day's drift, and its covariance with the cumulative drift.
    daily_var = np.dstack([horizon, cubes / 3, 6 / 7 * season_var])
    slope_cov = horizon * squares.cumsum(axis=1) / 2 - cubes.cumsum(axis=1) / 6
    cumulative_cov = np.dstack(
        [horizon.cumsum(axis=1), slope_cov, np.vecdot(weekday_mask - 1 / 7, season_cov)]
    )
    target_terms = np.array(
        [
            np.dstack([design, daily_var]),
            np.dstack([design, 2 * cumulative_cov - daily_var]).cumsum(axis=1),
        ]
    )
    design, drift = np.dsplit(
        target_terms[
            targets // post_days,
            np.arange(len(post_days))[:, None],
            targets % post_days,
        ],
        [9],
    )
    drift[..., 1] /= _SLOPE_TIMESCALE_DAYS
    outer_products = (design[..., None] * design[:, :, None]).reshape(
        *targets.shape, -1
    )
    state_var = np.array(
        [
            outer @ kf.variance.reshape(-1, NUM_GRID_CELLS)
            for outer, kf in zip(outer_products, filters)
        ]
    )
    # Observation noise contributes once per day, so its variance equals the level's coefficient.
    return state_var + drift @ _VARIANCE_GRID.T + design[..., :1]
