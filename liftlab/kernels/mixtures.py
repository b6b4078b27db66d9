"""Mixtures of Student's t-distributions, used for every posterior predictive distribution in this package."""

from __future__ import annotations

from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Normal tail approximation, accurate to 7.5e-8 (Abramowitz and Stegun, 26.2.17). Coefficients are highest degree first.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
    0.0,
)

_CDF_TOLERANCE = 1e-4
_MAX_ITERATIONS = 60


class Mixture(NamedTuple):
    """A batch of mixtures, with one row per mixture and one column per component. ``df`` has one column and exceeds 2.

    A field with a single row is broadcast to all mixtures.
    """

    weight: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    df: np.ndarray

    def mean(self) -> np.ndarray:
        """Return the mean of each mixture."""
        return np.vecdot(self.weight, self.centre)

    def deviation(self) -> np.ndarray:
        """Return the standard deviation of each mixture."""
        within_var = (
            np.vecdot(self.weight, self.scale**2) * (self.df / (self.df - 2))[:, 0]
        )
        return np.sqrt(
            within_var
            + np.vecdot(self.weight, (self.centre - self.mean()[:, None]) ** 2)
        )

    def share_and_density(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the CDF and approximate PDF at ``x``, using Hill's (1970) normalising transform of Student's t.

        This dominates prediction time, so arrays are reused in place.
        """
        t, a = x[..., None] - self.centre, self.df - 0.5
        t /= self.scale
        t_factor = t * t
        t_factor *= 1 / self.df
        t_factor += 1
        y = np.log(t_factor)
        z = np.sqrt(y)
        y += 48 * a + 3 / a
        z *= y
        z *= a**-0.5 / 48
        normal_pdf = np.square(z, out=y)
        normal_pdf *= -0.5
        np.exp(normal_pdf, out=normal_pdf)
        normal_pdf *= 1 / np.sqrt(2 * np.pi)
        z += 1 / _TAIL_SCALE
        tail = _TAIL_POLYNOMIAL[0] * np.divide(1 / _TAIL_SCALE, z, out=z)
        for coefficient in _TAIL_POLYNOMIAL[1:-1]:
            tail += coefficient
            tail *= z
        tail *= normal_pdf
        component_cdf = np.subtract(t >= 0, np.copysign(tail, t, out=tail), out=tail)
        component_cdf *= self.weight
        t_factor += 1 / 3
        t_factor *= self.scale
        return (
            component_cdf.sum(axis=-1),
            np.vecdot(self.weight, np.divide(normal_pdf, t_factor, out=t_factor))
            / 0.75,
        )

    def smaller_tail(self, x: np.ndarray) -> np.ndarray:
        """Return the smaller of the lower and upper tail probabilities at ``x``."""
        cdf = self.share_and_density(x)[0]
        return np.clip(np.minimum(cdf, 1 - cdf), 0, 0.5)

    def quantiles(self, *probabilities: float) -> np.ndarray:
        """Return a row of quantiles per probability, by Newton's method initially bracketed by Cantelli's bounds."""
        mean = self.mean()
        stddev = self.deviation()
        prob = np.array(probabilities)[:, None]
        sqrt_odds = np.sqrt(prob / (1 - prob))
        z_scores = np.array([[NormalDist().inv_cdf(p)] for p in probabilities])
        state = mean + stddev * np.array([z_scores, -1 / sqrt_odds, sqrt_odds])
        unconverged = np.ones(state.shape[1:], bool)
        for _ in range(_MAX_ITERATIONS):
            if unconverged.all():
                state, unconverged = _newton_step(self, prob, *state)
            elif unconverged.any():
                prob_idx, rows = np.nonzero(unconverged)
                remaining = Mixture(
                    *(field[rows] if len(field) > 1 else field for field in self)
                )
                update = _newton_step(
                    remaining, prob[prob_idx, 0], *state[:, prob_idx, rows]
                )
                state[:, prob_idx, rows], unconverged[prob_idx, rows] = update
            else:
                break
        return state[0]

    def interval(self, alpha: float) -> dict[str, np.ndarray]:
        """Return the ``mean`` and the ``lower`` and ``upper`` bounds of the equal-tailed ``1 - alpha`` interval."""
        lower, upper = self.quantiles(alpha / 2, 1 - alpha / 2)
        return {"mean": self.mean(), "lower": lower, "upper": upper}


def _newton_step(
    mixture: Mixture, prob: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next estimate with its bracket, and a mask of where the input ``x`` had not converged."""
    cdf, density = mixture.share_and_density(x)
    low = np.where(cdf <= prob, x, low)
    high = np.where(cdf >= prob, x, high)
    candidate = x + (prob - cdf) / density
    unconverged = np.abs(cdf - prob) > _CDF_TOLERANCE * prob * (1 - prob)
    x = np.where(
        (low <= candidate) & (candidate <= high),
        candidate,
        np.where(unconverged, (low + high) / 2, x),
    )
    return np.array([x, low, high]), unconverged
