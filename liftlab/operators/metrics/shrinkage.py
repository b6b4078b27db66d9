"""Empirical Bayes shrinkage of click-through rates towards a beta prior fitted on all users.

The beta-binomial log likelihood decomposes into three sums, over the users' successes, failures and views. Each
depends only on the number of users with each count. Spark aggregates the users into these three histograms once,
and every iteration of the fit is a single small aggregation over them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from liftlab.functions.distributions import log_gamma
from liftlab.functions.expressions import exprs, literal, aliased_columns, explode_rows
from liftlab.operators.metrics.users import count_actions
from liftlab.operators.newton import ObjectiveEvaluation, maximise
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import event_log

# Cap likes at views: missing view events can leave a user with more likes than views.
_SUCCESSES = "least(likes, views)"

# Per histogram: the count expression, its sign in the likelihood, and the (alpha, beta) coefficients of its shape.
_COUNT_EXPRS = (_SUCCESSES, f"views - {_SUCCESSES}", "views")
_TERM_SIGNS = np.array([1.0, 1.0, -1.0])
_SHAPE_COEFFICIENTS = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])

# Values of alpha + beta searched for local maxima. Beyond this grid, log-gamma differences lose precision.
_PRIOR_STRENGTH_GRID = np.logspace(-3, 6, 19)
_MAX_SCORING_PASSES = 20


def _evaluate_log_likelihood(
    histograms: DataFrame, log_priors: np.ndarray
) -> ObjectiveEvaluation:
    """Evaluate the log likelihood, gradient and Hessian at each row of (log alpha, log beta)."""
    priors = np.exp(log_priors)
    shapes = literal((priors @ _SHAPE_COEFFICIENTS.T).T)
    terms = {
        f"term_{order}": f"{log_gamma('shape + n', order)} - {log_gamma('shape', order)}"
        for order in range(3)
    }
    term_sums_df = (
        histograms.selectExpr("*", f"posexplode({shapes}[tally]) AS (prior, shape)")
        .select("prior", "tally", "users", *aliased_columns(**terms))
        .groupBy("prior", "tally")
        .agg(*aliased_columns(**{term: f"sum(users * {term})" for term in terms}))
    )
    term_sums = np.array(sorted(term_sums_df.collect()), dtype=float)[:, 2:].reshape(
        len(priors), len(_COUNT_EXPRS), len(terms)
    )
    value, first_deriv, second_deriv = np.moveaxis(term_sums, 2, 0) * _TERM_SIGNS

    # Apply the chain rule from each histogram's shape parameter to (alpha, beta), then to their logarithms.
    gradient = priors * (first_deriv @ _SHAPE_COEFFICIENTS)
    hessian = np.einsum(
        "pt,ti,tj,pi,pj->pij",
        second_deriv,
        _SHAPE_COEFFICIENTS,
        _SHAPE_COEFFICIENTS,
        priors,
        priors,
    )
    return ObjectiveEvaluation(
        value.sum(axis=1), gradient, hessian + gradient[:, :, None] * np.eye(2)
    )


def _find_starting_points(histograms: DataFrame, pooled_rate: float) -> np.ndarray:
    """Return starting points at the local maxima of the profile likelihood over the prior strength grid."""
    log_odds = np.full(
        len(_PRIOR_STRENGTH_GRID), math.log(pooled_rate / (1 - pooled_rate))
    )
    # Take two Newton steps on the log odds of the prior mean, vectorized over all strengths.
    for _ in range(2):
        mean = 1 / (1 + np.exp(-log_odds))
        points = np.log(
            _PRIOR_STRENGTH_GRID[:, None] * np.column_stack([mean, 1 - mean])
        )
        objective = _evaluate_log_likelihood(histograms, points)
        direction = np.column_stack([1 - mean, -mean])
        slope = (objective.gradient * direction).sum(axis=1)
        step = np.clip(
            slope
            / np.abs(
                np.einsum("pi,pij,pj->p", direction, objective.hessian, direction)
            ),
            -2,
            2,
        )
        log_odds += step
    is_increasing = np.diff(objective.value + slope * step / 2, prepend=-np.inf) > 0
    return (points + step[:, None] * direction)[:-1][
        is_increasing[:-1] & ~is_increasing[1:]
    ]


def _is_within_strength_bound(log_priors: np.ndarray) -> np.ndarray:
    return np.exp(log_priors).sum(axis=1) < _PRIOR_STRENGTH_GRID[-1]


def _find_local_maxima(
    histograms: DataFrame, starting_points: np.ndarray
) -> list[tuple[float, float, float]]:
    """Return (log likelihood, alpha, beta) for each local maximum, discarding runs that exceed the strength bound."""

    def evaluate(log_priors: np.ndarray) -> ObjectiveEvaluation:
        objective = _evaluate_log_likelihood(histograms, log_priors)
        return objective._replace(
            gradient=objective.gradient * _is_within_strength_bound(log_priors)[:, None]
        )

    if not len(starting_points):
        return []
    points, values = maximise(evaluate, starting_points)
    return [
        tuple(maximum)
        for maximum in np.column_stack([values, np.exp(points)])[
            _is_within_strength_bound(points)
        ]
    ]


def _fit_strong_prior(
    user_counts: DataFrame, rate: float
) -> tuple[float, float] | None:
    """Fit a prior too strong for the grid search, by Fisher scoring on the dispersion ``1 / (alpha + beta)`` from 0.

    The first step has the sign of the likelihood's slope at the pooled binomial model. If it is not positive, no
    such prior exists and ``None`` is returned.
    """
    dispersion = 0.0
    for _ in range(_MAX_SCORING_PASSES):
        weight = f"(1 / (1 + (views - 1) * {literal(dispersion)}))"
        mean = literal(rate)
        excess_variance = f"(pow({_SUCCESSES} - views * {mean}, 2) - {_SUCCESSES} * (1 - 2 * {mean}) - views * pow({mean}, 2))"
        dispersion_expr = f"sum(pow({weight}, 2) * {excess_variance}) / sum(pow({weight}, 2) * views * (views - 1) * {mean} * (1 - {mean}))"
        prev_dispersion = dispersion
        rate, dispersion = user_counts.selectExpr(
            f"sum({weight} * {_SUCCESSES}) / sum({weight} * views)", dispersion_expr
        ).first()
        if dispersion <= 0:
            return None
        if math.isclose(dispersion, prev_dispersion, rel_tol=1e-6):
            break
    return rate / dispersion, (1 - rate) / dispersion


def fit_beta_prior(user_counts: DataFrame) -> tuple[float, float] | None:
    """Return the maximum likelihood (alpha, beta) for per-user ``likes`` and ``views``.

    Return ``None`` if there is no finite estimate: either the counts show no overdispersion, or every user liked all
    or none of what they viewed.
    """
    total_aggs = (
        f"sum({_SUCCESSES})",
        "sum(views)",
        "bool_or(likes > 0 AND likes < views)",
    )
    [(successes, views, has_mixed_outcomes)] = user_counts.selectExpr(
        *total_aggs
    ).collect()
    if not has_mixed_outcomes:
        return None

    counts = user_counts.select(
        explode_rows(
            {"tally": str(index), "n": count_expr}
            for index, count_expr in enumerate(_COUNT_EXPRS)
        )
    )
    histograms = checkpoint(
        counts.groupBy("tally", "n").agg(*aliased_columns(users="count(*)"))
    )
    pooled_rate = successes / views
    pooled_log_likelihood = successes * math.log(pooled_rate) + (
        views - successes
    ) * math.log(1 - pooled_rate)
    best_fit = max(
        _find_local_maxima(histograms, _find_starting_points(histograms, pooled_rate)),
        default=None,
    )
    return (
        best_fit[1:]
        if best_fit and best_fit[0] > pooled_log_likelihood
        else _fit_strong_prior(user_counts, pooled_rate)
    )


def compute_smoothed_user_ctr(events: DataFrame) -> DataFrame:
    """Return the counts, fitted prior and posterior mean rate ``smoothed_ctr`` for each user with views.

    If no prior can be fitted (see :func:`fit_beta_prior`), every user gets the pooled rate.
    """
    counts = count_actions(event_log(events).filter("user_id IS NOT NULL"), "user_id")
    user_counts = checkpoint(counts.filter("views > 0"))
    alpha, beta = fit_beta_prior(user_counts) or (None, None)
    if alpha is None:
        smoothed_ctr = literal(
            user_counts.selectExpr(f"sum({_SUCCESSES}) / sum(views)").first()[0]
        )
    else:
        smoothed_ctr = (
            f"({_SUCCESSES} + {literal(alpha)}) / (views + {literal(alpha + beta)})"
        )
    output_exprs = {
        "prior_alpha": literal(alpha),
        "prior_beta": literal(beta),
        "smoothed_ctr": smoothed_ctr,
    }
    return user_counts.withColumns(
        exprs(**{name: f"double({expr})" for name, expr in output_exprs.items()})
    )
