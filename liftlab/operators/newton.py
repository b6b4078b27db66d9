"""Newton's method for likelihoods aggregated in Spark. Only parameter-sized results are collected to the driver."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_PASSES = 200
_MAX_STEP_SIZE = 3.0
_STEP_TOLERANCE = 1e-5
_MIN_CURVATURE = 1e-12
# A relative decrease in the objective below this tolerance is treated as floating-point error.
_OBJECTIVE_TOLERANCE = 1e-13


class ObjectiveEvaluation(NamedTuple):
    """Objective value, gradient and Hessian for a batch of models. The first axis of each array indexes the model."""

    value: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def _compute_ascent_step(objective: ObjectiveEvaluation) -> np.ndarray:
    """Compute the Newton step, forcing the Hessian to be negative definite and capping the step size."""
    eigenvalues, eigenvectors = np.linalg.eigh(objective.hessian)
    eigenbasis_step = np.einsum(
        "mij,mi->mj", eigenvectors, objective.gradient
    ) / np.maximum(np.abs(eigenvalues), _MIN_CURVATURE)
    step = np.einsum("mij,mj->mi", eigenvectors, eigenbasis_step)
    return step / np.maximum(
        1, np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP_SIZE
    )


def maximise(
    evaluate: Callable[[np.ndarray], ObjectiveEvaluation], starting_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local maximum from each row of ``starting_points`` and return the points and their objective values.

    Models are updated as a batch, so each iteration needs one call to ``evaluate`` and thus one pass over the data.
    A step that decreases its objective is halved and retried.
    """
    objective = evaluate(starting_points)
    point = starting_points
    value = objective.value
    step = _compute_ascent_step(objective)
    for _ in range(_MAX_PASSES):
        unconverged = np.abs(step).max(axis=1) > _STEP_TOLERANCE
        if not unconverged.any():
            return point + step, value
        objective = evaluate(point + step)
        accepted = unconverged & (
            objective.value >= value - _OBJECTIVE_TOLERANCE * np.abs(value)
        )
        point = np.where(accepted[:, None], point + step, point)
        value = np.where(accepted, objective.value, value)
        step = np.where(
            accepted[:, None],
            _compute_ascent_step(objective),
            np.where(unconverged[:, None], step / 2, step),
        )
    raise ArithmeticError(f"the fit did not settle within {_MAX_PASSES} passes")
