"""Linear support vector regression using Newton's method on a smoothed loss (Lee, Hsieh and Huang, 2005).

The loss ``max(0, |e| - epsilon)`` equals ``(|e - epsilon| + |e + epsilon|) / 2 - epsilon``. Each ``|u|`` is
smoothed to ``sqrt(u² + width²)``, and the width decays until the smoothing is negligible. One Spark job sums
the objective, gradient and Hessian over all rows for several step sizes at once.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from scorelake.ml.least_squares import fit_ridge, mean_squared_error
from scorelake.ml.models import LinearModel
from scorelake.ml.training_set import Block, TrainingSet

_STEP_SIZES = np.array([1.0, 0.5, 0.2, 0.05])
_SMOOTHING_DECAY = 0.25
_TOLERANCE = 1e-12


class _ObjectiveEvaluation(NamedTuple):
    """The objective and its derivatives at ``point``, which holds the weights followed by the intercept."""

    point: np.ndarray
    exact: float
    smoothed: float
    # The duality gap remaining at the minimum of the smoothed objective.
    slack: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_svr(
    training: TrainingSet,
    c: float = 100.0,
    epsilon: float = 0.1,
    max_iterations: int = 5000,
    tolerance: float = 2e-3,
) -> LinearModel:
    """Minimise half the sum of squared weights plus ``c`` times the total ``epsilon``-insensitive loss.

    Stops once the duality gap shows the objective is within a relative ``tolerance`` of its minimum.
    """

    def select_best(points: np.ndarray, width: float) -> _ObjectiveEvaluation:
        sums = training.sum_over_blocks(
            partial(_compute_loss_sums, points=points, epsilon=epsilon, width=width)
        )
        evaluations = map(_add_penalty, points, c * sums.reshape(len(points), -1))
        return min(evaluations, key=lambda evaluation: evaluation.smoothed)

    initial_model = fit_ridge(training.moments)
    width = (
        max(
            math.sqrt(mean_squared_error(training.moments, initial_model)),
            epsilon,
            _TOLERANCE,
        )
        / 2
    )
    best = current = select_best(
        np.append(initial_model.weights, initial_model.intercept)[None], width
    )
    step_scale = 1.0
    for _ in range(max_iterations):
        newton_step = np.linalg.lstsq(current.hessian, -current.gradient)[0]
        predicted_decrease = -current.gradient @ newton_step
        if (
            predicted_decrease + current.slack
            <= max(tolerance * current.exact, _TOLERANCE)
            or step_scale < _TOLERANCE
        ):
            break
        reduce_smoothing = predicted_decrease < current.slack
        width *= _SMOOTHING_DECAY if reduce_smoothing else 1
        candidate = select_best(
            current.point + np.outer(step_scale * _STEP_SIZES, newton_step), width
        )
        if reduce_smoothing or candidate.smoothed < current.smoothed:
            current, step_scale = candidate, 1.0
        else:
            step_scale *= _STEP_SIZES[-1] / 2
        best = min(best, candidate, key=lambda evaluation: evaluation.exact)
    return LinearModel(best.point[:-1], float(best.point[-1]))


def _add_penalty(point: np.ndarray, sums: np.ndarray) -> _ObjectiveEvaluation:
    (exact, smoothed, slack), gradient, hessian = np.split(sums, [3, 3 + len(point)])
    penalty_mask = np.append(np.ones(len(point) - 1), 0.0)
    penalty = penalty_mask @ np.square(point) / 2
    hessian = hessian.reshape(len(point), -1) + np.diag(penalty_mask)
    return _ObjectiveEvaluation(
        point,
        exact + penalty,
        smoothed + penalty,
        slack,
        gradient + penalty_mask * point,
        hessian,
    )


def _compute_loss_sums(
    block: Block, points: np.ndarray, epsilon: float, width: float
) -> np.ndarray:
    """Return a block's partial sums of the exact loss, smoothed loss, slack, gradient and Hessian at each point."""
    inputs = np.column_stack([block.features, np.ones(len(block.labels))])
    sums = []
    for errors in points @ inputs.T - block.labels:
        shifted_errors = np.stack([errors - epsilon, errors + epsilon])
        smoothed_abs = np.sqrt(np.square(shifted_errors) + width**2)
        slopes = shifted_errors / smoothed_abs
        curvature = (np.square(width / smoothed_abs) / smoothed_abs).mean(axis=0)
        exact = np.maximum(np.abs(errors) - epsilon, 0).sum()
        smoothed = (smoothed_abs.mean(axis=0) - epsilon).sum()
        slack = (np.abs(shifted_errors) - shifted_errors * slopes).sum() / 2
        sums += [
            (exact, smoothed, slack),
            slopes.mean(axis=0) @ inputs,
            ((inputs.T * curvature) @ inputs).ravel(),
        ]
    return np.concatenate(sums)
