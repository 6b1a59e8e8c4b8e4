"""Least squares, ridge and lasso. Each is solved from the moments alone, so all three share one pass over the data."""

import numpy as np

from scorelake.ml.models import LinearModel
from scorelake.ml.moments import Moments

# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
_COLLINEARITY_TOLERANCE = 1e-12
_LASSO_MAX_STEPS = 200_000
# Tolerances relative to the initial gradient: lasso stops early at the first and fails if it misses the second.
_LASSO_TOLERANCE = 1e-12
_LASSO_ACCEPTABLE_TOLERANCE = 1e-7


def fit_linear(moments: Moments) -> LinearModel:
    """Fit ordinary least squares, returning the minimum-norm solution if features are collinear."""
    gram, target = moments.normal_equations()
    return LinearModel(
        np.linalg.pinv(gram, _COLLINEARITY_TOLERANCE, hermitian=True) @ target,
        moments.label_mean,
    )


def fit_ridge(moments: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights."""
    gram, target = moments.normal_equations()
    penalty = np.eye(len(target)) * (alpha / moments.count)
    return LinearModel(np.linalg.solve(gram + penalty, target), moments.label_mean)


def fit_lasso(
    moments: Moments, alpha: float = 0.01, max_steps: int = _LASSO_MAX_STEPS
) -> LinearModel:
    """Minimise half the mean squared error plus ``alpha`` times the sum of absolute weights.

    Uses accelerated proximal gradient descent with restarts (O'Donoghue and Candès, 2015), which handles
    collinear features far better than coordinate descent. Raises ``ArithmeticError`` if the fit has not converged
    after ``max_steps``.
    """
    gram, target = moments.normal_equations()
    step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1.0)
    initial_update_norm = step_size * np.abs(target).max()
    weights = lookahead = np.zeros_like(target)
    momentum_steps = 0
    for _ in range(max_steps):
        unthresholded = lookahead - step_size * (gram @ lookahead - target)
        new_weights = unthresholded - np.clip(
            unthresholded, -step_size * alpha, step_size * alpha
        )
        if (
            update_norm := np.abs(new_weights - lookahead).max()
        ) <= _LASSO_TOLERANCE * initial_update_norm:
            break
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + (new_weights - weights) * (
            momentum_steps / (momentum_steps + 3)
        )
    if update_norm > _LASSO_ACCEPTABLE_TOLERANCE * initial_update_norm:
        raise ArithmeticError(f"Lasso has not converged after {max_steps} steps")
    return LinearModel(new_weights, moments.label_mean)


def mean_squared_error(moments: Moments, model: LinearModel) -> float:
    """Return the MSE on the rows summarised by ``moments``. The model must have been fitted with their scaler."""
    gram, target = moments.normal_equations()
    weights = model.weights
    residual_variance = (
        weights @ gram @ weights - 2 * weights @ target + moments.label_variance
    )
    return (
        max(float(residual_variance), 0.0) + (model.intercept - moments.label_mean) ** 2
    )
