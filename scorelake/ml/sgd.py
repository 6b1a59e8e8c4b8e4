"""Linear regression trained with parallel stochastic gradient descent.

In each epoch, every block runs SGD independently from the shared weights and the results are averaged (Zinkevich et
al., 2010). Each epoch is a Spark job, so steps are preconditioned with the feature covariance to keep the epoch
count low. Without preconditioning, collinear features would need hundreds of epochs.
"""

from functools import partial

import numpy as np

from scorelake.ml.least_squares import mean_squared_error
from scorelake.ml.models import LinearModel
from scorelake.ml.training_set import Block, TrainingSet

_BATCH_SIZE = 32
_INITIAL_LEARNING_RATE = 0.5
_PATIENCE = 5


def fit_sgd(
    training: TrainingSet,
    alpha: float = 1e-4,
    max_passes: int = 1000,
    tolerance: float = 1e-3,
    seed: int = 42,
) -> LinearModel:
    """Minimise half the mean squared error plus ``alpha`` times half the sum of squared weights.

    The learning rate is halved after any epoch that improves the loss by less than ``tolerance``. Training stops
    early after five such epochs in a row.
    """
    moments = training.moments
    gram, _ = moments.normal_equations()
    penalty = np.append(np.full(len(gram), alpha), 0.0)
    hessian = np.eye(len(penalty))
    hessian[:-1, :-1] = gram
    preconditioner = np.linalg.pinv(hessian + np.diag(penalty), 1e-12, hermitian=True)

    def compute_loss(params: np.ndarray) -> float:
        return (
            mean_squared_error(moments, _as_model(params)) + penalty @ np.square(params)
        ) / 2

    run_epoch = partial(_run_sgd_epoch, penalty=penalty, preconditioner=preconditioner)
    best_params = np.append(np.zeros(len(gram)), moments.label_mean)
    rate, stalled_epochs = _INITIAL_LEARNING_RATE, 0
    for epoch in range(max_passes):
        params = (
            training.sum_over_blocks(
                partial(run_epoch, start=best_params, rate=rate, seed=(seed, epoch))
            )
            / moments.count
        )
        if compute_loss(best_params) - compute_loss(params) >= tolerance:
            stalled_epochs = 0
        else:
            rate = rate / 2
            stalled_epochs = stalled_epochs + 1
        best_params = min(best_params, params, key=compute_loss)
        if stalled_epochs == _PATIENCE:
            break
    return _as_model(best_params)


def _as_model(params: np.ndarray) -> LinearModel:
    return LinearModel(params[:-1], float(params[-1]))


def _run_sgd_epoch(
    block: Block,
    start: np.ndarray,
    rate: float,
    penalty: np.ndarray,
    preconditioner: np.ndarray,
    seed: tuple[int, int],
) -> np.ndarray:
    """Run one shuffled epoch on a block. Return the mean of the last half of the iterates, times the row count."""
    inputs = np.column_stack([block.features, np.ones(len(block.labels))])
    directions = inputs @ preconditioner
    leverage = np.einsum("ij,ij->i", directions, inputs)
    shrinkage = preconditioner * penalty

    iterates = [start]
    for batch in block.shuffled_batches(_BATCH_SIZE, seed):
        params = iterates[-1]
        update = (inputs[batch] @ params - block.labels[batch]) @ directions[
            batch
        ] / len(batch) + shrinkage @ params
        # Damp the step for high-leverage outliers, such as data entry errors, so they cannot destabilise the weights.
        iterates.append(
            params - update * rate / (1 + rate * leverage[batch].max() / len(batch))
        )
    return np.mean(iterates[len(iterates) // 2 :], axis=0) * len(inputs)
