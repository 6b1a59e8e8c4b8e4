"""A multi-layer perceptron with one hidden layer, trained with per-block Adam and parameter averaging.

Each block runs several local epochs per Spark job (McMahan et al., 2017), so two hundred epochs take only
tens of jobs. The label is standardised for training, and its scale is folded into the output layer at the end.
"""

import math
from functools import partial

import numpy as np

from scorelake.ml.models import Network
from scorelake.ml.training_set import Block, TrainingSet

_BATCH_SIZE = 200
_EPOCHS_PER_JOB = 20
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.999
_ADAM_EPSILON = 1e-8


def fit_mlp(
    training: TrainingSet,
    hidden: int = 50,
    alpha: float = 1e-4,
    max_passes: int = 200,
    tolerance: float = 1e-4,
    seed: int = 42,
) -> Network:
    """Minimise the squared error with an L2 penalty of ``alpha`` on the weights, per mini-batch of 200 rows.

    Stops early when a job improves the mean squared error by less than ``tolerance`` times the label variance.
    """
    moments = training.moments
    layers = (len(moments.features), hidden, 1)
    label_mean = moments.label_mean
    label_std = math.sqrt(moments.label_variance) or 1.0

    params = np.zeros((layers[0] + 2) * hidden + 1)
    input_weights, _, output_weights = _as_network(layers, params).parts()
    rng = np.random.default_rng(seed)
    input_weights[:] = rng.normal(0, 0.1 / math.sqrt(layers[0]), input_weights.shape)
    output_weights[:] = rng.normal(0, 1 / math.sqrt(hidden), hidden)

    penalty = np.zeros_like(params)
    input_penalty, _, output_penalty = _as_network(layers, penalty).parts()
    input_penalty[:], output_penalty[:] = alpha / label_std**2, alpha

    previous_mse = math.inf
    for first_epoch in range(0, max_passes, _EPOCHS_PER_JOB):
        epochs = range(first_epoch, min(first_epoch + _EPOCHS_PER_JOB, max_passes))
        train_fn = partial(
            _train_block,
            layers=layers,
            start=params,
            penalty=penalty,
            label_scale=(label_mean, label_std),
            seed=seed,
            passes=epochs,
        )
        averages = training.sum_over_blocks(train_fn) / moments.count
        params, mse = averages[:-1], averages[-1]
        if previous_mse - mse < tolerance:
            break
        previous_mse = mse

    network = Network(
        layers, params[:-1].copy(), label_mean + label_std * float(params[-1])
    )
    _, _, output_weights = network.parts()
    output_weights *= label_std
    return network


def _as_network(layers: tuple[int, int, int], params: np.ndarray) -> Network:
    """Wrap a parameter vector (weights, then intercept) as a ``Network`` without copying the weights."""
    return Network(layers, params[:-1], params[-1])


def squared_error_gradient(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of half the sum of squared errors with respect to the weights, then the intercept."""
    input_weights, biases, output_weights = network.parts()
    activations = np.maximum(features @ input_weights + biases, 0)
    errors = activations @ output_weights + network.intercept - labels
    deltas = np.outer(errors, output_weights) * (activations > 0)
    return np.concatenate(
        [
            (features.T @ deltas).ravel(),
            deltas.sum(axis=0),
            errors @ activations,
            [errors.sum()],
        ]
    )


def _train_block(
    block: Block,
    layers: tuple[int, int, int],
    start: np.ndarray,
    penalty: np.ndarray,
    label_scale: tuple[float, float],
    seed: int,
    passes: range,
) -> np.ndarray:
    """Run shuffled epochs of Adam on a block. Return the final parameters and MSE, multiplied by the row count."""
    labels = (block.labels - label_scale[0]) / label_scale[1]
    batches = [
        batch
        for epoch in passes
        for batch in block.shuffled_batches(_BATCH_SIZE, (seed, epoch))
    ]

    params = start.copy()
    first_moment = np.zeros_like(start)
    second_moment = np.zeros_like(start)
    for step, batch in enumerate(batches, 1):
        gradient = squared_error_gradient(
            _as_network(layers, params), block.features[batch], labels[batch]
        )
        gradient = (gradient + penalty * params) / len(batch)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (np.square(gradient) - second_moment)
        # Decay the learning rate to zero within each job so the weights stabilise before they are averaged.
        learning_rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            / math.sqrt(1 + passes.start / _EPOCHS_PER_JOB)
        )
        bias_correction = math.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        params -= (
            learning_rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + _ADAM_EPSILON)
        )
    mse = np.square(_as_network(layers, params).predict(block.features) - labels).mean()
    return np.append(params, mse) * len(labels)
