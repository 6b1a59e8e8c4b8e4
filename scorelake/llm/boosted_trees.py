"""Histogram-based gradient-boosted trees for binary classification (Ke et al. 2017).

Every tree is complete and stored in level order, so node ``i`` has children ``2i + 1`` and ``2i + 2``. Prediction is
therefore vectorised over all rows and trees, with one step per tree level.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: the number of ``trees``, their ``depth``, and the maximum quantile ``bins`` per feature.

    Each leaf takes a Newton step on the logistic loss, shrunk by ``learning_rate`` and the L2 penalty ``ridge``. A
    split requires a Hessian sum of at least ``min_curvature`` in each child.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_curvature: float = 0.5


class BoostedTrees(NamedTuple):
    """An ensemble stored as three arrays with one row per tree. Feature values above the threshold go right."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _logistic(
            self.prior + self.leaves[tree_ids, node_ids - n_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit an ensemble starting from the smoothed log-odds of ``labels``. With no samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), prior), []
    for _ in range(config.trees):
        probs = _logistic(margins)
        features, split_bins, leaf_values, leaf_ids = _grow_tree(
            binned, probs - labels, probs * (1 - probs), config
        )
        margins += leaf_values[leaf_ids]
        trees.append((features, edges[features, split_bins], leaf_values))
    return BoostedTrees(prior, *map(np.array, zip(*trees)))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next larger value. Unused bins end at infinity."""
    sorted_values = np.sort(column).astype(float)
    quantiles = np.unique(
        sorted_values[:: max(-(-len(sorted_values) // (n_bins - 1)), 1)]
    )
    next_values = np.append(sorted_values, np.inf)[
        np.searchsorted(sorted_values, quantiles, side="right")
    ]
    return np.pad(
        (quantiles + next_values) / 2,
        (0, n_bins - len(quantiles)),
        constant_values=np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each sample's leaf index.

    A split bin is the last bin that goes to the left child. Unsplit nodes send all samples left.
    """
    n_bins = config.bins
    row_ids = np.arange(binned.shape[1])
    node_ids, features, split_bins = np.zeros(len(row_ids), np.int64), [], []
    for level in range(config.depth):
        hist_indices, hist_size = node_ids * n_bins + binned, n_bins << level
        histograms = [
            [np.bincount(idx, weights, hist_size) for idx in hist_indices]
            for weights in (gradients, hessians)
        ]
        left = (
            np.reshape(histograms, (2, len(binned), 1 << level, n_bins))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        total = left[..., -1:]
        gains = (
            _leaf_gain(left, config)
            + _leaf_gain(total - left, config)
            - _leaf_gain(total, config)
        )
        gains[np.minimum(left[1], total[1] - left[1]) < config.min_curvature] = 0
        best_feature, best_bin = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), n_bins
        )
        best_bin[gains.max(axis=(1, 2)) <= 0] = n_bins - 1
        features.append(best_feature)
        split_bins.append(best_bin)
        node_ids = 2 * node_ids + (
            binned[best_feature[node_ids], row_ids] > best_bin[node_ids]
        )
    grad_sum, hess_sum = (
        np.bincount(node_ids, weights, 1 << config.depth)
        for weights in (gradients, hessians)
    )
    leaf_values = -config.learning_rate * grad_sum / (hess_sum + config.ridge)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, node_ids


def _leaf_gain(sums: np.ndarray, config: BoostingConfig) -> np.ndarray:
    """Return twice the loss reduction of a leaf with the given gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + config.ridge)
