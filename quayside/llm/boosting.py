"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are discretized into quantile bins once. Each tree then grows level by level from histograms of
the logistic loss gradients and Hessians (Friedman, 2001; Chen and Guestrin, 2016). All trees are
complete and have the same depth, so the children of node ``i`` are ``2i + 1`` and ``2i + 2``, and batch
inference traverses all trees at once in ``depth`` vectorized steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_child_curvature: float = 0.5
    # Fraction of features sampled per tree, so that no single feature dominates.
    feature_share: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree. A sample goes right if its feature exceeds the node's threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit an ensemble to 0/1 labels. With no samples it predicts 0.5; with a single class it favors that class."""
    n_features = samples.shape[1]
    n_leaves = 2**config.depth
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((config.trees, n_leaves - 1), np.intp)
    model = BoostedTrees(
        bias,
        features,
        np.full(features.shape, np.inf),
        np.zeros((config.trees, n_leaves)),
    )
    if not len(samples):
        return model

    bin_edges = np.array(
        [_compute_bin_edges(values, config.bins) for values in samples.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.int16
    )
    rng = np.random.RandomState(0)
    margins = np.full(len(samples), bias)
    for tree in range(config.trees):
        predicted = sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        candidates = rng.permutation(n_features)[
            : int(np.ceil(config.feature_share * n_features))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            best_features, split_bins = _find_best_splits(
                binned[candidates], nodes, n_nodes, gradients, hessians, config
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = candidates[
                best_features
            ]
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                candidates[best_features], split_bins
            ]
            nodes = 2 * nodes + (
                binned[candidates[best_features][nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + config.l2
        )
        model.leaves[tree] = -config.learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: quantiles, evenly spaced points to cover gaps between classes, and infinity."""
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins - n_bins // 4 - 1))
    return np.sort(
        [*quantiles, *np.linspace(values.min(), values.max(), n_bins // 4), np.inf]
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left-child bin, using the final bin if no split has positive gain."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * config.bins + column, weights, n_nodes * config.bins)
            for column in binned
        ]
        return (
            np.reshape(histograms, (len(binned), n_nodes, config.bins))
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    def score_node(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.l2)

    left = np.array(
        [build_cumulative_histograms(gradients), build_cumulative_histograms(hessians)]
    )
    parent = left[..., -1:]
    right = parent - left
    gains = score_node(*left) + score_node(*right) - score_node(*parent)
    gains[np.minimum(left[1], right[1]) < config.min_child_curvature] = 0
    best_features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), best_features]
    # Empty bins have equal gain, so break ties with the middle one to maximize the margin.
    middle_bins = (
        gains.argmax(axis=1) + config.bins - 1 - gains[:, ::-1].argmax(axis=1)
    ) // 2
    return best_features, np.where(gains.max(axis=1) > 0, middle_bins, config.bins - 1)
