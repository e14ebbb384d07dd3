"""Histogram-based gradient-boosted trees for binary classification, grown level by level."""

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees as flat arrays, one tree per row: node n has children 2n and 2n + 1.

    A sample goes right when its feature value exceeds the threshold. Nodes that do not split have
    an infinite threshold, so all trees have the same depth and traversal can be vectorised.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        tree_indices = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), dtype=np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)
        )


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    min_leaf_rows: int = 3
    # The L2 penalty on leaf values, and the minimum loss reduction required to split.
    ridge: float = 1.0
    min_gain: float = 0.1


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton steps on the logistic loss. With no samples, it always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    shape = (params.trees, 2**params.depth)
    forest = Forest(
        np.zeros(shape, dtype=np.int64), np.full(shape, np.inf), np.zeros(shape), bias
    )
    margins = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        node_indices = np.zeros(len(samples), dtype=np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_indices, num_nodes, gradients, hessians, params
            )
            level = slice(num_nodes, 2 * num_nodes)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            node_indices = 2 * node_indices + (
                binned[feature[node_indices], sample_indices] > split_bin[node_indices]
            )
        grad_sums, hess_sums = (
            np.bincount(node_indices, weights, len(leaves))
            for weights in (gradients, hessians)
        )
        leaves[:] = -params.learning_rate * grad_sums / (hess_sums + params.ridge)
        margins += leaves[node_indices]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between distinct values. The last is infinite."""
    sorted_values = np.sort(values)
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        sorted_values[np.arange(1, num_bins) * len(values) // num_bins]
        if len(values)
        else sorted_values
    )
    midpoints = (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level.

    A node that does not split sends all bins left.
    """
    hist_indices = node_indices * params.bins + binned
    hist_size = num_nodes * params.bins
    histograms = [
        [np.bincount(idx, weights, hist_size) for idx in hist_indices]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), num_nodes, -1))
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.ridge) / 2

    gains = score_node(left) + score_node(parent - left) - score_node(parent)
    gains[np.minimum(left[2], parent[2] - left[2]) < params.min_leaf_rows] = -np.inf
    gains = gains.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
