"""Gradient-boosted trees trained on a bounded sample and stored as arrays for NumPy scoring in tasks.

Scoring runs in the same pass over the text as candidate generation. A JVM model would need one row
per candidate and a shuffle of the whole corpus to join the predictions back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trainyard.llm.calibration import sigmoid

_MAX_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of ``examples``."""
        tree_indices = np.arange(len(self.leaves))[:, None]
        row_indices = np.arange(len(examples))
        nodes = np.zeros((len(tree_indices), len(row_indices)), np.int64)
        for _ in range(self.leaves.shape[1].bit_length() - 1):
            goes_right = (
                examples[row_indices, self.features[tree_indices, nodes]]
                > self.thresholds[tree_indices, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.leaves[tree_indices, nodes - self.features.shape[1]].sum(axis=0)


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss, choosing splits from gradient histograms."""
    edges = np.array([_bin_edges(column) for column in examples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, examples.T)
        ]
    )
    margins = np.zeros(len(examples))
    row_indices = np.arange(len(examples))
    fitted_trees = []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes, features, thresholds = np.zeros(len(examples), np.int64), [], []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 1 << level, gradients, hessians
            )
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_indices] > split_bins[nodes]
            )
            features += split_features.tolist()
            thresholds += edges[split_features, split_bins].tolist()
        totals = [
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        ]
        leaf_values = learning_rate * totals[0] / (totals[1] + _L2_PENALTY)
        margins += leaf_values[nodes]
        fitted_trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. Low-cardinality features get one bin per value."""
    return np.quantile(
        np.unique(column),
        np.arange(1, _MAX_BINS + 1) / _MAX_BINS,
        method="inverted_cdf",
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * _MAX_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * _MAX_BINS).reshape(
                num_nodes, _MAX_BINS
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    gains = left_grad**2 / (left_hess + _L2_PENALTY)
    gains += (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _MAX_BINS)
