"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits follow Chen and Guestrin, "XGBoost" (2016). Every tree is complete, with the children of node
n at 2n + 1 and 2n + 2, so traversal is vectorised over all rows and trees, one level at a time.
"""

from dataclasses import dataclass

import numpy as np


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as arrays indexed by tree and node. Rows go right if feature > threshold."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        num_trees, num_splits = self.feature.shape
        row = np.arange(len(features))[:, None]
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            value = features[row, self.feature[tree, node]]
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - num_splits].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    # Minimum log loss reduction required to split, which avoids overfitting to noisy labels.
    min_gain: float = 2.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit to 0/1 labels. On single-class or empty input, predict the smoothed base rate."""
        edges = np.array([self._edges(column) for column in features.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin, trees = np.full(len(labels), bias), []
        for _ in range(self.trees):
            probability = _sigmoid(margin)
            gradient, hessian = labels - probability, probability * (1 - probability)
            feature, split_bin, leaf = self._grow(binned, gradient, hessian)
            grad_sum, hess_sum = (
                np.bincount(leaf, w, 2**self.depth) for w in (gradient, hessian)
            )
            leaf_value = self.learning_rate * grad_sum / (hess_sum + self.l2)
            margin += leaf_value[leaf]
            trees.append((feature, edges[feature, split_bin], leaf_value))
        return Forest(bias, *map(np.array, zip(*trees)))

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, midway between values; the last is infinite."""
        values, counts = np.unique(column, return_counts=True)
        midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
        quantile_ranks = np.arange(1, self.bins + 1) * len(column) / self.bins
        return midpoints[np.searchsorted(counts.cumsum(), quantile_ranks)]

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray):
        """Grow one tree; return each split's feature and last left bin, and each row's leaf."""
        rows = np.arange(len(gradient))
        node = np.zeros(len(rows), np.int64)
        split_features = []
        split_bins = []
        for level in range(self.depth):
            hist_indices = node * self.bins + binned
            grad_sum, hess_sum = (
                np.array(
                    [
                        np.bincount(indices, w, self.bins << level)
                        for indices in hist_indices
                    ]
                )
                .reshape(len(binned), -1, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
                for w in (gradient, hessian)
            )
            left_score = grad_sum**2 / (hess_sum + self.l2)
            right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + self.l2
            )
            gain = ((left_score + right_score - left_score[..., -1:]) / 2).reshape(
                2**level, -1
            )
            feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
            split_bin[gain.max(axis=1) < self.min_gain] = self.bins - 1
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            split_features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(split_features), np.concatenate(split_bins), node
