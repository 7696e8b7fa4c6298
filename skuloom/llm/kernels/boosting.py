"""Gradient-boosted trees for binary classification on binned integer features.

The trees are symmetric (oblivious): all nodes at a level use the same split, so a batch of rows is
scored with one column comparison per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

N_BINS = 32

_L2_REGULARIZATION = 2.0
_ROWS_PER_TREE = 12_000
_FEATURE_FRACTION = 0.6


class BoostedTrees(NamedTuple):
    """An ensemble that stores each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. ``columns[feature]`` holds that feature's values for all rows."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, values in zip(*self):
            scores += values[_leaf_indices(columns, features, thresholds)]
        return scores


def _leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(columns.shape[1], np.uint8)
    for feature, threshold in zip(features.tolist(), thresholds.tolist()):
        leaves += leaves + (columns[feature] > threshold)
    return leaves


def _grow_tree(
    columns: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pick the feature and threshold at each level that minimize the second-order loss approximation."""
    leaves = np.zeros(columns.shape[1], np.int64)
    splits = []
    for level in range(depth):
        bin_indices = leaves * N_BINS + columns
        cum_residuals, cum_hessians = (
            np.array(
                [
                    np.bincount(feature_bins, weights, N_BINS << level)
                    for feature_bins in bin_indices
                ]
            )
            .reshape(len(columns), -1, N_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        left_gain = cum_residuals**2 / (cum_hessians + _L2_REGULARIZATION)
        right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
            cum_hessians[..., -1:] - cum_hessians + _L2_REGULARIZATION
        )
        feature, threshold = divmod(
            int((left_gain + right_gain).sum(axis=1).argmax()), N_BINS
        )
        splits.append((feature, threshold))
        leaves = 2 * leaves + (columns[feature] > threshold)
    return tuple(np.array(splits).T)


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by minimizing the logistic loss with Newton steps. Training is deterministic.

    Each tree's splits are chosen from a random subset of features, on rows sampled in proportion to
    their absolute residual. Its leaf values are then computed from all rows.
    """
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probabilities = 1 / (1 + np.exp(-scores))
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sample_probs = np.minimum(
            np.abs(residuals) * (_ROWS_PER_TREE / max(np.abs(residuals).sum(), 1e-12)),
            1,
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sampled_features = rng.permutation(len(columns))[
            : int(np.ceil(_FEATURE_FRACTION * len(columns)))
        ]
        weighted = (
            residuals[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
        )
        split_features, thresholds = _grow_tree(
            columns[sampled_features].take(rows, axis=1), *weighted, depth
        )
        leaves = _leaf_indices(columns, sampled_features[split_features], thresholds)
        steps = np.bincount(leaves, residuals, 1 << depth) / (
            np.bincount(leaves, hessians, 1 << depth) + _L2_REGULARIZATION
        )
        values = learning_rate * steps.clip(-4, 4)
        scores += values[leaves]
        trees.append((sampled_features[split_features], thresholds, values))
    return BoostedTrees(*map(np.array, zip(*trees)))
