"""Lightweight models: boosted trees for a bounded sample, logistic regression for a histogram."""

from typing import NamedTuple

import numpy as np

FEATURE_LEVELS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic_curve(
    values: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: tuple[float, float],
) -> tuple[float, float]:
    """Fit a logistic intercept and slope to per-value counts, L2-regularized toward ``prior``."""
    design = np.column_stack([np.ones(len(values)), values])
    coefs = np.array(prior)

    def loss(params: np.ndarray) -> float:
        margins = design @ params
        penalty = ((params - prior) ** 2).sum() / 2
        return totals @ np.logaddexp(0, margins) - positives @ margins + penalty

    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (totals * probs - positives) + coefs - prior
        hessian = design.T * (totals * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees stored in heap order.

    A sample goes to the right child if its feature value exceeds the split threshold in ``levels``.
    """

    features: np.ndarray
    levels: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of binned integer features."""
        tree_indices = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.levels[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.35,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss with second-order gains (Chen and Guestrin, 2016)."""
    n_leaves = 1 << depth
    model = BoostedTrees(
        *np.zeros((2, n_trees, n_leaves), np.int64), np.zeros((n_trees, n_leaves))
    )
    margins = np.zeros(len(samples))
    for features, thresholds, leaf_values in zip(*model):
        probs = sigmoid(margins)
        derivatives = (probs - labels, probs * (1 - probs))
        nodes = np.ones(len(samples), np.int64)
        for width in 1 << np.arange(depth):
            layer = slice(width, 2 * width)
            features[layer], thresholds[layer] = _find_best_splits(
                samples, nodes - width, width, derivatives
            )
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes - n_leaves, deriv, n_leaves) for deriv in derivatives
        )
        leaf_values[:] = -learning_rate * gradient / (hessian + 1)
        margins += leaf_values[nodes - n_leaves]
    return model


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    n_features = samples.shape[1]
    shape = (n_nodes, n_features, FEATURE_LEVELS)
    bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * FEATURE_LEVELS + samples
    ).ravel()
    gradient, hessian = (
        np.bincount(bins, np.repeat(deriv, n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for deriv in derivatives
    )
    right_gains = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + 1
    )
    gains = gradient**2 / (hessian + 1) + right_gains
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), FEATURE_LEVELS)
