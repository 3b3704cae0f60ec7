"""Gradient-boosted decision trees over small integer features, with calibrated probabilities.

The trees are oblivious: all nodes on a level share one split, so scoring takes only a few array
comparisons. The model can therefore run in the task that generates candidates, avoiding a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from starloom.llm.linear import minimize, sigmoid

NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Level ``d`` of tree ``t`` splits on whether feature ``asked[t, d]`` exceeds ``cuts[t, d]``."""

    asked: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self._margins(features) + self.shift)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out labels using Platt scaling (Platt, 1999)."""
        margins = self._margins(features)
        num_positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = params[0] * margins + params[1]
            residuals = sigmoid(logits) - targets
            loss = np.sum(np.logaddexp(0, logits) - targets * logits)
            return loss, np.array([residuals @ margins, residuals.sum()])

        scale, shift = minimize(objective, np.array([1.0, 0.0]), steps=100)
        return replace(self, scale=scale, shift=shift)

    def _margins(self, features: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros((len(features), len(self.leaves)), np.intp)
        for split_features, thresholds in zip(self.asked.T, self.cuts.T):
            leaf_indices = 2 * leaf_indices + (features[:, split_features] > thresholds)
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Features must be in ``[0, NUM_BINS - 1]``."""
    unique_rows, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    features = unique_rows[:, :-1].astype(np.intp)
    labels = unique_rows[:, -1]
    num_features = features.shape[1]
    bin_indices = features + NUM_BINS * np.arange(num_features)
    split_features, thresholds = np.zeros((2, trees, depth), np.intp)
    leaves = np.zeros((trees, 1 << depth))
    margins = np.zeros(len(labels))
    for tree in range(trees):
        predicted = sigmoid(margins)
        grad_stats = counts * (labels - predicted), counts * predicted * (1 - predicted)
        repeated_stats = [np.repeat(stat, num_features) for stat in grad_stats]
        nodes = np.zeros(len(labels), np.intp)
        for level in range(depth):
            hist_indices, shape = (
                bin_indices + NUM_BINS * num_features * nodes[:, None]
            ).ravel(), (-1, num_features, NUM_BINS)
            gradients, hessians = (
                np.bincount(hist_indices, stat, NUM_BINS * num_features << level)
                .reshape(shape)
                .cumsum(axis=2)
                for stat in repeated_stats
            )
            right_stats = gradients[..., -1:] - gradients, hessians[..., -1:] - hessians
            gains = (_gain(gradients, hessians) + _gain(*right_stats)).sum(axis=0)
            split_features[tree, level], thresholds[tree, level] = divmod(
                gains.argmax(), NUM_BINS
            )
            nodes = 2 * nodes + (
                features[:, split_features[tree, level]] > thresholds[tree, level]
            )
        gradients, hessians = (
            np.bincount(nodes, stat, 1 << depth) for stat in grad_stats
        )
        leaves[tree] = learning_rate * gradients / (hessians + _L2_REGULARIZATION)
        margins += leaves[tree, nodes]
    return BoostedTrees(split_features, thresholds, leaves)


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest decision threshold of at least 0.5 that meets the target ``precision``."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities > threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)


def _gain(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return gradients**2 / (hessians + _L2_REGULARIZATION)
