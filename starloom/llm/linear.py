"""Fit small linear models to a bounded sample of sparse rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseMatrix:
    """A sparse matrix built from per-row lists of column indices and values (1 by default)."""

    def __init__(
        self, width: int, columns: pa.Array, values: pa.Array | None = None
    ) -> None:
        self.height, self.width = len(columns), width
        self._rows = np.repeat(
            np.arange(len(columns)), columns.value_lengths().to_numpy()
        )
        self._columns = columns.flatten().to_numpy().astype(np.intp)
        self._values = 1.0 if values is None else values.flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._values, self.height
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, residuals[self._rows] * self._values, self.width
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weight: np.ndarray | float,
    params: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient for targets in [0, 1].

    ``params`` holds one weight per feature, followed by the bias.
    """
    logits = features.times(params[:-1]) + params[-1]
    loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
    residuals = sample_weight * (sigmoid(logits) - targets)
    return loss, np.append(features.transposed_times(residuals), residuals.sum())


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    steps: int,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize a smooth convex ``objective``, which returns its value and gradient.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009) with backtracking line
    search. Each coordinate is constrained to be at least ``lower_bound``.
    """
    params = lookahead = initial_params
    step_size = 1.0
    for step in range(steps):
        value, gradient = objective(lookahead)
        while True:
            candidate = np.maximum(lookahead - step_size * gradient, lower_bound)
            delta = candidate - lookahead
            quadratic_bound = value + gradient @ delta + delta @ delta / (2 * step_size)
            if objective(candidate)[0] <= quadratic_bound + 1e-9:
                break
            step_size /= 2
        params, lookahead = candidate, candidate + step / (step + 3) * (
            candidate - params
        )
        step_size *= 1.1
    return params
