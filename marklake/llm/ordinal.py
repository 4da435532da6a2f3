"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one weight vector: P(grade above k) = sigmoid(x . weights - thresholds[k]).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix of the given ``shape`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalFit(NamedTuple):
    """The shared weights and the increasing thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return the probabilities, of shape (row, k), that the grade exceeds the k-th lowest."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(features: SparseRows, ranks: np.ndarray, penalty: float) -> OrdinalFit:
    """Fit ``ranks`` 0, 1, ... by maximum likelihood, with a ridge ``penalty`` on the weights.

    Every rank up to the highest must occur. The gaps between thresholds are fitted in log space,
    which keeps the thresholds ordered.
    """
    n_features = features.shape[1]
    n_thresholds = int(ranks.max(initial=0))
    if not n_thresholds:
        return OrdinalFit(np.zeros(n_features), np.zeros(0))

    def unpack(params: np.ndarray) -> OrdinalFit:
        return OrdinalFit(
            params[:n_features],
            np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])]),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = features.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        p_at_least = _sigmoid(scores - bounds[ranks])
        p_above = _sigmoid(scores - bounds[ranks + 1])
        # p_at_least - p_above = p_at_least * (1 - p_above) * spacing, which is stable in the tails.
        spacing = -np.expm1(bounds[ranks] - bounds[ranks + 1])
        loss = np.logaddexp(0, bounds[ranks] - scores) + np.logaddexp(
            0, scores - bounds[ranks + 1]
        )
        d_bounds = np.bincount(ranks, 1 / spacing - p_at_least, n_thresholds + 2)
        d_bounds += np.bincount(ranks + 1, 1 - 1 / spacing - p_above, n_thresholds + 2)
        d_gaps = np.cumsum(d_bounds[-2:0:-1])[::-1] * np.array(
            [1, *np.diff(thresholds)]
        )
        d_weights = (
            features.transposed().times(p_at_least + p_above - 1) + penalty * weights
        )
        total_loss = (loss - np.log(spacing)).sum() + penalty * (weights @ weights) / 2
        return total_loss, np.concatenate([d_weights, d_gaps])

    return unpack(_minimise(loss_and_gradient, np.zeros(n_features + n_thresholds)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimise(
    objective: Callable, params: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Minimise ``objective`` by L-BFGS with backtracking line search until the loss converges."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history = [*history[-9:], (step, grad_delta)]
        has_converged = loss - trial[0] <= 1e-9 * (1 + loss)
        params, (loss, gradient) = params + step, trial
        if has_converged:
            break
    return params


def _newton_direction(gradient: np.ndarray, history: list) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
