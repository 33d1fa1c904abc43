"""Sparse cumulative-link ordinal regression: P(y > k) = sigmoid(x @ weights - thresholds[k]) (McCullagh, 1980)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and increasing thresholds by maximum likelihood, with L2 term ``penalty / 2 * ||weights||^2``.

    Labels must be consecutive integers starting at 0, with no class missing.
    """
    class_counts = np.bincount(labels)
    n_features = features.shape[1]
    cumulative_probs = np.cumsum(class_counts)[:-1] / max(1, len(labels))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = features.times(weights)
        upper = cutpoints[labels + 1] - scores
        lower = cutpoints[labels] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
        losses = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        interval_term = 1 / np.expm1(upper - lower)
        grad_upper = -sigmoid(-upper) - interval_term
        grad_lower = sigmoid(lower) + interval_term
        grad_weights = penalty * weights - features.transposed().times(
            grad_upper + grad_lower
        )
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        return losses.sum() + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_thresholds]
        )

    solution = _minimise_lbfgs(
        objective,
        np.concatenate(
            [np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))]
        ),
    )
    return solution[:n_features], solution[n_features:]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, stopping once the improvement per step falls within tolerance."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-10 * (1 + abs(loss)):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
