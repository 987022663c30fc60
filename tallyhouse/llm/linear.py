"""Logistic regression on a sparse sample that fits in memory."""

import logging
from collections import deque
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import dot

log = logging.getLogger(__name__)

# Guards against non-convergence. A fit usually converges within about 100 iterations.
_MAX_ITERATIONS = 5_000
_HISTORY_SIZE = 8


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, row_factors: np.ndarray, column_factors: np.ndarray) -> "Sparse":
        """Scale each entry by its row and column factors, dropping entries that become zero."""
        values = self.values * row_factors[self.rows] * column_factors[self.columns]
        nonzero = np.flatnonzero(values)
        coordinates = (
            indices[nonzero].astype(np.intp) for indices in (self.rows, self.columns)
        )
        return Sparse(*coordinates, values[nonzero], self.shape)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    sparse: Sparse,
    dense: np.ndarray,
    labels: np.ndarray,
    row_mask: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the rows in ``row_mask`` with L-BFGS and return the sparse and dense feature weights."""
    num_sparse = sparse.shape[1]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = sparse.times(weights[:num_sparse]) + dot(dense, weights[num_sparse:])
        residuals = (sigmoid(margins) - labels) * row_mask
        loss = dot(np.logaddexp(0, margins) - labels * margins, row_mask)
        gradient = np.concatenate(
            [sparse.transposed().times(residuals), dot(dense.T, residuals)]
        )
        return (
            loss + l2_penalty * dot(weights, weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights = np.zeros(num_sparse + dense.shape[1])
    loss, gradient = compute_loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -dot(step, gradient) < 1e-6 * max(loss, 1):
            break
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * dot(step, gradient):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    else:
        log.warning("A logistic fit did not converge in %d steps.", _MAX_ITERATIONS)
    return weights[:num_sparse], weights[num_sparse:]


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - dot(grad_delta, direction) / dot(step, grad_delta)) * step
    return direction
