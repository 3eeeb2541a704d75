"""Logistic regression on a sparse matrix of bounded size.

Spark's implementation standardizes features during optimization. That undoes intentional feature
scaling, and with many rare features it stops far from the optimum.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 200
_ROWS_PER_BATCH = 256
_TOLERANCE = 1e-7


def fit_logistic(
    row_offsets: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a model to a CSR matrix and 0/1 labels, returning ``n_features`` weights and the intercept.

    Minimizes the summed, class-balanced log loss plus ``l2_penalty`` times half the squared L2 norm
    of the weights.
    """
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    row_sizes = np.diff(row_offsets)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        loss = l2_penalty / 2 * weights @ weights
        grad = np.append(l2_penalty * weights, 0)
        for start in range(0, len(labels), _ROWS_PER_BATCH):
            batch = slice(start, min(start + _ROWS_PER_BATCH, len(labels)))
            entries = slice(row_offsets[batch.start], row_offsets[batch.stop])
            row_indices = np.repeat(np.arange(batch.stop - start), row_sizes[batch])
            logits = (
                np.bincount(
                    row_indices,
                    weights[col_indices[entries]] * values[entries],
                    batch.stop - start,
                )
                + intercept
            )
            residuals = sample_weights[batch] * (sigmoid(logits) - labels[batch])
            loss += sample_weights[batch] @ (
                np.logaddexp(0, logits) - labels[batch] * logits
            )
            grad += np.append(
                np.bincount(
                    col_indices[entries],
                    residuals[row_indices] * values[entries],
                    n_features,
                ),
                residuals.sum(),
            )
        return loss, grad

    fitted_params = _minimize_lbfgs(compute_loss_and_gradient, np.zeros(n_features + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, grad), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        if -grad @ step <= _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion using recent steps and their gradient differences."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
