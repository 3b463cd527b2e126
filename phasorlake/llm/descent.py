"""Minimise a convex loss where each evaluation requires a full table scan."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

# Maps weights to the loss, its gradient, and the positive diagonal of its Hessian.
Loss = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

_HISTORY_SIZE = 40
# Stop when a step's predicted relative decrease in loss falls below this tolerance.
_TOLERANCE = 1e-8
# Maximum step per weight, and the fraction of the predicted decrease required (Armijo condition).
_LONGEST_STEP, _LEAST_GAIN = 4.0, 1e-4


def _compute_search_direction(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: Iterable[tuple],
    is_free: np.ndarray,
) -> np.ndarray:
    """Compute the L-BFGS direction for the free weights from past steps and gradient changes."""
    pairs = [(step * is_free, grad_diff * is_free) for step, grad_diff in history]
    pairs = [
        (step, grad_diff)
        for step, grad_diff in pairs
        if step @ grad_diff > 1e-8 * (step @ step)
    ]
    direction, alphas = -gradient * is_free, []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= hessian_diag
    for (step, grad_diff), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimise(loss_fn: Loss, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the weights minimising the loss subject to ``lower_bounds``, by projected L-BFGS."""
    weights = np.maximum(lower_bounds, 0.0)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient, hessian_diag = loss_fn(weights)
    while True:
        is_free = weights - gradient / hessian_diag > lower_bounds
        direction = _compute_search_direction(gradient, hessian_diag, history, is_free)
        direction = np.where(is_free, direction, lower_bounds - weights)
        direction /= max(np.abs(direction).max() / _LONGEST_STEP, 1)
        while -gradient @ direction > _TOLERANCE * max(loss, 1):
            trial_weights = np.maximum(weights + direction, lower_bounds)
            trial_result = loss_fn(trial_weights)
            if trial_result[0] < loss + _LEAST_GAIN * min(
                gradient @ (trial_weights - weights), 0
            ):
                break
            direction /= 3
        else:
            return weights
        history.append((trial_weights - weights, trial_result[1] - gradient))
        weights, (loss, gradient, hessian_diag) = trial_weights, trial_result
