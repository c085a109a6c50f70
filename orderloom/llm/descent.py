"""Optimisers for small models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int = 400,
    learning_rate: float = 0.2,
) -> np.ndarray:
    """Run Adam (Kingma and Ba 2015) for ``steps`` iterations and return the weights.

    The learning rate decays linearly to zero.
    """
    weights = initial_weights.astype(float)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - step / steps) * direction
    return weights


def minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a smooth loss with up to ``steps`` L-BFGS iterations and return the weights."""
    weights = initial_weights.astype(float)
    history = deque(maxlen=30)
    loss, grad = loss_and_gradient(weights)
    for _ in range(steps):
        if np.abs(grad).max() < 1e-4:
            break
        update = -_apply_inverse_hessian(grad, history)
        while (trial := loss_and_gradient(weights + update))[
            0
        ] > loss + 1e-4 * grad @ update:
            update /= 2
        if update @ (trial[1] - grad) > 0:
            history.append((update, trial[1] - grad))
        weights, (loss, grad) = weights + update, trial
    return weights


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``grad`` by the inverse Hessian estimated from ``history`` (two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.copy(), []
    for update, grad_diff in reversed(history):
        alphas.append(update @ direction / (update @ grad_diff))
        direction -= alphas[-1] * grad_diff
    update, grad_diff = history[-1]
    direction *= update @ grad_diff / (grad_diff @ grad_diff)
    for (update, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (update @ grad_diff)) * update
    return direction
