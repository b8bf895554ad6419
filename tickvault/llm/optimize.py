"""L-BFGS optimizer for small convex models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    steps: int = 150,
) -> np.ndarray:
    """Minimize ``objective``, which returns (loss, gradient), using L-BFGS starting from the zero vector."""
    params = np.zeros(n_params)
    history = deque(maxlen=12)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        param_delta, grad_delta = history[-1] if history else (None, None)
        direction = direction * (
            param_delta @ grad_delta / (grad_delta @ grad_delta)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )
        if -(gradient @ direction) <= 1e-6 * (1 + abs(loss)):
            break
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
