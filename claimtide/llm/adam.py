"""The Adam optimiser (Kingma and Ba, 2015), for small models trained in NumPy."""

from collections.abc import Callable, Sequence

import numpy as np


def adam_minimise(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, num_steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / num_steps)
        for param, m, v, grad in zip(
            weights, first_moments, second_moments, gradient_fn(), strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
