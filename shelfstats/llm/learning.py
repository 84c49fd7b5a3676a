"""Training utilities shared by the three models."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def optimize_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    constrain: Callable[[], None] = lambda: None,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), calling ``constrain`` after every step.

    The learning rate decays linearly towards zero over the second half of training.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 * (steps - step + 1) / steps)
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        constrain()
