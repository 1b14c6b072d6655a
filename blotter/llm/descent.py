"""Gradient descent optimizer for the small classifiers."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Update the parameters in place, given one gradient per parameter array."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= np.sqrt(1 - _SQUARE_DECAY**self._taken) / (
            1 - _MEAN_DECAY**self._taken
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
