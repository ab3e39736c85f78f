"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Sequence

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.95


class Adam:
    """Updates ``parameters`` in place, scaling each step by running moments of its gradient (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update with learning rate ``rate``. ``gradients`` must be in the same order as the parameters."""
        self.steps += 1
        for parameter, first_moment, second_moment, grad in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            first_moment += (1 - FIRST_MOMENT_DECAY) * (grad - first_moment)
            second_moment += (1 - SECOND_MOMENT_DECAY) * (grad * grad - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - SECOND_MOMENT_DECAY**self.steps)) + 1e-8
            )
            parameter -= (
                rate / (1 - FIRST_MOMENT_DECAY**self.steps) * first_moment / denominator
            )
