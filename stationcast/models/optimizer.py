"""Adam with decoupled weight decay (Loshchilov and Hutter, 2019)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class OptimizerState(NamedTuple):
    """Weights and the moving averages of their gradients and squared gradients."""

    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    steps: int

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> "OptimizerState":
        """Create the initial state for the given weights."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    @property
    def vectors(self) -> np.ndarray:
        """Weights, momentum and variance stacked as the rows of one array."""
        return np.stack([self.weights, self.momentum, self.variance])


@dataclass(frozen=True)
class AdamW:
    """AdamW hyperparameters and update rule."""

    learning_rate: float = 6e-4
    betas: tuple[float, float] = (0.9, 0.95)
    weight_decay: float = 0.1
    epsilon: float = 1e-8

    def step(self, state: OptimizerState, gradient: np.ndarray) -> OptimizerState:
        """Apply one update and return the new state."""
        beta1, beta2 = self.betas
        steps = state.steps + 1
        momentum = beta1 * state.momentum + (1 - beta1) * gradient
        variance = beta2 * state.variance + (1 - beta2) * gradient**2
        denom = np.sqrt(variance / (1 - beta2**steps)) + self.epsilon
        update = (
            momentum / (1 - beta1**steps) / denom + self.weight_decay * state.weights
        )
        weights = state.weights - self.learning_rate * update
        return OptimizerState(weights, momentum, variance, steps)
