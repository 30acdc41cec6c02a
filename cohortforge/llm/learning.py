"""Shared utilities for this package's small neural networks: parameters, activations and the optimiser."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int, fan_in: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place. Uses ``tanh`` because, unlike ``exp``, it can't overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise softmax of ``logits``."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with gradient norm clipping. Updates the parameters in place."""

    MOMENTUM, SMOOTHING, LONGEST_GRADIENT = 0.9, 0.99, 1.0

    def __init__(self, parameters: Parameters, epsilon: float = 1e-8):
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        global_norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = self.LONGEST_GRADIENT / max(global_norm, self.LONGEST_GRADIENT)
        learning_rate *= (1 - self.SMOOTHING**self._steps) ** 0.5 / (
            1 - self.MOMENTUM**self._steps
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            gradient = np.multiply(gradient, clip_factor, dtype=first_moment.dtype)
            first_moment += (1 - self.MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self.SMOOTHING) * (
                gradient * gradient - second_moment
            )
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )
