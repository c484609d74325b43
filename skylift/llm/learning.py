"""Shared training utilities for the NumPy models: optimiser, mini-batching and calibration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        self.steps += 1
        rate = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        states = zip(self.parameters, gradients, self.means, self.squares, strict=True)
        for parameter, gradient, first_moment, second_moment in states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def mini_batches(
    n_examples: int, size: int, steps: int, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield row indices for ``steps`` mini-batches, reshuffling the examples each epoch."""
    index_queue = np.empty(0, np.int64)
    for _ in range(steps if n_examples else 0):
        if len(index_queue) < size:
            index_queue = np.append(index_queue, random.permutation(n_examples))
        yield index_queue[:size]
        index_queue = index_queue[size:]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature (logit divisor) that minimises log loss on held-out examples.

    Targets are smoothed as in Platt scaling, since perfectly separable examples would otherwise
    push the temperature to zero. Returns 1 unless both classes are present.
    """
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))
