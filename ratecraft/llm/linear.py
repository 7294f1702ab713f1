"""A logistic scorer over hashed features, fitted on the driver from a sample of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Scorer:
    """The score of a text is sigmoid(bias + sum of weight * value over its features)."""

    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray | float, n: int) -> np.ndarray:
        total = np.bincount(text, self.weights[feature] * value, n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class Sparse:
    """Feature values of some texts: value[i] of feature[i] in text[i]."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n: int

    @classmethod
    def of_lists(cls, features: pa.Array, values: pa.Array | None = None) -> Sparse:
        """From list columns with the features of each text, and their values (else 1)."""
        counts = np.diff(np.asarray(features.offsets))
        flat = np.asarray(features.flatten())
        value = np.ones(len(flat)) if values is None else np.asarray(values.flatten(), float)
        return cls(np.repeat(np.arange(len(features)), counts), flat, value, len(features))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.feature] * self.value, self.n)

    def back(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.feature, errors[self.text] * self.value, width)


def fit(
    rows: Sparse,
    target: np.ndarray,
    width: int,
    penalty: float = 1e-5,
    swaps: Sparse | None = None,
    swap_penalty: float = 1.0,
    steps: int = 300,
    rate: float = 0.1,
) -> Scorer:
    """Least log loss against targets from 0 to 1, by gradient steps of decaying size.

    ``swaps`` holds feature differences that should leave the score alone; the mean square of the
    change they cause is added to the loss, times ``swap_penalty``.
    """
    weights, bias = np.zeros(width), 0.0
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(rows.times(weights) + bias, -500, 500))) - target) / max(rows.n, 1)
        gradient = np.append(rows.back(error, width) + penalty * weights, error.sum())
        if swaps is not None and swaps.n:
            gradient[:-1] += swaps.back(2 * swap_penalty * swaps.times(weights) / swaps.n, width)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-12)
        move *= rate * (1 - (step - 1) / steps)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Scorer(weights, bias)
