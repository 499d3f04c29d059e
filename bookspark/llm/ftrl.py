"""Sparse multinomial logistic regression by follow-the-regularised-leader, with calibration.

The updates are FTRL-Proximal with per-coordinate learning rates (McMahan et al., 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal with elastic-net penalties; ``l1`` keeps small weights at exactly zero."""

    rate: float = 1.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train on ``examples`` and return weights of shape ``(num_features, num_classes)``."""
        z = np.zeros((num_features, num_classes), np.float32)
        grad_sq_sum = np.zeros_like(z)
        for indices, values, label in list(examples) * self.epochs:
            old_sq_sum = grad_sq_sum[indices]
            weights = self._leader(z[indices], old_sq_sum)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_sq_sum = old_sq_sum + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
            )
            grad_sq_sum[indices] = new_sq_sum
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.damping + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out cross-entropy, or 1 without labels.

    Label smoothing with the weight of one example stops a perfectly classified sample from driving
    the temperature to zero.
    """
    if len(labels) == 0:
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return float(
            np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()
        )

    return float(min(np.geomspace(1 / 32, 32, 121), key=loss))
