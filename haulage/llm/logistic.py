"""Logistic regression in numpy for samples that fit in memory."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of the columns of ``logits``, and a constant, that turn them into the logit of a probability.

    Newton steps, held near equal weights when the labels say little.  ``counts`` says how often each row was met.
    """
    x = np.column_stack([logits, np.ones(len(labels))])
    start = np.append(np.full(x.shape[1] - 1, 1 / max(1, x.shape[1] - 1)), 0.0)
    weights = start.copy()
    for _ in range(steps):
        p = sigmoid(x @ weights)
        hessian = x.T @ (x * (counts * (p * (1 - p) + 1e-6))[:, None]) + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(hessian, x.T @ (counts * (labels - p)) - 0.1 * (weights - start))
    return weights


def fit(x: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of the columns of ``x`` by accelerated gradient steps."""
    weights, ahead = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype)
    rate = 4 / (float((x * x).sum(1).max(initial=1)) + 4 * ridge)
    for k in range(steps):
        gradient = x.T @ (sigmoid(x @ ahead) - labels).astype(x.dtype) / max(1, len(labels)) + ridge * ahead
        new = ahead - rate * gradient
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights
