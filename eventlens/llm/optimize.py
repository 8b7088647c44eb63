"""A small optimiser for the convex losses of models that are fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss_and_gradient: Loss, num_weights: int, *, penalty: float, steps: int
) -> np.ndarray:
    """Return the weights that minimise ``loss + penalty * ||weights||^2 / 2``, using L-BFGS."""

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        data_loss, data_gradient = loss_and_gradient(weights)
        return (
            data_loss + penalty * _dot(weights, weights) / 2,
            data_gradient + penalty * weights,
        )

    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    point = np.zeros(num_weights)
    loss, gradient = evaluate(point)
    scale = 1 / max(np.sqrt(_dot(gradient, gradient)), 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        direction *= scale
        for step, gradient_delta, curvature in history:
            direction += (
                alphas.pop() - _dot(gradient_delta, direction) / curvature
            ) * step
        while (expected_decrease := -_dot(gradient, direction)) > 1e-5 * (1 + loss):
            next_loss, next_gradient = evaluate(point + direction)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        gradient_delta = next_gradient - gradient
        if (curvature := _dot(direction, gradient_delta)) > 0:
            history.append((direction, gradient_delta, curvature))
            scale = curvature / _dot(gradient_delta, gradient_delta)
        point = point + direction
        loss = next_loss
        gradient = next_gradient
    return point


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, *, penalty: float
) -> np.ndarray:
    """Fit a logistic regression and return its weights, followed by the intercept."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights[:-1] + weights[-1]
        residuals = logistic(log_odds) - labels
        loss = np.logaddexp(0, log_odds).sum() - log_odds[labels].sum()
        return loss, np.append(residuals @ features, residuals.sum())

    return minimize(
        loss_and_gradient, features.shape[1] + 1, penalty=penalty, steps=100
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. Threading overhead outweighs the gain at these sizes."""
    return np.einsum("i,i", left, right)
