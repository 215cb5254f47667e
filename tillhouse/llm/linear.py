"""Utilities for fitting small linear models to a bounded sample."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(objective: Objective, n_params: int, max_steps: int = 60) -> np.ndarray:
    """Run L-BFGS from zero to minimise a convex function that returns its value and gradient."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -(gradient @ step)) > 1e-7 * max(1.0, abs(loss)):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if (grad_delta := next_gradient - gradient) @ step > 0:
            history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute the log of the sum of exponentials along ``axis``, avoiding overflow."""
    max_value = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis)) + max_value.squeeze(axis)


class Softmax(NamedTuple):
    """Multinomial logistic regression."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_classes: int, penalty: float
    ) -> "Softmax":
        """Fit by maximum likelihood with an L2 ``penalty``. Empty input gives a uniform model."""
        one_hot = np.eye(n_classes)[labels]

        def unpack(params: np.ndarray) -> "Softmax":
            coefficients = params.reshape(-1, n_classes)
            return cls(coefficients[1:].astype(features.dtype), coefficients[0])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = unpack(params).log_chances(features)
            error = (np.exp(log_probs) - one_hot).astype(features.dtype)
            loss = penalty * (params @ params) / 2 - (log_probs * one_hot).sum()
            return (
                loss,
                np.vstack([error.sum(0), features.T @ error]).ravel()
                + penalty * params,
            )

        return unpack(minimise(objective, (features.shape[1] + 1) * n_classes))

    def log_chances(self, features: np.ndarray) -> np.ndarray:
        """Return the class log-probabilities for each row of ``features``."""
        logits = features @ self.weights + self.bias
        return logits - log_sum_exp(logits, 1)[:, None]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 versus class 0."""
        logits = features @ self.weights + self.bias
        return logits[:, 1] - logits[:, 0]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
