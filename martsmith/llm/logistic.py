"""In-memory logistic regression for bounded inputs, such as a sample or counts of a fixed set of feature patterns."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression weights to ``targets`` in [0, 1] using Newton's method.

    ``penalty`` is the L2 regularisation strength, which shrinks the weights towards ``prior`` (zero by default).
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(candidate_weights: np.ndarray) -> float:
        log_odds = features @ candidate_weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + penalty * np.sum((candidate_weights - prior) ** 2) / 2

    weights = prior
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (targets - probs)) - penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights
