"""Logistic regression on a small table of counts that Spark has already aggregated."""

import numpy as np

_MAX_STEPS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit weights to targets in [0, 1], with ``counts`` as sample weights and an L2 penalty centered on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predictions * (1 - predictions))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
