"""Logistic regression on a small table of counts pre-aggregated in Spark."""

import numpy as np

_MAX_NEWTON_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights, using ``counts`` as the number of examples per row.

    Labels may be probabilities. Each weight has a unit-variance Gaussian prior with mean ``prior``
    (zero by default), and stays at that mean if the data is uninformative.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
