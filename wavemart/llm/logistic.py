"""Logistic regression on a small dataset already collected to the driver."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit weights to targets in [0, 1], L2-regularised towards ``prior`` with strength ``pull``.

    A feature that is always zero keeps its prior weight. Empty input returns the prior.
    """

    def loss(weights: np.ndarray) -> float:
        margin = features @ weights
        log_loss = counts @ (np.logaddexp(0, margin) - targets * margin)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(weights)), gradient)
        while np.abs(step).max() > 1e-8 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
