"""Weak supervision label model: estimate probabilities from noisy votes, without ground truth.

This is the one-coin variant of Dawid and Skene, "Maximum likelihood estimation of observer
error-rates using the EM algorithm" (1979): each labeler has a single accuracy parameter, the
probability that it is correct when it does not abstain.
"""

import numpy as np

from wavemart.llm.logistic import sigmoid

# Labelers are designed to be mostly correct. The pseudo-count is this prior's weight in votes.
PRIOR_ACCURACY = 0.85
PRIOR_PSEUDO_COUNT = 20
ACCURACY_RANGE = (0.55, 0.99)
MAX_ITERATIONS = 200


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the probability that each vote pattern is a true span.

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeler and occurs ``counts`` times. Rows
    with a single vote carry no information about accuracy, so they are excluded from fitting.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    weight = np.abs(votes) * (counts * (np.abs(votes).sum(axis=1) > 1))[:, None]

    def compute_posterior() -> np.ndarray:
        return sigmoid(_log_odds(base_rate) + votes @ _log_odds(accuracy))

    for _ in range(MAX_ITERATIONS):
        prob_correct = 0.5 + votes * (compute_posterior()[:, None] - 0.5)
        n_correct = (weight * prob_correct).sum(
            axis=0
        ) + PRIOR_PSEUDO_COUNT * PRIOR_ACCURACY
        previous = accuracy
        accuracy = np.clip(
            n_correct / (weight.sum(axis=0) + PRIOR_PSEUDO_COUNT), *ACCURACY_RANGE
        )
        if np.abs(accuracy - previous).max() < 1e-9:
            break
    return accuracy, compute_posterior()


def _log_odds(probability):
    return np.log(probability / (1 - probability))
