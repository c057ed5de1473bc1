"""Weak supervision: learning from noisy votes without ground truth, on counts aggregated by Spark.

Each row is one distinct pattern of votes or features, weighted by its number of spans. The row
count is bounded by the number of possible patterns, yet the rows cover every span in the corpus.
"""

import numpy as np

# Prior accuracy of a labeling function, and the prior's strength as a pseudo-count of spans.
PRIOR_ACCURACY, PRIOR_SPANS = 0.8, 10
MAX_ITERATIONS = 200
TOLERANCE = 1e-9


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each labeling function's accuracy and each pattern's probability of being positive.

    Uses expectation-maximisation, assuming labeling functions have independent errors and are no
    worse than chance. Votes are 1, -1 or 0 (abstain); a span with no votes has a posterior of 0.5.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_ITERATIONS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_SPANS) / (
            counts @ (votes != 0) + PRIOR_SPANS
        )
        prev_accuracies = accuracies
        accuracies = estimates.clip(0.5, 0.999)
        if np.abs(accuracies - prev_accuracies).max() < TOLERANCE:
            break
    return accuracies, posteriors


def fit_soft_labels(
    features: np.ndarray, posteriors: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method, regularised towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - posteriors * logits)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior.copy()
    for _ in range(MAX_ITERATIONS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - posteriors)) + weights - prior
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= TOLERANCE and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < TOLERANCE:
            break
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
