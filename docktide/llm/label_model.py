"""Weak supervision: estimate labeler reliabilities and fit a classifier to the combined labels.

The input is a table of distinct vote patterns with their counts. It summarises any number of
candidates exactly, and its size is bounded by the number of labelers and features.
"""

from dataclasses import dataclass

import numpy as np

# Prior on each labeler's reliability, and its weight as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
# The probability assigned to a candidate on which every labeler abstains.
UNSUPPORTED_PROBABILITY = 0.05

# The classifier is initialised to the label model's weights with this bias, and the ridge penalty
# regularises it towards those initial values.
_INITIAL_BIAS = -0.5
_RIDGE_PENALTY = 2.0
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over votes and span features, with a bias and weights per candidate kind."""

    reliabilities: list[float]
    biases: list[float]
    weights: list[list[float]]


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability, given independent votes of +1, -1 or 0 (abstain)."""
    return _sigmoid(votes @ _log_odds(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Labelers are assumed to be better than chance, which makes the positive class identifiable.
    """
    # Ignore single-vote patterns: they say nothing about accuracy and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    n_votes = counts @ np.abs(votes) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        n_positive = counts * compute_posteriors(votes, reliabilities)
        n_correct = (
            n_positive @ (votes > 0)
            + (counts - n_positive) @ (votes < 0)
            + PRIOR_RELIABILITY * PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(n_correct / n_votes, 0.55, 0.995)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities


def fit_classifier(
    kinds: np.ndarray,
    votes: np.ndarray,
    span_features: np.ndarray,
    counts: np.ndarray,
    n_kinds: int,
) -> SpanClassifier:
    """Estimate reliabilities over all kinds, then fit each kind to the resulting soft labels."""
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1),
        compute_posteriors(votes, reliabilities),
        UNSUPPORTED_PROBABILITY,
    )
    features = np.column_stack([np.ones(len(votes)), votes, span_features])
    initial_weights = np.concatenate(
        [[_INITIAL_BIAS], _log_odds(reliabilities), np.zeros(span_features.shape[1])]
    )
    kind_masks = (kinds == kind for kind in range(n_kinds))
    coefficients = np.array(
        [
            _fit_logistic_regression(
                features[mask], labels[mask], counts[mask], initial_weights
            )
            for mask in kind_masks
        ]
    )
    return SpanClassifier(
        reliabilities.tolist(),
        coefficients[:, 0].tolist(),
        coefficients[:, 1:].tolist(),
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _RIDGE_PENALTY / 2 * np.square(weights - initial_weights).sum()
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = initial_weights
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * (
            weights - initial_weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(initial_weights)), gradient
        )
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
