"""Weak supervision: learn from labeler votes without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Examples are passed as distinct patterns with their counts. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of each labeler and its weight as a pseudo-count of votes. The prior dominates on small corpora.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTE_COUNT = 50

# Clip reliabilities so that no labeler is treated as worse than random or as perfectly accurate.
RELIABILITY_RANGE = (0.5, 0.95)

# Strength of the L2 regularization towards the classifier weights implied by the reliabilities.
SHRINKAGE = 2.0

# Sample weight of an example's vote-masked copy, relative to the original.
MASKED_FRACTION = 0.1

_MAX_STEPS = 500
_TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Accuracy can only be inferred from agreement between labelers, so examples with a single vote are
    excluded and the class prior is uniform. Otherwise, votes for a rare class would be attributed to
    labeler error, with increasing confidence as the corpus grows.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + PRIOR_VOTE_COUNT
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, reliabilities, prior=0.5)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTE_COUNT) / total_votes,
            *RELIABILITY_RANGE,
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def compute_posteriors(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the probability that each example is positive, given the class ``prior`` and independent labeler errors."""
    return _sigmoid(_logit(prior) + votes @ _logit(reliabilities))


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit a logistic regression to the posteriors and return its weights in order: intercept, votes, features."""
    inputs = np.column_stack([np.ones(len(votes)), votes, features])
    targets = compute_posteriors(votes, reliabilities, prior)
    initial_weights = np.concatenate(
        [[_logit(prior)], _logit(reliabilities), np.zeros(features.shape[1])]
    )
    # Add a copy of each example with its positive votes masked, so the model learns to fall back on the features.
    masked_inputs = np.column_stack(
        [np.ones(len(votes)), np.minimum(votes, 0), features]
    )
    inputs = np.vstack([inputs, masked_inputs])
    targets = np.tile(targets, 2)
    counts = np.concatenate([counts, MASKED_FRACTION * counts])

    # Newton steps that use a fixed bound on the Hessian cannot overshoot (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        inputs.T * counts @ inputs / 4 + SHRINKAGE * np.eye(len(initial_weights))
    )
    weights = initial_weights
    for _ in range(_MAX_STEPS):
        update = inv_hessian_bound @ (
            inputs.T @ (counts * (targets - _sigmoid(inputs @ weights)))
            - SHRINKAGE * (weights - initial_weights)
        )
        weights = weights + update
        if np.abs(update).max() < _TOLERANCE:
            break
    return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
