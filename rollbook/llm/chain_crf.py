"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item has a bitmask of up to 64 binary features, and a *joined* flag that links it to the previous item.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# For training, chains are split into segments of this length and processed as one vectorised batch.
SEGMENT_LENGTH = 24

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.5

Chain = tuple[Sequence[int], Sequence[bool], Sequence[bool]]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: per-feature ``weights`` for label 1, and ``transitions[joined, previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[int], joined: Sequence[bool]) -> list[bool]:
        """Return the highest-scoring label sequence, using the Viterbi algorithm."""
        if not features:
            return []
        scores = (_unpack_features(features) @ self.weights).tolist()
        transitions = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score, is_joined in zip(scores[1:], joined[1:], strict=True):
            (trans_00, trans_01), (trans_10, trans_11) = transitions[is_joined]
            scores_to_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            best_0 = max(scores_to_0)
            best_1 = max(scores_to_1) + score
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def train_chain_model(chains: Sequence[Chain]) -> ChainModel:
    """Fit a CRF to ``(features, joined, labels)`` chains by maximising the L2-regularised likelihood with Adam."""
    segments = [
        [sequence[start : start + SEGMENT_LENGTH] for sequence in chain]
        for chain in chains
        for start in range(0, len(chain[0]), SEGMENT_LENGTH)
    ]
    padded_batch = np.zeros((4, SEGMENT_LENGTH, len(segments)), np.int64)
    for idx, (features, joined, labels) in enumerate(segments):
        padded_batch[:, : len(features), idx] = (
            features,
            joined,
            labels,
            [1] * len(features),
        )
    features, joined, labels, mask = padded_batch
    unique_features, inverse_indices = np.unique(features, return_inverse=True)
    feature_matrix = _unpack_features(unique_features).astype(float)

    def compute_feature_counts(
        unary_probs: np.ndarray, pairwise_probs: np.ndarray
    ) -> np.ndarray:
        """Return the expected count for each parameter, given the probabilities of label 1 and of each label pair."""
        unary_counts = np.bincount(
            inverse_indices.ravel(), (unary_probs * mask).ravel(), len(unique_features)
        )
        transition_counts = [
            np.tensordot(mask[1:] * (joined[1:] == flag), pairwise_probs, 2)
            for flag in (0, 1)
        ]
        return np.concatenate(
            [unary_counts @ feature_matrix, np.ravel(transition_counts)]
        )

    one_hot = np.eye(2)[labels]
    observed = compute_feature_counts(
        labels, one_hot[:-1, :, :, None] * one_hot[1:, :, None, :]
    )
    params, first_moment, second_moment = np.zeros((3, len(observed)))
    for step in range(1, _TRAINING_STEPS + 1):
        transition_potentials = np.exp(params[64:].reshape(2, 2, 2))[joined]
        transition_potentials[mask == 0] = 1
        expected = compute_feature_counts(
            *compute_marginals(
                np.exp((feature_matrix @ params[:64])[inverse_indices] * mask),
                transition_potentials,
            )
        )
        gradient = observed - expected - _L2_PENALTY * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params = params + _LEARNING_RATE * (
            1 - step / _TRAINING_STEPS
        ) * first_moment / (np.sqrt(second_moment) + 1e-8)
    return ChainModel(params[:64], params[64:].reshape(2, 2, 2))


def compute_marginals(
    unary_potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals of label 1 at each item and of each adjacent label pair, using forward-backward.

    ``unary_potentials[item, chain]`` is for label 1; transitions are indexed ``[item, chain, previous label, label]``.
    """
    potentials = transition_potentials.copy()
    potentials[..., 1] *= unary_potentials[..., None]
    forward, backward = np.ones((2, *unary_potentials.shape, 2))
    forward[0, :, 1] = unary_potentials[0]
    for t in range(1, len(unary_potentials)):
        alpha = (
            forward[t - 1, :, :1] * potentials[t, :, 0]
            + forward[t - 1, :, 1:] * potentials[t, :, 1]
        )
        forward[t] = alpha / alpha[:, :1]
        beta = (
            potentials[-t, :, :, 0] * backward[-t, :, :1]
            + potentials[-t, :, :, 1] * backward[-t, :, 1:]
        )
        backward[-t - 1] = beta / beta[:, :1]
    odds = forward[..., 1] * backward[..., 1]
    pair_scores = forward[:-1, :, :, None] * potentials[1:] * backward[1:, :, None, :]
    return odds / (1 + odds), pair_scores / pair_scores.sum((2, 3), keepdims=True)


def _unpack_features(features: Sequence[int]) -> np.ndarray:
    return np.unpackbits(
        np.array(features, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
