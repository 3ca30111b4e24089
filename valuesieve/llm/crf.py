"""A binary linear-chain conditional random field (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights at every position labelled 1, plus a
transition weight for each pair of consecutive labels that depends on the transition type
(``step``). The label before the first position is 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from valuesieve.llm.training import Adagrad

_ZERO_TRANSITION_WEIGHTS = (0.0, 0.0, 0.0, 0.0)
_EPOCHS, _MIN_STEPS = 6, 3000
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-4
# Regularise transitions so a long run of one label cannot override strong evidence at one position.
_TRANSITION_DECAY = 3e-3
_DROPOUT = 0.2
_MAX_SCORE = 60.0


class Observation(NamedTuple):
    features: list[str]
    step: str


@dataclass(frozen=True)
class ChainModel:
    """Feature weights and, per transition type, weights for the label pairs 00, 01, 10 and 11."""

    weights: dict[str, float]
    transitions: dict[str, Sequence[float]]

    def decode(self, sequence: Sequence[Observation]) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to label 0."""
        score_0 = 0.0
        score_1 = -math.inf
        backpointers = []
        for features, transition in sequence:
            w00, w01, w10, w11 = self.transitions.get(
                transition, _ZERO_TRANSITION_WEIGHTS
            )
            scores_to_0 = (score_0 + w00, score_1 + w10)
            scores_to_1 = (score_0 + w01, score_1 + w11)
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            score_0 = max(scores_to_0)
            score_1 = max(scores_to_1) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        label, labels = score_1 > score_0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[1] if label else backpointer[0]
        return labels[::-1]


def pair_marginals(scores: np.ndarray) -> np.ndarray:
    """Compute the marginals of the four label pairs at each position using forward-backward.

    ``scores`` holds the log-potential of each pair, in the same layout as the result.
    """
    potentials = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    forward, backward = [(1.0, 0.0)], [(1.0, 1.0)]
    for p00, p01, p10, p11 in potentials[:-1].tolist():
        msg_0, msg_1 = forward[-1]
        msg_0, msg_1 = msg_0 * p00 + msg_1 * p10, msg_0 * p01 + msg_1 * p11
        forward.append((msg_0 / (msg_0 + msg_1), msg_1 / (msg_0 + msg_1)))
    for p00, p01, p10, p11 in potentials[:0:-1].tolist():
        msg_0, msg_1 = backward[-1]
        msg_0, msg_1 = p00 * msg_0 + p01 * msg_1, p10 * msg_0 + p11 * msg_1
        backward.append((msg_0 / (msg_0 + msg_1), msg_1 / (msg_0 + msg_1)))
    joint = np.repeat(forward, 2, axis=1) * potentials * np.tile(backward[::-1], 2)
    return joint / joint.sum(axis=1, keepdims=True)


def fit_chain_model(
    sequences: Sequence[Sequence[Observation]],
    label_sequences: Sequence[Sequence[bool]],
    seed: int = 0,
) -> ChainModel:
    """Fit a CRF by maximising the conditional likelihood with Adagrad.

    Features that occur in only one sequence are dropped. Weights are averaged over the second half
    of training, so the last few sequences cannot dominate the model.
    """
    feature_counts = Counter(
        name
        for sequence in sequences
        for name in {n for features, _ in sequence for n in features}
    )
    feature_index = {
        name: i
        for i, name in enumerate(
            sorted(n for n in feature_counts if feature_counts[n] > 1)
        )
    }
    transition_index = {
        transition: i
        for i, transition in enumerate(
            sorted({t for sequence in sequences for _, t in sequence})
        )
    }
    examples = []
    for sequence, labels in zip(sequences, label_sequences, strict=True):
        active_features = [
            (pos, feature_index[n])
            for pos, (features, _) in enumerate(sequence)
            for n in features
            if n in feature_index
        ]
        if active_features:
            targets = np.eye(4)[2 * np.array([False, *labels[:-1]]) + np.array(labels)]
            transition_ids = np.array(
                [transition_index[transition] for _, transition in sequence]
            )
            examples.append(
                (*np.array(sorted(active_features)).T, transition_ids, targets)
            )

    weights = np.zeros(len(feature_index))
    transitions = np.zeros((len(transition_index), 4))
    weight_optimizer = Adagrad(weights, _LEARNING_RATE)
    transition_optimizer = Adagrad(transitions, _LEARNING_RATE / 3)
    rng = np.random.default_rng(seed)
    epochs = max(_EPOCHS, _MIN_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    mean_weights = weights.copy()
    mean_transitions = transitions.copy()
    for n_averaged, i in enumerate(order, 1 - len(order) // 2):
        positions, feature_ids, transition_ids, targets = examples[i]
        # Dropout keeps the model from relying on any single feature.
        dropout_mask = (rng.random(len(feature_ids)) > _DROPOUT) / (1 - _DROPOUT)
        emissions = np.bincount(
            positions, dropout_mask * weights[feature_ids], len(targets)
        )
        errors = (
            pair_marginals(
                transitions[transition_ids] + np.outer(emissions, [0, 1, 0, 1])
            )
            - targets
        )
        weight_gradients = dropout_mask * (errors[:, 1] + errors[:, 3])[positions]
        weight_optimizer.step_rows(
            feature_ids, weight_gradients + _WEIGHT_DECAY * weights[feature_ids]
        )
        transition_optimizer.step_rows(
            transition_ids, errors + _TRANSITION_DECAY * transitions[transition_ids]
        )
        if n_averaged > 0:
            mean_weights += (weights - mean_weights) / n_averaged
            mean_transitions += (transitions - mean_transitions) / n_averaged
    return ChainModel(
        dict(zip(feature_index, mean_weights.tolist())),
        dict(zip(transition_index, mean_transitions.tolist())),
    )
