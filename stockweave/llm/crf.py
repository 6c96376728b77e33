"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on hashed features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from stockweave.llm.arrays import is_segment_start, concat_ranges
from stockweave.llm.fitting import descend
from stockweave.llm.viterbi import viterbi_decode

_CHAINS_PER_STEP, _N_STEPS = 128, 400
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Crf:
    """Weights of a linear-chain CRF.

    Attributes:
        emissions: the contribution of each feature (row) to the score of each tag (column).
        transitions: the transition score from one tag (row) to another (column).
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Iterable[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence. Each array in ``features`` holds one feature per token."""
        scores = sum(self.emissions.take(feature, axis=0) for feature in features)
        return viterbi_decode(scores, self.transitions, is_segment_start(bounds))


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    n_features: int,
    n_tags: int,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of ``tags``, given one row of ``features`` per token."""
    emissions = np.zeros((n_features, n_tags), np.float32)
    transitions = np.zeros((n_tags, n_tags))
    chains = np.flatnonzero(np.diff(bounds))
    if not len(chains):
        return Crf(emissions, transitions)
    is_used = np.bincount(features.ravel(), minlength=n_features) > 0
    compact_ids = np.cumsum(is_used) - 1
    weights = np.zeros((is_used.sum(), n_tags), np.float32)
    rng = np.random.default_rng(0)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.choice(chains, _CHAINS_PER_STEP)
        lengths = bounds[batch + 1] - bounds[batch]
        tokens = concat_ranges(bounds[batch], lengths)
        feature_ids = compact_ids[features[tokens]]
        targets = np.eye(n_tags)[tags[tokens]]
        marginals, expected_transitions = forward_backward(
            weights[feature_ids].sum(axis=1), transitions, lengths
        )
        non_initial = np.flatnonzero(concat_ranges(0, lengths))
        errors = np.repeat(marginals - targets, feature_ids.shape[1], axis=0)
        emission_gradient = np.column_stack(
            [
                np.bincount(feature_ids.ravel(), error, len(weights))
                for error in errors.T
            ]
        )
        return [
            emission_gradient / _CHAINS_PER_STEP + _WEIGHT_DECAY * weights,
            (expected_transitions - targets[non_initial - 1].T @ targets[non_initial])
            / _CHAINS_PER_STEP
            + _WEIGHT_DECAY * transitions,
        ]

    descend([weights, transitions], compute_gradients, _N_STEPS, rate=0.1)
    emissions[is_used] = weights
    return Crf(emissions, transitions)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    is_token = np.arange(lengths.max()) < lengths[:, None]
    potentials = np.ones((*is_token.shape, len(transitions)))
    exp_transitions = np.exp(transitions)
    potentials[is_token] = np.exp(scores - scores.max(axis=1, keepdims=True))

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for step in range(1, lengths.max()):
        forward[:, step] = normalise(
            forward[:, step - 1] @ exp_transitions * potentials[:, step]
        )
    for step in reversed(range(1, lengths.max())):
        message = normalise(potentials[:, step] * backward[:, step] @ exp_transitions.T)
        backward[:, step - 1] = np.where(is_token[:, step, None], message, 1)

    prefix_scores = forward[:, :-1][is_token[:, 1:]]
    suffix_scores = (potentials * backward)[:, 1:][is_token[:, 1:]]
    totals = (prefix_scores @ exp_transitions * suffix_scores).sum(
        axis=1, keepdims=True
    )
    return normalise((forward * backward)[is_token]), exp_transitions * (
        (prefix_scores / totals).T @ suffix_scores
    )
