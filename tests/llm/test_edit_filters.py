"""Test that the signature and fingerprint filters produce no false negatives."""

import random

import numpy as np
import pytest

from stockweave.llm.arrays import lengths_to_bounds, hash_integers, label_components
from stockweave.llm.edit_distance import are_similar, is_similar
from stockweave.llm.edit_filters import (
    compute_candidate_matrix,
    are_close_pairs,
    cluster_fingerprints,
    compute_fingerprints,
    compute_signatures,
)


@pytest.mark.parametrize("similarity", [0, 0.3, 0.5, 0.7, 0.75, 0.8, 0.9])
def test_similar_sequences_share_a_signature_and_have_close_fingerprints(similarity):
    rng, n_similar = random.Random(1), 0
    while n_similar < 500:
        vocabulary = range(rng.choice([2, 5, 1000]))
        original = rng.choices(vocabulary, k=rng.randint(1, rng.choice([12, 60])))
        edited = list(original)
        for _ in range(int(len(original) * (1 - similarity)) + rng.randint(0, 1)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.choice([0, 1, 1])
            )
        if edited and original != edited and is_similar(original, edited, similarity):
            n_similar += 1
            token_ids = np.array(original + edited)
            bounds = lengths_to_bounds([len(original), len(edited)])
            sequence_ids, signatures = compute_signatures(
                hash_integers(token_ids), token_ids % 7 + 1, bounds, similarity
            )
            assert set(signatures[sequence_ids == 0]) & set(
                signatures[sequence_ids == 1]
            ), (original, edited)
            assert compute_candidate_matrix(
                compute_fingerprints(hash_integers(token_ids), bounds, 8), similarity
            ).all(), (original, edited)


def test_unrelated_sequences_are_not_candidates():
    word_hashes = hash_integers(np.arange(9000))
    bounds = lengths_to_bounds([30] * 300)
    _, signatures = compute_signatures(word_hashes, np.full(9000, 5), bounds, 0.8)
    assert len(set(signatures)) == len(signatures) < len(word_hashes)
    assert np.array_equal(
        compute_candidate_matrix(compute_fingerprints(word_hashes, bounds, 8), 0.8),
        np.eye(300, dtype=bool),
    )


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 1])
def test_fingerprint_clusters_match_candidate_matrix_components(similarity):
    rng = random.Random(2)
    lines = [rng.choices(range(5000), k=rng.randint(1, 60)) for _ in range(700)]
    lines += [[*range(30), i] for i in range(600)]
    for _ in range(900):
        lines.append(rng.choice(lines) + rng.choices(range(5000), k=rng.randint(0, 9)))
    fingerprints = compute_fingerprints(
        hash_integers(np.concatenate(lines)),
        lengths_to_bounds(list(map(len, lines))),
        8,
    )
    _, first_indices, cluster_ids = np.unique(
        cluster_fingerprints(fingerprints, similarity),
        return_index=True,
        return_inverse=True,
    )
    assert np.array_equal(
        first_indices[cluster_ids],
        label_components(
            len(lines), *np.nonzero(compute_candidate_matrix(fingerprints, similarity))
        ),
    )


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 1])
def test_batched_pair_checks_match_individual_checks(similarity):
    rng = random.Random(3)
    lines = [
        rng.choices(range(rng.choice([2, 5, 1000])), k=rng.randint(1, 40))
        for _ in range(15)
    ]
    for _ in range(120):
        line = list(rng.choice(lines))
        pos = rng.randint(1, len(line))
        line[pos : pos + rng.randint(0, 2)] = rng.choices(range(5), k=rng.randint(0, 2))
        lines.append(line)
    word_hashes = hash_integers(np.concatenate(lines))
    bounds = lengths_to_bounds(list(map(len, lines)))
    left, right = np.indices([len(lines)] * 2).reshape(2, -1)
    expected = [is_similar(lines[i], lines[j], similarity) for i, j in zip(left, right)]
    assert (
        are_similar(word_hashes, bounds, left, right, similarity).tolist() == expected
    )
    fingerprints = compute_fingerprints(word_hashes, bounds, 8)
    assert np.array_equal(
        are_close_pairs(fingerprints, left, right, similarity),
        compute_candidate_matrix(fingerprints, similarity).ravel(),
    )
