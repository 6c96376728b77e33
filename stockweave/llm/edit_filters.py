"""Two cheap candidate filters that all word sequences within a given edit similarity pass.

Prefix filter: similar sequences share a signature. Word n-grams include a start and an end token. An edit
affects only the n-grams that overlap it, so similar sequences share at least some number k of n-grams
(Ukkonen, 1992). Each sequence can therefore drop its last k - 1 n-grams under a global ordering.

Fingerprint filter: the Hamming distance is small. Each word flips one bit, so an edit changes at most two.
"""

from __future__ import annotations

import numpy as np

from stockweave.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    hash_integers,
    label_components,
)

BLOCK_BYTES = 4

_MAX_NGRAM_SIZE = 4
_PAIRS_PER_SLAB, _TALLEST_SLAB = 2**16, 256


def compute_signatures(
    words: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices and signatures for hashed ``words``. Any two similar, unequal sequences share a signature.

    The n-grams with the smallest total word ``lengths`` are dropped, since short words are the most common.
    """
    sizes = np.diff(bounds)
    starts = lengths_to_bounds(sizes + 2)
    is_word = np.ones(starts[-1], bool)
    is_word[starts[:-1]] = is_word[starts[1:] - 1] = False
    padded = np.zeros(starts[-1], np.uint64)
    weights = np.zeros(starts[-1], np.uint8)
    padded[is_word], weights[is_word] = words, np.minimum(
        lengths, 255 // _MAX_NGRAM_SIZE
    )

    seq_id_parts = [np.zeros(0, np.int64)]
    signature_parts = [np.zeros(0, np.uint64)]
    ngrams, ngram_weights = padded, weights
    for ngram_size, n_common in enumerate(_min_common_ngrams(sizes, similarity), 1):
        active_seqs = np.flatnonzero(n_common)
        ngram_counts = sizes[active_seqs] + 3 - ngram_size
        positions = concat_ranges(starts[active_seqs], ngram_counts)
        seq_ids = np.repeat(active_seqs, ngram_counts)
        hashes = hash_integers(ngrams[positions], ngram_size)
        ranks = hashes >> 40
        ranks |= (255 - ngram_weights[positions]).astype(np.uint32) << 24
        ranks |= seq_ids.view(np.uint64) << 32
        selected = np.flatnonzero(
            ranks
            <= np.repeat(
                np.sort(ranks)[np.cumsum(ngram_counts) - n_common[active_seqs]],
                ngram_counts,
            )
        )
        seq_id_parts.append(seq_ids[selected])
        signature_parts.append(hashes[selected])
        if ngram_size < _MAX_NGRAM_SIZE:
            ngrams = ngrams[:-1] * GOLDEN_GAMMA + padded[ngram_size:]
            ngram_weights = ngram_weights[:-1] + weights[ngram_size:]
    return np.concatenate(seq_id_parts), np.concatenate(signature_parts)


def compute_fingerprints(
    words: np.ndarray, bounds: np.ndarray, n_blocks: int
) -> np.ndarray:
    """Return one row per sequence of hashed ``words``: its length, then ``n_blocks`` blocks of its XOR bitmap."""
    sizes = np.diff(bounds)
    seq_ids = segment_ids(bounds)
    # Number each occurrence of a word; otherwise repeats would cancel out and repetitive sequences would collide.
    keys = np.sort(seq_ids.astype(np.uint64) << 32 | words >> 32)
    occurrence_keys = keys << 32 | concat_ranges(0, np.diff(run_bounds(keys))).astype(
        np.uint64
    )
    bits = hash_integers(occurrence_keys).astype(np.uint32) % (
        8 * BLOCK_BYTES * n_blocks
    )
    prints = np.zeros((len(sizes), n_blocks + 1), np.uint32)
    prints[:, 0] = sizes
    np.bitwise_xor.at(
        prints.ravel(), seq_ids * (n_blocks + 1) + 1 + (bits >> 5), 1 << (bits & 31)
    )
    return prints


def compute_candidate_matrix(prints: np.ndarray, similarity: float) -> np.ndarray:
    """Return a boolean matrix marking the pairs of fingerprints that may belong to similar sequences."""
    sizes = prints[:, 0].astype(np.int32)
    blocks = prints[:, 1:].T.copy()
    max_edits = _max_edits(sizes, similarity).astype(np.int32)
    is_candidate = np.zeros((len(prints), len(prints)), bool)
    batch_size = max(_PAIRS_PER_SLAB // len(prints), 1)
    for start in range(0, len(prints), batch_size):
        rows = slice(start, start + batch_size)
        is_candidate[rows, start:] = _check_candidate_pairs(
            sizes, max_edits, blocks, rows, slice(start, None)
        )
    return is_candidate | is_candidate.T


def are_close_pairs(
    prints: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return the entries of :func:`compute_candidate_matrix` for the given pairs."""
    left_prints = prints.take(left, axis=0)
    right_prints = prints.take(right, axis=0)
    left_sizes = left_prints[:, 0].astype(np.int32)
    right_sizes = right_prints[:, 0].astype(np.int32)
    hamming_distance = np.einsum(
        "ij->i", np.bitwise_count(left_prints ^ right_prints)[:, 1:], dtype=np.int32
    )
    return _is_within_edit_bound(
        _max_edits(np.maximum(left_sizes, right_sizes), similarity),
        np.abs(left_sizes - right_sizes),
        hamming_distance,
    )


def cluster_fingerprints(prints: np.ndarray, similarity: float) -> np.ndarray:
    """Label the connected components of :func:`compute_candidate_matrix` in memory linear in ``len(prints)``.

    Only sequences of similar length are compared, and a batch within one component is not compared with that component.
    """
    if len(prints) ** 2 <= _PAIRS_PER_SLAB:
        return label_components(
            len(prints), *np.nonzero(compute_candidate_matrix(prints, similarity))
        )
    order = np.argsort(prints[:, 0])
    sizes = prints[order, 0].astype(np.int32)
    blocks = prints[order, 1:].T.copy()
    max_edits = _max_edits(sizes, similarity).astype(np.int32)
    labels = np.arange(len(prints))
    start = 0
    ends = np.searchsorted(sizes - max_edits, sizes, side="right")
    while start < len(prints):
        n_candidates = ends[start : start + _TALLEST_SLAB] - start
        n_pairs = n_candidates * np.arange(1, len(n_candidates) + 1)
        rows = np.arange(
            start, start + max(np.count_nonzero(n_pairs <= _PAIRS_PER_SLAB), 1)
        )
        cols = np.arange(start, ends[rows[-1]])
        if (labels[rows] == labels[start]).all():
            cols = cols[labels[cols] != labels[start]]
        indices = np.append(rows, cols)
        sides = slice(len(rows)), slice(len(rows), None)
        is_candidate = _check_candidate_pairs(
            sizes[indices], max_edits[indices], blocks.take(indices, axis=1), *sides
        )
        left, right = np.nonzero(is_candidate & (labels[rows, None] != labels[cols]))
        if len(left):
            labels = label_components(
                len(prints), labels[rows[left]], labels[cols[right]]
            )[labels]
        start += len(rows)
    return labels[np.argsort(order)]


def _check_candidate_pairs(
    sizes: np.ndarray,
    max_edits: np.ndarray,
    blocks: np.ndarray,
    rows: slice,
    cols: slice,
) -> np.ndarray:
    n_edits = np.maximum(max_edits[rows, None], max_edits[cols])
    size_diff = np.abs(sizes[rows, None] - sizes[cols])
    hamming_distance = np.bitwise_count(
        blocks[:, rows, None] ^ blocks[:, None, cols]
    ).sum(axis=0, dtype=np.int32)
    return _is_within_edit_bound(n_edits, size_diff, hamming_distance)


def _is_within_edit_bound(
    n_edits: np.ndarray, size_diff: np.ndarray, hamming_distance: np.ndarray
) -> np.ndarray:
    # The insertions or deletions that account for the length difference flip only one bit each.
    return (size_diff <= n_edits) & (hamming_distance + size_diff <= 2 * n_edits)


def _max_edits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    return (sizes * (1 - similarity) + 1e-9).astype(np.int64)


def _min_common_ngrams(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Return, per n-gram size and sequence, the minimum overlap with any match compared at that size, or 0 if none.

    A pair is compared at the largest size for which its longer sequence is guaranteed to keep an n-gram intact.
    """
    max_size = int(sizes.max(initial=0))
    min_common = np.zeros((_MAX_NGRAM_SIZE, max_size + 1), np.int64)
    if similarity <= 0:
        min_common[0] = 1
        return min_common[:, sizes]
    longer_sizes = np.arange(int(max_size / similarity) + 2)
    n_edits = _max_edits(longer_sizes, similarity)
    ngram_sizes = np.minimum(
        (longer_sizes + 2) // (np.maximum(n_edits, 0) + 1), _MAX_NGRAM_SIZE
    )
    n_common = longer_sizes + 3 - ngram_sizes * (n_edits + 1)
    unique_sizes = np.unique(sizes)
    for ngram_size in range(1, _MAX_NGRAM_SIZE + 1):
        match_sizes = np.flatnonzero((ngram_sizes == ngram_size) & (n_edits > 0))
        starts = np.searchsorted(match_sizes, unique_sizes)
        ends = np.searchsorted(
            match_sizes - n_edits[match_sizes], unique_sizes, "right"
        )
        range_mins = np.minimum.reduceat(
            np.append(n_common[match_sizes], 0), np.column_stack([starts, ends]).ravel()
        )[::2]
        min_common[ngram_size - 1, unique_sizes] = np.where(
            starts < ends, range_mins, 0
        )
    return min_common[:, sizes]
