"""Levenshtein distance between sequences of words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import takewhile
from operator import eq

import numpy as np

from stockweave.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    segment_sums,
)

_WORDS_PER_BATCH = 2**17


def are_similar(
    words: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: float,
) -> np.ndarray:
    """Evaluate :func:`is_similar` for many pairs of non-empty sequences of hashed ``words``.

    A pair is accepted if enough words align, and rejected if it shares too few words regardless of order.
    The exact distance is computed only for the remaining pairs.
    """
    sizes = np.diff(bounds)
    similar = np.zeros(len(left), bool)
    max_sizes = np.maximum(sizes[left], sizes[right])
    min_matches = max_sizes - (max_sizes * (1 - similarity) + 1e-9).astype(np.int64)
    batch_bounds = run_bounds(np.cumsum(max_sizes) // _WORDS_PER_BATCH)
    for pairs in map(np.arange, batch_bounds, batch_bounds[1:]):
        seq_ids = np.stack([left[pairs], right[pairs]])
        similar[pairs] = (
            _count_aligned_words(words, bounds[seq_ids], sizes[seq_ids])
            >= min_matches[pairs]
        )
        pairs, seq_ids = pairs[~similar[pairs]], seq_ids[:, ~similar[pairs]]
        for pair in pairs[
            _count_common_words(words, bounds[seq_ids], sizes[seq_ids])
            >= min_matches[pairs]
        ]:
            first, second = (
                words[bounds[n] : bounds[n + 1]].tolist()
                for n in (left[pair], right[pair])
            )
            similar[pair] = is_similar(first, second, similarity)
    return similar


def _count_aligned_words(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum number of aligned words per pair, allowing one gap in the shorter sequence."""
    min_sizes = sizes.min(axis=0)
    bounds = lengths_to_bounds(min_sizes)
    prefix_matches = np.equal(
        *(words[concat_ranges(side, min_sizes)] for side in starts)
    )
    suffix_matches = np.equal(
        *(words[concat_ranges(side, min_sizes)] for side in starts + sizes - min_sizes)
    )
    gains = lengths_to_bounds(
        prefix_matches.view(np.int8) - suffix_matches.view(np.int8)
    )
    max_gains = np.maximum.reduceat(gains[1:], bounds[:-1]) - gains[bounds[:-1]]
    return segment_sums(suffix_matches, bounds) + np.maximum(max_gains, 0)


def _count_common_words(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each pair's multiset intersection size. Collisions in the upper 32 hash bits can inflate the count."""
    pair_keys = np.arange(starts.shape[1], dtype=np.uint64) << 33
    side_keys = [
        np.repeat(pair_keys | n, sizes[n])
        | words[concat_ranges(starts[n], sizes[n])] >> 32 << 1
        for n in (0, 1)
    ]
    keys = np.sort(np.concatenate(side_keys))
    runs = run_bounds(keys >> 1)
    right_counts = segment_sums((keys & 1).view(np.int64), runs)
    return segment_sums(
        np.minimum(right_counts, np.diff(runs) - right_counts),
        np.searchsorted(runs, lengths_to_bounds(sizes.sum(axis=0))),
    )


def is_similar(
    first: list[Hashable], second: list[Hashable], similarity: float
) -> bool:
    """Return whether ``1 - edit_distance / max(len(first), len(second))`` is at least ``similarity``."""
    max_edits = int(max(len(first), len(second)) * (1 - similarity) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    for _ in ("from the start", "from the end"):
        n_equal = sum(takewhile(bool, map(eq, first, second)))
        first = first[n_equal:][::-1]
        second = second[n_equal:][::-1]
    return (
        max(len(first), len(second)) <= max_edits
        or edit_distance(first, second) <= max_edits
    )


def edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], block_size: int = 8192
) -> int:
    """Compute the bit-parallel edit distance (Myers, 1999), ``block_size`` DP rows at a time to bound memory."""
    # Difference between each cell of the last completed row and its left neighbour: -1, 0 or 1.
    deltas = [1] * len(second)
    for start in range(0, len(first), block_size):
        rows = first[start : start + block_size]
        match_masks = defaultdict(int)
        for row, word in enumerate(rows):
            match_masks[word] |= 1 << row
        last_row = len(rows) - 1
        row_mask = (1 << len(rows)) - 1
        vert_pos, vert_neg = row_mask, 0
        for column, word in enumerate(second):
            delta = deltas[column]
            matches = match_masks.get(word, 0) | (delta < 0)
            diag_zero = (
                ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            deltas[column] = (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
            horiz_pos = horiz_pos << 1 | (delta > 0)
            horiz_neg = horiz_neg << 1 | (delta < 0)
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & row_mask
            vert_neg = horiz_pos & diag_zero & row_mask
    return len(first) + sum(deltas)
