"""SimHash fingerprints (Charikar, 2002) of word sets, in 32-bit blocks."""

from __future__ import annotations

import numpy as np

from stockweave.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    hash_integers,
    segment_sums,
)

BLOCK_BYTES = 4

_SAMPLE_EIGHTHS = 3
_MIN_SAMPLE_BYTES = 24
# Votes are summed in four one-byte counters packed into an integer. Each overflows above this value.
_VOTES_PER_BYTE = 255


def compute_fingerprints(
    word_hashes: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, n_blocks: int
) -> np.ndarray:
    """Return a row of ``n_blocks`` blocks per set of ``word_hashes``; each bit is a majority vote over words.

    Each block uses a different 3/8 sample of the words. The bit flips caused by a changed word are then
    concentrated in some blocks and leave others intact, which matters for texts as short as a line.
    If the sampled words are too few or too short to distinguish sets, the block uses all words.
    """
    blocks = np.empty((len(bounds) - 1, n_blocks), np.uint32)
    for block in range(n_blocks):
        hashes = hash_integers(word_hashes, block)
        in_sample = hashes >> 61 < _SAMPLE_EIGHTHS
        is_used = in_sample | np.repeat(
            segment_sums(lengths * in_sample, bounds) < _MIN_SAMPLE_BYTES,
            np.diff(bounds),
        )
        indices = np.flatnonzero(is_used)
        blocks[:, block] = _compute_majority_bits(
            hashes[indices].astype(np.uint32), np.searchsorted(indices, bounds)
        )
    return blocks


def _compute_majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_hashes = np.diff(bounds)
    n_batches = -(-n_hashes // _VOTES_PER_BYTE)
    batch_bounds = np.append(
        np.repeat(bounds[:-1], n_batches)
        + _VOTES_PER_BYTE * concat_ranges(0, n_batches),
        bounds[-1],
    )
    bit_counts = np.stack(
        [
            segment_sums(hashes >> shift & 0x01010101, batch_bounds)
            for shift in range(8)
        ],
        axis=1,
    ).view(np.uint8)
    has_majority = (
        2 * segment_sums(bit_counts.astype(np.int64), lengths_to_bounds(n_batches))
        > n_hashes[:, None]
    )
    return np.packbits(has_majority, axis=1).view(np.uint32).ravel()
