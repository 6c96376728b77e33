"""Array idioms for the work inside a task.

Many short sequences are held as one flat array; sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PAIRS_PER_BATCH = 2**16


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer; different seeds give unrelated hashes."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_GAMMA) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Hashes as positions in a table of ``2 ** n_bits`` rows."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def lengths_to_bounds(lengths) -> np.ndarray:
    """The bounds of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of each pair, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_segment_start(bounds: np.ndarray) -> np.ndarray:
    """For each element, whether it opens its sequence."""
    first = np.zeros(bounds[-1] + 1, bool)
    first[bounds] = True
    return first[:-1]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence of numbers or rows; zero for an empty one."""
    totals = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        totals[filled] = np.add.reduceat(
            values[: bounds[-1]], bounds[filled], axis=0, dtype=totals.dtype
        )
    return totals


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, which is read eight bytes at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    lengths = ends - starts
    hashes = (
        hash_integers(eights[starts] & masks[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long = np.flatnonzero(lengths > 8)
    n_further = (lengths[long] - 1) // 8
    owner = np.repeat(long, n_further)
    offset = 8 * concat_ranges(1, n_further)
    further = (
        eights[starts[owner] + offset] & masks[np.minimum(lengths[owner] - offset, 8)]
    )
    hashes[long] += segment_sums(
        hash_integers(further ^ hash_integers(offset)), lengths_to_bounds(n_further)
    )
    return hashes


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of the nodes ``0 .. n_nodes - 1``, the smallest one that the given links connect it with."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return root


def label_components_by_predicate(
    ends: np.ndarray, are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """:func:`smallest_reachable` where node ``i`` may have links with the later ones before ``ends[i]``.

    ``are_linked`` is asked about near neighbours first, and not about pairs that earlier answers have connected.
    """
    root = np.arange(len(ends))
    nodes = np.arange(len(ends))
    gap = 1
    while len(nodes := nodes[nodes + gap < ends[nodes]]):
        n_gaps = min(gap, max(_PAIRS_PER_BATCH // len(nodes), 1))
        n_partners = np.minimum(ends[nodes] - nodes - gap, n_gaps)
        left = np.repeat(nodes, n_partners)
        right = concat_ranges(nodes + gap, n_partners)
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
        if (linked := are_linked(left, right)).any():
            root = label_components(len(ends), root[left[linked]], root[right[linked]])[
                root
            ]
        gap += n_gaps
    return root
