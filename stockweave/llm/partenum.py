"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Two similarly sized sets that meet a Jaccard threshold have a small Hamming distance. The element
domain is partitioned into groups, and each group into parts. A signature hashes a set's elements in
all but ``omitted`` parts of one group, with one signature per combination of parts. There are enough
groups that at least one contains at most ``omitted`` differences, so the two sets are guaranteed to
share the signature that omits those differences.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from stockweave.llm.arrays import lengths_to_bounds, concat_ranges, hash_integers

_BAND_GROWTH = Fraction(3, 2)
# Use more groups than needed for one shared signature, so that each set can drop its most frequent signatures.
_GROUP_SURPLUS_FACTOR = Fraction(4, 3)


class PartEnum:
    """Signature generator for a given Jaccard similarity threshold.

    Set sizes are bucketed into bands, each with its own groups. A pair is matched in the smaller set's
    band, so each set emits signatures for its own band and that of its smallest possible match, which
    is at most one band lower. A signature's lowest bit (its side) is the parity of its band.
    """

    def __init__(self, threshold: Fraction, parts: int = 3, omitted: int = 1):
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        self._common = threshold.numerator
        self._union = threshold.denominator
        self._parts = parts
        self._choices = list(combinations(range(parts), parts - omitted))
        self._surviving = np.array(
            [
                math.comb(parts - n_differing, parts - omitted)
                for n_differing in range(parts + 1)
            ]
        )

        band_starts = [1]
        while band_starts[-1] < 2**31:
            band_starts.append(
                math.ceil(band_starts[-1] * max(_BAND_GROWTH, 1 / threshold))
            )
        self._band_tops = np.array(band_starts[1:]) - 1
        max_distances = self._most_differences(
            self._band_tops, self._largest_partner(self._band_tops)
        )
        self._n_groups = np.array(
            [
                math.ceil(_GROUP_SURPLUS_FACTOR * (n + 1) / (omitted + 1))
                for n in max_distances.tolist()
            ]
        )

    def sign(
        self, elements: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute signatures for sets of 64-bit hashes, returning the set index and value of each signature."""
        sizes = np.diff(bounds)
        set_ids, bands = self._memberships(sizes)
        sizes = sizes[set_ids]
        n_groups = self._n_groups[bands]
        members = elements[concat_ranges(bounds[set_ids], sizes)]

        part_offsets = lengths_to_bounds(n_groups * self._parts)
        part_ids = (members >> 34).view(np.int64) * np.repeat(
            n_groups * self._parts, sizes
        ) >> 30
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_hashes, part_ids + np.repeat(part_offsets[:-1], sizes), members)
        part_hashes = part_hashes.reshape(-1, self._parts).T

        group_bands = np.repeat(bands, n_groups).astype(np.uint64)
        group_keys = hash_integers(group_bands) + concat_ranges(0, n_groups).astype(
            np.uint64
        )
        signatures = [
            sum(
                (part_hashes[part] for part in combination),
                hash_integers(group_keys, seed),
            )
            << 1
            | group_bands & 1
            for seed, combination in enumerate(self._choices)
        ]
        return (
            np.repeat(set_ids, n_groups * len(self._choices)),
            np.stack(signatures, axis=1).ravel(),
        )

    def n_signatures(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of signatures for each set size."""
        set_ids, bands = self._memberships(sizes)
        return np.bincount(set_ids, self._n_groups[bands], len(sizes)).astype(
            np.int64
        ) * len(self._choices)

    def n_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures shared with a matching set, by side (row) and set size (column)."""
        set_ids, bands = self._memberships(sizes)
        size = sizes[set_ids]
        band_max = self._band_tops[bands]
        n_groups = self._n_groups[bands]
        max_distances = self._most_differences(
            size, np.where(size > band_max, band_max, self._largest_partner(size))
        )
        # In the worst case, the differences are spread evenly across the groups.
        diffs_per_group, remainder = np.divmod(max_distances, n_groups)
        min_shared = np.zeros((2, len(sizes)), np.int64)
        min_shared[bands & 1, set_ids] = (n_groups - remainder) * self._surviving[
            diffs_per_group
        ] + remainder * self._surviving[diffs_per_group + 1]
        return min_shared

    def _memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and bands, with one entry per band a set emits signatures for."""
        min_match_sizes = -(-sizes * self._common // self._union)
        bands = np.searchsorted(
            self._band_tops, np.stack([sizes, min_match_sizes], axis=1)
        )
        set_ids, band_columns = np.nonzero(
            np.stack([sizes > 0, bands[:, 0] != bands[:, 1]], axis=1)
        )
        return set_ids, bands[set_ids, band_columns]

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._union // self._common

    def _most_differences(
        self, sizes: np.ndarray, match_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            (sizes + match_sizes)
            * (self._union - self._common)
            // (self._union + self._common)
        )
