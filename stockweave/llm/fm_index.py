"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with batched phrase queries."""

from __future__ import annotations

import numpy as np

from stockweave.llm.arrays import run_bounds


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.n_unset = len(bits) - int(counts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next wavelet matrix level, where symbols with an unset bit come first."""
        n_set = self.rank(positions)
        return np.where(bits, self.n_unset + n_set, positions - n_set)


class FmIndex:
    """Finds phrases in a sequence of positive integer ``symbols`` without storing the sequence.

    The Burrows-Wheeler transform is stored as a wavelet matrix (one bit vector per level), least
    significant bit first. Symbols are sorted after the last level, so one traversal gives a symbol's
    rank plus the number of smaller symbols. This is the LF mapping from a suffix to the preceding one.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._n_rows = len(text)
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        self._levels, bwt = [], text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count of each ``symbols[start:start + length]`` by backward search.

        Out-of-vocabulary symbols must be passed as 0.
        """
        rows = np.repeat([[0], [self._n_rows]], len(starts), axis=1)
        phrases = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            phrases = phrases[
                (lengths[phrases] > n_matched) & (rows[0, phrases] < rows[1, phrases])
            ]
            symbol = symbols[starts[phrases] + lengths[phrases] - 1 - n_matched]
            row_bounds = rows[:, phrases]
            for level, bits in enumerate(self._levels):
                row_bounds = bits.descend(row_bounds, symbol >> level & 1)
            rows[:, phrases] = row_bounds * (symbol > 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            n_steps = n_steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    rank = text.astype(np.int64)
    scale = max(len(text), int(text.max()) + 1)
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    n_compared = 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank[starts] * scale + rank.take(starts + n_compared, mode="clip")
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        rank[starts] = np.repeat(tied[bounds[:-1]], sizes)
        tied = tied.compress(np.repeat(sizes > 1, sizes))
        n_compared = 2 * n_compared
    return suffixes
