"""Indexes for finding repeated substrings: a suffix array, and a wavelet tree for range queries over it.

All query methods are vectorized over arrays of queries.
"""

import numpy as np

from reelwise.llm.words import lengths_to_offsets


class SuffixArray:
    """The sorted `order` of a sequence's suffixes, built by prefix doubling over the suffixes that are still tied.

    `ranks[k]` ranks the suffixes by their first 2**k symbols, so equal ranks mean equal prefixes, without hashing.
    The last level has no ties.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.arange(len(symbols))
        self.ranks = []
        rank = np.full(len(symbols) + 1, -1, np.int32)
        tied_positions = np.arange(len(symbols))
        keys = symbols
        while len(tied_positions):
            key_order = keys.argsort()
            suffixes = self.order[tied_positions[key_order]]
            keys = keys[key_order]
            self.order[tied_positions] = suffixes
            is_group_start = _group_start_mask(keys)
            rank = rank.copy()
            rank[suffixes] = np.maximum.accumulate(tied_positions * is_group_start[:-1])
            is_tied = ~(is_group_start[:-1] & is_group_start[1:])
            tied_positions = tied_positions[is_tied]
            suffixes = suffixes[is_tied]
            keys = (
                rank[suffixes].astype(np.int64) * len(rank)
                + rank[suffixes + 2 ** len(self.ranks)]
            )
            self.ranks.append(rank)

    def repeated(self, level: int) -> np.ndarray:
        """Return, in sorted order, the suffixes that share their first 2**`level` symbols with another suffix."""
        if level >= len(self.ranks):
            return self.order[:0]
        is_group_start = _group_start_mask(self.ranks[level][self.order])
        return self.order[~(is_group_start[:-1] & is_group_start[1:])]

    def common_after(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes starting at two distinct positions."""
        length = np.zeros(len(earlier), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            length += (rank[earlier + length] == rank[later + length]) * 2**level
        return length

    def common_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending just before two distinct positions."""
        length = np.zeros(len(earlier), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            candidate_length = length + 2**level
            is_match = rank.take(earlier - candidate_length, mode="clip") == rank.take(
                later - candidate_length, mode="clip"
            )
            length = np.where(
                is_match & (candidate_length <= earlier), candidate_length, length
            )
        return length


class WaveletTree:
    """A wavelet tree over integers in [0, `limit`), one bit per level, in the pointerless layout of Claude and Navarro (2012).

    Each column of `ranges` is a half-open interval [start, end) of positions.
    """

    def __init__(self, values: np.ndarray, limit: int):
        self.limit, self.levels = limit, []
        for bit in reversed(range(limit.bit_length())):
            is_zero = values & (1 << bit) == 0
            self.levels.append((bit, lengths_to_offsets(is_zero).astype(np.int32)))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return the smallest value in each range that is at least its lower bound, or `limit` if there is none."""
        n_smaller = self._count_below(ranges, lower_bounds.clip(max=self.limit))
        return np.where(
            n_smaller < ranges[1] - ranges[0],
            self._nth_smallest(ranges, n_smaller),
            self.limit,
        )

    def _count_below(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(bounds), np.int64)
        for bit, zeros_before in self.levels:
            left = zeros_before[ranges]
            goes_right = bounds & (1 << bit) != 0
            counts += (left[1] - left[0]) * goes_right
            ranges = np.where(goes_right, zeros_before[-1] + ranges - left, left)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, n: np.ndarray) -> np.ndarray:
        values = np.zeros(len(n), np.int64)
        for bit, zeros_before in self.levels:
            left = zeros_before[ranges]
            goes_right = n >= left[1] - left[0]
            values += goes_right * (1 << bit)
            n = n - (left[1] - left[0]) * goes_right
            ranges = np.where(goes_right, zeros_before[-1] + ranges - left, left)
        return values


def _group_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor, with a trailing True as an end sentinel."""
    is_group_start = np.ones(len(sorted_values) + 1, bool)
    is_group_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_group_start
