"""Multi-pattern matching for equal-length patterns (Wu and Manber 1994)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelwise.llm.words import HASH_MULTIPLIER, expand_ranges

MAX_BLOCK = 3
MAX_TABLE_BITS = 24
LANE_LENGTH = 128


class WuManber:
    """Wu-Manber matcher for patterns given as the rows of an integer matrix.

    A block is a few consecutive symbols. `shifts` maps the hash of a window's last block to how far the window can
    advance before that block could be part of a pattern. When the shift is zero, the same hash selects the bucket of
    candidate patterns. Buckets are sorted by prefix hash, so patterns sharing a suffix are found by binary search.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(MAX_BLOCK, (self.length + 2) // 3)
        self.table_bits = min(MAX_TABLE_BITS, (4 * patterns.size).bit_length())
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            2**self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self.in_buckets = keys.argsort().astype(np.int32)
        self.keys = keys[self.in_buckets]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        windows = sliding_window_view(symbols, self.length)
        candidate_starts = self._stops(symbols)
        keys = self._bucket_keys(windows[candidate_starts])
        lower, upper = (
            self.keys.searchsorted(keys, side) for side in ("left", "right")
        )
        starts = np.repeat(candidate_starts, upper - lower)
        pattern_indices = self.in_buckets[expand_ranges(lower, upper - lower)]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of zero-shift windows. The sequence is split into lanes scanned in lockstep."""
        last_blocks = sliding_window_view(
            symbols[self.length - self.block :], self.block
        )
        positions = np.arange(0, len(last_blocks), LANE_LENGTH)
        lane_ends = (positions + LANE_LENGTH).clip(max=len(last_blocks))
        candidate_starts = []
        while len(positions):
            shifts = self.shifts[self._slots(last_blocks[positions])]
            candidate_starts.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _row_hashes(blocks) >> (64 - self.table_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        return (
            self._slots(windows[:, -self.block :]) << 32
            | _row_hashes(windows[:, : -self.block]) >> 32
        )


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for symbols in rows.T:
        hashes = (hashes + symbols.astype(np.uint64)) * HASH_MULTIPLIER
    return hashes
