"""Multi-pattern search for fixed-length patterns over sequences of word IDs.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The original scan is
sequential, so it is vectorised here by splitting the text into segments whose cursors advance in lockstep.
"""

import numpy as np

from txnlake.llm.arrays import concat_ranges

_BLOCK_WORDS = 3
_SEGMENT_WORDS = 256
_SLOTS_PER_BLOCK = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash(symbols: np.ndarray, end_positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of `size` symbols ending at each of `end_positions`, inclusive."""
    hashes = np.zeros(len(end_positions), np.uint64)
    for offset in range(size):
        hashes = (hashes + symbols[end_positions - offset]) * _HASH_MULTIPLIER
    return hashes


class PatternTable:
    """Shift table and suffix buckets for `patterns`, a uint32 array with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._slot_bits = (num_patterns * _SLOTS_PER_BLOCK).bit_length()
        symbols = patterns.ravel()
        end_positions = np.arange(1, num_patterns + 1) * self.length - 1

        # A block ending `distance` symbols before the end of any pattern limits the shift to `distance`.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for distance in reversed(range(max_shift)):
            self._shifts[self._slot(symbols, end_positions - distance)] = distance

        keys = self._bucket_key(symbols, end_positions)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _slot(self, symbols: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        return _hash(symbols, end_positions, self._block) >> np.uint64(
            64 - self._slot_bits
        )

    def _bucket_key(self, symbols: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash, since many patterns can share a suffix."""
        prefix_hash = _hash(
            symbols, end_positions - self._block, self.length - self._block
        )
        return self._slot(symbols, end_positions) << np.uint64(
            32
        ) | prefix_hash >> np.uint64(32)

    def possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(symbols), _SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + _SEGMENT_WORDS, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, in no particular order."""
        ends = self.possible_ends(symbols)
        keys = self._bucket_key(symbols, ends)
        offsets = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - offsets
        starts = np.repeat(ends - self.length + 1, sizes)
        candidates = self._by_key[concat_ranges(offsets, sizes)]
        for position in range(self.length):
            is_match = symbols[starts + position] == self.patterns[candidates, position]
            starts = starts[is_match]
            candidates = candidates[is_match]
        return starts, candidates
