"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Two words are similar if they share three-character subsequences, which need not be contiguous: each
skipped character only lowers the weight. This makes the kernel robust to insertions and deletions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from txnlake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Maximum number of characters a subsequence may skip. Each skip multiplies its weight by DECAY.
MAX_SKIPPED = 3
DECAY = 0.8
# The normalised kernel is raised to this power, so that many weak similarities do not add up to a strong one.
DEGREE = 2

_WORDS_PER_BLOCK = 1024
# Each occurrence is packed into a 64-bit integer for fast sorting: word index, subsequence hash, skip count.
_CODE_BITS, _SKIP_BITS = 50, 3
_HASH_MULTIPLIERS = np.uint64(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]
)


def _feature_vectors(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (word index, subsequence hash, weight). Words are padded with boundary markers."""
    code_points = np.frombuffer(
        "".join(f"\0{word}\0" for word in words).encode("utf-32-le"), np.uint32
    )
    word_ids = parent_indices(
        sizes_to_offsets([len(word) + 2 for word in words])
    ).astype(np.uint64)
    first_hash, middle_hash, last_hash = (
        code_points * multiplier for multiplier in _HASH_MULTIPLIERS
    )
    occurrences = []
    for span in range(2, MAX_SKIPPED + 3):
        positions = np.flatnonzero(word_ids[:-span] == word_ids[span:])
        outer_hash, word_and_skips = first_hash[positions] + last_hash[
            positions + span
        ], (word_ids[positions] << (_CODE_BITS + _SKIP_BITS)) | (span - 2)
        codes = (
            (outer_hash + middle_hash[positions + step]) >> (64 - _CODE_BITS)
            for step in range(1, span)
        )
        occurrences += [(code << _SKIP_BITS) | word_and_skips for code in codes]
    occurrences = np.sort(np.concatenate(occurrences))
    features = (occurrences >> _SKIP_BITS).view(np.int64)
    starts = run_offsets(features)[:-1]
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.add.reduceat(
        decays[occurrences.view(np.int64) & ((1 << _SKIP_BITS) - 1)], starts
    )
    word_ids = features[starts] >> _CODE_BITS
    feature_codes = features[starts] & ((1 << _CODE_BITS) - 1)
    return (
        word_ids,
        feature_codes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, for computing the kernel as one sparse product."""

    def __init__(self, words: Sequence[str]):
        if not 0 < len(words) <= _WORDS_PER_BLOCK:
            raise ValueError(
                f"there must be between 1 and {_WORDS_PER_BLOCK} landmarks"
            )
        self.words = list(words)
        landmark_ids, codes, weights = _feature_vectors(words)
        order = np.argsort(codes, kind="stable")
        self._bounds = run_offsets(codes[order])
        self._codes = pd.Index(codes[order][self._bounds[:-1]])
        self._landmark = landmark_ids[order]
        self._weights = weights[order]

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in consecutive row blocks."""
        for start in range(0, len(words), _WORDS_PER_BLOCK):
            block = words[start : start + _WORDS_PER_BLOCK]
            word_ids, codes, weights = _feature_vectors(block)
            code_indices = self._codes.get_indexer(codes)
            matched = np.flatnonzero(code_indices >= 0)
            posting_starts = self._bounds[code_indices[matched]]
            posting_sizes = self._bounds[code_indices[matched] + 1] - posting_starts
            word_entries = np.repeat(matched, posting_sizes)
            landmark_entries = concat_ranges(posting_starts, posting_sizes)
            flat_indices = (
                word_ids[word_entries] * len(self.words)
                + self._landmark[landmark_entries]
            )
            cosines = np.bincount(
                flat_indices,
                weights[word_entries] * self._weights[landmark_entries],
                len(block) * len(self.words),
            )
            yield cosines.astype(np.float32).reshape(len(block), -1) ** DEGREE

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the full kernel matrix between `words` and the landmarks. Intended for small inputs."""
        return np.vstack(
            [np.empty((0, len(self.words)), np.float32), *self.kernel_blocks(words)]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection from kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
