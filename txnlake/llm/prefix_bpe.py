"""Byte-pair encoding (BPE) of every prefix of a piece of text, using dynamic programming.

Dropping the last token of an encoding gives the encoding of a shorter prefix. Storing the last token of each
prefix is therefore enough to recover every encoding, and its token count is that of the shorter prefix plus one.

The last token starts as the newly appended byte. Until it merges leftwards, the preceding text is encoded
independently, so its left neighbour moves up the right spine of the merge tree of that text's last token.
It merges with the first neighbour whose rule applies before that neighbour's own merge, and the process repeats.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from txnlake.llm.arrays import sizes_to_offsets

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
# With fewer unfinished pieces than this, a step is faster in plain Python than in numpy.
_FEW_PIECES = 24


def _byte_symbols() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary. Printable non-space bytes map to themselves."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class PrefixTable:
    """The `last` token and the token `count` of the prefix ending at each byte.

    Row 0 applies if the piece continues. Row 1 applies if it ends there, so the byte has the end-of-word suffix.
    """

    last: np.ndarray
    count: np.ndarray


class MergeRules:
    """The merge rules of a byte-level BPE vocabulary with an end-of-word suffix."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word_suffix: str,
    ):
        symbols = _byte_symbols()
        self._byte_tokens = np.array(
            [
                [vocabulary[symbol + suffix] for symbol in symbols]
                for suffix in ("", end_of_word_suffix)
            ]
        )
        left, right, merged = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges]
        ).T
        self._size = max(vocabulary.values()) + 1
        self._pairs = pd.Index(left * self._size + right)
        self._made = merged
        self._rank, self._right, self._length = np.full(
            (3, self._size), _NONE, np.int32
        )
        self._rank[merged], self._right[merged] = np.arange(len(merged)), right
        self._length[list(vocabulary.values())] = [
            len(token.removesuffix(end_of_word_suffix)) for token in vocabulary
        ]
        if (
            len(set(merged)) < len(merged)
            or (
                np.maximum(self._rank[left], self._rank[right]) >= self._rank[merged]
            ).any()
        ):
            raise ValueError(
                "each token must come from one merge, listed after those that make its parts"
            )

    def _absorbed(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the result of merging each token leftwards into text ending in `prev_tokens`, or `_NONE`."""
        merged = np.full(len(tokens), _NONE)
        indices = np.arange(len(tokens))
        rank_limit = np.full(len(tokens), _NO_MERGE_RANK)
        while len(indices):
            rank = self._pairs.get_indexer(
                prev_tokens.astype(np.int64) * self._size + tokens
            )
            can_merge = (rank != _NONE) & (rank < rank_limit)
            merged[indices[can_merge]] = self._made[rank[can_merge]]
            rank_limit = self._rank[prev_tokens]
            active = np.flatnonzero(rank_limit > self._rank[tokens])
            indices = indices[active]
            rank_limit = rank_limit[active]
            prev_tokens = self._right[prev_tokens[active]]
            tokens = tokens[active]
        return merged

    def _last_tokens(
        self,
        table: PrefixTable,
        tokens: np.ndarray,
        positions: np.ndarray,
        prefix_len: int,
    ) -> np.ndarray:
        active = np.arange(len(tokens) if prefix_len > 1 else 0)
        while len(active):
            merged = self._absorbed(
                table.last[0, positions[active] - self._length[tokens[active]]],
                tokens[active],
            )
            active = active[merged != _NONE]
            merged = merged[merged != _NONE]
            tokens[active] = merged
            active = active[self._length[merged] < prefix_len]
        return tokens

    def _finish(
        self,
        table: PrefixTable,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        prefix_len: int,
    ) -> None:
        """Apply the recurrence byte by byte in plain Python, for the few pieces longer than `prefix_len` bytes."""
        rank, right, length = map(memoryview, (self._rank, self._right, self._length))
        last = memoryview(table.last)
        count = memoryview(table.count)
        merge_cache = {}

        def merge_left(prev_token: int, token: int) -> int:
            merged, rank_limit = _NONE, _NO_MERGE_RANK
            while rank_limit > rank[token]:
                pair = prev_token * self._size + token
                if (
                    pair in self._pairs
                    and (merge_rank := self._pairs.get_loc(pair)) < rank_limit
                ):
                    merged = int(self._made[merge_rank])
                rank_limit = rank[prev_token]
                prev_token = right[prev_token]
            return merged

        for start, end in zip(starts.tolist(), ends.tolist()):
            for row in (0, 1):
                for pos, token in enumerate(
                    memoryview(self._byte_tokens[row, data[start + prefix_len : end]]),
                    start + prefix_len,
                ):
                    while (prev_pos := pos - length[token]) >= start:
                        pair = last[0, prev_pos], token
                        if pair not in merge_cache:
                            merge_cache[pair] = merge_left(*pair)
                        if merge_cache[pair] == _NONE:
                            break
                        token = merge_cache[pair]
                    last[row, pos], count[row, pos] = token, 1 + (
                        count[0, prev_pos] if prev_pos >= start else 0
                    )

    def prefix_table(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> PrefixTable:
        """Encode all prefixes of the pieces `data[start:end]`. Shared prefixes are encoded once."""
        table = PrefixTable(*np.zeros((2, 2, len(data)), np.int32))
        prefix_ids = np.zeros(len(starts), np.int64)
        prefix_len = 0
        while len(starts) >= _FEW_PIECES:
            positions = starts + prefix_len
            prefix_len = prefix_len + 1
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids * 256 + data[positions]
            )
            representative_positions = np.empty(len(unique_prefixes), np.int64)
            representative_positions[prefix_ids] = positions
            for row in (0, 1):
                tokens = self._last_tokens(
                    table,
                    self._byte_tokens[row, data[representative_positions]],
                    representative_positions,
                    prefix_len,
                )
                lengths = self._length[tokens]
                table.last[row, positions] = tokens[prefix_ids]
                table.count[row, positions] = (
                    1
                    + np.where(
                        lengths < prefix_len,
                        table.count[0, representative_positions - lengths],
                        0,
                    )
                )[prefix_ids]
            unfinished = np.flatnonzero(ends > positions + 1)
            starts = starts[unfinished]
            ends = ends[unfinished]
            prefix_ids = prefix_ids[unfinished]
        if len(starts):
            self._finish(table, data, starts, ends, prefix_len)
        return table

    def tokens(
        self, table: PrefixTable, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack through the table and return the tokens of the complete pieces, with each piece's offsets."""
        offsets = sizes_to_offsets(table.count[1, ends - 1])
        tokens = np.empty(offsets[-1], np.uint32)
        output_starts = offsets[:-1]
        output_positions = offsets[1:] - 1
        positions = ends - 1
        row = 1
        while len(positions):
            tokens[output_positions] = last_tokens = table.last[row, positions]
            has_more = output_positions > output_starts
            output_starts = output_starts[has_more]
            output_positions = output_positions[has_more] - 1
            positions = (positions - self._length[last_tokens])[has_more]
            row = 0
        return tokens, offsets
