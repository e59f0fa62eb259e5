"""Compute token ids and per-prefix token counts that exactly match the `tokenizers` library.

Reads that library's JSON files for BPE with an end-of-word suffix: text is NFC-normalized and lowercased,
whitespace is dropped, and the rest is pre-tokenized into pieces whose boundaries no token crosses. Each distinct
word in a batch is encoded once, by `prefix_bpe`.
"""

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from txnlake.llm.arrays import sizes_to_offsets, concat_ranges
from txnlake.llm.prefix_bpe import MergeRules, PrefixTable
from txnlake.llm.words import NOT_SPACE, to_code_points, map_characters, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The required pre-tokenizer pattern: English contractions, letter runs, single digits and runs of other characters.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)


@dataclass(frozen=True)
class _EncodedWords:
    """A batch of BPE-encoded words. `*_ends` are byte offsets into `table`, and `*_bounds` group them by word."""

    table: PrefixTable
    piece_ends: np.ndarray
    piece_bounds: np.ndarray
    character_ends: np.ndarray
    character_bounds: np.ndarray

    def token_gains(self) -> np.ndarray:
        """Return the change in prefix token count at each character. A merge can make it negative."""
        counts = self.table.count[1]
        piece_totals = np.zeros(len(counts) + 1, np.int64)
        piece_totals[self.piece_ends] = counts[self.piece_ends - 1]
        return np.diff(
            (np.cumsum(piece_totals[:-1]) + counts)[self.character_ends - 1], prepend=0
        ).astype(np.int32)


def _is_supported(config: dict) -> bool:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    split_patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    flags = [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("normalized", "single_word")
    ]
    return (
        normalizers == ["NFC", "Replace", "Lowercase"]
        and split_patterns == [{"Regex": _SPLIT_PATTERN}, None]
        and bool(config["model"].get("end_of_word_suffix"))
        and not any(flags)
    )


class Tokenizer:
    """A BPE tokenizer loaded from `path`, which defaults to `DEFAULT_VOCABULARY` under `$TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None):
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        config = json.loads(content)
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends"
            )
        model = config["model"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._merges = MergeRules(model["vocab"], rules, model["end_of_word_suffix"])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use `tokenizers` to classify and normalize characters, since its Unicode version may differ from Python's.
        self._splitter = tokenizers.Tokenizer.from_str(content).pre_tokenizer
        self._composer = tokenizers.normalizers.NFC()
        self._lowerer = tokenizers.normalizers.Lowercase()

    def _kind(self, character: str) -> int:
        if not self._splitter.pre_tokenize_str(character):
            return _SPACE
        if len(self._splitter.pre_tokenize_str("a" + character)) == 1:
            return _LETTER
        return (
            _OTHER
            if len(self._splitter.pre_tokenize_str(character * 2)) == 1
            else _DIGIT
        )

    def _lower(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercased code points and per-character offsets, since each character maps to one or two."""
        lower = self._lowerer.normalize_str
        offsets = sizes_to_offsets(
            map_characters(lambda character: len(lower(character)), code_points)
        )
        lowered = np.empty(offsets[-1], np.uint32)
        lowered[offsets[1:] - 1] = map_characters(
            lambda character: ord(lower(character)[-1]), code_points
        )
        lowered[offsets[:-1]] = map_characters(
            lambda character: ord(lower(character)[0]), code_points
        )
        return lowered, offsets

    def _pieces(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each match of the pre-tokenizer pattern."""
        char_classes = map_characters(self._kind, code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == _DIGIT
        )
        is_boundary[word_offsets] = True
        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        remaining_chars = (
            word_offsets[np.searchsorted(word_offsets, apostrophes, "right")]
            - apostrophes
        )
        for contraction in _CONTRACTIONS:
            matches = apostrophes[remaining_chars >= len(contraction)]
            for offset, character in enumerate(contraction):
                matches = matches[code_points[matches + offset] == ord(character)]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )
        boundaries = np.flatnonzero(is_boundary)
        non_space = char_classes[boundaries[:-1]] != _SPACE
        return boundaries[:-1][non_space], boundaries[1:][non_space]

    def _encode_words(self, words: pa.Array) -> _EncodedWords:
        raw_code_points, char_offsets = to_code_points(words)
        code_points, lowered_offsets = self._lower(raw_code_points)
        word_offsets = lowered_offsets[char_offsets]
        starts, ends = self._pieces(code_points, word_offsets)
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        table = self._merges.prefix_table(
            data, byte_offsets[starts], byte_offsets[ends]
        )
        piece_offsets = np.searchsorted(starts, word_offsets)
        return _EncodedWords(
            table,
            byte_offsets[ends],
            piece_offsets,
            byte_offsets[lowered_offsets[1:]],
            char_offsets,
        )

    def _segments(self, text: str) -> list[tuple[str, str]]:
        """Split `text` into (NFC-normalized text, following special token) pairs. The last special token is empty."""
        parts = [*self._special.split(text), ""]
        normalize = self._composer.normalize_str
        normalized = (
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in parts[::2]
        )
        return list(zip(normalized, parts[1::2]))

    def composed(self, text: str) -> str:
        """Return the NFC-normalized text, which tokenizes identically. Most texts are already normalized."""
        return "".join(plain + special for plain, special in self._segments(text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Special tokens in the text are recognized, but none are added."""
        segments = [self._segments(text) for text in texts]
        words = split_words(
            pa.array(
                [plain for pairs in segments for plain, _ in pairs], pa.large_string()
            )
        )
        vocabulary, index = words.distinct()
        encoded = self._encode_words(vocabulary)
        tokens, token_offsets = self._merges.tokens(encoded.table, encoded.piece_ends)
        word_offsets = token_offsets[encoded.piece_bounds]
        sizes = np.diff(word_offsets)[index]
        ids = iter(
            np.split(
                tokens[concat_ranges(word_offsets[index], sizes)],
                sizes_to_offsets(sizes)[words.bounds[1:-1]],
            )
        )
        special_ids = {
            special: np.uint32([token]) for special, token in self._special_ids.items()
        } | {"": tokens[:0]}
        parts = (
            [part for _, special in pairs for part in (next(ids), special_ids[special])]
            for pairs in segments
        )
        return list(map(np.concatenate, parts))

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token count of every prefix of each NFC-normalized text, indexed by character length from 0."""
        segments = [self._segments(text) for text in texts]
        words = split_words(
            pa.array(
                ["".join(pair) for pairs in segments for pair in pairs],
                pa.large_string(),
            )
        )
        vocabulary, index = words.distinct()
        encoded = self._encode_words(vocabulary)
        deltas_by_word = pa.LargeListArray.from_arrays(
            encoded.character_bounds, encoded.token_gains()
        )
        in_word = np.frombuffer(words.data.translate(NOT_SPACE), bool)[
            ~words.continues_character()
        ]
        deltas = np.zeros(len(in_word), np.int32)
        deltas[in_word] = deltas_by_word.take(index).flatten().to_numpy()

        results, start = [], 0
        for pairs in segments:
            parts = [np.zeros(1, np.int32)]
            for plain, special in pairs:
                parts.append(part := deltas[start : start + len(plain) + len(special)])
                start += len(part) + 1
                # A partial special token counts as plain text; its last character collapses it into a single token.
                if special:
                    part[-1] += 1 - part[len(plain) :].sum()
            results.append(np.cumsum(np.concatenate(parts), dtype=np.int32))
        return results
