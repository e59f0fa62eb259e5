"""Represent the words and characters of a text batch as NumPy arrays, avoiding a Python object per element."""

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnlake.llm.arrays import sizes_to_offsets


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """A batch of split texts. Word i is `data[starts[i]:ends[i]]`, and text t spans words `bounds[t]:bounds[t + 1]`.

    `data` holds the UTF-8 texts, each followed by a newline, and `text_bounds` holds their byte offsets.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words as (vocabulary, indices), so each distinct word is processed only once."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, index = self.distinct()
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[index]

    def continues_character(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes in `data`."""
        return np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80


def split_words(texts: pa.Array, byte_class: bytes = NOT_SPACE) -> Words:
    """Split texts into words: maximal runs of bytes in `byte_class`, which must exclude the newline."""
    data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    in_word = np.frombuffer(data.translate(byte_class), bool)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of `words` and the offsets of each word."""
    joined = "".join(words.to_numpy(zero_copy_only=False).tolist())
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def map_characters(func: Callable[[str], int], code_points: np.ndarray) -> np.ndarray:
    """Map `func` over the characters in `code_points`, calling it once per distinct character."""
    is_present = np.zeros(sys.maxunicode + 1, bool)
    is_present[code_points] = True
    distinct_code_points = np.flatnonzero(is_present)
    lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint32)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup[code_points]


def _lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def extract_letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_code_points`, but keep only letters, lowercase them, and pad each word with a zero on both sides."""
    code_points, word_offsets = to_code_points(words)
    lowered = map_characters(_lowercase_code_point, code_points)
    offsets = sizes_to_offsets(lowered > 0)[word_offsets]
    return np.insert(
        lowered[lowered > 0], np.repeat(offsets, 2)[1:-1], 0
    ), offsets + 2 * np.arange(len(offsets))
