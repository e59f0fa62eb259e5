"""Split texts into sentences, each represented as a set of words normalised to lower-case letters."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from txnlake.llm.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    concat_ranges,
    run_offsets,
)
from txnlake.llm.tasks import batches
from txnlake.llm.words import Words, extract_letters, split_words

_SENTENCE_WORDS = 32
_SPACED_LETTERS = 4


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of at least `_SPACED_LETTERS` single characters, such as 'w o r d', into one word."""
    is_single_char = words.ends - words.starts == 1
    continues_run = np.zeros(len(words), bool)
    continues_run[1:] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.bounds[:-1][words.counts > 0]] = False
    run_ids = np.cumsum(~continues_run)
    continues_run &= np.bincount(run_ids)[run_ids] >= _SPACED_LETTERS
    starts = words.starts[~continues_run]
    ends = words.ends[~np.roll(continues_run, -1)]
    return replace(
        words,
        starts=starts,
        ends=ends,
        bounds=np.searchsorted(starts, words.text_bounds),
    )


@dataclass(frozen=True)
class Sentences:
    """The distinct words of each sentence, stored as an `index` into the lower-case vocabulary `forms`.

    `bounds` holds each sentence's offsets into `index`, and `text` holds the index of its source text.
    """

    forms: np.ndarray
    index: np.ndarray
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split `texts` into sentences at newlines, at terminal punctuation, or after `_SENTENCE_WORDS` words."""
        words = _join_spaced_letters(split_words(texts))
        vocabulary, index = words.distinct()
        normalized_words = (
            extract_letters(vocabulary)[0]
            .tobytes()
            .decode("utf-32-le")
            .split("\0")[1::2]
        )
        form_ids, forms = pd.factorize(np.array(normalized_words, object))
        data = np.frombuffer(words.data, np.uint8)
        is_sentence_end = np.isin(data[words.ends - 1], list(b".!?")) | (
            data[words.ends] == ord("\n")
        )
        boundaries = np.union1d(np.flatnonzero(is_sentence_end) + 1, words.bounds)
        is_sentence_start = concat_ranges(0, np.diff(boundaries)) % _SENTENCE_WORDS == 0
        text_ids = (
            np.searchsorted(words.bounds, np.flatnonzero(is_sentence_start), "right")
            - 1
        )
        sentence_ids, index = distinct_pairs(
            np.cumsum(is_sentence_start), form_ids[index]
        )
        return cls(forms, index.astype(np.int32), run_offsets(sentence_ids), text_ids)

    @classmethod
    def of_many(cls, texts: pa.Array) -> "Sentences":
        """Like `of`, but process `texts` in batches to limit working memory."""
        parts = {batch.start: cls.of(texts[batch]) for batch in batches(texts)}
        form_ids, forms = pd.factorize(
            np.concatenate([part.forms for part in parts.values()])
        )
        id_mappings = np.split(
            form_ids.astype(np.int32),
            np.cumsum([len(part.forms) for part in parts.values()]),
        )
        return cls(
            forms,
            np.concatenate(
                [
                    mapping[part.index]
                    for mapping, part in zip(id_mappings, parts.values())
                ]
            ),
            sizes_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts.values()])
            ),
            np.concatenate(
                [part.text + batch_start for batch_start, part in parts.items()]
            ),
        )

    def sums(self, form_values: np.ndarray) -> np.ndarray:
        """Sum `form_values` over the distinct words of each sentence."""
        return np.add.reduceat(form_values[self.index], self.bounds[:-1])
