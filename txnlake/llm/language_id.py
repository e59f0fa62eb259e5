"""Word-level language identification for mixed-language texts, using a linear-chain CRF.

Each word's features are its character n-grams, prefixes, suffixes and lexicon membership. Transition
weights use the neighbouring words to resolve ambiguous ones. Labels are only available per document, so
training sequences are built by concatenating word segments from documents in different languages.
"""

import zlib
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm import crf
from txnlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from txnlake.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from txnlake.llm.tasks import apply_text_udf
from txnlake.llm.training import collect_texts, sample_by_label
from txnlake.llm.words import Words, extract_letters, split_words
from txnlake.scratch import store

UNDETERMINED = "und"
# Size limits for the training sample, split evenly across languages.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 6 << 20
# A document is kept if one language accounts for at least this fraction of its words.
MIN_SCORE = 0.5

_MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_LEXICON_MIN_COUNT = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TRAINING_STEPS = 80
_RUNS_PER_STEP = 800
_MEAN_RUN_WORDS = 8
_SWITCH_PROBABILITY = 0.25
_NEW_SEQUENCE_PROBABILITY = 0.3
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class _Features:
    """Hashed feature IDs for a batch of words.

    `ngrams` holds one ID per character position for each n-gram length, and `listed` holds each word's lexicon
    features. N-grams that include a word boundary act as prefixes or suffixes. ID 0 means no feature.
    """

    ngrams: list[np.ndarray]
    listed: np.ndarray
    bounds: np.ndarray

    @property
    def has_letter(self) -> np.ndarray:
        return np.diff(self.bounds) > 2

    def scores(self, weights: np.ndarray) -> np.ndarray:
        char_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.ngrams
        )
        return np.add.reduceat(char_scores, self.bounds[:-1]) + weights[
            self.listed
        ].sum(axis=1)

    def weight_gradient(self, score_grad: np.ndarray) -> np.ndarray:
        feature_ids = np.concatenate([*self.ngrams, *self.listed.T])
        word_indices = np.concatenate(
            [parent_indices(self.bounds)] * len(self.ngrams)
            + [np.arange(len(score_grad))] * 2
        )
        gradient = np.column_stack(
            [
                np.bincount(feature_ids, lang_grad[word_indices], 1 << _FEATURE_BITS)
                for lang_grad in score_grad.T
            ]
        )
        gradient[0] = 0
        return gradient.astype(np.float32)


def _normalise_words(words: pa.Array) -> np.ndarray:
    return pc.utf8_lower(pc.ascii_trim(words, "\"'()[].,:;!?")).to_numpy(
        zero_copy_only=False
    )


@dataclass
class LanguageModel:
    """A fitted CRF. Each `lexicon` word has two features: its identity and the set of languages it is listed for."""

    languages: list[str]
    lexicon: pd.Index
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> _Features:
        """Extract the n-gram and lexicon features of each word."""
        code_points, offsets = extract_letters(words)
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )
        hashes = np.ones(len(code_points), np.uint32)
        ngrams = []
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(code_points, 1 - length)
            ) * _HASH_MULTIPLIER
            ngrams.append(
                (hashes >> (32 - _FEATURE_BITS)) * (remaining_chars >= length)
            )
        return _Features(
            ngrams,
            self.lexicon_features[self.lexicon.get_indexer(_normalise_words(words))],
            offsets,
        )

    def label(self, texts: pa.Array) -> dict:
        """Predict each text's dominant language, the fraction of words in that language, and the language spans."""
        words = split_words(texts)
        vocabulary, vocab_ids = words.distinct()
        features = self.features(vocabulary)
        word_indices = np.flatnonzero(features.has_letter[vocab_ids])
        text_indices = parent_indices(words.bounds)[word_indices]
        potentials = crf.scores_to_potentials(features.scores(self.weights)).take(
            vocab_ids[word_indices], axis=0
        )
        marginals = crf.compute_marginals(
            potentials, np.diff(text_indices, prepend=-1) > 0, self.transitions
        )

        expected_counts = np.column_stack(
            [
                np.bincount(text_indices, lang_probs, len(texts))
                for lang_probs in marginals.T
            ]
        )
        totals = expected_counts.sum(axis=1)
        language_names = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": language_names.take(
                np.where(
                    totals > 0, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            "score": expected_counts.max(axis=1) / np.where(totals > 0, totals, 1),
            "lang_spans": _spans(
                words,
                word_indices,
                text_indices,
                marginals.argmax(axis=1),
                language_names,
            ),
        }


def _spans(
    words: Words,
    word_indices: np.ndarray,
    text_indices: np.ndarray,
    labels: np.ndarray,
    language_names: pa.Array,
) -> pa.Array:
    span_offsets = run_offsets(text_indices, labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    byte_offsets = np.stack(
        [
            words.text_bounds[text_indices[first]],
            words.starts[word_indices[first]],
            words.ends[word_indices[last]],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(words.continues_character()), byte_offsets
    )
    spans = to_struct_array(
        start=start - text_start,
        end=end - text_start,
        lang=language_names.take(labels[first]),
    )
    return to_list_array(text_indices[first], len(words.counts), spans)


def _init_model(
    languages: list[str],
    vocabulary: pa.Array,
    vocab_ids: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Create a model with zero weights and lexicons built from the labelled words."""
    form_ids, word_forms = pd.factorize(_normalise_words(vocabulary))
    pair_ids, counts = np.unique(
        form_ids[vocab_ids] * len(languages) + labels, return_counts=True
    )
    lexicon_form_ids, language_ids = np.divmod(
        pair_ids[counts >= _LEXICON_MIN_COUNT], len(languages)
    )
    offsets = run_offsets(lexicon_form_ids)
    lexicon = word_forms[lexicon_form_ids[offsets[:-1]]]
    feature_keys = [
        (word.encode(), language_ids[start:end].tobytes())
        for word, start, end in zip(lexicon, offsets, offsets[1:])
    ]
    feature_ids = [
        [zlib.crc32(key) >> (32 - _FEATURE_BITS) for key in pair]
        for pair in feature_keys
    ]
    return LanguageModel(
        languages,
        pd.Index(lexicon),
        np.array([*feature_ids, [0, 0]]),
        np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )


def _sample_mixed_sequences(
    language_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample mixed-language sequences. Return indices into the language-sorted words and a sequence-start mask."""
    run_starts_sequence = rng.random(_RUNS_PER_STEP) < _NEW_SEQUENCE_PROBABILITY
    run_starts_sequence[0] = True
    sampled_languages = rng.choice(
        np.flatnonzero(np.diff(language_offsets)), _RUNS_PER_STEP
    )
    language_ids = sampled_languages[
        np.cumsum(
            run_starts_sequence | (rng.random(_RUNS_PER_STEP) < _SWITCH_PROBABILITY)
        )
        - 1
    ]
    starts = rng.integers(
        language_offsets[language_ids], language_offsets[language_ids + 1]
    )
    sizes = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP),
        language_offsets[language_ids + 1] - starts,
    )
    is_start = np.zeros(sizes.sum(), bool)
    is_start[sizes_to_offsets(sizes)[:-1]] = run_starts_sequence
    return concat_ranges(starts, sizes), is_start


def _fit(sample: pa.Table) -> LanguageModel:
    """Maximise the likelihood of synthetic mixed-language sequences with AdaGrad. `sample` must be sorted by language."""
    text_labels, languages = pd.factorize(sample["label"].to_numpy())
    words = split_words(sample["text"].chunk(0))
    vocabulary, vocab_ids = words.distinct()
    labels = np.repeat(text_labels, words.counts)
    model = _init_model(languages.tolist(), vocabulary, vocab_ids, labels)
    has_letter = (np.diff(extract_letters(vocabulary)[1]) > 2)[vocab_ids]
    vocab_ids = vocab_ids[has_letter]
    labels = labels[has_letter]
    language_offsets = np.searchsorted(labels, np.arange(len(languages) + 1))

    rng = np.random.default_rng(0)
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(_TRAINING_STEPS):
        word_indices, is_start = _sample_mixed_sequences(language_offsets, rng)
        features = model.features(vocabulary.take(vocab_ids[word_indices]))
        score_grad, transition_grad = crf.compute_gradients(
            features.scores(model.weights),
            is_start,
            model.transitions,
            labels[word_indices],
        )
        weight_grad = features.weight_gradient(score_grad)
        weight_grad_sq_sum += weight_grad**2
        transition_grad_sq_sum += transition_grad**2
        model.weights += _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum)
        model.transitions += (
            _TRANSITION_LEARNING_RATE
            * transition_grad
            / np.sqrt(transition_grad_sq_sum)
        )
    return model


def fit_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel | None:
    """Fit a model on `text` and `lang`, or return None if no labelled row contains a letter.

    Training uses a deterministic sample of distinct, untruncated texts, limited to `sample_documents` texts
    and `sample_bytes` in total. The lexicons are part of the model and are built from the same sample.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    )
    examples = examples.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", F.xxhash64("text"))
    candidate_keys = store(examples.select("label", "draw"))
    languages = [
        row.label
        for row in candidate_keys.select("label")
        .distinct()
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    ]
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {_MAX_LANGUAGES} different values"
        )
    if not languages:
        return None
    sampled_keys = sample_by_label(
        candidate_keys,
        dict.fromkeys(languages, max(1, sample_documents // len(languages))),
    )
    sample = collect_texts(
        examples.join(F.broadcast(sampled_keys), ["label", "draw"], "semi"),
        sample_bytes // len(languages),
    )
    return _fit(sample) if len(sample) else None


def _prediction(docs: DataFrame, model: LanguageModel | None) -> Column:
    schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    if model is None:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{schema}>"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession, schema, lambda texts: broadcast_model.value.label(texts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` to every row, using only its text and without a shuffle.

    `lang_pred` is the language with the highest expected fraction of words (ties go to the first by name),
    and `score` is that fraction. Spans are zero-based, half-open character ranges of consecutive words with
    the same most likely language. If the text has no letters or `model` is None, the result is `und` with score 0.
    """
    return with_struct_fields(docs, _prediction(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` (default: all) with at least `min_score`. Adds no columns."""
    prediction_col = unique_column_name(docs, "prediction")
    languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_accepted = F.col(prediction_col)["lang_pred"].isin(languages) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _prediction(docs, model))
        .where(is_accepted)
        .drop(prediction_col)
    )
