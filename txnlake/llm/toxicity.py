"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel and Nyström landmarks.

The kernel of two sentences is the sum of `string_kernel` over all pairs of their distinct words, and the landmarks
are one-word sentences. A text is scored by its most toxic sentences. The model is robust to obfuscation: symbols
inside a word are ignored, spaced-out letters are merged into one word, and the kernel tolerates inserted letters.

A labelled text may contain one or more sentences. All sentences of a clean text are labelled clean. In a toxic text,
sentences containing a word indicative of toxicity are labelled toxic, falling back to the most similar sentence.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from txnlake.llm.corpus import with_struct_fields
from txnlake.llm.sentences import Sentences
from txnlake.llm.string_kernel import LandmarkIndex
from txnlake.llm.tasks import apply_text_udf
from txnlake.llm.training import collect_texts, sample_by_label

# Per-class limits on the training sample: number of labelled documents and bytes of text.
MAX_TOXIC_DOCUMENTS = 1_500
MAX_CLEAN_DOCUMENTS = 3_000
SAMPLE_BYTES = 10 << 20
NUM_LANDMARKS = 256

_STEM_LENGTH = 5
_SHINGLE_SIZE = 5
_MINING_PASSES = 2
_MINED_SENTENCES_PER_TEXT = 8
_SENTENCES_PER_BLOCK = 512
_MARGIN_COST = 1.0
_CORROBORATION_WEIGHTS = (0.0, 0.25, 0.5)
# Each worker caches per-word margin contributions, and clears the cache once the words exceed this total length.
_MAX_CACHED_LETTERS = 4_000_000


@dataclass
class ToxicityModel:
    """A fitted SVM. A sentence's margin is `bias` plus the dot product of its landmark kernel values and `weights`."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    corroboration: float = 0.0
    slope: float = 1.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)
    _known_letters: int = field(default=0, repr=False)

    def _contributions(self, forms: np.ndarray) -> np.ndarray:
        if self._known_letters > _MAX_CACHED_LETTERS:
            self._known, self._known_letters = {}, 0
        misses = [form for form in forms if form not in self._known]
        values = (
            value
            for block in self.landmarks.kernel_blocks(misses)
            for value in (block @ self.weights).tolist()
        )
        self._known.update(zip(misses, values))
        self._known_letters += sum(map(len, misses))
        return np.fromiter(map(self._known.get, forms), float, len(forms))

    def sentence_margins(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's signed margin, which is positive on the toxic side of the decision boundary."""
        return sentences.sums(self._contributions(sentences.forms)) + self.bias

    def margins(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        """Return each text's highest sentence margin, interpolated towards the second highest by `corroboration`.

        A text with no sentences is scored as an empty sentence.
        """
        sentence_margins = self.sentence_margins(sentences)
        offsets = run_offsets(sentences.text)
        ranked = sentence_margins[np.lexsort((-sentence_margins, sentences.text))]
        highest = ranked[offsets[:-1]]
        second = ranked[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        margins = np.full(num_texts, self.bias)
        margins[sentences.text[offsets[:-1]]] = highest + self.corroboration * (
            second - highest
        )
        return margins

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where 0.5 is the decision boundary."""
        return _logistic(self.slope * self.margins(Sentences.of(texts), len(texts)))


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio for a term occurring in toxic texts more often than `base_rate` predicts."""
    rate = np.clip(n_toxic / (n_toxic + n_clean), base_rate, 1 - 1e-9)
    return n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _choose_landmarks(
    sentences: Sentences, toxic: np.ndarray, count: int
) -> tuple[LandmarkIndex, np.ndarray]:
    """Select the words most indicative of toxicity, plus the most similar words from clean texts, as landmarks.

    Also returns each word form's kernel similarity to its nearest indicative word.
    """
    forms = sentences.forms
    word_idx, text_idx = distinct_pairs(
        sentences.index,
        np.repeat(sentences.text.astype(np.int32), np.diff(sentences.bounds)),
    )
    n_toxic = np.bincount(word_idx, toxic[text_idx])
    n_clean = np.bincount(word_idx, ~toxic[text_idx])
    word_llr = _log_likelihood_ratio(n_toxic, n_clean, toxic.mean())
    # Each inflection of an insult is rare in a small sample, so pool the counts by stem. Inflections within
    # one text are not independent, so stems are tested against a much higher base rate.
    stem_idx, stems = pd.factorize(
        np.array([form[:_STEM_LENGTH] for form in forms], object)
    )
    stem_llr = _log_likelihood_ratio(
        np.bincount(stem_idx, n_toxic),
        np.bincount(stem_idx, n_clean),
        math.sqrt(toxic.mean()),
    )
    has_toxic_stem = (stem_llr >= math.log(len(stems)))[stem_idx] & (n_clean == 0)
    significant = np.flatnonzero(
        (word_llr >= min(math.log(len(forms)), word_llr.max())) | has_toxic_stem
    )
    positives = significant[
        np.argsort(-word_llr[significant], kind="stable")[: math.ceil(count * 2 / 3)]
    ]

    similarity = np.concatenate(
        [
            block.max(axis=1)
            for block in LandmarkIndex(forms[positives]).kernel_blocks(forms)
        ]
    )
    risk = similarity * np.log1p(np.log1p(n_clean))
    hard_negatives = np.setdiff1d(
        np.argsort(-risk, kind="stable"), positives, assume_unique=True
    )[: count - len(positives)]
    return LandmarkIndex(forms[np.concatenate([positives, hard_negatives])]), similarity


def _top_k_mask(sentences: Sentences, values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` sentences with the highest values in each text."""
    mask = np.empty(len(values), bool)
    mask[np.lexsort((-values, sentences.text))] = (
        concat_ranges(0, np.diff(run_offsets(sentences.text))) < k
    )
    return mask


def _nystrom_features(
    sentences: Sentences,
    sentence_idx: np.ndarray,
    landmarks: LandmarkIndex,
    projection: np.ndarray,
):
    """Compute Nyström features for the selected sentences, with a trailing column of ones for the bias."""
    features = np.ones((len(sentence_idx), projection.shape[1] + 1), np.float32)
    for start in range(0, len(sentence_idx), _SENTENCES_PER_BLOCK):
        block = sentence_idx[start : start + _SENTENCES_PER_BLOCK]
        sizes = sentences.bounds[block + 1] - sentences.bounds[block]
        codes, form_idx = pd.factorize(
            sentences.index[concat_ranges(sentences.bounds[block], sizes)]
        )
        counts = np.zeros((len(block), len(form_idx)), np.float32)
        np.add.at(counts, (parent_indices(sizes_to_offsets(sizes)), codes), 1)
        features[start : start + len(block), :-1] = (
            counts @ landmarks.kernel(sentences.forms[form_idx]) @ projection
        )
    return features


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = _MARGIN_COST
) -> np.ndarray:
    """Return the weights that minimize half their squared norm plus `cost` times the squared hinge loss.

    Uses Newton's method in the primal (Chapelle, 2007): each step solves for the current support vectors.
    """

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights.astype(features.dtype)))

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(hinge_loss(weights), dtype=float).sum()
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = hinge_loss(weights) > 0
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / (
            2 * cost
        )
        step = (
            np.linalg.solve(
                hessian, labels[is_support].astype(features.dtype) @ support_vectors
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-5):
            return next_weights
        weights = next_weights


def _fit_platt_slope(margins: np.ndarray, toxic: np.ndarray) -> float:
    """Fit Platt scaling without an intercept, so that the SVM's decision boundary is unchanged."""
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    return min(
        np.geomspace(0.25, 32, 50),
        key=lambda a: (np.logaddexp(0, a * margins) - targets * a * margins).sum(),
    )


def _obfuscate_words(words: np.ndarray) -> list[str]:
    """Insert a noise character mid-word. Used as toxic examples, these set the SVM's tolerance to obfuscation."""
    return [f"{word[: len(word) // 2]}?{word[len(word) // 2 :]}" for word in words]


def _drop_near_duplicates(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return the indices of the texts to train on, deduplicated by label and a MinHash of their word shingles.

    Near-duplicates of a toxic text, which likely share that hash, would make all its rare words look indicative.
    """

    def min_hash(text: str) -> int:
        words = text.encode().split()
        starts = range(max(1, len(words) - _SHINGLE_SIZE + 1))
        return min(
            xxhash.xxh64_intdigest(b" ".join(words[start : start + _SHINGLE_SIZE]))
            for start in starts
        )

    dedup_keys = zip(toxic.tolist(), (min_hash(text.as_py()) for text in texts))
    return np.array(
        sorted({key: index for index, key in enumerate(dedup_keys)}.values()), int
    )


def _fit_kernel_svm(
    sentences: Sentences, toxic: np.ndarray, num_landmarks: int
) -> ToxicityModel:
    landmarks, word_similarity = _choose_landmarks(sentences, toxic, num_landmarks)
    projection = landmarks.nystroem_map()
    in_toxic_text = toxic[sentences.text]
    sentence_similarity = np.maximum.reduceat(
        word_similarity[sentences.index], sentences.bounds[:-1]
    )
    is_candidate = np.isclose(sentence_similarity, 1) | _top_k_mask(
        sentences, sentence_similarity, 1
    )
    obfuscated = (
        landmarks.kernel(
            _obfuscate_words(sentences.forms[np.isclose(word_similarity, 1)])
        )
        @ projection
    )
    features = np.pad(obfuscated, ((0, 0), (0, 1)), constant_values=1).astype(
        np.float32
    )
    train_idx = np.empty(0, int)
    labels = np.ones(len(features))
    # Hard negative mining: few clean sentences can be support vectors, so each pass adds the last model's top scorers.
    for _ in range(_MINING_PASSES):
        new_idx = np.setdiff1d(np.flatnonzero(is_candidate), train_idx)
        train_idx = np.append(train_idx, new_idx)
        labels = np.append(labels, np.where(in_toxic_text[new_idx], 1, -1))
        features = np.vstack(
            [features, _nystrom_features(sentences, new_idx, landmarks, projection)]
        )
        weights = fit_linear_svm(features, labels)
        model = ToxicityModel(
            landmarks, (projection @ weights[:-1]).astype(np.float32), weights[-1]
        )
        margins = model.sentence_margins(sentences)
        is_candidate = (
            ~in_toxic_text
            & (margins > -1)
            & _top_k_mask(sentences, margins, _MINED_SENTENCES_PER_TEXT)
        )
    return model


def _fit(texts: pa.Array, toxic: np.ndarray, num_landmarks: int) -> ToxicityModel:
    unique_idx = _drop_near_duplicates(texts, toxic)
    texts, toxic = texts.take(unique_idx), toxic[unique_idx]
    sentences = Sentences.of_many(texts)
    if toxic.all() or not toxic.any() or len(sentences.forms) == 0:
        return ToxicityModel(
            LandmarkIndex([""]),
            np.zeros(1),
            math.log((toxic.sum() + 1) / ((~toxic).sum() + 2)),
        )
    model = _fit_kernel_svm(sentences, toxic, num_landmarks)
    # Score by the top sentence alone, unless the labels show that a single flagged sentence is often a false positive.
    variants = (
        replace(model, corroboration=weight) for weight in _CORROBORATION_WEIGHTS
    )
    model = min(
        variants,
        key=lambda variant: (
            (variant.margins(sentences, len(texts)) >= 0) != toxic
        ).sum(),
    )
    slope = _fit_platt_slope(model.margins(sentences, len(texts)), toxic)
    return ToxicityModel(
        model.landmarks, model.weights, model.bias, model.corroboration, slope
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic_docs: int = MAX_TOXIC_DOCUMENTS,
    max_clean_docs: int = MAX_CLEAN_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit a model on the texts whose `doc_id` has a `toxic` value of 0 or 1 in `labels`. Other values are ignored.

    Sampling is deterministic and limited to `max_toxic_docs` and `max_clean_docs` ids, and to `sample_bytes` of
    distinct, untruncated texts per class. An id with both labels is treated as toxic. If either class has no
    texts, the model scores every text with the smoothed toxic rate, which is 1/3 when there are no labels.
    """
    labels_df = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).where(F.col("label").isin(0, 1))
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_df = sample_by_label(labels_df, {0: max_clean_docs, 1: max_toxic_docs})
    sample = collect_texts(
        docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id"),
        sample_bytes,
    )
    return _fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, num_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) columns without a shuffle.

    Scores depend only on the text. Text that is null or has no words is scored as an empty sentence, by the bias alone.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored = apply_text_udf(
        docs.sparkSession,
        "score double",
        lambda texts: {"score": model_bc.value.scores(texts)},
    )
    return with_struct_fields(docs, scored).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
