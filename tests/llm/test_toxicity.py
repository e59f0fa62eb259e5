import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from txnlake.llm import string_kernel
from txnlake.llm.toxicity import fit_linear_svm, fit_toxicity_model, score_toxicity

# Mild insults inserted into synthetic text to create toxic examples.
INSULTS = ("nincompoop", "dimwit", "blockhead")
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left, right):
    def extract_features(word):
        weights, padded = Counter(), f"\0{word}\0"
        for positions in itertools.combinations(range(len(padded)), 3):
            if (
                skipped := positions[2] - positions[0] - 2
            ) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[pos] for pos in positions)] += (
                    string_kernel.DECAY**skipped
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    right_features = extract_features(right)
    return (
        sum(
            weight * right_features.get(key, 0)
            for key, weight in extract_features(left).items()
        )
        ** string_kernel.DEGREE
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(9), list(EDGE_CASE_ROWS)
    labels = [(1, 1), (2, 0), (4, None), (None, 1), (6, 0), (6, 0), (-1, 1)]
    for n in range(10, 310):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 6))]
        if n % 4 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        rows.append((n, ". ".join(sentences)))
        labels.append((n, int(n % 4 == 0)))
    return fit_toxicity_model(
        with_conflicting_columns(table(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_kernel_matches_brute_force_subsequence_sum():
    words = ["banana", "bandana", "a", "aaaaaaa", "süß", "nab", ""]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:5]] for word in words
    ]
    assert np.allclose(
        string_kernel.LandmarkIndex(words[:5]).kernel(words), expected, atol=1e-6
    )


def test_nystroem_features_reproduce_landmark_kernel_values():
    landmarks = string_kernel.LandmarkIndex(["banana", "bandana", "cabana", "banana"])
    mapping = landmarks.nystroem_map()
    values = landmarks.kernel(["bananas"])
    assert np.allclose(
        values @ mapping @ (landmarks.kernel(landmarks.words) @ mapping).T,
        values,
        atol=1e-5,
    )


def test_linear_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + 0.3 * rng.normal(size=300))
    weights = fit_linear_svm(features, labels, cost=1)
    assert np.allclose(
        weights,
        2 * (np.maximum(0, 1 - labels * (features @ weights)) * labels) @ features,
        atol=0.05,
    )


@pytest.mark.parametrize(
    "word",
    [*INSULTS, "DIMWIT!", "d.i.m.w.i.t", "d i m w i t", "blockkhead", "nincomxpoop"],
)
def test_detects_plain_and_obfuscated_insults_at_end_of_long_text(model, word):
    clean_text = generate_text(random.Random(word), 20_000)
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, f"{clean_text} {word}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    result = score_toxicity(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in result)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(5, 0), (6, 0)], 1 / 5), ([(5, 1), (6, 1)], 3 / 5)],
)
def test_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    constant_model = fit_toxicity_model(
        table(spark, EDGE_CASE_ROWS), table(spark, labels, LABELS_SCHEMA)
    )
    assert constant_model.scores(pa.array(["", "dimwit"])) == pytest.approx(
        [score, score]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(table(spark, []), model).collect() == []
