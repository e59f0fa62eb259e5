import itertools
import random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm import crf
from txnlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from txnlake.llm.training import collect_texts, sample_by_label

# Syllables for three synthetic languages. "no" is shared by all three.
SYLLABLES = {
    "aa": "ba de ki lo mu no",
    "bb": "schü ach ung ei pf no",
    "cc": "жи да ко ну но no",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def path_scores(scores, start_mask, transitions):
    paths = np.array(
        list(itertools.product(range(len(transitions)), repeat=len(scores)))
    )
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]] * ~start_mask[1:]
    return paths, scores[np.arange(len(scores)), paths].sum(
        axis=1
    ) + transition_scores.sum(axis=1)


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(6, 3)),
        np.array([1, 0, 0, 1, 1, 0], bool),
        rng.normal(size=(3, 3)),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES, "aa", "aa"] * 15)
    ]
    rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (None, None, "aa"),
        (100, "42", "dd"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_marginals_match_sum_over_all_paths(chain):
    scores, start_mask, transitions = chain
    paths, totals = path_scores(*chain)
    expected = [
        np.bincount(labels, np.exp(totals)) / np.exp(totals).sum() for labels in paths.T
    ]
    assert np.allclose(
        crf.compute_marginals(
            crf.scores_to_potentials(scores), start_mask, transitions
        ),
        expected,
    )


def test_evidence_propagates_across_long_sequences():
    scores = np.zeros((1000, 2))
    scores[0, 0], self_transition_prob = 30, 1 / (1 + np.exp(-8))
    result = crf.compute_marginals(
        crf.scores_to_potentials(scores), np.arange(1000) == 0, 8 * np.eye(2)
    )
    assert np.allclose(
        result[:, 0],
        0.5 + 0.5 * (2 * self_transition_prob - 1) ** np.arange(1000),
        atol=1e-5,
    )


def test_gradients_match_finite_differences(chain):
    scores, start_mask, transitions = chain

    def log_likelihood(scores, transitions):
        totals = path_scores(scores, start_mask, transitions)[1]
        return totals[200] - np.logaddexp.reduce(totals)

    score_grad, transition_grad = crf.compute_gradients(
        scores, start_mask, transitions, path_scores(*chain)[0][200]
    )
    perturbations = [
        np.random.default_rng(1).normal(size=values.shape) * 1e-6
        for values in (scores, transitions)
    ]
    delta = log_likelihood(
        scores + perturbations[0], transitions + perturbations[1]
    ) - log_likelihood(scores, transitions)
    assert delta == pytest.approx(
        (score_grad * perturbations[0]).sum()
        + (transition_grad * perturbations[1]).sum(),
        rel=1e-3,
    )


def test_detects_language_switch_and_resolves_ambiguous_words_from_context(
    spark, model
):
    first = "Schüach no eiung pfei ungach no achpf eischü."
    second = "(жида no конуда нуко)"
    row = identify_languages(table(spark, [(1, f"{first} 12 {second}")]), model).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == [("bb", first), ("cc", second)]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(8 / 12, abs=0.02))


def test_predicts_language_only_for_edge_case_rows_with_letters(spark, model):
    assert model.languages == list(SYLLABLES)
    result = identify_languages(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_filter_keeps_documents_with_allowed_majority_language(spark, model):
    texts = [
        "bade kilo",
        "achung eipf",
        "bade kilo mulo achung eipf schüei жида коно нуда",
        "123",
        None,
    ]
    docs = with_conflicting_columns(table(spark, list(enumerate(texts))))
    assert filter_by_language(docs, model).columns == docs.columns
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model, ["bb"]), "doc_id") == [
        (1,)
    ]


def test_sampling_respects_row_and_size_limits(spark):
    texts = [("a", f"{n:010}") for n in range(100)] + [("b", "short"), ("b", "x" * 99)]
    df = table(spark, texts, "label string, text string")
    sample_df = sample_by_label(df, {"a": 20, "b": 20})
    assert sample_df.count() == 22
    assert collect_texts(sample_df, 55)["label"].to_pylist() == ["a"] * 5 + ["b"]


def test_language_is_undetermined_without_training_labels(spark, model):
    assert fit_language_model(table(spark, [], LABELLED_SCHEMA)) is None
    assert collect_sorted_rows(
        identify_languages(table(spark, [(1, "bade")]), None), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_languages(table(spark, []), model).collect() == []
