import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm import token_counts
from txnlake.llm.tokenizer import Tokenizer

# Fragments that exercise casing, Unicode composition, pre-tokenization and special tokens.
FRAGMENTS = [
    *"aesrtlvdm'' \n1.<|>!",
    *[
        "'re",
        "'ll",
        "the",
        "tion",
        "aaaa",
        "!!!!",
        "İ",
        "Σ",
        "É",
        "ß",
        "ǅ",
        "²",
        "日本",
        "😀",
        "\x00",
        "\x1c",
    ],
    *[
        "\u0301",
        "\u0338",
        "\u00a0",
        "\u0085",
        "\u2028",
        "\u200b",
        "\u1100",
        "\u1161",
        "\u212a",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


def assert_matches_reference_tokenizer(tokenizer, library_ids, texts):
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == list(
        map(library_ids, texts)
    )
    for text, counts in zip(
        map(tokenizer.composed, texts), tokenizer.prefix_counts(texts)
    ):
        assert counts.tolist() == [
            len(library_ids(text[:size])) for size in range(len(text) + 1)
        ], text


@settings(deadline=None, max_examples=150)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_token_ids_and_prefix_counts_match_reference(tokenizer, library_ids, texts):
    assert_matches_reference_tokenizer(tokenizer, library_ids, texts)


def test_large_batch_matches_per_text_encoding(tokenizer, library_ids):
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15))) for _ in range(1200)]
    texts += [
        generate_text(rng, 12, "th e a n in g tion s o r").replace(" ", "", 8)
        for _ in range(300)
    ]
    assert_matches_reference_tokenizer(
        tokenizer,
        library_ids,
        texts + [letter * size for letter in "ao-" for size in range(40)],
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_count_tokens_handles_edge_case_rows(spark, tokenizer, library_ids):
    rows = [*EDGE_CASE_ROWS, (10, "a " * 2048), (11, "a " * 2049)]
    result_df = token_counts.count_tokens(
        with_conflicting_columns(table(spark, rows)), tokenizer
    )
    reference_counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    expected = sorted([(*row, row[2] > 2048) for row in reference_counts], key=repr)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


def test_truncation_and_prefix_lookup_find_longest_prefix_within_budget(
    spark, tokenizer, library_ids
):
    texts = ["internationalisation is extraordinary", "", "to be"]
    docs_df = table(spark, list(enumerate(texts)))
    max_lengths = [
        max(size for size in range(len(text) + 1) if len(library_ids(text[:size])) <= 2)
        for text in texts
    ]
    assert collect_sorted_rows(
        token_counts.truncate(docs_df, tokenizer, 2), "doc_id", "text"
    ) == [(n, text[: max_lengths[n]]) for n, text in enumerate(texts)]
    prefix_tokens = F.col("prefix_tokens")
    result_df = token_counts.with_prefix_tokens(docs_df, tokenizer).withColumns(
        {
            "longest": token_counts.longest_prefix_within(prefix_tokens, 2),
            "cost": token_counts.prefix_token_count(prefix_tokens, 10),
        }
    )
    assert collect_sorted_rows(result_df, "doc_id", "longest", "cost") == [
        (n, max_lengths[n], len(library_ids(text[:10]))) for n, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert token_counts.count_tokens(table(spark, []), tokenizer).collect() == []
