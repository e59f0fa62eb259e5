import random
import re

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from txnlake.llm.wu_manber import PatternTable

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 30)], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(PatternTable(patterns).search(symbols)).tolist())
        == expected
    )


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(0)
    patterns, symbols = (
        rng.integers(0, 5000, shape).astype(np.uint32)
        for shape in ((1000, 10), 100_000)
    )
    assert len(PatternTable(patterns).possible_ends(symbols)) < len(symbols) / 25


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 600])
def test_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(4)

    def make_text(max_words):
        return "".join(
            rng.choice("aAÉé") + rng.choice([" ", "_", ",\n"])
            for _ in range(rng.randint(6, max_words))
        )

    items = [(n, make_text(25)) for n in range(15)] + [
        (20, None),
        (21, "?!"),
        (None, "id at"),
        (22, "word " * 11),
    ]
    items += items[:2]
    rows = [
        (n, f"{make_text(30)} {rng.choice(items)[1]}"[: rng.randint(0, 120)])
        for n in range(10, 200)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(table(spark, rows))
    result = find_contamination(
        docs, table(spark, items, BENCHMARK_SCHEMA), shard_bytes=shard_bytes
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(rows, items)


def test_ngrams_do_not_cross_document_boundaries(spark):
    rows = [(1, "the secret"), (2, "answer is"), (3, "Secret: answer!")]
    docs = with_conflicting_columns(table(spark, rows)).coalesce(1)
    clean_df = drop_contaminated(
        docs, table(spark, [(1, "secret answer")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,)]


def test_handles_empty_benchmark_or_corpus(spark):
    assert drop_contaminated(
        table(spark, EDGE_CASE_ROWS), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
