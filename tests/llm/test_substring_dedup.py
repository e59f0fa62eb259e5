import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from txnlake.llm.packed_records import pack, unpack
from txnlake.llm.substring_dedup import dedup_substrings, difference_cover


def brute_force(rows, window_size):
    min_key_by_window = {}
    docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    for sort_key, _, words in docs:
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            min_key_by_window[window] = min(
                sort_key, min_key_by_window.get(window, math.inf)
            )
    results = []
    for sort_key, doc_id, words in docs:
        starts = [
            s
            for s in range(len(words) - window_size + 1)
            if min_key_by_window[tuple(words[s : s + window_size])] < sort_key
        ]
        removed = {pos for start in starts for pos in range(start, start + window_size)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    return sorted(results, key=repr)


def outcome(result_df):
    rows = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    return sorted([(*row[:3], split_on_whitespace(row[3])) for row in rows], key=repr)


@pytest.mark.parametrize("period", [*range(1, 30), 64, 100])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * math.isqrt(period) + 2


def test_unpack_restores_records_from_sliced_array():
    packed = pack(
        {"wide": np.arange(-3, 3) << 40, "narrow": np.arange(6, dtype=np.uint32)},
        np.array([0, 1, 4, 6]),
    )
    records = unpack(
        pa.chunked_array([packed[1:]]), {"wide": np.int64, "narrow": np.uint32}
    )
    assert (records["wide"] >> 40).tolist() == [-2, -1, 0, 1, 2] and records[
        "narrow"
    ].tolist() == [1, 2, 3, 4, 5]


def test_detects_single_window_duplicate_at_every_offset_pair(spark):
    rng, rows = random.Random(2), []
    for pair_index in range(49):
        for length in (12, 13):
            passage = generate_text(rng, length)
            for offset in divmod(pair_index, 7):
                rows.append(
                    (len(rows), " ".join([f"before{len(rows)}"] * offset + [passage]))
                )
    expected = brute_force(rows, 13)
    assert sum(n_removed for _, _, n_removed, _ in expected) == 49 * 13
    assert outcome(dedup_substrings(table(spark, rows))) == expected


@pytest.mark.parametrize(("size", "period"), [(13, 7), (4, 4), (1, 1)])
def test_edge_cases_and_frequent_passage_match_brute_force(spark, size, period):
    rng = random.Random(size)
    vocabulary = [*"aaaaaaaaA", "é\n"]
    passage = generate_text(rng, 30)
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(0, 50))))
        for n in range(10, 150)
    ]
    rows += [
        (n, f"{generate_text(rng, rng.randrange(9))} {passage}")
        for n in (*range(150, 220), 7, None)
    ]
    rows += [*EDGE_CASE_ROWS, (300, "word " * 20)]
    result_df = dedup_substrings(
        with_conflicting_columns(table(spark, rows)),
        size,
        period,
        bucket_text_bytes=1000,
    )
    assert outcome(result_df) == brute_force(rows, size)


def test_preserves_surrounding_whitespace_and_repeats_within_document(spark):
    result_df = dedup_substrings(
        table(spark, [(1, "a b c a b c"), (2, "x\n\na  b\tc\ny")]),
        window_words=3,
        period=2,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c a b c", []),
        (2, "x\n\n\ny", [{"start": 1, "end": 4}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert outcome(dedup_substrings(table(spark, []))) == []
