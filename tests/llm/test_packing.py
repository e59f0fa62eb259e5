import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm import packing, packing_plan

CHUNKS_SCHEMA = "doc_id long, start long, length long"


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (20, 60)).astype(float)
    target = rng.integers(0, 100, 20).astype(float)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-5).all()
        and np.allclose(neg_gradient[solution > 0], 0, atol=1e-5)
    )


def test_enumerates_all_integer_partitions_up_to_max_parts():
    assert list(packing_plan.integer_partitions(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=30))
def test_plan_assigns_each_chunk_once_within_sequence_length(counts):
    assigned_counts = [0] * (len(counts) + 1)
    for strategy in packing_plan.plan_packing(np.array([0, *counts])):
        assert 0 < sum(strategy.lengths) <= len(counts) and strategy.repeats > 0
        for length in strategy.lengths:
            assigned_counts[length] += strategy.repeats
    assert assigned_counts[1:] == counts


def test_solver_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.zeros(101, int)
    histogram[[40, 30]] = 1000, 2000
    assert packing_plan.plan_packing(histogram) == [
        packing_plan.PackingStrategy((40, 30, 30), 1000)
    ]


def test_large_corpus_is_packed_mostly_by_solver_with_little_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 1, 1_000_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049)
    num_sequences = sum(
        strategy.repeats for strategy in packing_plan.plan_packing(histogram)
    )
    assert lengths.sum() / (2048 * num_sequences) > 0.995
    assert (
        sum(
            strategy.repeats
            for strategy in packing_plan.solve_packing_strategies(histogram)
        )
        > 0.8 * num_sequences
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, library_ids):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, rng.randint(0, 200)) if n % 3 else "a hot length")
        for n in range(10, 400)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] not in (6, 7, None)]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(table(spark, rows)), tokenizer, 256
    )
    sequences = packing.assemble_sequences(
        packing.pack_chunks(chunks_df, 256), 256, padding_id=7
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.99 * 256 * len(sequences)

    chunks_by_doc = defaultdict(list)
    for row in sequences:
        ids, offset = np.frombuffer(row.token_ids, "<u4").tolist(), 0
        for chunk in row.documents:
            assert chunk.offset == offset
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, ids[offset : offset + chunk.length])
            )
            offset += chunk.length
        assert ids[offset:] == [7] * (0 if offset.bit_count() == 1 else 256 - offset)
    restored = {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert restored == {doc_id: [*library_ids(text), 1] for doc_id, text in rows}


def test_duplicate_rows_and_null_ids_get_unique_positions_regardless_of_partitioning(
    spark,
):
    chunks_df = table(
        spark, [(1, 0, 4)] * 3 + [(None, 0, 4), (2, 0, 5), (3, 0, 3)], CHUNKS_SCHEMA
    )
    assignments = collect_sorted_rows(
        packing.pack_chunks(chunks_df, 8), "sequence_id", "offset", "doc_id"
    )
    assert (
        len({assignment[:2] for assignment in assignments}) == 6
        and assignments[-1][0] == 2
    )
    assert (
        collect_sorted_rows(
            packing.pack_chunks(chunks_df.repartition(5), 8),
            "sequence_id",
            "offset",
            "doc_id",
        )
        == assignments
    )


def test_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="length 9"):
        packing.pack_chunks(table(spark, [(1, 0, 9)], CHUNKS_SCHEMA), 8)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        packing.pack_chunks(
            packing.tokenize_and_chunk(table(spark, []), tokenizer)
        ).collect()
        == []
    )
