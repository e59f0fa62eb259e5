import random

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from txnlake.llm import gray_index, simhash
from txnlake.scratch import store


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def generate_clustered_fingerprints(count):
    rng = random.Random(count)
    values = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(count // 10)]]
    while len(values) < count:
        values.append(
            rng.choice(values[:3] * count + values)
            ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        )
    return np.array(sorted(set(values)), np.uint64)


def brute_force_close_pairs(values, max_bits):
    return {
        (a, b)
        for a, b in np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_bits
        ).tolist()
        if a < b
    }


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert (gray_index.gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize(
    ("count", "max_bits"), [(2, 3), (17, 3), (1500, 3), (1500, 6), (300, 0)]
)
def test_find_close_pairs_matches_brute_force_per_group(count, max_bits):
    values = generate_clustered_fingerprints(count)
    groups = np.arange(len(values)) % 2
    pair_batches = [
        np.sort(np.column_stack(pairs)).tolist()
        for pairs in gray_index.find_close_pairs(values, groups, max_bits)
    ]
    expected = sorted(
        [a, b]
        for a, b in brute_force_close_pairs(values, max_bits)
        if groups[a] == groups[b]
    )
    assert sorted(pair for pairs in pair_batches for pair in pairs) == expected


@pytest.mark.parametrize("group_limit", [simhash.MAX_GROUP_SIZE, 25])
def test_splitting_oversized_groups_preserves_components(
    spark, either_join, group_limit
):
    values = generate_clustered_fingerprints(500)
    signed = values.view(np.int64).tolist()
    fingerprints_df = store(
        table(spark, [(value,) for value in signed], "fingerprint long")
    )
    edges = collect_sorted_rows(
        simhash.build_fingerprint_edges(fingerprints_df, group_limit=group_limit),
        "one",
        "other",
    )
    expected = [(signed[a], signed[b]) for a, b in brute_force_close_pairs(values, 3)]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_components_match_brute_force(spark, either_join):
    rng, rows = random.Random(5), list(EDGE_CASE_ROWS)
    for _ in range(6):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "CHANGED"
            rows.append((rng.randrange(10, 10**12), " ".join(words)))
    rows += [(n, "A third\nof all") for n in range(10, 50)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    nodes = [
        (doc_id is None, doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    roots = reference_connected_components(
        nodes,
        [
            (nodes[a], nodes[b])
            for a, b in brute_force_close_pairs(np.uint64(fingerprints), 3)
        ],
    )
    assert any((node[2] ^ root[2]).bit_count() > 3 for node, root in roots.items())

    result = simhash.near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=repr) == sorted(
        [(*node[1:], roots[node][1]) for node in nodes], key=repr
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark, either_join):
    docs_df = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (0, "WITH two  texts")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -8,
        0,
        1,
        4,
        5,
        6,
        7,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(table(spark, [])).collect() == []
