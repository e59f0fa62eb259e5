import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from txnlake.llm import exact_dedup

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_on_whitespace(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    results = [
        (
            member[2],
            min(group)[2],
            len(group),
            member == min(group),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for member in group
    ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("filter_blocks", [1, exact_dedup.FILTER_BLOCKS])
def test_groups_match_brute_force_regardless_of_filter_saturation(
    spark, either_join, filter_blocks
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("abA \n\u00a0", k=rng.randint(0, 7))))
        for n in range(100, 700)
    ]
    rows += [(n, "a third of all rows") for n in range(700, 1000)] + EDGE_CASE_ROWS
    result = exact_dedup.exact_duplicates(
        with_conflicting_columns(table(spark, rows)), filter_blocks
    )
    assert collect_sorted_rows(result, *COLUMNS) == brute_force(rows)


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark):
    rows = [
        (1, "éa"),
        (3, "é a"),
        (2, "éa\n"),
        (None, "é\ta"),
        (4, "other"),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, "éa\n"),
        (4, "other"),
        (5, "twice"),
    ]


def test_most_unique_texts_bypass_shuffle(spark):
    df = spark.range(20_000).withColumn(
        "digest", F.sha2(F.least("id", F.lit(19_900)).cast("string"), 256)
    )
    unique_df, candidates_df = exact_dedup.split_duplicate_candidates(
        df, "digest", exact_dedup.FILTER_BLOCKS
    )
    assert 100 <= candidates_df.count() < 600
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(exact_dedup.exact_duplicates(table(spark, [])), *COLUMNS)
        == []
    )
    assert exact_dedup.drop_exact_duplicates(table(spark, [])).count() == 0
