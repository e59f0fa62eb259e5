"""Test duplicate flagging when there are too many duplicate keys to broadcast. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from txnlake.operators.dedup import flag_duplicates

NUM_ROWS = 40_000


def key_of(arrival: int) -> str | None:
    return None if arrival % 1000 == 7 else f"id{arrival - (arrival % 40 == 1)}"


def make_keyed_df(spark, broadcast_limit: str):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(arrival, key_of(arrival), arrival // 100) for arrival in range(NUM_ROWS)]
    return session.createDataFrame(rows, "arrival long, key string, block long")


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_rows_with_unique_keys_are_not_shuffled(spark):
    flagged_df = flag_duplicates(
        make_keyed_df(spark, "4k"), ["key"], "arrival", "repeat"
    )
    assert len(flagged_df.collect()) == NUM_ROWS
    assert (
        0
        < count_shuffled_rows(flagged_df._jdf.queryExecution().executedPlan())
        < NUM_ROWS / 10
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "block"]])
@pytest.mark.parametrize("broadcast_limit", ["4k", "1100", "100"])
def test_duplicate_flags_are_exact_regardless_of_filter_saturation(
    spark, broadcast_limit, keys
):
    df = make_keyed_df(spark, broadcast_limit)
    first_seen = {}
    expected = [
        (
            *row,
            first_seen.setdefault(tuple(row[key] for key in keys), row.arrival)
            < row.arrival,
        )
        for row in df.collect()
    ]
    assert sorted(flag_duplicates(df, keys, "arrival", "repeat").collect()) == expected


def test_duplicate_detection_respects_key_collation(spark):
    mixed_case_key = F.when(F.col("arrival") % 2 == 1, F.upper("key")).otherwise(
        F.col("key")
    )
    df = make_keyed_df(spark, "4k").withColumn(
        "key", F.collate(mixed_case_key, "UTF8_LCASE")
    )
    duplicates_df = flag_duplicates(df, ["key"], "arrival", "repeat").filter("repeat")
    assert duplicates_df.count() == NUM_ROWS - len(set(map(key_of, range(NUM_ROWS))))
