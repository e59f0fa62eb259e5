"""Tests for the daily warehouse and monthly store across failures and reruns. All transactions are synthetic."""

import datetime as dt
import math
from collections import Counter
from contextlib import suppress

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import booked, collect_column, feed, pairs
from txnlake.operators.assertions import ChecksFailedError
from txnlake.plans.compaction import MonthlyStore
from txnlake.plans.daily_loads import (
    CLEAN,
    HELD,
    REJECTED,
    DailyWarehouse,
    RollbackResult,
)
from txnlake.sources import archive
from txnlake.sources.partitioned import PartitionedTables


def day(day_of_month: int) -> dt.date:
    return dt.date(2026, 1, day_of_month)


def row(day_of_month: int, transaction_id: str | None, **overrides) -> dict:
    return {
        "feed_date": day(day_of_month),
        "transaction_id": transaction_id,
        **overrides,
    }


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Runs a job that is stopped, by a made-up failure, once it has written all its files."""

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(PartitionedTables, "commit", lambda *_, **__: 1 / 0)
            job()

    return run


@pytest.fixture
def deliveries(spark):
    """Return a feed where day 2 is held, so day 4 can reuse its IDs, and day 5 is held for duplicating a day 4 ID."""
    return feed(
        spark,
        *[row(1, "a", status="LOST"), row(1, None)],
        *[row(2, "a"), row(2, ""), row(2, "b")],
        *[row(4, "b"), row(4, "c"), row(4, "c")],
        row(5, "c"),
    )


RUN_LOG = [
    (day(1), "loaded", 2, 1, 1, 1),
    (day(2), "held", 3, 2, 1, 1),
    (day(3), "empty", 0, 0, 1, 1),
    (day(4), "loaded", 3, 1, 3, 2),
    (day(5), "held", 1, 1, 3, 2),
]


def test_held_and_missing_days_raise_without_blocking_other_days(
    spark, tmp_path, deliveries
):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    with pytest.raises(ChecksFailedError) as exc_info:
        warehouse.load(deliveries, 0.5)
    assert exc_info.value.failures == {"failure_rate": 2, "delivery_present": 1}
    warehouse.load(deliveries, 0.5)
    with pytest.raises(ChecksFailedError, match="delivery_in_time"):
        warehouse.load(feed(spark, row(3, "late")))

    dup_reason = "DUPLICATE_TRANSACTION_ID;"
    assert sorted(collect_tuples(warehouse.run_log())) == RUN_LOG
    assert collect_column(warehouse.tables.read(CLEAN), "arrival_seq") == [2, 6, 7]
    held_df = warehouse.tables.read(HELD)
    assert pairs(held_df, "arrival_seq", "reject_reason") == {
        3: dup_reason,
        4: dup_reason,
        5: "",
        9: dup_reason,
    }


def test_incremental_load_with_failure_matches_full_load(
    spark_at_scale, tmp_path, deliveries, stop_before_commit
):
    feed_df = spark_at_scale.createDataFrame(deliveries.toArrow())
    warehouse = DailyWarehouse(spark_at_scale, str(tmp_path))
    for day_of_month in range(1, 6):
        if day_of_month == 4:
            stop_before_commit(lambda: warehouse.load(feed_df, 1.0))
            assert collect_column(warehouse.tables.read(CLEAN), "arrival_seq") == [2]
        with suppress(ChecksFailedError):
            warehouse.load(
                feed_df.filter(feed_df.feed_date == day(day_of_month)),
                0.5,
                day(day_of_month),
            )
    assert sorted(collect_tuples(warehouse.run_log())) == RUN_LOG
    assert [
        collect_column(warehouse.tables.read(name), "arrival_seq")
        for name in (CLEAN, REJECTED)
    ] == [[2, 6, 7], [1, 8]]


def test_each_daily_rollback_promotes_the_next_duplicate(
    spark, tmp_path, stop_before_commit
):
    warehouse = DailyWarehouse(spark, str(tmp_path))
    invalid_status = {"status": "LOST"}
    rows = [row(1, "a"), row(1, "b", **invalid_status), row(2, "a")]
    rows += [row(3, "a"), row(3, "b", **invalid_status), row(3, "b"), row(4, "c")]
    warehouse.start_from(feed(spark, *rows))
    unaffected_partition = warehouse.tables.folders(CLEAN)[str(day(4))]
    stop_before_commit(lambda: warehouse.withdraw([day(1)]))
    results = [warehouse.withdraw([day(day_of_month)]) for day_of_month in (1, 2, 1)]
    assert results == [RollbackResult(2, 1), RollbackResult(1, 1), RollbackResult(0, 0)]
    assert [
        outcome[3:] for outcome in sorted(collect_tuples(warehouse.outcomes()))
    ] == [
        ("clean", "withdrawn", None),
        ("rejected", "withdrawn", None),
        ("rejected", "withdrawn", None),
        ("rejected", "clean", None),
        ("rejected", "rejected", "INVALID_STATUS;"),
        ("rejected", "rejected", "DUPLICATE_TRANSACTION_ID;"),
        ("clean", "clean", None),
    ]
    assert pairs(warehouse.tables.read(CLEAN), "arrival_seq", "day_of_week") == {
        4: "Monday",
        7: "Monday",
    }
    assert warehouse.tables.folders(CLEAN)[str(day(4))] == unaffected_partition


def test_compaction_sorts_and_merges_files_per_month_idempotently(
    spark, tmp_path, medium_archive, stop_before_commit
):
    booked_df = archive.booked(spark, medium_archive).filter(
        "transaction_timestamp >= '2025-11-01'"
    )
    store = MonthlyStore(spark, str(tmp_path))
    store.append(booked_df)
    stop_before_commit(lambda: store.compact(100))
    assert_same_rows(
        collect_tuples(store.read().drop("month")), collect_tuples(booked_df)
    )

    november, december = store.compact(100)
    assert (november.files_before, december.files_before) == (
        30,
        31,
    ) and november.bytes_after < november.bytes_before
    assert_same_rows(
        collect_tuples(store.read().drop("month")), collect_tuples(booked_df)
    )
    sorted_df = store.with_file_numbers().orderBy(
        "month", "account_id", "transaction_timestamp", "transaction_id"
    )
    file_keys = collect_tuples(sorted_df.select("month", "file_no"))
    assert file_keys == sorted(file_keys) and max(Counter(file_keys).values()) <= 100
    assert (
        file_keys[-1][1] == december.files_after <= math.ceil(2 * december.rows / 100)
    )

    assert store.compact(100) == []
    store.append(booked(spark, {"transaction_timestamp": dt.datetime(2025, 12, 24)}))
    assert [(result.month, result.rows) for result in store.compact(100)] == [
        ("2025-12-01", december.rows + 1)
    ]
    assert len(store.tables.unused_folders()) == 6


def test_compaction_aborts_on_data_loss_and_leaves_store_unchanged(
    spark, tmp_path, monkeypatch
):
    store = MonthlyStore(spark, str(tmp_path))
    original_write = PartitionedTables.write_partition
    store.append(booked(spark, {}, {}))

    def write_one_row(tables, table, df, month, **options):
        return original_write(tables, table, df.limit(1), month, **options)

    monkeypatch.setattr(PartitionedTables, "write_partition", write_one_row)
    with pytest.raises(ChecksFailedError):
        store.compact()
    assert collect_column(store.read(), "transaction_id") == ["b1", "b2"]
