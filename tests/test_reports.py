"""Tests for edge cases in the exact reports and error bounds of the approximate reports."""

import bisect
import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect, collect_tuples
from tests.rows import NOON, booked, collect_column, pairs
from txnlake.reports import approximate, compliance, kpis, queries
from txnlake.session import get_shuffle_partitions
from txnlake.sources import archive


def test_monthly_growth_skips_missing_months_and_is_null_for_zero_base(spark):
    months = {1: "100", 3: "150", 4: "0", 5: "-50", 6: "50"}
    df = booked(
        spark,
        *[
            {"transaction_timestamp": NOON.replace(month=m), "amount": a}
            for m, a in months.items()
        ],
    )
    assert [row.mom_growth_pct for row in kpis.monthly_growth(df).collect()] == [
        None,
        50,
        -100,
        None,
        -200,
    ]


def test_subtotals_task_count_scales_with_input_size(spark):
    sc = spark.sparkContext
    tracker = sc.statusTracker()

    def get_max_stage_tasks(num_rows: int) -> int:
        accounts_df = spark.range(num_rows).select(
            (F.col("id") % 1000).cast("string").alias("account_id")
        )
        transactions_df = accounts_df.crossJoin(booked(spark, {}).drop("account_id"))
        job_group = f"subtotals of {num_rows} rows"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            subtotals = kpis.subtotals(transactions_df).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert [(row.transaction_count, row.account_count) for row in subtotals] == [
            (num_rows, 1000)
        ] * 16
        stage_ids = [
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    num_rows = 100_000 * max(sc.defaultParallelism, get_shuffle_partitions(spark))
    assert get_max_stage_tasks(4 * num_rows) >= 3 * get_max_stage_tasks(num_rows)


@pytest.mark.parametrize(
    "name", ["daily_kpis", "monthly_growth", "channel_summary", "weekend_comparison"]
)
def test_reports_from_daily_rollup_match_reports_from_transactions(
    spark, awkward_archive, name
):
    report = getattr(kpis, name)
    booked_df = archive.booked(spark, awkward_archive)
    rollup_report_df = report(kpis.daily_rollup(booked_df))
    assert rollup_report_df.dtypes == report(booked_df).dtypes
    assert_same_rows(
        collect_tuples(rollup_report_df), collect_tuples(report(booked_df))
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (queries.daily_kpis, lambda row: row.transaction_date),
        (queries.mom_growth, lambda row: (row.channel, row.month)),
        (queries.high_value_monitor, lambda row: -row.amount),
        (queries.rejection_breakdown, lambda row: -row.occurrences),
        (queries.channel_summary, lambda row: -row.transaction_count),
        (queries.top_accounts_limit, lambda row: row.value_rank),
    ],
)
def test_ordered_reports_are_sorted(spark, medium_archive, query, key):
    sort_keys = list(map(key, query(spark, medium_archive).collect()))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_archive):
    def get_plan(query):
        return (
            query(spark, small_archive)._jdf.queryExecution().executedPlan().toString()
        )

    pushed_filters = (
        "PushedFilters: [Or(GreaterThan(amount,10000.00),LessThan(amount,-10000.00))"
    )
    assert pushed_filters in get_plan(queries.high_value_monitor)
    assert (
        "ReadSchema: struct<amount:decimal(12,2),transaction_timestamp:timestamp_ntz>"
        in get_plan(queries.daily_kpis)
    )


def test_split_deposit_window_excludes_deposit_exactly_24_hours_old(spark):
    def make_deposit(amount, **offset):
        return {
            "transaction_type": "DEPOSIT",
            "amount": amount,
            "transaction_timestamp": NOON + dt.timedelta(**offset),
        }

    deposits_df = booked(
        spark,
        make_deposit("6000"),
        make_deposit("5000", hours=24),
        make_deposit("5000", hours=48, microseconds=-1),
        make_deposit("0.01", hours=48, microseconds=-1),
        make_deposit("10000.01", hours=49),
    )
    window_totals = pairs(
        compliance.detect_split_deposits(deposits_df), "transaction_id", "window_total"
    )
    assert window_totals == {"b3": Decimal("10000.01"), "b4": Decimal("10000.01")}


def test_outlier_detection_requires_ten_non_null_amounts(spark):
    def make_rows(account_id, baseline_count):
        return [
            {"account_id": account_id, "amount": amount}
            for amount in ["5.00"] * baseline_count + ["-5.01", None]
        ]

    outliers_df = compliance.detect_account_outliers(
        booked(spark, *make_rows("long", 9), *make_rows("short", 8))
    )
    assert outliers_df.drop("transaction_id").collect() == [
        ("long", Decimal("-5.01"), 5, 0)
    ]


@pytest.fixture(params=["large_archive", "awkward_archive"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approximate_ranks_are_within_tolerance_and_preserve_order(spark, data_dir):
    actual = sorted(
        collect_tuples(queries.approx_account_ranking(spark, data_dir)),
        key=lambda row: (-row[1], -row[2]),
    )
    sql = """SELECT account_id, (sum(amount), rank() OVER (ORDER BY sum(amount) DESC))
             FROM booked_transactions WHERE amount IS NOT NULL GROUP BY 1"""
    expected = dict(run_reference_sql(data_dir, sql))
    assert len(actual) == len(expected)
    for account_id, total, rank in actual:
        assert total == expected[account_id][0]
        assert 1 <= rank <= len(expected) and abs(
            rank - expected[account_id][1]
        ) <= 1 + 0.01 * len(expected)
    assert [rank for _, _, rank in actual] == sorted(rank for _, _, rank in actual)


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    sql = """WITH seen AS (SELECT channel, transaction_timestamp::DATE AS day, account_id FROM booked_transactions)
             SELECT (channel, day), (count(*), count(DISTINCT account_id), (
                 SELECT count(DISTINCT account_id) FROM seen span
                 WHERE span.channel = seen.channel AND span.day BETWEEN seen.day - 29 AND seen.day))
             FROM seen GROUP BY channel, day"""
    expected = dict(run_reference_sql(data_dir, sql))
    actual = collect_tuples(queries.approx_active_accounts(spark, data_dir))
    assert len(actual) == len(expected)
    for channel, day, count, *estimates in actual:
        expected_count, *exact_account_counts = expected[channel, day]
        assert count == expected_count and min(estimates) >= 1
        assert estimates == pytest.approx(exact_account_counts, rel=0.05, abs=2)


def test_approximate_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT (channel, date_trunc('month', transaction_timestamp)::DATE), list(amount ORDER BY amount)
             FROM booked_transactions WHERE amount IS NOT NULL GROUP BY 1"""
    amounts_by_group = dict(run_reference_sql(data_dir, sql))
    actual = collect_tuples(queries.approx_amount_percentiles(spark, data_dir))
    assert len(actual) == len(amounts_by_group)
    for channel, month, count, *estimates in actual:
        amounts = amounts_by_group[channel, month]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect.bisect_right(amounts, estimate) >= max(
                math.floor((quantile - 0.005) * count), 1
            )
            assert bisect.bisect_left(amounts, estimate) < math.ceil(
                (quantile + 0.005) * count
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 600_000, F.col("id")
    account_id = (
        F.when(row_id % 3 == 0, "clearing")
        .when(row_id % 3000 < 5, "on the line")
        .when(row_id % 3000 == 5, "below half")
    )
    feed_df = spark.range(num_rows).select(
        F.coalesce(account_id, row_id.cast("string")).alias("account_id")
    )
    heavy_hitters_df = approximate.find_heavy_hitter_accounts(feed_df)
    assert set(collect_column(heavy_hitters_df, "total_rows")) == {num_rows}
    expected = {"clearing": num_rows // 3, "on the line": num_rows // 1000}
    assert pairs(heavy_hitters_df, "account_id", "estimated_rows") == pytest.approx(
        expected, abs=0.0005 * num_rows
    )


def test_known_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    sql = """SELECT arrival_seq, transaction_id IN (SELECT transaction_id FROM booked_transactions)
             FROM raw_transactions WHERE transaction_id <> ''"""
    is_booked = dict(run_reference_sql(data_dir, sql))
    actual = collect_tuples(queries.approx_known_id_screen(spark, data_dir))
    assert sorted(arrival_seq for arrival_seq, _, _ in actual) == sorted(is_booked)
    assert all(
        maybe_booked
        for arrival_seq, _, maybe_booked in actual
        if is_booked[arrival_seq]
    )
    unbooked_flags = {
        txn_id: maybe_booked
        for arrival_seq, txn_id, maybe_booked in actual
        if not is_booked[arrival_seq]
    }
    assert sum(unbooked_flags.values()) <= 0.005 * len(unbooked_flags) + 5
