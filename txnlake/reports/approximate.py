"""Approximate reports built on mergeable sketches, for dashboards that refresh too often to run exact queries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date, truncate_to_month
from txnlake.operators import bloom, ranking
from txnlake.reports import accounts
from txnlake.scratch import store

# 2**14 registers take 16 KB at most and give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
# Limits fan-in to about a thousand sketches per merge task, even with a million scan tasks.
_MERGE_GROUPS = 1024


def estimate_account_ranks(booked: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return exact non-null account totals, with ranks accurate to within `tolerance` times the account count."""
    totals = accounts.totals(booked.filter(F.col("amount").isNotNull())).drop(
        "transaction_count"
    )
    return ranking.approximate_rank(
        store(totals), "total_value", "approx_rank", tolerance
    )


def build_daily_account_sketches(booked: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of account ids per channel and date."""
    # Hash the account ids first because the sketch ignores empty strings.
    return booked.groupBy(
        "channel",
        to_calendar_date(F.col("transaction_timestamp")).alias("transaction_date"),
    ).agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_LOG_REGISTERS).alias(
            "accounts"
        ),
    )


def estimate_active_accounts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct accounts for each active date and its trailing window of `days` days, using only sketches."""
    is_current_day = F.col("age") == 0
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    estimates = exploded.groupBy(
        "channel", F.date_add("transaction_date", "age").alias("transaction_date")
    ).agg(
        F.max(F.when(is_current_day, F.col("transaction_count"))).alias(
            "transaction_count"
        ),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("accounts"))).alias(
            "accounts_1d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(f"accounts_{days}d"),
    )
    return estimates.filter(F.col("transaction_count").isNotNull())


def estimate_amount_percentiles(booked: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate signed amount percentiles per channel and month, with a relative rank error of at most 1/`accuracy`."""
    percents = (50, 95, 99)
    month = truncate_to_month(F.col("transaction_timestamp")).alias("month")
    grouped = booked.filter(F.col("amount").isNotNull()).groupBy("channel", month)
    estimates = grouped.agg(
        F.count("*").alias("amount_count"),
        F.percentile_approx(
            "amount", [percent / 100 for percent in percents], accuracy
        ).alias("estimates"),
    )
    percentile_cols = {
        f"p{percent}": F.get("estimates", index)
        for index, percent in enumerate(percents)
    }
    return estimates.withColumns(percentile_cols).drop("estimates")


def find_heavy_hitter_accounts(feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate row counts for accounts with at least `min_share` of the feed rows that have an account id.

    Builds frequent-items sketches in one scan and merges them in two stages, so raw account ids are not
    shuffled. Estimates never undercount, and overcount by less than `min_share` / 2 of the rows.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 5 * top_k
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    sketches = (
        feed.filter(F.col("account_id") != "")
        .groupBy(merge_group)
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(account_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so an empty feed returns no rows. A global aggregate would fail merging zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("leaders"),
    )
    candidates = merged.select(
        F.inline("leaders").alias("account_id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)


def build_booked_id_filter(booked: DataFrame) -> DataFrame:
    """Build a Bloom filter of booked transaction ids for `screen_ids`, using about two bytes per id."""
    return bloom.build_bloom_filter(booked, "transaction_id")


def screen_ids(feed: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Flag feed ids that match the Bloom filter as `maybe_booked`. Only those need an exact warehouse lookup."""
    feed_ids = feed.filter(F.col("transaction_id") != "").select(
        "arrival_seq", "transaction_id"
    )
    return bloom.probe_bloom_filter(
        feed_ids, "transaction_id", id_filter, "arrival_seq", "maybe_booked"
    )
