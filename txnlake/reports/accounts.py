"""Account totals, rankings and statements. The data may be heavily skewed toward a single clearing account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.dates import truncate_to_month
from txnlake.functions.money import total
from txnlake.functions.text import strip_upper
from txnlake.operators import ordered, ranking
from txnlake.operators.joins import lookup_join
from txnlake.schema import MONEY_TOTAL
from txnlake.scratch import store


def totals(booked: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per account."""
    return booked.groupBy("account_id").agg(
        F.count("*").alias("transaction_count"), total("amount").alias("total_value")
    )


def top_accounts(booked: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` accounts with the highest totals, breaking ties by lowest account id."""
    return ranking.top_n_rows(
        totals(booked), "total_value", "account_id", limit, "value_rank"
    )


def top_accounts_with_ties(booked: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return all accounts ranked `max_rank` or better by total. Ties at the cutoff produce extra rows."""
    return ranking.top_n_with_ties(
        totals(booked).drop("transaction_count"), "total_value", max_rank, "rank"
    )


def rank_all_accounts(booked: DataFrame) -> DataFrame:
    """Return every account's totals and exact global rank."""
    return ranking.exact_rank(
        store(totals(booked)), "total_value", "account_id", "value_rank"
    )


def find_account_id_variants(booked: DataFrame) -> DataFrame:
    """Find account ids that differ only in case or padding and therefore split one account's total.

    Returns one row per variant, with the normalized `standard_id` and its variant count and `combined_value`.
    """
    variants = store(
        totals(booked).withColumn("standard_id", strip_upper(F.col("account_id")))
    )
    combined_totals = (
        variants.filter(F.col("standard_id") != "")
        .groupBy("standard_id")
        .agg(
            F.count("*").alias("spellings"),
            total("total_value").alias("combined_value"),
        )
    )
    return lookup_join(
        variants,
        combined_totals.filter(F.col("spellings") > 1),
        ["standard_id"],
        ["account_id"],
        "inner",
    )


def top_accounts_by_month(booked: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the top accounts per channel and month. `is_new` flags those not listed in the previous month.

    Spark applies the rank limit in each task before the shuffle, so no task receives all of a month's accounts.
    """
    month = F.col("month")
    monthly_totals = booked.groupBy(
        "channel",
        truncate_to_month(F.col("transaction_timestamp")).alias("month"),
        "account_id",
    ).agg(total("amount").alias("total_value"))
    rank = F.rank().over(
        Window.partitionBy("channel", month).orderBy(F.desc("total_value"))
    )
    ranked = monthly_totals.filter(F.col("total_value").isNotNull()).withColumn(
        "value_rank", rank
    )
    top_ranked = ranked.filter(F.col("value_rank") <= max_rank)
    prev_ranked_month = F.lag(month).over(
        Window.partitionBy("channel", "account_id").orderBy(month)
    )
    return top_ranked.withColumns(
        {
            "value_rank": F.col("value_rank").cast("long"),
            "is_new": ~prev_ranked_month.eqNullSafe(F.add_months(month, -1)),
        }
    )


def statements(booked: DataFrame) -> DataFrame:
    """Return each transaction with its row number, running total and previous timestamp within its account."""
    entries = ordered.scan_groups(
        booked.select(
            "transaction_id", "account_id", "transaction_timestamp", "amount"
        ),
        ["account_id"],
        ["transaction_timestamp", "transaction_id"],
        entry_no=ordered.position(),
        running_total=ordered.running_sum("amount"),
        previous_timestamp=ordered.lag("transaction_timestamp"),
    )
    return entries.withColumn("running_total", F.col("running_total").cast(MONEY_TOTAL))
