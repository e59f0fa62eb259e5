"""Compliance reports: high-value transactions, split deposits (structuring), outliers and adaptive thresholds."""

import datetime
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.money import is_high_value
from txnlake.operators import ordered, quantiles
from txnlake.operators.clipping import sigma_clip
from txnlake.operators.joins import join_on
from txnlake.operators.skew import find_hot_keys
from txnlake.schema import HIGH_VALUE_THRESHOLD, MONEY, MONEY_TOTAL

_ACCOUNT = ["account_id"]
_ID = ["transaction_id"]


def _with_absolute_amount(booked: DataFrame) -> DataFrame:
    return booked.filter(F.col("amount").isNotNull()).withColumn(
        "size", F.abs("amount")
    )


def high_value_transactions(
    booked: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return transactions whose absolute amount exceeds `threshold`, sorted by signed amount descending."""
    amount = F.col("amount")
    # Use two comparisons instead of `abs` to allow Parquet predicate pushdown.
    flagged = booked.filter((amount > threshold) | (amount < -threshold))
    columns = [
        "transaction_id",
        "account_id",
        "amount",
        "channel",
        "status",
        "transaction_timestamp",
    ]
    return flagged.select(*columns).orderBy(amount.desc(), "transaction_id")


def absolute_amount_percentiles(booked: DataFrame) -> DataFrame:
    """Compute exact absolute amount percentiles and the high-value count per channel and transaction type."""
    group_cols = ["channel", "transaction_type"]
    abs_amounts = _with_absolute_amount(booked)
    fractions = {f"p{percent}": Fraction(percent, 100) for percent in (50, 90, 99)}
    group_stats = abs_amounts.groupBy(*group_cols).agg(
        F.count("*").alias("amount_count"),
        F.max("size").alias("max_amount"),
        F.count_if(is_high_value(F.col("size"))).alias("high_value_count"),
    )
    return join_on(
        group_stats,
        quantiles.group_quantiles(abs_amounts, group_cols, "size", _ID, fractions),
        group_cols,
    ).select(*group_cols, "amount_count", *fractions, "max_amount", "high_value_count")


def detect_split_deposits(
    booked: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    lookback: datetime.timedelta = datetime.timedelta(hours=24),
) -> DataFrame:
    """Find deposits at or below `threshold` where the account's sum of such deposits over `lookback` exceeds it.

    The sliding window is a running sum: each deposit is added at its timestamp and subtracted `lookback`
    later, and the sum is read after all updates at the same timestamp. This is linear in an account's
    row count, whereas a range frame is quadratic, and it allows hot accounts to be split into blocks.
    """
    timestamp = F.col("transaction_timestamp")
    amount = F.col("amount")
    small_deposits = booked.filter(
        (F.col("transaction_type") == "DEPOSIT") & (amount > 0) & (amount <= threshold)
    )

    def build_event(event_time: Column, delta: int) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(delta == 0).alias("is_reading"),
            F.lit(delta).alias("deposits"),
        )

    add_event = build_event(timestamp, 1)
    expire_event = build_event(timestamp + lookback, -1)
    read_event = build_event(timestamp, 0)
    events = small_deposits.select(
        *_ID, *_ACCOUNT, amount, F.inline(F.array(add_event, expire_event, read_event))
    )
    running_totals = ordered.scan_groups(
        events.withColumn("amount", (amount * F.col("deposits")).cast(MONEY)),
        _ACCOUNT,
        ["at", "is_reading", *_ID],
        window_count=ordered.running_sum("deposits"),
        window_total=ordered.running_sum("amount"),
    )
    return running_totals.filter(
        F.col("is_reading") & (F.col("window_total") > threshold)
    ).select(
        *_ID,
        *_ACCOUNT,
        F.col("at").alias("transaction_timestamp"),
        "window_count",
        F.col("window_total").cast(MONEY_TOTAL),
    )


def detect_account_outliers(
    booked: DataFrame, num_mads: int = 20, min_history: int = 10
) -> DataFrame:
    """Find absolute amounts more than `num_mads` median absolute deviations (MADs) above the account median.

    Regular accounts are shuffled once and sorted. Hot accounts that are too large for a single task
    use a count-based median, which avoids shuffling their rows by account.
    """
    abs_amounts = _with_absolute_amount(booked.select(*_ID, *_ACCOUNT, "amount"))
    abs_amount = F.col("size")
    median = F.col("median_size")

    def find_outliers(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        eligible = with_median(df, _ACCOUNT, "size", "median_size").filter(
            F.col(quantiles.GROUP_ROWS) >= min_history
        )
        with_deviation = eligible.drop(quantiles.GROUP_ROWS).withColumn(
            "deviation", F.abs(abs_amount - median).cast(MONEY)
        )
        with_mad = with_median(
            with_deviation, _ACCOUNT, "deviation", "median_deviation"
        )
        return with_mad.filter(
            abs_amount > median + num_mads * F.col("median_deviation")
        ).select(*_ID, *_ACCOUNT, "amount", "median_size", "median_deviation")

    hot_keys = find_hot_keys(abs_amounts, _ACCOUNT, _ID)
    if hot_keys is None:
        return find_outliers(abs_amounts, quantiles.with_sorted_median)
    regular_outliers = find_outliers(
        join_on(abs_amounts, hot_keys, _ACCOUNT, "anti"), quantiles.with_sorted_median
    )
    hot_key_outliers = find_outliers(
        join_on(abs_amounts, hot_keys, _ACCOUNT, "semi"),
        partial(quantiles.with_counted_median, spread_by=_ID),
    )
    return regular_outliers.unionByName(hot_key_outliers)


def compute_adaptive_limits(booked: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute a high-value threshold for each channel from its amount distribution.

    Absolute amounts are roughly log-normal, so sigma clipping is applied in log space: the threshold is the
    mean plus `num_stddevs` standard deviations, recomputed without the values above it until none remain.
    """
    log_amounts = (
        _with_absolute_amount(booked)
        .filter(F.col("size") > 0)
        .select("channel", F.log("size").alias("log_size"))
    )
    return sigma_clip(log_amounts, ["channel"], "log_size", num_stddevs).select(
        "channel",
        F.col("values").alias("amount_count"),
        F.col("removed").alias("removed_count"),
        F.col("passes").alias("rounds"),
        F.exp("cut").alias("amount_limit"),
    )
