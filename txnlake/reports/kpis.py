"""Volume and value KPIs over time. Window functions run on daily or monthly aggregates, never on raw transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txnlake.functions.dates import (
    DAY_NAMES,
    to_calendar_date,
    is_weekend,
    truncate_to_month,
    weekday_name,
    weekday_index,
)
from txnlake.functions.money import (
    is_high_value,
    mean,
    mean_from_totals,
    percentage,
    total,
)
from txnlake.operators.joins import join_on
from txnlake.operators.rules import REASON

_ROWS, _AMOUNTS = "_rows", "_amounts"
# Approximate maximum number of (account, subtotal) pairs held in memory per task.
_PAIRS_PER_TASK = 1_000_000


def _transaction_timestamp() -> Column:
    return F.col("transaction_timestamp")


def _count() -> Column:
    return F.count("*").alias("transaction_count")


def daily_rollup(booked: DataFrame) -> DataFrame:
    """Pre-aggregate transactions to one row per channel and date.

    `daily_kpis`, `monthly_growth`, `channel_summary` and `weekend_comparison` return the same results on
    the rollup as on raw transactions, so materializing it lets them share one scan.
    """
    day_start = (
        to_calendar_date(_transaction_timestamp())
        .cast("timestamp_ntz")
        .alias("transaction_timestamp")
    )
    return booked.groupBy("channel", day_start).agg(
        F.count("*").alias(_ROWS),
        F.count("amount").alias(_AMOUNTS),
        total("amount").alias("amount"),
    )


def _count_and_mean(booked: DataFrame, mean_alias: str) -> tuple[Column, Column]:
    """Return `transaction_count` and mean amount expressions for raw transactions or their `daily_rollup`."""
    if _ROWS in booked.columns:
        return F.sum(_ROWS).alias("transaction_count"), mean_from_totals(
            total("amount"), F.sum(_AMOUNTS)
        ).alias(mean_alias)
    return _count(), mean("amount").alias(mean_alias)


def daily_kpis(booked: DataFrame) -> DataFrame:
    """Return the transaction count, total and mean amount per date, sorted by date."""
    count, average = _count_and_mean(booked, "avg_transaction_value")
    by_date = booked.groupBy(
        to_calendar_date(_transaction_timestamp()).alias("transaction_date")
    )
    return by_date.agg(count, total("amount").alias("total_value"), average).orderBy(
        "transaction_date"
    )


def monthly_channel_totals(booked: DataFrame) -> DataFrame:
    """Return the total amount per channel and month."""
    return booked.groupBy(
        "channel", truncate_to_month(_transaction_timestamp()).alias("month")
    ).agg(total("amount").alias("monthly_total"))


def monthly_growth(booked: DataFrame) -> DataFrame:
    """Return monthly totals per channel and their growth over the channel's previous month with data.

    Growth is null for the first month or when the previous total is zero. A negative previous total flips its sign.
    """
    lagged_total = F.lag("monthly_total").over(
        Window.partitionBy("channel").orderBy("month")
    )
    prev_total = F.col("prev_month_total")
    return (
        monthly_channel_totals(booked)
        .withColumn("prev_month_total", lagged_total)
        .withColumn(
            "mom_growth_pct",
            percentage(
                F.col("monthly_total") - prev_total, prev_total, DecimalType(28, 2)
            ),
        )
        .orderBy("channel", "month")
    )


def channel_summary(booked: DataFrame) -> DataFrame:
    """Return the transaction count, total and mean amount per channel, sorted by count descending."""
    count, average = _count_and_mean(booked, "avg_amount")
    channel_metrics = booked.groupBy("channel").agg(
        count, total("amount").alias("total_amount"), average
    )
    return channel_metrics.orderBy(F.desc("transaction_count"), "channel")


def weekend_comparison(booked: DataFrame) -> DataFrame:
    """Return the transaction count, mean and total amount for weekends and weekdays."""
    count, average = _count_and_mean(booked, "avg_amount")
    by_day_type = booked.groupBy(
        is_weekend(_transaction_timestamp()).alias("is_weekend")
    )
    return by_day_type.agg(count, average, total("amount").alias("total_value"))


def load_health(booked: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return one row with the booked and rejected counts and the pass rate (null if both inputs are empty)."""
    outcomes = booked.select(F.lit(True).alias("clean")).unionAll(
        quarantined.select(F.lit(False))
    )
    counts = outcomes.agg(
        F.count_if("clean").alias("clean_count"),
        F.count_if(~F.col("clean")).alias("rejected_count"),
        F.count("*").alias("total_ingested"),
    )
    pass_rate = percentage(
        F.col("clean_count"), F.col("total_ingested"), DecimalType(5, 2)
    )
    return counts.withColumn("pass_rate_pct", pass_rate)


def rejection_breakdown(quarantined: DataFrame) -> DataFrame:
    """Count rows per reject reason, most frequent first. Each combination of codes is a separate reason."""
    return (
        quarantined.groupBy(REASON)
        .agg(F.count("*").alias("occurrences"))
        .orderBy(F.desc("occurrences"), REASON)
    )


def rolling_channel_kpis(booked: DataFrame) -> DataFrame:
    """Return daily metrics per channel, with rolling 7- and 30-calendar-day and month-to-date totals."""
    date = F.col("transaction_date")
    daily_totals = booked.groupBy(
        "channel", to_calendar_date(_transaction_timestamp()).alias("transaction_date")
    ).agg(_count(), total("amount").alias("total_value"))
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date(date))
    total_type = daily_totals.schema["total_value"].dataType
    rolling_cols = {}
    for window_days in (7, 30):
        rolling_window = channel_window.rangeBetween(1 - window_days, 0)
        rolling_cols[f"count_{window_days}d"] = F.sum("transaction_count").over(
            rolling_window
        )
        rolling_cols[f"total_{window_days}d"] = (
            F.sum("total_value").over(rolling_window).cast(total_type)
        )
    month_to_date_window = Window.partitionBy(
        "channel", truncate_to_month(date)
    ).orderBy(date)
    rolling_cols["total_month_to_date"] = (
        F.sum("total_value").over(month_to_date_window).cast(total_type)
    )
    return daily_totals.withColumns(rolling_cols)


def hourly_activity(booked: DataFrame) -> DataFrame:
    """Return volume and failure counts per channel for all 168 hours of the week, including inactive hours."""
    hour_of_week = weekday_index(_transaction_timestamp()) * 24 + F.hour(
        _transaction_timestamp()
    )
    hourly_metrics = booked.groupBy("channel", hour_of_week.alias("slot")).agg(
        F.struct(
            _count(),
            F.count_if(F.col("status") == "FAILED").alias("failed_count"),
            total("amount").alias("total_value"),
        ).alias("figures")
    )
    channel_metrics = (
        hourly_metrics.filter(F.col("slot").isNotNull())
        .groupBy("channel")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "figures"))).alias(
                "week"
            ),
            F.sum("figures.transaction_count").alias("channel_rows"),
        )
    )
    slot = F.col("slot")
    slot_metrics = F.try_element_at("week", slot)
    count = F.coalesce(slot_metrics["transaction_count"], F.lit(0))
    return channel_metrics.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(24 * len(DAY_NAMES) - 1)))
    ).select(
        "channel",
        weekday_name((slot / 24).cast("int")).alias("day_of_week"),
        (slot % 24).alias("transaction_hour"),
        count.alias("transaction_count"),
        F.coalesce(slot_metrics["failed_count"], F.lit(0)).alias("failed_count"),
        (count / F.col("channel_rows")).alias("channel_share"),
        slot_metrics["total_value"].alias("total_value"),
    )


def _accounts_per_subtotal(
    transactions: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the exact distinct `account_count` for every cell of the cube.

    `cube` with a distinct count would shuffle the table once per grouping set. Instead, rows are
    deduplicated per account and cell and repartitioned by account before being exploded into grouping
    sets, so each subtotal can be deduplicated within a partition. Spark would size the partitions by
    their small input, so the partition count is set from the exploded row count.
    """
    num_grouping_sets = 2 ** len(dimensions)
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, transactions.count() * num_grouping_sets // _PAIRS_PER_TASK + 1
    )
    account_cells = (
        transactions.select("account_id", *dimensions)
        .distinct()
        .repartition(num_partitions, "account_id")
    )
    is_rolled_up = {
        name: F.col("rolled_up").bitwiseAND(1 << bit) != 0
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        account_cells.withColumn(
            "rolled_up", F.explode(F.lit(list(range(num_grouping_sets))))
        )
        .withColumns(
            {name: F.when(~is_rolled_up[name], F.col(name)) for name in dimensions}
        )
        .distinct()
        .groupBy("rolled_up", *dimensions)
        .agg(F.count("account_id").alias("account_count"))
    )


def subtotals(booked: DataFrame) -> DataFrame:
    """Compute a cube of metrics by month, channel, type and status, including all subtotals.

    `rolled_up` is the grouping id bitmask: 8, 4, 2 and 1 mark those dimensions as rolled up; 15 is the grand total.
    """
    dimensions = ["month", "channel", "transaction_type", "status"]
    with_month = booked.withColumn("month", truncate_to_month(_transaction_timestamp()))
    base_totals = with_month.groupBy(*dimensions).agg(
        _count(),
        F.count_if(is_high_value(F.col("amount"))).alias("high_value_count"),
        total("amount").alias("total_value"),
    )
    cube_totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("high_value_count").alias("high_value_count"),
        total("total_value").alias("total_value"),
    )
    join_keys = ["rolled_up", *dimensions]
    return join_on(
        cube_totals, _accounts_per_subtotal(with_month, dimensions), join_keys
    ).select(
        *join_keys,
        "transaction_count",
        "high_value_count",
        "account_count",
        "total_value",
    )
