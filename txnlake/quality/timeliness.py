"""Timeliness and completeness checks: delivery gaps, volume anomalies, late-arriving data and restatements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date, weekday_index
from txnlake.functions.money import total
from txnlake.functions.parsing import read_time
from txnlake.operators.reshape import explode_entries
from txnlake.schema import CHANNELS

# Deviations from the expected count within this many Poisson standard deviations are treated as noise.
_NOISE_STDDEVS = 3


def delay_days() -> Column:
    """Return the days from transaction to delivery, or null if the timestamp is missing or unparseable."""
    return F.datediff(
        "feed_date", to_calendar_date(read_time(F.col("transaction_timestamp")))
    )


def profile_late_arrivals(feed: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Count undated, future-dated, on-time and late rows per delivery, and the past dates affected by late rows."""
    delay_counts = feed.groupBy("feed_date", delay_days().alias("delay")).count()
    delay = F.col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return delay_counts.groupBy("feed_date").agg(
        count_rows_where(delay.isNull()).alias("undated_rows"),
        count_rows_where(delay < 0).alias("future_rows"),
        count_rows_where(delay.between(0, on_time_days)).alias("on_time_rows"),
        count_rows_where(delay > on_time_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(delay > on_time_days).alias("reopened_dates"),
    )


def restatements(transactions: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Return the original and current totals per transaction date, and how often late deliveries restated them.

    `transactions` must have the column types of booked transactions and include the delivery's `feed_date`.
    """
    transaction_date = F.col("transaction_date")
    feed_date = F.col("feed_date")
    with_date = transactions.withColumn(
        "transaction_date", to_calendar_date(F.col("transaction_timestamp"))
    )
    delivery_totals = with_date.groupBy(transaction_date, feed_date).agg(
        F.count("*").alias("rows"), total("amount").alias("value")
    )
    is_late = F.datediff(feed_date, transaction_date) > on_time_days
    return (
        delivery_totals.filter(transaction_date.isNotNull())
        .groupBy(transaction_date)
        .agg(
            F.sum(F.when(~is_late, F.col("rows")).otherwise(0)).alias("first_count"),
            total(F.when(~is_late, F.col("value"))).alias("first_value"),
            F.sum("rows").alias("final_count"),
            total("value").alias("final_value"),
            F.count_if(is_late).alias("restatements"),
            F.max(F.when(is_late, feed_date)).alias("last_restated"),
        )
    )


def _channel_volumes(feed: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return the `row_count` per channel and delivery date, including zero counts."""
    counts = {
        channel: {"row_count": F.count_if(F.col("channel") == channel)}
        for channel in channels
    }
    return feed.groupBy("feed_date").agg(explode_entries("channel", counts))


def detect_volume_anomalies(
    feed: DataFrame,
    channels: Sequence[str] = CHANNELS,
    weeks: int = 4,
    factor: float = 2,
) -> DataFrame:
    """Compare each channel's row count with its median over the previous `weeks` deliveries on the same weekday.

    A truncated or duplicated file may contain only valid rows, so it can only be detected by volume.
    `verdict` is 'short' or 'flooded' if the count is off by more than `factor` and exceeds the noise
    tolerance, 'unknown' if the baseline has fewer than two deliveries, and 'normal' otherwise.
    """
    actual = F.col("row_count")
    expected = F.col("expected_rows")
    baseline_window = (
        Window.partitionBy("channel", weekday_index(F.col("feed_date")))
        .orderBy("feed_date")
        .rowsBetween(-weeks, -1)
    )
    baseline = F.when(
        F.count("*").over(baseline_window) >= 2,
        F.percentile(actual, 0.5).over(baseline_window),
    )
    verdict = (
        F.when(expected.isNull(), "unknown")
        .when(
            F.abs(actual - expected) <= _NOISE_STDDEVS * F.sqrt(expected + 1), "normal"
        )
        .when(actual * factor < expected, "short")
        .when(actual > expected * factor, "flooded")
        .otherwise("normal")
    )
    return (
        _channel_volumes(feed, channels)
        .withColumn("expected_rows", baseline)
        .withColumn("verdict", verdict)
    )


def find_delivery_gaps(
    feed: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Find date ranges with no rows for a channel, between the feed's first and last delivery.

    The feed is pre-aggregated by delivery date, so the window runs over daily counts rather than transactions.
    """
    feed_date = F.col("feed_date")
    daily_volumes = _channel_volumes(feed, channels).withColumn(
        "sent", F.col("row_count") > 0
    )

    channel_window = Window.partitionBy("channel").orderBy(feed_date)
    last_sent_date = F.max(F.when(F.col("sent"), feed_date)).over(
        channel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A gap ends the day before the channel resumes, or on the feed's last delivery date.
    gap_end = F.when(F.col("sent"), F.date_sub(feed_date, 1)).when(
        F.lead(feed_date).over(channel_window).isNull(), feed_date
    )
    gaps = daily_volumes.select(
        "channel",
        F.coalesce(
            F.date_add(last_sent_date, 1), F.min(feed_date).over(channel_window)
        ).alias("gap_start"),
        gap_end.alias("gap_end"),
    )
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("gap_days") > 0
    )
