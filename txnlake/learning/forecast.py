"""Forecast daily transaction counts per channel, as a baseline for checking delivery volumes."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date
from txnlake.scratch import store

# Weekly exponential decay factors: one for the level, one for the trend and weekday seasonality.
_LEVEL_DECAY = 0.6
_SEASONALITY_DECAY = 0.99
# Only this fraction of the fitted trend is extrapolated, because trends rarely persist.
_TREND_DAMPING = 0.8


def _build_daily_history(
    daily_counts_df: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return each channel's zero-filled `count` by `age` in days, back to its first row and for at least a week."""
    age = F.col("age")
    history_df = daily_counts_df.withColumn(
        "age", F.datediff(F.lit(cutoff), "transaction_date") - 1
    ).filter(age >= 0)
    spine_df = history_df.groupBy("channel").agg(
        F.explode(F.sequence(F.lit(0), F.greatest(F.max(age), F.lit(6)))).alias("age")
    )
    return (
        spine_df.join(history_df, ["channel", "age"], "left")
        .fillna(0, ["count"])
        .withColumn("week", -F.floor(age / 7))
    )


def _fit_weekly_model(daily_counts_df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Estimate each channel's weekly volume at the cutoff, its weekly trend and each weekday's share of volume."""
    count = F.col("count")
    week = F.col("week")
    weekday = F.col("age") % 7
    level_weight, seasonal_weight = (
        F.pow(F.lit(decay), -week) for decay in (_LEVEL_DECAY, _SEASONALITY_DECAY)
    )
    # For short histories, weekday shares are shrunk towards uniform and the trend towards zero.
    weekday_total, channel_total = (
        F.sum(seasonal_weight * count).over(Window.partitionBy("channel", *keys))
        for keys in ([weekday], [])
    )
    # A week with no rows is treated as an outage and excluded from the trend fit.
    in_service = F.sum(count).over(Window.partitionBy("channel", week)) > 0
    history_df = _build_daily_history(daily_counts_df, cutoff).withColumns(
        {"share": (weekday_total + 1) / (channel_total + 7), "in_service": in_service}
    )

    # Weight each day by its share of weekly volume, so an incomplete oldest week counts proportionally.
    share = F.col("share")
    weight = F.when(F.col("in_service"), seasonal_weight * share)

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    volume = count / share
    week_variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = F.when(
        week_variance > 1e-6,
        (weighted_mean(week * volume) - weighted_mean(week) * weighted_mean(volume))
        / week_variance,
    ).otherwise(0.0)
    trend = _TREND_DAMPING * slope * F.count(weight) / (F.count(weight) + 7 * 8)
    return history_df.groupBy("channel").agg(
        (
            (F.sum(level_weight * count) - trend * F.sum(level_weight * share * week))
            / F.sum(level_weight * share)
        ).alias("level"),
        trend.alias("trend"),
        F.array(
            *[F.max(F.when(weekday == index, share)) for index in reversed(range(7))]
        ).alias("shares"),
    )


def forecast_daily_volume(
    booked_df: DataFrame, cutoff: datetime.date, horizon_days: int = 28
) -> DataFrame:
    """Return `forecast_count` and `actual_count` per channel and day, starting at `cutoff`.

    The forecast is an exponentially weighted weekly level plus a damped linear trend, distributed by weekday
    seasonality. It is fitted on all rows before the cutoff and no others. The input is scanned once for daily counts.
    """
    daily_counts_df = store(
        booked_df.groupBy(
            "channel",
            to_calendar_date(F.col("transaction_timestamp")).alias("transaction_date"),
        ).count()
    )
    days_ahead = F.col("ahead")
    weekly_volume = F.greatest(
        F.col("level") + F.col("trend") * (F.floor(days_ahead / 7) + 1), F.lit(0.0)
    )
    horizon_df = _fit_weekly_model(daily_counts_df, cutoff).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    forecast_df = horizon_df.select(
        "channel",
        F.date_add(F.lit(cutoff), days_ahead).alias("transaction_date"),
        (weekly_volume * F.get("shares", days_ahead % 7)).alias("forecast_count"),
    )
    actual_df = daily_counts_df.filter(
        F.col("transaction_date") >= cutoff
    ).withColumnRenamed("count", "actual_count")
    return forecast_df.join(actual_df, ["channel", "transaction_date"], "left").fillna(
        0, ["actual_count"]
    )
