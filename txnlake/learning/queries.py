"""Predefined queries that train and apply the models on an archive folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from txnlake.learning import anomalies, failure_risk, forecast, rule_mining, segments
from txnlake.scratch import scratch_path
from txnlake.sources import archive


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four segments by channel mix, weekend activity and typical amount."""
    return segments.segment_accounts(archive.booked(spark, data_dir))


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2025, 10, 1),
) -> DataFrame:
    """Train and save a failure model on transactions before `cutoff`, then load it to score later ones."""
    training_df, test_df = failure_risk.split_by_date(
        archive.booked(spark, data_dir), cutoff
    )
    model_path = scratch_path(spark, "failure-model")
    failure_risk.train(training_df).save(model_path)
    scored_df = failure_risk.FailureModel.load(spark, model_path).score(test_df)
    return scored_df.select(
        "transaction_id", "failure_probability", failure_risk.failed().alias("failed")
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Return forecast and actual daily transaction counts per channel for the 28 days starting at `cutoff`."""
    return forecast.forecast_daily_volume(archive.booked(spark, data_dir), cutoff)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each feed row's amount, channel and hour are for its account."""
    return anomalies.score(
        archive.feed(spark, data_dir),
        anomalies.build_account_profiles(archive.booked(spark, data_dir)),
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality rules from historical data and evaluate each against the feed."""
    booked_df = archive.booked(spark, data_dir)
    quarantined_df = archive.quarantined(spark, data_dir)
    suggestions = rule_mining.suggest_rules(booked_df, quarantined_df)
    return rule_mining.evaluate_suggestions(
        suggestions, booked_df, quarantined_df, archive.feed(spark, data_dir)
    )
