"""Backfill the streaming jobs from an archive directory. Each writes to scratch space and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.scratch import scratch_path
from txnlake.sources import archive
from txnlake.streaming.bursts import AccountBursts
from txnlake.streaming.channel_windows import ChannelWindows
from txnlake.streaming.gated import (
    DailyKpis,
    FeedIngest,
    HighValueAlerts,
    QualityMonitor,
)
from txnlake.streaming.replay import replay_feed, replay_feed_as_csv, replay_table
from txnlake.streaming.settlement import PendingOutcomes


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the quality gate one delivery at a time, and return each row's outcome."""
    job = FeedIngest(spark, scratch_path(spark, "ingest"))
    replay_feed_as_csv(archive.feed(spark, data_dir), job.start)
    return job.outcomes()


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily count and value of clean feed rows."""
    job = DailyKpis(spark, scratch_path(spark, "daily-kpis"))
    replay_feed(archive.feed(spark, data_dir), job.start)
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule and feed date, flagging rates above the alert threshold."""
    job = QualityMonitor(spark, scratch_path(spark, "quality-monitor"))
    replay_feed(archive.feed(spark, data_dir), job.start)
    return job.read()


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per clean high-value feed row, numbered per account."""
    job = HighValueAlerts(spark, scratch_path(spark, "high-value-alerts"))
    replay_feed(archive.feed(spark, data_dir), job.start)
    return job.read()


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per channel over one-hour windows that slide every 15 minutes."""
    job = ChannelWindows(spark, scratch_path(spark, "channel-windows"))
    replay_feed(archive.feed(spark, data_dir), job.start)
    return job.read()


def stream_pending_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending transaction's outcome, or `UNSETTLED` if it has none within three days."""
    job = PendingOutcomes(spark, scratch_path(spark, "pending-outcomes"))
    replay_feed(archive.feed(spark, data_dir), job.start)
    return job.read()


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more rapid transactions per account in booked rows streamed out of order."""
    job = AccountBursts(spark, scratch_path(spark, "account-bursts"))
    replay_table(archive.booked(spark, data_dir), "transaction_id", job.start)
    return job.read()
