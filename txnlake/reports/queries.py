"""Entry points for running each report on an archive directory."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.reports import accounts, approximate, compliance, kpis
from txnlake.scratch import scratch_path
from txnlake.sources import archive
from txnlake.sources.parquet import replace_parquet


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume and value per day."""
    return kpis.daily_kpis(archive.booked(spark, data_dir))


def monthly_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per channel and month."""
    return kpis.monthly_channel_totals(archive.booked(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month growth of each channel's total."""
    return kpis.monthly_growth(archive.booked(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume and value per channel."""
    return kpis.channel_summary(archive.booked(spark, data_dir))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday transactions."""
    return kpis.weekend_comparison(archive.booked(spark, data_dir))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of ingested rows loaded into the clean table."""
    return kpis.load_health(
        archive.booked(spark, data_dir), archive.quarantined(spark, data_dir)
    )


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per reject reason."""
    return kpis.rejection_breakdown(archive.quarantined(spark, data_dir))


def rolling_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel metrics with rolling and month-to-date totals."""
    return kpis.rolling_channel_kpis(archive.booked(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and failure counts per channel, weekday and hour."""
    return kpis.hourly_activity(archive.booked(spark, data_dir))


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by month, channel, type and status, including all subtotals."""
    return kpis.subtotals(archive.booked(spark, data_dir))


def top_accounts_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the highest totals."""
    return accounts.top_accounts(archive.booked(spark, data_dir))


def top_accounts_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts ranked tenth or better, including ties."""
    return accounts.top_accounts_with_ties(archive.booked(spark, data_dir))


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and exact rank of every account."""
    return accounts.rank_all_accounts(archive.booked(spark, data_dir))


def account_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account ids that differ only in case or padding, which rankings treat as separate accounts."""
    return accounts.find_account_id_variants(archive.booked(spark, data_dir))


def monthly_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top accounts per channel and month, flagging new entries."""
    return accounts.top_accounts_by_month(archive.booked(spark, data_dir))


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account statements with running totals."""
    return accounts.statements(archive.booked(spark, data_dir))


def high_value_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-value transactions for compliance monitoring."""
    return compliance.high_value_transactions(archive.booked(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact absolute amount percentiles per channel and transaction type."""
    return compliance.absolute_amount_percentiles(archive.booked(spark, data_dir))


def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposits that are each within the high-value threshold but together exceed it within 24 hours."""
    return compliance.detect_split_deposits(archive.booked(spark, data_dir))


def account_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are unusually large for their account."""
    return compliance.detect_account_outliers(archive.booked(spark, data_dir))


def adaptive_high_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a high-value threshold for each channel from its amount distribution."""
    return compliance.compute_adaptive_limits(archive.booked(spark, data_dir))


def approx_account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account ranks by total, accurate to within one percent of the account count."""
    return approximate.estimate_account_ranks(archive.booked(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per channel and day, then use the sketches to estimate daily and 30-day active accounts."""
    sketches = approximate.build_daily_account_sketches(archive.booked(spark, data_dir))
    return approximate.estimate_active_accounts(
        replace_parquet(sketches, scratch_path(spark, "account-sketches"))
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel and month."""
    return approximate.estimate_amount_percentiles(archive.booked(spark, data_dir))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the feed and estimate their row counts."""
    return approximate.find_heavy_hitter_accounts(archive.feed(spark, data_dir))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of booked transaction ids, then check the feed's ids against it."""
    id_filter = approximate.build_booked_id_filter(archive.booked(spark, data_dir))
    stored_filter = replace_parquet(id_filter, scratch_path(spark, "booked-ids"))
    return approximate.screen_ids(archive.feed(spark, data_dir), stored_filter)
