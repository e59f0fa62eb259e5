"""Analysis job: clean a feed with the lean model, summarise it by channel and rank its accounts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.parsing import read_money
from txnlake.models import lean
from txnlake.plans.etl import LoadGuard
from txnlake.reports import accounts, kpis
from txnlake.schema import FIELDS
from txnlake.scratch import scratch_scope, store
from txnlake.session import run_concurrently
from txnlake.sources.deliveries import MALFORMED_FOLDER, read_deliveries
from txnlake.sources.parquet import replace_parquet

ROWS_FOLDER = "clean_transactions"
SUMMARY_FOLDER = "channel_summary"
TOP_ACCOUNTS_FOLDER = "top_accounts"

_FUNNEL_LOG_FORMAT = "%(raw_count)s raw, %(deduped_count)s deduplicated, %(clean_count)s kept (%(pass_rate_pct)s%%)"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """The `lean.funnel` metrics and the three persisted outputs."""

    funnel: dict
    clean_rows: DataFrame
    channel_summary: DataFrame
    top_accounts: DataFrame


def run(
    spark: SparkSession,
    folder: str,
    output_path: str,
    max_rank: int = 10,
    guard: LoadGuard = LoadGuard(),
    multi_line: bool = False,
) -> AnalysisResult:
    """Analyse the CSV files in `folder`, overwriting the three outputs and the malformed lines under `output_path`.

    Rows are shuffled once. Funnel metrics are collected while the clean rows are materialized.
    """
    funnel = Observation()
    with scratch_scope(spark):
        deliveries = read_deliveries(
            spark, folder, multi_line=multi_line, detect_sequence=True
        )
        feed = deliveries.feed()
        guard.require_rows(feed)
        # Rows keep their unrounded amount. Sums use the amount rounded to cents, which requires the raw string.
        feed = feed.select(
            "arrival_seq", *FIELDS, read_money(F.col("amount")).alias("money")
        )
        deduplicated = lean.deduplicate_feed(feed).observe(
            funnel, *lean.funnel_aggregates()
        )
        clean = store(deduplicated.filter("is_kept").select(*feed.columns))
        log.info(_FUNNEL_LOG_FORMAT, funnel.get)

        rounded = clean.withColumn("amount", F.col("money"))
        channel_summary = kpis.channel_summary(rounded)
        top_accounts = accounts.top_accounts_with_ties(rounded, max_rank)
        clean, saved_summary, saved_top_accounts, _ = run_concurrently(
            spark,
            lambda: replace_parquet(
                clean.drop("money"), f"{output_path}/{ROWS_FOLDER}"
            ),
            lambda: replace_parquet(channel_summary, f"{output_path}/{SUMMARY_FOLDER}"),
            lambda: replace_parquet(
                top_accounts, f"{output_path}/{TOP_ACCOUNTS_FOLDER}"
            ),
            lambda: deliveries.set_malformed_aside(f"{output_path}/{MALFORMED_FOLDER}"),
        )
    sorted_summary = saved_summary.orderBy(F.desc("transaction_count"), "channel")
    return AnalysisResult(
        funnel.get,
        clean,
        sorted_summary,
        saved_top_accounts.orderBy("rank", "account_id"),
    )
