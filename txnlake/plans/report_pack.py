"""Refresh the seven dashboard reports together, and publish them as warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.money import total
from txnlake.reports import accounts, compliance, kpis
from txnlake.schema import CLEAN_TABLE, MONEY, REJECTED_TABLE
from txnlake.scratch import scratch_scope, store
from txnlake.sources.warehouse import Warehouse

# Maps each report table to the column summed as its control total, for reconciliation across reports.
CONTROL_COLUMNS = {
    "daily_kpis": "total_value",
    "mom_growth": "monthly_total",
    "top_accounts_limit": "total_value",
    "high_value_monitor": "amount",
    "weekend_comparison": "total_value",
    "load_health": "total_ingested",
    "rejection_breakdown": "occurrences",
}


def _build_reports(clean: DataFrame, rejected: DataFrame) -> dict[str, DataFrame]:
    daily_rollup = store(kpis.daily_rollup(clean))
    return {
        "daily_kpis": kpis.daily_kpis(daily_rollup),
        "mom_growth": kpis.monthly_growth(daily_rollup),
        "top_accounts_limit": accounts.top_accounts(clean),
        "high_value_monitor": compliance.high_value_transactions(clean),
        "weekend_comparison": kpis.weekend_comparison(daily_rollup),
        "load_health": kpis.load_health(clean, rejected),
        "rejection_breakdown": kpis.rejection_breakdown(rejected),
    }


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each report table."""
    totals = [
        warehouse.table(name).agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            total(column).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def refresh_reports(warehouse: Warehouse) -> DataFrame:
    """Rebuild all seven report tables from the clean and rejected tables, and return their control totals.

    Each input is resolved once, which pins its file listing for all reports, and the reports are
    committed together, so they always reflect a consistent snapshot.
    """
    clean = warehouse.table(CLEAN_TABLE).withColumn(
        "amount", F.col("amount").try_cast(MONEY)
    )
    rejected = warehouse.table(REJECTED_TABLE)
    with scratch_scope(warehouse.spark):
        warehouse.rebuild_all(_build_reports(clean, rejected))
    return compute_control_totals(warehouse)
