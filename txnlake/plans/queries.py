"""Trial runs of the batch jobs against an archive folder. Each writes to scratch space and returns its output."""

import datetime
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.models.dictionary import build_data_dictionary
from txnlake.models.facts import FACT_TABLE
from txnlake.operators.assertions import ChecksFailedError
from txnlake.operators.ranking import range_partition_id
from txnlake.plans import lean_analysis, model_build, report_pack
from txnlake.plans.books import TransactionStore
from txnlake.plans.compaction import MAX_ROWS_PER_FILE, MonthlyStore
from txnlake.plans.daily_loads import DailyWarehouse
from txnlake.plans.dated_store import DatePartitionedStore
from txnlake.plans.etl import LoadGuard
from txnlake.plans.incremental_facts import IncrementalFacts
from txnlake.plans.staged import StagedRun
from txnlake.quality.report import MAX_FAILURE_RATE
from txnlake.schema import (
    BOOKED_SCHEMA,
    CLEAN_TABLE,
    QUARANTINED_SCHEMA,
    REJECTED_TABLE,
)
from txnlake.scratch import scratch_path, scratch_scope, store
from txnlake.session import is_local
from txnlake.sources import archive, text_files
from txnlake.sources.warehouse import Warehouse

# The database is embedded in the JVM, so it only works with a local-mode session.
_IN_MEMORY_JDBC_URL = "jdbc:derby:memory:txnlake;create=true"
# An empty feed is safe here because a trial run has no previous load to overwrite.
_ALLOW_EMPTY_GUARD = LoadGuard(allow_empty=True)


@contextmanager
def _temporary_csv_feed(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a folder with the archived feed as CSV. On exit, delete it and all scratch data created in the block."""
    with scratch_scope(spark):
        folder = scratch_path(spark, "feed")
        text_files.write_csv(
            archive.feed(spark, data_dir).drop("feed_date"), folder, compression="gzip"
        )
        yield folder


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def etl_staged_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four stages, stopping and resuming after validation, and return the clean table."""
    warehouse = _create_scratch_warehouse(spark)
    with _temporary_csv_feed(spark, data_dir) as folder:
        work_folder = scratch_path(spark, "stages")
        StagedRun(
            folder, work_folder, warehouse, _ALLOW_EMPTY_GUARD, multi_line=True
        ).resume(through="validate")
        StagedRun(
            folder, work_folder, warehouse, _ALLOW_EMPTY_GUARD, multi_line=True
        ).resume()
    return warehouse.table(CLEAN_TABLE)


def model_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, build and check the staging and fact models, and return the fact table."""
    warehouse = _create_scratch_warehouse(spark)
    with _temporary_csv_feed(spark, data_dir) as folder:
        model_build.run(folder, warehouse, _ALLOW_EMPTY_GUARD, multi_line=True)
    return warehouse.table(FACT_TABLE)


def lean_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lean analysis and return its persisted channel summary."""
    output_path = scratch_path(spark, "analysis")
    with _temporary_csv_feed(spark, data_dir) as folder:
        return lean_analysis.run(
            spark, folder, output_path, guard=_ALLOW_EMPTY_GUARD, multi_line=True
        ).channel_summary


def report_pack_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dashboard reports and return their control totals."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.attach(
        CLEAN_TABLE, archive.table_path(data_dir, "booked_transactions"), BOOKED_SCHEMA
    )
    warehouse.attach(
        REJECTED_TABLE,
        archive.table_path(data_dir, "quarantined_transactions"),
        QUARANTINED_SCHEMA,
    )
    return report_pack.refresh_reports(warehouse)


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the booked transactions and return the merged table."""
    transaction_store = TransactionStore(spark, scratch_path(spark, "books"))
    transaction_store.start_from(archive.booked(spark, data_dir))
    transaction_store.merge_feed(archive.feed(spark, data_dir))
    return transaction_store.transactions()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book and return the quarantined rows that pass validation after standardisation."""
    transaction_store = TransactionStore(spark, scratch_path(spark, "books"))
    transaction_store.start_from(
        archive.booked(spark, data_dir), archive.quarantined(spark, data_dir)
    )
    return transaction_store.replay_quarantine()


def dated_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the booked rows by date, backfill the feed's new rows, and return a summary per date."""
    partitioned_store = DatePartitionedStore(spark, scratch_path(spark, "dated-store"))
    partitioned_store.start_from(archive.booked(spark, data_dir))
    partitioned_store.backfill(archive.feed(spark, data_dir))
    return partitioned_store.summary()


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the feed in batches of complete deliveries and return the resulting fact table."""
    feed = archive.feed(spark, data_dir)
    root = scratch_path(spark, "facts")
    row_batch_id = range_partition_id(feed, F.unix_date("feed_date"), num_batches)
    for batch_id in range(num_batches):
        IncrementalFacts(spark, root).merge(feed.filter(row_batch_id == batch_id))
    return IncrementalFacts(spark, root).read()


def etl_guarded_daily_load(
    spark: SparkSession, data_dir: str, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Load deliveries in date order, holding back those above `max_failure_rate`, and return the run log."""
    warehouse = DailyWarehouse(spark, scratch_path(spark, "daily"))
    # The exception is meant to alert a scheduler. Here the run log already shows which days were held or empty.
    with suppress(ChecksFailedError):
        warehouse.load(archive.feed(spark, data_dir), max_failure_rate)
    return warehouse.run_log()


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[datetime.date] = (
        datetime.date(2026, 1, 15),
        datetime.date(2026, 2, 18),
    ),
) -> DataFrame:
    """Load the full feed, roll back the deliveries for `days`, and return each row's original and current table."""
    warehouse = DailyWarehouse(spark, scratch_path(spark, "daily"))
    warehouse.start_from(archive.feed(spark, data_dir))
    warehouse.withdraw(days)
    return warehouse.outcomes()


def model_catalog_publish(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the feed, staging view and fact table, and return their data dictionary as read from a new session."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), namespace)
    model_build.load_feed(archive.feed(spark, data_dir), warehouse)
    model_build.build(warehouse)
    return store(build_data_dictionary(spark.newSession(), warehouse.namespace), spark)


def warehouse_compaction(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write the booked rows to daily files, compact them by month, and return each row with its file number."""
    monthly_store = MonthlyStore(spark, scratch_path(spark, "monthly"))
    monthly_store.append(archive.booked(spark, data_dir))
    monthly_store.compact(max_rows_per_file)
    return monthly_store.with_file_numbers()
