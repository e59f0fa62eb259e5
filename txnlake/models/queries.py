"""Entry points for running the models against an archive directory."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.models import dictionary, facts, history, lean
from txnlake.models.enrich import enrich
from txnlake.operators.assertions import require_passed
from txnlake.schema import FEED_SCHEMA
from txnlake.scratch import scratch_path, store
from txnlake.sources import archive
from txnlake.sources.warehouse import Warehouse


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows, cast and standardised, with calendar fields and the high-value flag."""
    return enrich(archive.feed(spark, data_dir).drop("feed_date"))


def model_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view: one standardised row per transaction ID."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.attach(
        facts.FEED_TABLE, archive.table_path(data_dir, "raw_transactions"), FEED_SCHEMA
    )
    return dictionary.publish_staging(warehouse)


def model_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact model directly from the feed without materialising anything."""
    return facts.facts(facts.build_staging(archive.feed(spark, data_dir)))


def assertion_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the nine checks on the staging and fact models and return their results.

    With `strict`, raise `ChecksFailedError` after all checks have run if any of them failed.
    """
    staging_df = store(
        facts.build_staging(archive.feed(spark, data_dir)).drop(
            "arrival_seq", "currency"
        )
    )
    results_df = facts.check_models(staging_df, facts.facts(staging_df))
    if strict:
        results_df = store(results_df)
        require_passed(results_df)
    return results_df


def lean_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows kept by the lean cleaning pipeline."""
    return lean.clean_rows(archive.feed(spark, data_dir).drop("feed_date"))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each stage of the lean cleaning pipeline."""
    return lean.funnel(archive.feed(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and read the transaction status history table."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    versions_df = history.status_history(
        archive.booked(spark, data_dir), archive.feed(spark, data_dir)
    )
    warehouse.rebuild("status_history", versions_df)
    return warehouse.table("status_history")
