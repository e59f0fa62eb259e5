"""Build the warehouse models in three independently runnable steps: load, build and check."""

import logging

from pyspark.sql import DataFrame

from txnlake.models import facts
from txnlake.models.dictionary import DESCRIPTIONS, publish_staging
from txnlake.models.enrich import nullify_empty_strings
from txnlake.models.facts import FACT_TABLE, FEED_TABLE, STAGING_VIEW
from txnlake.plans.etl import LoadGuard, commit_load
from txnlake.schema import FIELDS
from txnlake.scratch import scratch_scope, store
from txnlake.sources.deliveries import read_deliveries
from txnlake.sources.warehouse import Warehouse

VERDICT_TABLE = "check_verdicts"

log = logging.getLogger(__name__)


def load_feed(
    feed: DataFrame, warehouse: Warehouse, malformed: DataFrame | None = None
) -> None:
    """Overwrite the feed table with the raw string rows and publish its staging view."""
    raw_rows = nullify_empty_strings(feed.select("arrival_seq", *FIELDS))
    commit_load(warehouse, {FEED_TABLE: raw_rows}, malformed, DESCRIPTIONS)
    publish_staging(warehouse)


def load(
    folder: str,
    warehouse: Warehouse,
    guard: LoadGuard = LoadGuard(),
    multi_line: bool = False,
) -> None:
    """Run `load_feed` on the CSV files in `folder`. Malformed lines go to a separate table in the same commit."""
    with scratch_scope(warehouse.spark):
        deliveries = read_deliveries(
            warehouse.spark, folder, multi_line=multi_line, detect_sequence=True
        )
        feed = deliveries.feed()
        guard.require_rows(feed)
        load_feed(feed, warehouse, deliveries.malformed())


def build(warehouse: Warehouse, staged: DataFrame | None = None) -> None:
    """Rebuild the fact table from the staging view, or from `staged` if the view has already been read."""
    staged = warehouse.table(STAGING_VIEW) if staged is None else staged
    warehouse.rebuild(FACT_TABLE, facts.facts(staged), DESCRIPTIONS[FACT_TABLE])


def check(warehouse: Warehouse, staged: DataFrame | None = None) -> DataFrame:
    """Run the nine data quality checks, then persist, log and return the results. Failures do not remove rows."""
    staged = warehouse.table(STAGING_VIEW) if staged is None else staged
    warehouse.rebuild(
        VERDICT_TABLE, facts.check_models(staged, warehouse.table(FACT_TABLE))
    )
    results = warehouse.table(VERDICT_TABLE)
    for result in results.collect():
        if result.passed:
            log.info("%s passed", result.check_name)
        else:
            log.warning("%s failed %d times", result.check_name, result.failures)
    return results


def run(
    folder: str,
    warehouse: Warehouse,
    guard: LoadGuard = LoadGuard(),
    multi_line: bool = False,
) -> DataFrame:
    """Run load, build and check, evaluating the staging view only once. Return the check results."""
    load(folder, warehouse, guard, multi_line)
    with scratch_scope(warehouse.spark):
        staged = store(warehouse.table(STAGING_VIEW))
        build(warehouse, staged)
        return check(warehouse, staged)
