"""Main ETL job: load delivered CSV files into the clean and rejected warehouse tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnlake.folders import validate_overwrite_path
from txnlake.models.enrich import enrich
from txnlake.operators import rules
from txnlake.operators.assertions import ChecksFailedError
from txnlake.operators.rules import Rule
from txnlake.quality import conformance, gate
from txnlake.quality.report import MAX_FAILURE_RATE, QualityReport
from txnlake.schema import CLEAN_TABLE, MALFORMED_TABLE, REJECTED_TABLE
from txnlake.scratch import scratch_scope, store
from txnlake.sources import text_files
from txnlake.sources.deliveries import read_deliveries
from txnlake.sources.warehouse import TableDescription, Warehouse

QUARANTINE_FOLDER = "quarantine_csv"

_EMPTY_FEED_FAILURES = {"delivery_present": 1}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadGuard:
    """Preconditions for overwriting the warehouse tables. By default the feed only has to be non-empty."""

    max_failure_rate: float | None = None
    allow_empty: bool = False

    def require_rows(self, feed: DataFrame) -> None:
        """Raise `ChecksFailedError` if the feed is empty, unless `allow_empty` is set."""
        if not self.allow_empty and feed.isEmpty():
            raise ChecksFailedError(_EMPTY_FEED_FAILURES)

    def check(self, report: QualityReport) -> None:
        """Log the quality report and raise `ChecksFailedError` if the feed fails a precondition."""
        log.info("quality report\n%s", report.text)
        if report.total_records == 0 and not self.allow_empty:
            raise ChecksFailedError(_EMPTY_FEED_FAILURES)
        if (
            self.max_failure_rate is not None
            and report.failure_rate > self.max_failure_rate
        ):
            raise ChecksFailedError({"failure_rate": report.failed_records})
        if report.failure_rate > MAX_FAILURE_RATE:
            log.warning(
                "the failure rate of %.3f is above the usual limit", report.failure_rate
            )


def commit_load(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    malformed: DataFrame | None,
    descriptions: Mapping[str, TableDescription] | None = None,
) -> None:
    """Replace `tables` and the `malformed` lines in a single commit, so they always reconcile with the feed."""
    malformed_tables = {} if malformed is None else {MALFORMED_TABLE: malformed}
    warehouse.rebuild_all({**tables, **malformed_tables}, descriptions)
    if malformed_tables and (
        malformed_count := warehouse.table(MALFORMED_TABLE).count()
    ):
        log.warning(
            "%d malformed lines are kept in %s",
            malformed_count,
            warehouse.name_of(MALFORMED_TABLE),
        )


def load_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    added_rules: Sequence[Rule] = (),
    arrival_column: str = "arrival_seq",
    guard: LoadGuard = LoadGuard(),
    malformed: DataFrame | None = None,
) -> QualityReport:
    """Validate a raw feed, replace the clean and rejected tables together and export the rejected rows as CSV.

    Rows are tagged once, and the guard checks the quality report before any table is modified. The CSV is
    exported from the rejected table after the commit.
    """
    tagged = store(gate.tag_feed(feed, added_rules, arrival_column))
    report = QualityReport.of(
        rules.count_tagged(tagged),
        [*gate.REASON_CODES, *(rule.code for rule in added_rules)],
    )
    guard.check(report)
    export_path = validate_overwrite_path(
        warehouse.spark, warehouse.path_of(QUARANTINE_FOLDER)
    )
    tables = {
        CLEAN_TABLE: enrich(rules.accepted(tagged)),
        REJECTED_TABLE: gate.quarantine_rows(tagged),
    }
    commit_load(warehouse, tables, malformed)
    text_files.write_csv(warehouse.table(REJECTED_TABLE), export_path)
    return report


def run(
    folder: str,
    warehouse: Warehouse,
    added_rules: Sequence[Rule] = (),
    sequence_column: str | None = None,
    strict: bool = False,
    guard: LoadGuard = LoadGuard(),
    multi_line: bool = False,
) -> QualityReport:
    """Load all files under `folder` as one feed, overwriting the previous load.

    Each file is parsed using its own header. Malformed records go to a separate table; every other record
    goes to the clean table or, with all its reason codes, to the rejected table and the quarantine CSV.
    Records are ordered by file path and line, or by the source's `sequence_column` if given.

    An unparseable amount or timestamp is loaded as null, or fails the run if `strict` is set. If that check,
    the guard or a write to any of the three tables fails, all three are left unchanged.
    """
    with scratch_scope(warehouse.spark):
        deliveries = read_deliveries(
            warehouse.spark, folder, sequence_column, multi_line
        )
        records = deliveries.records().drop("file_name")
        if strict:
            conformance.require_parseable(records, "line_seq")
        return load_feed(
            records, warehouse, added_rules, "line_seq", guard, deliveries.malformed()
        )
