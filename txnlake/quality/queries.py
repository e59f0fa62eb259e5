"""Data quality queries that run against an archive directory. Side outputs are written to scratch space."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.money import is_negative_deposit
from txnlake.functions.parsing import read_amount
from txnlake.models import facts
from txnlake.models.enrich import cast_to_warehouse_types, nullify_empty_strings
from txnlake.operators import assertions, rules
from txnlake.operators.rules import REASON
from txnlake.quality import (
    comparison,
    conformance,
    duplicates,
    files,
    gate,
    profile,
    quarantine,
    reconciliation,
    report,
    timeliness,
)
from txnlake.quality.declared_checks import run_declared_checks
from txnlake.schema import CHANNELS, FIELDS
from txnlake.scratch import scratch_path, store
from txnlake.sources import archive, deliveries, text_files
from txnlake.sources.parquet import write_parquet

log = logging.getLogger(__name__)


def gate_tag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every feed row with the codes of the standard rules it fails."""
    tagged_df = gate.tag_feed(archive.feed(spark, data_dir))
    return tagged_df.select(
        "arrival_seq",
        "transaction_id",
        REASON,
        gate.failed_rule_count().alias("failed_rules"),
    )


def gate_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that pass the quality gate, with fields still as strings."""
    return rules.accepted(gate.tag_feed(archive.feed(spark, data_dir)))


def gate_extended_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected with the extended rules enabled, flagging those that pass the standard rules."""
    rejected_df = rules.rejected(
        gate.tag_feed(archive.feed(spark, data_dir), gate.extended_rules())
    )
    return rejected_df.select(
        "arrival_seq", REASON, gate.breaks_only_added_rules().alias("newly_rejected")
    )


def quarantine_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected feed rows and their reasons to CSV for the sender, and read them back."""
    rejected_df = gate.quarantine_rows(
        gate.tag_feed(archive.feed(spark, data_dir))
    ).select("arrival_seq", *FIELDS, REASON)
    export_dir = scratch_path(spark, "quarantine-export")
    log.info(
        "quarantined %d rows in %s",
        text_files.write_csv(rejected_df, export_dir),
        export_dir,
    )
    return text_files.read_csv(spark, export_dir, rejected_df.schema)


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that fail each rule."""
    return report.count_violations(
        gate.count_reasons(archive.feed(spark, data_dir))
    ).drop("total_records")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts and rates for the feed, with a human-readable report."""
    return report.summary(gate.count_reasons(archive.feed(spark, data_dir))).drop(
        "per_rule"
    )


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate of each delivery and flag rates above 10%."""
    return report.compute_failure_rates(
        gate.count_reasons(archive.feed(spark, data_dir), ["feed_date"]), ["feed_date"]
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each delivery's row count and total value by passed, duplicate and invalid rows."""
    return reconciliation.compute_delivery_totals(
        gate.tag_feed(archive.feed(spark, data_dir))
    )


def sender_control_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's row count and total value against the sender's control totals."""
    return reconciliation.reconcile_control_totals(
        archive.feed(spark, data_dir), archive.delivery_controls(spark, data_dir)
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and total value rejected solely by each rule."""
    return reconciliation.compute_rule_impact(
        gate.tag_feed(archive.feed(spark, data_dir))
    )


def strict_cast_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return unparseable amounts and timestamps, and whether their rows would pass the quality gate.

    If `strict` is set, any such value raises `UnparseableValueError`.
    """
    return conformance.find_unparseable_values(archive.feed(spark, data_dir), strict)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed rows that conform to the warehouse schema, and return the violations for the rest."""
    checked_df = store(
        conformance.check_schema(archive.feed(spark, data_dir).drop("feed_date"))
    )
    write_parquet(
        conformance.filter_conforming_rows(checked_df),
        scratch_path(spark, "conforming"),
    )
    return conformance.violations(checked_df)


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate transaction IDs in the feed."""
    return assertions.repeated_values(
        nullify_empty_strings(archive.feed(spark, data_dir)), "transaction_id"
    )


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null transaction ID, account ID or amount in the standardised feed."""
    standardised_df = facts.standardise_feed(archive.feed(spark, data_dir))
    null_cells_df = assertions.find_null_cells(
        standardised_df, ["transaction_id", "account_id", "amount"]
    )
    return null_cells_df.select("arrival_seq", "column_name", "feed_date")


def assert_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status and channel values that are still invalid after standardisation."""
    standardised_df = facts.standardise_feed(archive.feed(spark, data_dir))
    return assertions.count_unaccepted_values(
        standardised_df, {"status": facts.STAGING_STATUSES, "channel": CHANNELS}
    )


def assert_no_negative_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposits in the feed that have a negative amount."""
    feed_df = nullify_empty_strings(archive.feed(spark, data_dir)).withColumn(
        "amount", read_amount(F.col("amount"))
    )
    columns = ["arrival_seq", "transaction_id", "transaction_type", "amount"]
    return assertions.find_violating_rows(
        feed_df, is_negative_deposit(F.col("amount")), columns
    )


def configured_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-declared checks against the feed and return the result of each."""
    return run_declared_checks(
        archive.feed(spark, data_dir), archive.column_checks(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed field's completeness, padding, distinct count and most frequent value."""
    return profile.profile_columns(archive.feed(spark, data_dir))


def enum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown categorical values in the feed, when they appeared, and whether standardisation fixes them."""
    return profile.detect_enum_drift(archive.feed(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in feed amounts against booked history, per channel and month."""
    return profile.compute_amount_drift(
        archive.feed(spark, data_dir), archive.booked(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival delays for each delivery."""
    return timeliness.profile_late_arrivals(archive.feed(spark, data_dir))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how valid late-arriving rows changed each date's volume and value after it was first reported."""
    return timeliness.restatements(
        cast_to_warehouse_types(
            rules.accepted(gate.tag_feed(archive.feed(spark, data_dir)))
        )
    )


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per channel and delivery, flagging volumes far above or below the baseline for that weekday."""
    return timeliness.detect_volume_anomalies(archive.feed(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a channel delivered no rows."""
    return timeliness.find_delivery_gaps(archive.feed(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to scratch space, and report header and line issues for each delivered file."""
    parsed = deliveries.parse_lines(archive.lines(spark, data_dir))
    parsed.set_malformed_aside(scratch_path(spark, "malformed-lines"))
    return files.audit(parsed)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in each delivered file."""
    return files.infer_types(deliveries.parse_lines(archive.lines(spark, data_dir)))


def csv_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that duplicate an earlier file under a different name."""
    return files.find_redelivered_files(archive.lines(spark, data_dir))


def cleaning_paths_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows on which the three cleaning paths disagree."""
    return comparison.compare_cleaning_paths(archive.feed(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, distinguishing harmless retries from conflicting versions."""
    return duplicates.find_duplicate_conflicts(archive.feed(spark, data_dir))


def feed_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose ID is already booked, with the fields that differ from the booked record."""
    return duplicates.diff_against_booked(
        archive.feed(spark, data_dir), archive.booked(spark, data_dir)
    )


def double_post_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings booked again under a new ID within one minute."""
    return duplicates.find_double_posts(archive.booked(spark, data_dir))


def retry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed rows that are duplicates of the same transaction."""
    return duplicates.find_retry_clusters(archive.feed(spark, data_dir))


def reject_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject rates by month, channel and rule."""
    return quarantine.summarise_root_causes(
        archive.quarantined(spark, data_dir), archive.booked(spark, data_dir)
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each quarantined transaction is booked, was resent as a valid row, or is still open."""
    return quarantine.get_resolution_status(
        archive.quarantined(spark, data_dir),
        archive.booked(spark, data_dir),
        archive.feed(spark, data_dir),
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to ten quarantined rows per reject reason."""
    return quarantine.sample_for_review(archive.quarantined(spark, data_dir))
