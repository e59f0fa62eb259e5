import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import collect_column, feed, pairs
from txnlake.models.enrich import enrich
from txnlake.operators import rules
from txnlake.quality import conformance, gate, report
from txnlake.sources import archive


def get_reject_reasons(spark, *changes, added=()):
    return collect_column(
        gate.tag_feed(feed(spark, *changes), added), "reject_reason", "arrival_seq"
    )


def test_each_rule_rejects_only_violating_rows(spark):
    cases = [
        ({}, ""),
        ({"account_id": ""}, "MISSING_ACCOUNT_ID;"),
        ({"account_id": None}, "MISSING_ACCOUNT_ID;"),
        ({"account_id": "  "}, ""),
        ({"transaction_timestamp": ""}, "MISSING_TIMESTAMP;"),
        ({"transaction_timestamp": "yesterday"}, ""),
        ({"status": "LOST"}, "INVALID_STATUS;"),
        ({"status": None}, "INVALID_STATUS;"),
        ({"channel": "FAX"}, "INVALID_CHANNEL;"),
        ({"channel": " online "}, "INVALID_CHANNEL;"),
        ({"transaction_type": "DEPOSIT", "amount": "-50"}, "NEGATIVE_DEPOSIT_AMOUNT;"),
        (
            {"transaction_type": "DEPOSIT", "amount": "-0.004"},
            "NEGATIVE_DEPOSIT_AMOUNT;",
        ),
        ({"transaction_type": "DEPOSIT", "amount": "-0.0"}, ""),
        ({"transaction_type": "DEPOSIT", "amount": "-1d"}, ""),
        ({"transaction_type": "deposit", "amount": "-50"}, ""),
        ({"transaction_type": "WITHDRAWAL", "amount": "-50"}, ""),
        ({"channel": "", "account_id": ""}, "MISSING_ACCOUNT_ID;INVALID_CHANNEL;"),
    ]
    assert get_reject_reasons(spark, *[change for change, _ in cases]) == [
        reason for _, reason in cases
    ]


@pytest.mark.usefixtures("either_join")
def test_flags_duplicates_even_if_first_occurrence_is_rejected(spark):
    same_id = {"transaction_id": "x"}
    null_id = {"transaction_id": None}
    empty_id = {"transaction_id": ""}
    duplicate_reason = "DUPLICATE_TRANSACTION_ID;"
    assert get_reject_reasons(
        spark, same_id | {"status": "LOST"}, same_id, null_id, empty_id
    ) == ["INVALID_STATUS;", duplicate_reason, "", duplicate_reason]


def test_deduplication_keeps_earliest_arrival_regardless_of_row_order(spark):
    late_row = {"transaction_id": "x", "amount": "200", "arrival_seq": 9}
    early_row = {"transaction_id": "x", "amount": "100"}
    tagged_df = gate.tag_feed(feed(spark, late_row, early_row))
    assert collect_column(rules.accepted(tagged_df), "amount") == ["100"]
    assert collect_column(rules.rejected(tagged_df), "amount") == ["200"]


def test_custom_rules_are_reported_after_standard_rules(spark):
    custom_rules = [
        rules.forbid("TOO_LARGE", F.col("amount").try_cast("double") > 100),
        rules.UniqueRule("SAME_AMOUNT", ["account_id", "amount"], "arrival_seq"),
    ]
    actual = get_reject_reasons(
        spark,
        {"amount": "101", "status": ""},
        {"amount": "101"},
        {"amount": None},
        added=custom_rules,
    )
    assert actual == ["INVALID_STATUS;TOO_LARGE;", "TOO_LARGE;SAME_AMOUNT;", ""]


def test_count_reasons_matches_tagged_counts(spark, awkward_archive):
    feed_df = archive.feed(spark, awkward_archive)
    extended_rules = gate.extended_rules()
    expected_df = rules.count_tagged(
        gate.tag_feed(feed_df, extended_rules), ["feed_date"]
    )
    assert_same_rows(
        collect_tuples(gate.count_reasons(feed_df, ["feed_date"], extended_rules)),
        collect_tuples(expected_df),
    )


def test_report_counts_failed_row_once_and_each_violation_separately(spark):
    quality_report = report.QualityReport.of(
        gate.count_reasons(feed(spark, {}, {"transaction_id": "t1", "account_id": ""}))
    )
    assert (
        quality_report.total_records,
        quality_report.passed_records,
        quality_report.failed_records,
    ) == (2, 1, 1)
    assert list(quality_report.violations.values()) == [1, 0, 1, 0, 0, 0]
    assert quality_report.text.splitlines()[:2] == [
        "Total records processed : 2",
        "Passed validation       : 1 (50.0%)",
    ]


def test_failure_rate_at_threshold_does_not_alert(spark):
    threshold_day = dt.date(2026, 1, 6)
    alert_day = dt.date(2026, 1, 7)
    failures_by_day = {threshold_day: 1, alert_day: 2}
    rows = [
        {"feed_date": day, "status": "LOST" if n < count else "FAILED"}
        for day, count in failures_by_day.items()
        for n in range(10)
    ]
    rates_df = report.compute_failure_rates(
        gate.count_reasons(feed(spark, *rows), ["feed_date"]), ["feed_date"]
    )
    assert pairs(rates_df, "feed_date", "is_alert") == {
        threshold_day: False,
        alert_day: True,
    }


def test_strict_mode_raises_only_on_unparseable_values(spark):
    valid_df = feed(spark, {"amount": ""}, {})
    invalid_df = feed(spark, {}, {"amount": "12,50"})
    assert conformance.find_unparseable_values(valid_df, strict=True).isEmpty()
    assert collect_column(enrich(valid_df, strict=True), "amount") == [None, 42.5]
    with pytest.raises(
        conformance.UnparseableValueError, match="row 2: unreadable amount '12,50'"
    ):
        conformance.find_unparseable_values(invalid_df, strict=True)
    with pytest.raises(SparkRuntimeException, match="unreadable amount: '12,50'"):
        enrich(invalid_df, strict=True).collect()


def test_schema_check_separates_conforming_rows_from_violations(spark):
    changes = [
        {"amount": "1.005", "status": "LOST"},
        {"amount": "1e10"},
        {"transaction_id": "t1"},
        {"currency": ""},
    ]
    checked_df = conformance.check_schema(feed(spark, *changes))
    assert pairs(
        conformance.filter_conforming_rows(checked_df), "transaction_id", "amount"
    ) == {"t1": Decimal("1.01")}
    actual = pairs(conformance.violations(checked_df), "arrival_seq", "violation")
    assert actual == {2: "out_of_range", 3: "duplicate_key", 4: "missing"}
