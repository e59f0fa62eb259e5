"""Test delivery, duplicate and quarantine monitoring on cases small enough to verify by hand."""

import datetime as dt
from decimal import Decimal

from tests.rows import (
    NOON,
    VALID_ROW,
    booked,
    collect_column,
    feed,
    pairs,
    quarantined,
    table,
)
from txnlake.models.enrich import cast_to_warehouse_types
from txnlake.quality import (
    duplicates,
    files,
    gate,
    profile,
    quarantine,
    reconciliation,
    timeliness,
)
from txnlake.reports import accounts
from txnlake.schema import LINES_SCHEMA

DAY = VALID_ROW["feed_date"]


def feed_date_override(offset_days: int) -> dict:
    return {"feed_date": DAY + dt.timedelta(days=offset_days)}


def test_delivery_row_counts_and_amounts_reconcile(spark):
    feed_df = feed(
        spark,
        {"amount": "10"},
        {"amount": "unknown"},
        {"amount": "200", "transaction_id": "t1", "status": "LOST"},
        {"amount": "3000.005", "status": "LOST"},
    )
    totals = reconciliation.compute_delivery_totals(gate.tag_feed(feed_df)).collect()
    assert totals == [
        (DAY, 4, Decimal("3210.01"), 2, 10, 1, 200, 1, Decimal("3000.01"))
    ]

    impact = {
        row.rule_name: row[1:]
        for row in reconciliation.compute_rule_impact(gate.tag_feed(feed_df)).collect()
    }
    assert impact.pop("invalid_status") == (2, 1, Decimal("3000.01"))
    assert impact.pop("duplicate_transaction_id") == (1, 0, 0)
    assert list(impact.values()) == [(0, 0, 0)] * 4


def test_each_late_delivery_counts_as_one_restatement(spark):
    overrides = [
        feed_date_override(days) | {"amount": "1"} for days in (-1, 0, 1, 1, 9)
    ]
    feed_df = feed(spark, *overrides, {"transaction_timestamp": "soon"})
    restatements = timeliness.restatements(cast_to_warehouse_types(feed_df)).collect()
    assert restatements == [(NOON.date(), 2, 2, 5, 5, 2, DAY + dt.timedelta(days=9))]


def test_volume_baseline_uses_same_weekday_of_previous_weeks(spark):
    counts_by_day = {0: 40, 1: 2, 7: 44, 8: 2, 14: 15, 15: 5, 21: 90, 28: 30}
    feed_df = feed(
        spark,
        *[
            feed_date_override(day)
            for day, count in counts_by_day.items()
            for _ in range(count)
        ]
    )
    alerts_df = timeliness.detect_volume_anomalies(feed_df, ["MOBILE"])
    assert collect_column(alerts_df, "expected_rows", "feed_date") == [
        None,
        None,
        None,
        None,
        42,
        2,
        40,
        42,
    ]
    assert collect_column(alerts_df, "verdict", "feed_date") == [
        *["unknown"] * 4,
        "short",
        "normal",
        "flooded",
        "normal",
    ]


def test_gaps_include_missing_deliveries_and_date_range_boundaries(spark):
    feed_df = feed(
        spark,
        feed_date_override(0),
        feed_date_override(3) | {"channel": "ATM"},
        feed_date_override(5),
    )
    gaps = timeliness.find_delivery_gaps(feed_df, ["MOBILE", "ATM", "POS"]).collect()
    actual = {(gap.channel, (gap.gap_start - DAY).days, gap.gap_days) for gap in gaps}
    assert actual == {("MOBILE", 1, 4), ("ATM", 0, 3), ("ATM", 4, 2), ("POS", 0, 6)}


def test_retries_cluster_transitively_across_timestamp_and_id_changes(spark):
    later = {"transaction_timestamp": "2026-01-05T13:00:00"}
    feed_df = feed(spark, {}, later | {"transaction_id": "t1"}, later, {"amount": "7"})
    clusters = duplicates.find_retry_clusters(feed_df).orderBy("arrival_seq").collect()
    assert clusters == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)]
    assert pairs(
        duplicates.find_duplicate_conflicts(feed_df),
        "transaction_id",
        "differing_columns",
    ) == {"t1": "transaction_timestamp"}


def test_detects_double_posts_within_one_minute_of_previous_transaction(spark):
    booked_df = booked(
        spark,
        *[
            {"transaction_timestamp": NOON + dt.timedelta(seconds=s)}
            for s in (0, 60, 60, 120.000001)
        ]
    )
    assert pairs(
        duplicates.find_double_posts(booked_df), "transaction_id", "previous_id"
    ) == {"b2": "b1", "b3": "b2"}


def test_redelivery_requires_same_lines_in_same_order(spark):
    contents = {
        "first": "hab",
        "reordered": "hba",
        "again": "hab",
        "reordered again": "hba",
        "longer": "habb",
    }
    lines = [(name, line) for name, content in contents.items() for line in content]
    result_df = files.find_redelivered_files(
        table(spark, LINES_SCHEMA, [(seq, *line) for seq, line in enumerate(lines)])
    )
    originals = pairs(result_df.filter("is_redelivery"), "file_name", "original_file")
    assert originals == {"again": "first", "reordered again": "reordered"}


def test_quarantined_id_is_marked_resent_only_if_first_resubmission_is_valid(spark):
    quarantine_df = quarantined(
        spark,
        *[
            {"transaction_id": txn_id} | feed_date_override(-4)
            for txn_id in ("b1", "t1", "t1", "t2", "")
        ]
    )
    resent_df = feed(spark, {}, {"status": "LOST"}, {"transaction_id": "t2"})
    statuses = (
        quarantine.get_resolution_status(quarantine_df, booked(spark, {}), resent_df)
        .drop("first_rejected")
        .collect()
    )
    assert sorted(statuses) == [
        ("b1", 1, "booked", None),
        ("t1", 2, "resent", 4),
        ("t2", 1, "open", None),
    ]


def test_enum_drift_suggests_repairs_for_unknown_values(spark):
    feed_df = feed(spark, {"channel": "\xa0pos"}, {"status": "LOST"}, {"currency": ""})
    assert pairs(profile.detect_enum_drift(feed_df), "raw_value", "repairs_to") == {
        "\xa0pos": "POS",
        "LOST": None,
    }


def test_account_id_variants_are_grouped_by_normalised_id(spark):
    booked_df = booked(
        spark,
        *[
            {"account_id": raw_id, "amount": "1"}
            for raw_id in ("A1", "A1", " a1\t", "a2", " ", "  ")
        ]
    )
    variants = (
        accounts.find_account_id_variants(booked_df).orderBy("account_id").collect()
    )
    assert variants == [(" a1\t", 1, 1, "A1", 2, 3), ("A1", 2, 2, "A1", 2, 3)]
