import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import NOON, booked, collect_column, feed, pairs, table
from txnlake.models import facts, history, lean
from txnlake.models.enrich import enrich
from txnlake.operators import assertions, rules
from txnlake.quality import comparison, gate


def test_derives_calendar_fields_from_timestamp(spark):
    timestamps = ["2026-03-14T15:30:00", "2026-03-11T09:00:00", "soon"]
    enriched_df = enrich(
        feed(spark, *[{"transaction_timestamp": ts} for ts in timestamps])
    ).orderBy("arrival_seq")
    assert enriched_df.select(
        "transaction_date", "transaction_hour", "day_of_week", "is_weekend"
    ).collect() == [
        (dt.date(2026, 3, 14), 15, "Saturday", True),
        (dt.date(2026, 3, 11), 9, "Wednesday", False),
        (None, None, None, False),
    ]


def test_high_value_requires_absolute_amount_strictly_above_threshold(spark):
    expected = {
        "15000": True,
        "500": False,
        "10000": False,
        "10000.004": True,
        "-10000.01": True,
        "NaN": False,
    }
    enriched_df = enrich(feed(spark, *[{"amount": amount} for amount in expected]))
    assert collect_column(enriched_df, "is_high_value", "arrival_seq") == list(
        expected.values()
    )


def test_only_channel_and_status_are_standardised(spark):
    row = enrich(
        feed(
            spark,
            {"channel": "  online\t", "status": " completed\xa0", "currency": " eur"},
        )
    ).first()
    assert (row.channel, row.status, row.currency) == ("ONLINE", "COMPLETED", " eur")


def test_cleaning_paths_differ_as_documented(spark):
    earlier = {"transaction_timestamp": "2026-01-01"}
    undated = {"transaction_timestamp": ""}
    cases = [
        ({"account_id": "  "}, "gate lean"),
        ({"channel": " online "}, "model lean"),
        ({"status": "UNKNOWN_STATUS"}, "model lean"),
        ({"transaction_type": "DEPOSIT", "amount": None}, "gate"),
        ({"transaction_type": None, "amount": "-1"}, "gate"),
        ({"amount": None}, "gate model lean"),
        ({"transaction_id": "a"}, "gate"),
        ({"transaction_id": "a"} | earlier, "model lean"),
        ({"transaction_id": "b"}, "gate model"),
        ({"transaction_id": "b"} | undated, ""),
        ({"transaction_id": "c"} | undated, ""),
        ({"transaction_id": "c"}, "model"),
        ({"transaction_id": None}, "gate model lean"),
        ({"transaction_id": None}, ""),
    ]
    feed_df = feed(spark, *[overrides for overrides, _ in cases])
    cleaned_by_path = {
        "gate": rules.accepted(gate.tag_feed(feed_df)),
        "model": facts.facts(facts.build_staging(feed_df)),
        "lean": lean.clean_rows(feed_df),
    }
    for path, df in cleaned_by_path.items():
        assert collect_column(df, "arrival_seq") == [
            n for n, (_, paths) in enumerate(cases, 1) if path in paths
        ]
    expected_mismatches = [
        n for n, (_, paths) in enumerate(cases, 1) if len(paths.split()) in (1, 2)
    ]
    assert (
        collect_column(comparison.compare_cleaning_paths(feed_df), "arrival_seq")
        == expected_mismatches
    )


def test_reverting_to_previous_status_creates_new_version(spark):
    def make_update(status, hours):
        timestamp = NOON + dt.timedelta(hours=hours)
        return {
            "transaction_id": "b1",
            "status": status,
            "transaction_timestamp": str(timestamp),
        }

    updates_df = feed(
        spark,
        make_update("PENDING", 2),
        make_update("FAILED", 0),
        make_update("FAILED", 1),
        make_update("LOST", 3),
    )
    versions_df = history.status_history(
        booked(spark, {"status": "PENDING"}), updates_df
    ).orderBy("version")
    later = NOON + dt.timedelta(hours=2)
    assert versions_df.drop("transaction_id").collect() == [
        (1, "PENDING", NOON, NOON, False, 1),
        (2, "FAILED", NOON, later, False, 2),
        (3, "PENDING", later, None, True, 1),
    ]


def test_each_check_type_passes_valid_data_and_fails_invalid_data(spark):
    checks = {
        "unique": assertions.unique("id"),
        "filled": assertions.not_null("id"),
        "accepted": assertions.accepted_values("kind", ["a"]),
        "custom": assertions.expect_no_rows(F.col("id") < 0),
    }
    valid_df = table(spark, "id int, kind string", [(1, "a"), (2, None)])
    invalid_df = table(
        spark,
        "id int, kind string",
        [(-1, "b"), (-1, "b"), (-1, "a"), (None, "a"), (None, "a")],
    )
    assertions.require_passed(assertions.run_checks(valid_df, checks))
    results_df = assertions.run_checks(invalid_df, checks)
    with pytest.raises(assertions.ChecksFailedError) as exc_info:
        assertions.require_passed(results_df)
    expected = {"unique": 1, "filled": 2, "accepted": 1, "custom": 3}
    assert (
        exc_info.value.failures
        == pairs(results_df, "check_name", "failures")
        == expected
    )
