"""Check monitoring and report metrics against hand-computed values, using synthetic rows on both sides of each boundary."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import NOON, booked, feed, pairs, quarantined, table
from txnlake import schema
from txnlake.quality import duplicates, files, profile, quarantine, timeliness
from txnlake.quality.declared_checks import run_declared_checks
from txnlake.quality.reconciliation import reconcile_control_totals
from txnlake.reports import accounts, kpis
from txnlake.sources import deliveries

JANUARY, FEBRUARY, MARCH = (dt.date(2026, month, 1) for month in (1, 2, 3))


def on(timestamp: str) -> dict:
    return {"transaction_timestamp": dt.datetime.fromisoformat(timestamp)}


def test_amount_drift_bins_include_upper_bound(spark):
    null_amount = {"amount": None}
    history_df = booked(
        spark,
        {"amount": "10.00"},
        {"amount": "-10000.00"},
        null_amount,
        null_amount | {"channel": "ATM"},
    )
    feed_df = feed(
        spark,
        *[{"amount": text} for text in ("10.004", "-10.005", "10000.01", "x")],
        {"channel": "ATM"},
    )
    shares = zip(
        (2 / 8, 2 / 8, 1 / 8, 1 / 8, 2 / 8), (2 / 7, 1 / 7, 1 / 7, 2 / 7, 1 / 7)
    )
    expected_psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in shares
    )
    assert_same_rows(
        collect_tuples(profile.compute_amount_drift(feed_df, history_df)),
        [("MOBILE", JANUARY, 3, 2, expected_psi)],
    )


def test_profile_counts_padding_and_code_points_and_breaks_ties_by_lowest_value(spark):
    values = [None, "", " a", "b ", "\tc", "é😀é", "é😀é", "Z", "Z"]
    feed_df = feed(spark, *[{"currency": value, "status": ""} for value in values])
    actual = {
        row[0]: row[1:] for row in collect_tuples(profile.profile_columns(feed_df))
    }
    assert actual.keys() == set(schema.FIELDS)
    assert actual["currency"] == (1, 1, 2, 5, 3, "Z", 2)
    assert actual["status"] == (0, 9, 0, 0, None, None, None)


def test_declared_checks_treat_empty_strings_as_null_and_report_unknown_checks(spark):
    feed_df = feed(
        spark,
        *[{"currency": value} for value in ("EUR", "EUR", "EUR", "eur", "", "", None)],
    )
    checks = [
        (1, "currency", "not_null", None),
        (2, "currency", "unique", None),
        (3, "currency", "accepted_values", ["EUR", None, "EUR"]),
        (4, "currency", "accepted_values", None),
        (5, "transaction_id", "unique", None),
        (6, "Currency", "unique", None),
        (7, "currency", "positive", None),
    ]
    assert sorted(
        collect_tuples(
            run_declared_checks(
                feed_df, table(spark, schema.COLUMN_CHECKS_SCHEMA, checks)
            )
        )
    ) == [
        (1, "fail", 3, 0),
        (2, "fail", 3, 1),
        (3, "fail", 1, 1),
        (4, "fail", 4, 2),
        (5, "pass", 0, 0),
        (6, "invalid", None, None),
        (7, "invalid", None, None),
    ]


def test_type_inference_selects_first_type_matching_all_values(spark):
    lines = [
        "a,b,c,d,e,a,g",
        "+007,9999999999999999999, 1,2026-02-28,1,2026-02-30",
        '"999999999999999999",1,,0001-01-01T00:00:00.5,NA',
        "x,,,,,,,",
    ]
    parsed = deliveries.parse_lines(
        table(
            spark, schema.LINES_SCHEMA, [(n, "f", line) for n, line in enumerate(lines)]
        )
    )
    assert [row[2:] for row in sorted(collect_tuples(files.infer_types(parsed)))] == [
        ("a", "integer", 2),
        ("b", "double", 2),
        ("c", "double", 1),
        ("d", "timestamp", 2),
        ("e", "string", 2),
        ("a", "string", 1),
        ("g", "string", 0),
    ]
    typed_df = files.parse_file_as_table(parsed, "f")
    assert typed_df.columns == ["line_seq", "a", "b", "c", "d", "e", "a_6", "g"]
    assert sorted(collect_tuples(typed_df)) == [
        (1, 7, 1e19, 1.0, dt.datetime(2026, 2, 28), "1", "2026-02-30", None),
        (
            2,
            10**18 - 1,
            1.0,
            None,
            dt.datetime(1, 1, 1, microsecond=500_000),
            "NA",
            None,
            None,
        ),
    ]


def test_diff_against_booked_ignores_formatting_differences(spark):
    changes = [
        {
            "amount": "4.2495E1",
            "transaction_timestamp": " 2026-01-05 12:00:00",
            "currency": "",
        },
        {"amount": "42.505", "currency": None, "channel": "mobile"},
        {"amount": "oops", "transaction_timestamp": "2026-01-05T12:00:00.000001"},
    ]
    feed_df = feed(
        spark, *[change | {"transaction_id": "b1"} for change in changes], {}
    )
    assert sorted(
        collect_tuples(
            duplicates.diff_against_booked(feed_df, booked(spark, {"currency": None}))
        )
    ) == [
        (1, "b1", "", 0),
        (2, "b1", "channel,amount", Decimal("0.01")),
        (3, "b1", "amount,currency,transaction_timestamp", None),
    ]


def test_rejections_count_once_per_code_by_transaction_or_delivery_month(spark):
    quarantined_df = quarantined(
        spark,
        {"reject_reason": "A;;A; B", "feed_date": FEBRUARY},
        {
            "reject_reason": "A;",
            "feed_date": FEBRUARY,
            "transaction_timestamp": "soon",
            "channel": "mobile",
        },
    )
    month_start = on("2026-02-01")
    history_df = booked(
        spark,
        on("2026-01-31T23:59:59.999999"),
        {},
        {},
        month_start,
        month_start | {"channel": "FAX"},
    )
    assert sorted(
        collect_tuples(quarantine.summarise_root_causes(quarantined_df, history_df))
    ) == [
        (JANUARY, "MOBILE", " B", 1, 4, 0.25),
        (JANUARY, "MOBILE", "A", 1, 4, 0.25),
        (FEBRUARY, "OTHER", "A", 1, 2, 0.5),
    ]


def test_rows_delayed_two_or_more_days_are_late(spark):
    timestamps = [
        "2026-01-07",
        "2026-01-06T23:59:59",
        "2026-01-05",
        "2026-01-04T23:59:59",
        "2026-01-04",
        "2026-01-01",
        "x",
    ]
    missing_timestamp = {"feed_date": MARCH, "transaction_timestamp": ""}
    feed_df = feed(
        spark,
        *[{"transaction_timestamp": timestamp} for timestamp in timestamps],
        missing_timestamp,
    )
    assert sorted(collect_tuples(timeliness.profile_late_arrivals(feed_df))) == [
        (dt.date(2026, 1, 6), 1, 1, 2, 3, 5, 2),
        (MARCH, 1, 0, 0, 0, None, 0),
    ]


def test_subtotals_distinguish_null_type_from_all_types(spark):
    null_type = {"transaction_type": None, "amount": None, "account_id": "other"}
    rows = collect_tuples(
        kpis.subtotals(
            booked(spark, {"amount": "10000.00"}, {"amount": "-10000.01"}, null_type)
        )
    )
    actual = {row[:5]: row[5:] for row in rows}
    assert len(rows) == len(actual) == 8 * 2 + 8
    assert actual[0, JANUARY, "MOBILE", None, "COMPLETED"] == (1, 0, 1, None)
    assert actual[13, None, None, "TRANSFER", None] == (2, 1, 1, Decimal("-0.01"))
    assert actual[15, None, None, None, None] == (3, 1, 2, Decimal("-0.01"))
    assert actual[2, JANUARY, "MOBILE", None, "COMPLETED"] == (
        3,
        1,
        2,
        Decimal("-0.01"),
    )


def test_hourly_activity_lists_every_hour_including_dst_gap(spark):
    booked_df = booked(
        spark,
        on("2026-03-08T02:00:00") | {"status": "FAILED"},
        on("2026-03-15T02:59:59.999999") | {"status": "failed"},
        on("2026-03-08T23:59:59") | {"amount": None},
        on("2026-03-09"),
    )
    actual = {
        row[1:3]: row[3:] for row in collect_tuples(kpis.hourly_activity(booked_df))
    }
    assert len(actual) == 168 and actual["Sunday", 3] == (0, 0, 0, None)
    assert actual["Sunday", 2] == (2, 1, 0.5, 85)
    assert (actual["Sunday", 23], actual["Monday", 0]) == (
        (1, 0, 0.25, None),
        (1, 0, 0.25, Decimal("42.50")),
    )


def test_rolling_windows_look_back_6_and_29_calendar_days(spark):
    amounts = {
        0: "1",
        4: "10",
        5: "100",
        6: "1000",
        7: "10000",
        29: "100000",
        30: "1000000",
    }
    rows = [
        {"transaction_timestamp": NOON - dt.timedelta(days), "amount": amount}
        for days, amount in amounts.items()
    ]
    latest = max(
        collect_tuples(
            kpis.rolling_channel_kpis(booked(spark, *rows, {"amount": None}))
        )
    )
    assert latest == ("MOBILE", NOON.date(), 2, 1, 5, 1111, 7, 111111, 11)


def test_top_accounts_include_ties_and_are_new_unless_listed_in_previous_month(spark):
    january_rows = [
        {"account_id": f"a{n}", "amount": str(amount)}
        for n, amount in enumerate([*range(20, 11, -1), 5, 5, 4])
    ]
    later_activity = [("a0", "2026-02-01"), ("a11", "2026-02-28"), ("a0", "2026-04-01")]
    january_rows.append({"account_id": "none", "amount": None})
    booked_df = booked(
        spark,
        *january_rows,
        *[{"account_id": account} | on(day) for account, day in later_activity],
    )
    actual = {
        (row[1].month, row[2]): row[4:]
        for row in collect_tuples(accounts.top_accounts_by_month(booked_df))
    }
    expected = {(1, f"a{n}"): (min(n + 1, 10), True) for n in range(11)}
    assert actual == expected | {
        (2, "a0"): (1, False),
        (2, "a11"): (1, True),
        (4, "a0"): (1, True),
    }


@pytest.mark.parametrize(
    ("announced", "finding"),
    [
        ([], "not_announced"),
        ([(1, 9, "0"), (1, 1, "42.50"), (2, 1, "0")], "agreed"),
        ([(1, 3, "42.50")], "rows_lost"),
        ([(1, 1, "42.50")], "rows_gained"),
        ([(1, None, "42.51")], "value_differs"),
        ([(1, 2, "42.50"), (2, None, "0")], "unverifiable"),
    ],
)
def test_reconciliation_uses_latest_control_totals_per_batch(spark, announced, finding):
    day = dt.date(2026, 1, 6)
    controls = [
        (n, day, batch, row_count, Decimal(total))
        for n, (batch, row_count, total) in enumerate(announced)
    ]
    result_df = reconcile_control_totals(
        feed(spark, {}, {"amount": "oops"}),
        table(spark, schema.DELIVERY_CONTROLS_SCHEMA, controls),
    )
    assert pairs(result_df, "feed_date", "finding") == {day: finding}
