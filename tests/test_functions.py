import datetime as dt
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.rows import table
from txnlake.functions import dates, money, parsing, text


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_read_amount_parses_only_plain_finite_numbers(spark):
    valid_cases = {
        "-12.5": -12.5,
        ".75": 0.75,
        "5.": 5.0,
        "1.5E3": 1500.0,
        " +7 ": 7.0,
        "-0.004": -0.004,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            "12,50",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "1e400",
            "\t5",
            "5\n",
            "١٢",
            ".",
        ]
    )
    assert (
        evaluate(spark, parsing.read_amount, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_read_money_rounds_exact_decimal_not_nearest_double(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "0e99": Decimal("0"),
        "1e-999999999": Decimal("0"),
        "1e999999999": None,
        "1d": None,
    }
    assert evaluate(spark, parsing.read_money, expected) == expected


def test_read_time_parses_only_valid_iso_timestamps(spark):
    valid_cases = {
        "2026-01-31": dt.datetime(2026, 1, 31),
        " 2024-02-29 23:59:59.5 ": dt.datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2026-03-08T02:30:00.000001": dt.datetime(2026, 3, 8, 2, 30, 0, 1),
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            "2026",
            "2026-02-29",
            "0000-01-01",
            "2026-01-01T24:00:00",
            "2026-01-01T10:00",
            "2026-01-01T10:00:00+01:00",
        ]
    )
    assert (
        evaluate(spark, parsing.read_time, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_unicode_spaces_match_python_whitespace_except_separator_controls():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(text.UNICODE_SPACES) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_trim_removes_only_spaces_and_strip_removes_all_whitespace(spark):
    padded = " \tannulé\xa0 "
    assert evaluate(spark, text.trim_upper, [padded]) == {padded: "\tANNULÉ\xa0"}
    assert evaluate(spark, text.strip_upper, [padded, " ", None]) == {
        padded: "ANNULÉ",
        " ": "",
        None: None,
    }


def test_missing_value_tokens_match_exactly(spark):
    expected = {"": None, "N/A": None, "null": None, "Null": "Null", " NA": " NA"}
    assert evaluate(spark, text.token_to_null, expected) == expected


def test_is_weekend_flags_saturday_and_sunday(spark):
    friday_to_monday = [dt.datetime(2026, 3, day, 23, 59) for day in (13, 14, 15, 16)]
    flags = evaluate(
        spark, dates.is_weekend, [*friday_to_monday, None], "timestamp_ntz"
    )
    assert [flags[day] for day in [*friday_to_monday, None]] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_micros_between_ignores_session_timezone_dst(spark):
    before_gap = dt.datetime(2026, 3, 8, 1, 59, 59)
    in_gap = dt.datetime(2026, 3, 8, 2, 0, 0, 1)
    df = table(
        spark, "earlier timestamp_ntz, later timestamp_ntz", [(before_gap, in_gap)]
    )
    assert (
        df.select(dates.micros_between(F.col("earlier"), F.col("later"))).first()[0]
        == 1_000_001
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1", "800", "0.13"),
        ("-1", "800", "-0.13"),
        ("100", "-50", "-200.00"),
        ("1", "0", None),
        ("499999999999999.99", "10000000000000000000", "0.00"),
    ],
)
def test_percentage_rounds_once_half_away_from_zero(spark, part, whole, expected):
    df = table(
        spark,
        "part decimal(22,2), whole decimal(22,2)",
        [(Decimal(part), Decimal(whole))],
    )
    result = df.select(
        money.percentage(F.col("part"), F.col("whole"), DecimalType(28, 2))
    ).first()[0]
    assert result == (expected and Decimal(expected))


def test_mean_just_below_half_cent_rounds_down(spark):
    amount_col = F.when(F.col("id") < 50_000, 0.01).otherwise(0).cast("decimal(12,2)")
    amounts_df = spark.range(100_001).select(amount_col.alias("a"))
    assert amounts_df.agg(money.mean("a")).first()[0] == 0
