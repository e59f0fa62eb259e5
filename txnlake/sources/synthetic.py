"""Synthetic feeds of any size, for load tests and environments where real transactions are not allowed.

Every value is derived from a hash of the seed and the row's `arrival_seq`, so the output is deterministic
regardless of partitioning or task retries.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.parsing import read_money
from txnlake.operators.sampling import deterministic_uniform
from txnlake.schema import CHANNELS, CURRENCIES, MONEY, STATUSES, TRANSACTION_TYPES

# Account numbers and amounts in cents are sampled uniformly from these inclusive ranges.
_ACCOUNT_NUMBER_RANGE = (100_000, 999_999)
_AMOUNT_CENTS_RANGE = (-500_000, 5_000_000)


@dataclass(frozen=True)
class DefectRates:
    """The fraction of rows affected by each defect."""

    blank_account: float = 0.01
    negative_deposit: float = 0.005
    sent_twice: float = 0.01
    blank_timestamp: float = 0.003
    unknown_status: float = 0.002


def _draw_uniform(seed: int, salt: str) -> Column:
    return deterministic_uniform(F.lit(seed), F.lit(salt), "arrival_seq")


def synthesize_transactions(deliveries_df: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a synthetic transaction for each `arrival_seq`, dated the day before its `feed_date`.

    Given a real feed, the result matches its daily volume but contains none of its transaction data.
    """

    def random_int(salt: str, low: int, high: int) -> Column:
        return (F.floor(_draw_uniform(seed, salt) * (high - low + 1)) + low).cast("int")

    def random_choice(name: str, values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)), random_int(name, 0, len(values) - 1)).alias(
            name
        )

    digest = F.md5(F.concat_ws(":", F.lit(seed), "arrival_seq"))
    time_parts = [
        random_int("hour", 0, 23),
        random_int("minute", 0, 59),
        random_int("second", 0, 59),
    ]
    time_of_day = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    )
    return deliveries_df.select(
        "arrival_seq",
        "feed_date",
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias(
            "transaction_id"
        ),
        F.concat(F.lit("ACC"), random_int("account", *_ACCOUNT_NUMBER_RANGE)).alias(
            "account_id"
        ),
        random_choice("transaction_type", TRANSACTION_TYPES),
        random_choice("channel", CHANNELS),
        (random_int("amount", *_AMOUNT_CENTS_RANGE).cast(MONEY) / 100)
        .cast(MONEY)
        .cast("string")
        .alias("amount"),
        random_choice("currency", CURRENCIES),
        random_choice("status", STATUSES),
        F.concat_ws("T", F.date_sub("feed_date", 1), time_of_day).alias(
            "transaction_timestamp"
        ),
    )


def generate_feed(
    spark: SparkSession,
    num_rows: int,
    end_date: datetime.date,
    num_days: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Generate a synthetic feed of `num_rows` rows, split evenly into daily deliveries ending on `end_date`."""
    days_back = F.floor(
        (num_rows - 1 - F.col("id")) * num_days / max(num_rows, 1)
    ).cast("int")
    deliveries_df = spark.range(num_rows).select(
        F.col("id").alias("arrival_seq"),
        F.date_sub(F.lit(end_date), days_back).alias("feed_date"),
    )
    return synthesize_transactions(deliveries_df, seed)


def inject_defects(
    feed_df: DataFrame, rates: DefectRates = DefectRates(), seed: int = 42
) -> DataFrame:
    """Inject typical sender defects into a feed to test the quality gate and its alerts.

    Each duplicate directly follows its original, so `arrival_seq` is doubled to make room. Blank
    timestamps and unknown statuses apply only to originals, which produces conflicting duplicates.
    """

    def should_inject(defect: str) -> Column:
        return _draw_uniform(seed, defect) < getattr(rates, defect)

    def replace_when(condition: Column, value: Column | str, column: str) -> Column:
        return F.when(condition, value).otherwise(F.col(column))

    negative_amount = -F.greatest(
        F.abs(read_money(F.col("amount"))), F.lit("0.01").cast(MONEY)
    )
    with_duplicates_df = feed_df.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(0), should_inject("sent_twice").cast("int"))),
    )
    is_original = F.col("_copy") == 0
    return with_duplicates_df.withColumns(
        {
            "arrival_seq": 2 * F.col("arrival_seq") + F.col("_copy"),
            "account_id": replace_when(
                should_inject("blank_account"), "", "account_id"
            ),
            "transaction_type": replace_when(
                should_inject("negative_deposit"), "DEPOSIT", "transaction_type"
            ),
            "amount": replace_when(
                should_inject("negative_deposit"),
                negative_amount.cast("string"),
                "amount",
            ),
            "status": replace_when(
                is_original & should_inject("unknown_status"),
                "UNKNOWN_STATUS",
                "status",
            ),
            "transaction_timestamp": replace_when(
                is_original & should_inject("blank_timestamp"),
                "",
                "transaction_timestamp",
            ),
        }
    ).drop("_copy")
