"""Warehouse cleaning pipeline: a staging model, a fact model built on it, and their data quality checks.

Unlike the quality gate, it standardises strings before validating them, deduplicates by earliest timestamp
rather than by arrival order, and keeps unknown statuses and channels for the checks to report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.money import is_negative_deposit
from txnlake.functions.parsing import parse_amount_sql, parse_timestamp_sql
from txnlake.functions.text import blank_to_null, trim_upper
from txnlake.models.enrich import cast_feed_types, with_derived_fields
from txnlake.operators import assertions
from txnlake.operators.assertions import Check
from txnlake.operators.dedup import keep_first
from txnlake.schema import CHANNELS, FIELDS, STATUSES

FEED_TABLE = "raw_transactions"
STAGING_VIEW = "stg_transactions"
FACT_TABLE = "fct_transactions"

# Staging accepts the placeholder that senders use for a status they could not map.
STAGING_STATUSES = (*STATUSES, "UNKNOWN_STATUS")


def standardise_feed(feed_df: DataFrame) -> DataFrame:
    """Cast the feed columns, trim spaces from account, channel and status, and uppercase channel and status."""
    return cast_feed_types(feed_df).withColumns(
        {
            "account_id": blank_to_null(F.col("account_id")),
            "channel": trim_upper(F.col("channel")),
            "status": trim_upper(F.col("status")),
        }
    )


def staging_dedup_order() -> list[Column]:
    """Return the sort order for staging deduplication: timestamp (nulls last), then arrival sequence."""
    timestamp = F.col("transaction_timestamp")
    return [timestamp.isNull(), timestamp, F.col("arrival_seq")]


def build_staging(feed_df: DataFrame) -> DataFrame:
    """Return one standardised row per transaction ID. Invalid rows are not filtered out."""
    standardised_df = standardise_feed(feed_df.select("arrival_seq", *FIELDS))
    return keep_first(standardised_df, ["transaction_id"], staging_dedup_order())


def build_staging_sql(table_name: str) -> str:
    """Return the SQL equivalent of `build_staging` for a feed table, since the catalog stores views as SQL."""
    return f"""
        WITH standardised AS (
            SELECT arrival_seq,
                   nullif(transaction_id, '') AS transaction_id,
                   nullif(trim(account_id), '') AS account_id,
                   nullif(transaction_type, '') AS transaction_type,
                   upper(trim(nullif(channel, ''))) AS channel,
                   {parse_amount_sql("amount")} AS amount,
                   nullif(currency, '') AS currency,
                   upper(trim(nullif(status, ''))) AS status,
                   {parse_timestamp_sql("transaction_timestamp")} AS transaction_timestamp
            FROM {table_name}
        ), ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY transaction_id ORDER BY transaction_timestamp NULLS LAST, arrival_seq
            ) AS place
            FROM standardised
        )
        SELECT arrival_seq, {", ".join(FIELDS)} FROM ranked WHERE place = 1
    """


def is_complete() -> Column:
    """True if a typed row has a non-null account ID and timestamp."""
    return F.col("account_id").isNotNull() & F.col("transaction_timestamp").isNotNull()


def is_reportable() -> Column:
    """True if a typed row is complete and known not to be a negative deposit; never null.

    Unlike the quality gate, this rejects a DEPOSIT with a null amount.
    """
    return is_complete() & F.coalesce(
        ~is_negative_deposit(F.col("amount")), F.lit(False)
    )


def facts(staging_df: DataFrame) -> DataFrame:
    """Return the reportable staging rows with derived fields. A filtered-out row is not replaced by a duplicate."""
    return with_derived_fields(staging_df.filter(is_reportable()))


def staging_checks() -> dict[str, Check]:
    """Return the four data quality checks for the staging model."""
    return {
        "stg_id_unique": assertions.unique("transaction_id"),
        "stg_id_not_null": assertions.not_null("transaction_id"),
        "stg_status_accepted": assertions.accepted_values("status", STAGING_STATUSES),
        "stg_channel_accepted": assertions.accepted_values("channel", CHANNELS),
    }


def fact_checks() -> dict[str, Check]:
    """Return the five data quality checks for the fact model."""
    return {
        "fct_id_unique": assertions.unique("transaction_id"),
        "fct_id_not_null": assertions.not_null("transaction_id"),
        "fct_account_not_null": assertions.not_null("account_id"),
        "fct_amount_not_null": assertions.not_null("amount"),
        "fct_no_negative_deposits": assertions.expect_no_rows(
            is_negative_deposit(F.col("amount"))
        ),
    }


def check_models(staging_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the results of all nine checks. Pass them to `assertions.require_passed` to stop a job on failure."""
    return assertions.run_checks(staging_df, staging_checks()).unionByName(
        assertions.run_checks(fact_df, fact_checks())
    )
