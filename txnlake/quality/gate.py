"""The quality gate: validation rules that a feed row must pass before it is loaded.

Raw strings are validated without normalisation, so ' online ' is an invalid channel, while a whitespace-only
account ID and an unparseable timestamp both pass. `extended_rules` closes some of those gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date
from txnlake.functions.money import is_negative_deposit
from txnlake.functions.parsing import is_unparseable, read_amount, read_money, read_time
from txnlake.models.enrich import nullify_empty_strings
from txnlake.operators import rules
from txnlake.operators.rules import REASON, RowRule, Rule, UniqueRule
from txnlake.schema import CHANNELS, CURRENCIES, STATUSES, TRANSACTION_TYPES
from txnlake.scratch import SizedDataFrame

# Codes for the six standard rules, in the order they appear in a reject reason.
REASON_CODES = (
    "MISSING_ACCOUNT_ID",
    "MISSING_TIMESTAMP",
    "DUPLICATE_TRANSACTION_ID",
    "INVALID_STATUS",
    "INVALID_CHANNEL",
    "NEGATIVE_DEPOSIT_AMOUNT",
)


def standard_rules(
    arrival_col: str = "arrival_seq", repeated_ids: SizedDataFrame | None = None
) -> list[Rule]:
    """Return the six standard rules for the raw feed. Per ID, the row with the lowest `arrival_col` is the original."""
    (
        missing_account,
        missing_timestamp,
        duplicate_id,
        invalid_status,
        invalid_channel,
        negative_deposit,
    ) = REASON_CODES
    return [
        rules.required(missing_account, "account_id"),
        rules.required(missing_timestamp, "transaction_timestamp"),
        UniqueRule(duplicate_id, ["transaction_id"], arrival_col, repeated_ids),
        rules.allowed_values(invalid_status, "status", STATUSES),
        rules.allowed_values(invalid_channel, "channel", CHANNELS),
        rules.forbid(
            negative_deposit,
            is_negative_deposit(read_amount(F.col("amount").cast("string"))),
        ),
    ]


def row_rules() -> list[RowRule]:
    """Return the five standard row-level rules."""
    return [rule for rule in standard_rules() if isinstance(rule, RowRule)]


def _required_id_rule() -> RowRule:
    return rules.required("MISSING_TRANSACTION_ID", "transaction_id")


def _valid_timestamp_rule() -> RowRule:
    raw_timestamp = F.col("transaction_timestamp")
    return rules.forbid(
        "INVALID_TIMESTAMP", is_unparseable(raw_timestamp, read_time(raw_timestamp))
    )


def booking_rules() -> list[RowRule]:
    """Return the additional rules for booking, which requires a transaction ID and a parseable timestamp."""
    return [_required_id_rule(), _valid_timestamp_rule()]


def extended_rules() -> list[RowRule]:
    """Return rules for issues the standard rules miss. The last one requires a `feed_date` column."""
    transaction_date = to_calendar_date(read_time(F.col("transaction_timestamp")))
    return [
        _required_id_rule(),
        rules.allowed_values("INVALID_TYPE", "transaction_type", TRANSACTION_TYPES),
        rules.allowed_values("INVALID_CURRENCY", "currency", CURRENCIES),
        rules.forbid("INVALID_AMOUNT", read_money(F.col("amount")).isNull()),
        _valid_timestamp_rule(),
        rules.forbid("FUTURE_TIMESTAMP", transaction_date > F.col("feed_date")),
    ]


def tag_feed(
    feed_df: DataFrame,
    added_rules: Sequence[Rule] = (),
    arrival_col: str = "arrival_seq",
    repeated_ids: SizedDataFrame | None = None,
) -> DataFrame:
    """Tag each feed row with its `reject_reason` under the standard and added rules. Empty strings become null."""
    return rules.tag_reasons(
        nullify_empty_strings(feed_df),
        [*standard_rules(arrival_col, repeated_ids), *added_rules],
    )


def count_reasons(
    feed_df: DataFrame, group_cols: Sequence[str] = (), added_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Count `records` per `reject_reason`. This is cheaper than tagging every row."""
    return rules.count_reasons(
        nullify_empty_strings(feed_df), [*standard_rules(), *added_rules], group_cols
    )


def quarantine_rows(tagged_df: DataFrame) -> DataFrame:
    """Return rejected rows in the quarantine format, with the amount parsed and all other fields left raw."""
    return rules.rejected(tagged_df).withColumn("amount", read_amount(F.col("amount")))


def failed_rule_count() -> Column:
    """Return the number of rules that a tagged row failed."""
    return F.length(REASON) - F.length(F.replace(REASON, F.lit(";")))


def breaks_only_added_rules() -> Column:
    """Return a predicate for rejected rows that pass all the standard rules."""
    return (F.col(REASON) != "") & ~F.substring_index(REASON, ";", 1).isin(
        *REASON_CODES
    )
