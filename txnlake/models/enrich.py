"""Cast and enrich feed rows. All transforms are projections: no rows are dropped, and other columns pass through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import (
    to_calendar_date,
    is_weekend,
    weekday_name,
    weekday_index,
)
from txnlake.functions.money import is_high_value
from txnlake.functions.parsing import (
    fail_if_unparseable,
    read_amount,
    read_money,
    read_time,
)
from txnlake.functions.text import strip_upper
from txnlake.schema import CHANNELS, FIELDS, HIGH_VALUE_THRESHOLD, STATUSES


def nullify_empty_strings(feed_df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all eight feed fields."""
    return feed_df.replace("", None, list(FIELDS))


def cast_feed_types(feed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the amount to an unrounded double and the time to a timestamp. Empty strings become null.

    Unparseable amounts and timestamps also become null, or fail the job if `strict` is set.
    """
    parsers = {"amount": read_amount, "transaction_timestamp": read_time}
    parsed_cols = {name: parse(F.col(name)) for name, parse in parsers.items()}
    if strict:
        parsed_cols = {
            name: fail_if_unparseable(F.col(name), parsed, name)
            for name, parsed in parsed_cols.items()
        }
    return nullify_empty_strings(feed_df).withColumns(parsed_cols)


def cast_to_warehouse_types(feed_df: DataFrame) -> DataFrame:
    """Cast like `cast_feed_types`, but with the amount at cent precision, as stored in the warehouse."""
    return nullify_empty_strings(feed_df).withColumns(
        {
            "amount": read_money(F.col("amount")),
            "transaction_timestamp": read_time(F.col("transaction_timestamp")),
        }
    )


def with_derived_fields(
    transactions_df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add date, hour, day name and the weekend and high-value flags to typed rows. The flags are never null."""
    timestamp = F.col("transaction_timestamp")
    return transactions_df.withColumns(
        {
            "transaction_date": to_calendar_date(timestamp),
            "transaction_hour": F.hour(timestamp),
            "day_of_week": weekday_name(weekday_index(timestamp)),
            "is_weekend": is_weekend(timestamp),
            "is_high_value": is_high_value(F.col("amount"), threshold),
        }
    )


def enrich(
    feed_df: DataFrame, strict: bool = False, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Cast the feed columns, standardise channel and status, and add the derived fields."""
    standardised_df = cast_feed_types(feed_df, strict).withColumns(
        {
            "channel": strip_upper(F.col("channel"), CHANNELS),
            "status": strip_upper(F.col("status"), STATUSES),
        }
    )
    return with_derived_fields(standardised_df, threshold)
