"""Parse feed strings into numbers and timestamps.

Spark's casts accept values that are invalid in a bank feed (`NaN`, `1d`, zone offsets, a bare year), so each
parser validates the format first. Unparseable text yields null, whether or not ANSI mode is enabled.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import MONEY

_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)? *+\z"
)


def is_integer(text: Column) -> Column:
    """Return whether the text is an optional sign and up to 18 ASCII digits, which always fit in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def read_amount(text: Column) -> Column:
    """Parse a finite double from ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def read_money(text: Column) -> Column:
    """A readable amount rounded to cents, halves away from zero; null if it does not fit decimal(12,2).

    The decimal is made from the text, because the double nearest to `1.005` lies below the half. The
    double only keeps extreme exponents away from the decimal parser, which would expand them.
    """
    magnitude = F.abs(text.try_cast("double"))
    amount = F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(
        magnitude < 1e11, text.try_cast(MONEY)
    )
    return F.when(text.rlike(_NUMBER_PATTERN), amount)


def read_time(text: Column) -> Column:
    """Parse a TIMESTAMP_NTZ from `YYYY-MM-DD`, optionally followed by `T` or a space and `HH:MM:SS[.ffffff]`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount_sql(column: str) -> str:
    """Return the SQL equivalent of `read_amount`, for use in views."""
    cast_sql = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_sql}) <= {sys.float_info.max}D THEN {cast_sql} END"


def parse_timestamp_sql(column: str) -> str:
    """Return the SQL equivalent of `read_time`, for use in views."""
    return f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return whether `text` is non-empty but its parsed value is null."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def fail_if_unparseable(text: Column, parsed: Column, field_name: str) -> Column:
    """Return `parsed`, or fail the job with an error quoting `text` if it is unparseable."""
    message = F.concat(F.lit(f"unreadable {field_name}: '"), text, F.lit("'"))
    return F.when(is_unparseable(text, parsed), F.raise_error(message)).otherwise(
        parsed
    )
