"""String helpers for missing values, whitespace and comma-separated name lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
UNICODE_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null placeholders that spreadsheets and statistics tools write to CSV fields. Matched exactly.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(value: Column) -> Column:
    """Return whether the value is null or an empty string. The result is never null."""
    return value.isNull() | (value.cast("string") == "")


def is_one_of(value: Column, allowed_values: Iterable[str]) -> Column:
    """Return whether the value exactly matches one of `allowed_values`; false if it is null."""
    return value.isNotNull() & value.isin(*allowed_values)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def token_to_null(text: Column) -> Column:
    """Replace empty strings and `MISSING_TOKENS` with null."""
    return F.when(~text.isin("", *MISSING_TOKENS), text)


def trim_upper(text: Column) -> Column:
    """Trim ASCII spaces and convert to uppercase. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))


def strip_upper(text: Column, canonical_values: Iterable[str] = ()) -> Column:
    """Strip surrounding Unicode whitespace and convert to uppercase.

    Stripping a set of characters is slow, so values in `canonical_values` are passed through unchanged.
    """
    normalised = F.upper(F.btrim(text, F.lit(UNICODE_SPACES)))
    return F.when(text.isin(*canonical_values), text).otherwise(normalised)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
