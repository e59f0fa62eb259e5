"""Date and time functions for timestamps without a time zone (TIMESTAMP_NTZ).

`date_format`, `date_trunc` and `timestampdiff` first convert these timestamps to the session time zone,
which shifts them around daylight-saving transitions. The functions here avoid those built-ins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def to_calendar_date(timestamp: Column) -> Column:
    """Cast a timestamp to its calendar date."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def weekday_index(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(to_calendar_date(timestamp))


def weekday_name(weekday: Column) -> Column:
    """Return the full English day name for a `weekday_index` value."""
    return F.get(F.lit(list(DAY_NAMES)), weekday)


def is_weekend(timestamp: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday; false if it is null."""
    return timestamp.isNotNull() & (
        weekday_index(timestamp) >= DAY_NAMES.index("Saturday")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")
