"""Exact arithmetic on monetary amounts. Sums use decimals, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txnlake.schema import HIGH_VALUE_THRESHOLD, MONEY, MONEY_TOTAL


def is_high_value(amount: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Return whether the absolute amount is strictly above the threshold; false if the amount is null."""
    return F.coalesce(F.abs(amount) > threshold, F.lit(False))


def is_negative_deposit(amount: Column) -> Column:
    """Return whether the row is a negative DEPOSIT; null if a null type or amount makes the result unknown."""
    return (F.col("transaction_type") == "DEPOSIT") & (amount < 0)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into a signed decimal(22,2) sum; null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL)


def mean_from_totals(amount_sum: Column, amount_count: Column) -> Column:
    """Compute the mean from a sum and a count, rounded to cents (half away from zero)."""
    return F.try_divide(amount_sum, amount_count).cast(MONEY)


def mean(amount: Column | str) -> Column:
    """Aggregate amounts into a mean rounded to cents. Spark's `avg` keeps six decimals and would round twice."""
    return mean_from_totals(F.sum(amount), F.count(amount))


def percentage(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Return 100 * numerator / denominator as `result_type`; null if the denominator is zero.

    The quotient is truncated one digit past the target scale, so it is rounded only once (half away from zero).
    """
    scale_factor = 10 ** (result_type.scale + 1)
    scaled = numerator.cast("decimal(23,2)") * (100 * scale_factor)
    truncated_quotient = F.try_divide(
        scaled - F.try_mod(scaled, denominator), denominator
    ).cast("decimal(30,0)")
    return (truncated_quotient / scale_factor).cast(result_type)
