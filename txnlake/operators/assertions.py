"""Data quality assertions for output tables. They report violations without modifying the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.reshape import explode_entries


class ChecksFailedError(Exception):
    """Raised when any check in a suite fails. `failures` maps each failed check to its failure count."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(
            "failed checks: "
            + ", ".join(f"{name} ({count})" for name, count in failures.items())
        )
        self.failures = dict(failures)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their counts in `occurrences`."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter(F.col("occurrences") > 1)


def find_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column named in `column_name`."""
    null_flags = {column: F.col(column).isNull() for column in columns}
    cells = explode_entries(
        "column_name",
        {column: {"_missing": flag} for column, flag in null_flags.items()},
    )
    return (
        df.filter(reduce(or_, null_flags.values()))
        .select("*", cells)
        .filter("_missing")
        .drop("_missing")
    )


def find_unaccepted_cells(
    df: DataFrame, accepted: Mapping[str, Iterable[str]], value_col: str
) -> DataFrame:
    """Return each row once per non-null value not in its column's accepted list, adding `column_name` and `value_col`."""
    invalid_flags = {
        column: ~F.col(column).isin(*values) for column, values in accepted.items()
    }
    cells = explode_entries(
        "column_name",
        {
            column: {value_col: F.when(flag, F.col(column))}
            for column, flag in invalid_flags.items()
        },
    )
    return (
        df.filter(reduce(or_, invalid_flags.values()))
        .select("*", cells)
        .filter(F.col(value_col).isNotNull())
    )


def count_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Count the `occurrences` of each `bad_value` not in its column's accepted list. Nulls are ignored."""
    invalid_df = find_unaccepted_cells(df, accepted, "bad_value")
    return invalid_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("occurrences")
    )


def find_violating_rows(
    df: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` from the rows that match the violation condition."""
    return df.filter(condition).select(*columns)


@dataclass(frozen=True, eq=False)
class Check:
    """An assertion expressed as a failure count, so that a whole suite runs in a single table scan."""

    # String grouping key for potentially failing rows; null for all other rows.
    suspect: Column
    # Failure count for one such group, computed from its row count in the `count` column.
    failures: Column


def unique(column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(F.col(column).cast("string"), (F.col("count") > 1).cast("long"))


def accepted_values(column: str, values: Iterable[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in `values`."""
    return Check(
        F.when(~F.col(column).isin(*values), F.col(column).cast("string")), F.lit(1)
    )


def expect_no_rows(condition: Column) -> Check:
    """Build a check that counts one failure per row matching `condition`."""
    return Check(F.when(condition, ""), F.col("count"))


def not_null(column: str) -> Check:
    """Build a check that counts one failure per row where `column` is null."""
    return expect_no_rows(F.col(column).isNull())


def run_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return one row per check with `check_name`, `failures` and `passed`. All checks run even if some fail."""
    check_keys_df = df.select(
        F.posexplode(F.array(*[check.suspect for check in checks.values()]))
    )
    counts_df = (
        check_keys_df.filter(F.col("col").isNotNull()).groupBy("pos", "col").count()
    )
    failures = [
        F.coalesce(F.sum(F.when(F.col("pos") == index, check.failures)), F.lit(0))
        for index, check in enumerate(checks.values())
    ]
    totals_df = counts_df.agg(F.array(*failures).alias("totals"))
    results = explode_entries(
        "check_name",
        {name: {"failures": F.get("totals", i)} for i, name in enumerate(checks)},
    )
    return totals_df.select(results).withColumn("passed", F.col("failures") == 0)


def require_passed(results_df: DataFrame) -> None:
    """Raise `ChecksFailedError` unless every check passed."""
    failed_checks = (
        results_df.filter(~F.col("passed")).select("check_name", "failures").collect()
    )
    if failed_checks:
        raise ChecksFailedError(dict(sorted(failed_checks)))
