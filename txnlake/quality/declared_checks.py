"""Run user-declared column checks from a configuration table in a single scan of the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.models.enrich import nullify_empty_strings
from txnlake.operators.reshape import explode_entries
from txnlake.schema import FIELDS
from txnlake.scratch import store

CHECK_TYPES = ("not_null", "unique", "accepted_values")


def _count_field_values(
    feed_df: DataFrame, checks_df: DataFrame, accepted_values_df: DataFrame
) -> DataFrame:
    """Aggregate counts by field and `listed_value`. Unlisted values share a row, which keeps the result small."""
    value_checks_df = checks_df.filter(
        (F.col("check_kind") != "not_null") & F.col("is_valid")
    )
    value_check_cols = {
        row.column_name
        for row in value_checks_df.select("column_name").distinct().collect()
    }
    cells = {
        name: {
            "value": (
                F.col(name)
                if name in value_check_cols
                else F.when(F.col(name).isNotNull(), "")
            )
        }
        for name in FIELDS
    }
    value_counts_df = (
        nullify_empty_strings(feed_df)
        .select(explode_entries("column_name", cells))
        .groupBy("column_name", "value")
        .count()
    )
    listed_values_df = accepted_values_df.select(
        "column_name", F.col("listed_value").alias("value"), "listed_value"
    ).distinct()
    is_present = F.col("value").isNotNull()
    is_duplicate = is_present & (F.col("count") > 1)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts_df.join(listed_values_df, ["column_name", "value"], "left")
        .groupBy("column_name", "listed_value")
        .agg(
            count_rows_where(~is_present).alias("null_rows"),
            count_rows_where(is_present).alias("value_rows"),
            F.count_if(is_present).alias("values"),
            count_rows_where(is_duplicate).alias("repeated_rows"),
            F.count_if(is_duplicate).alias("repeated_values"),
        )
    )


def run_declared_checks(feed_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Return a `verdict` per check: 'pass', 'fail', or 'invalid' if its field or check type is unknown.

    `failing_rows` counts the rows that fail the check and `failing_values` counts their distinct non-null
    values. Empty strings are treated as null. Nulls in an accepted values list are ignored, and a null
    list accepts no values.
    """
    checks_df = checks_df.withColumn(
        "is_valid",
        F.col("column_name").isin(*FIELDS) & F.col("check_kind").isin(*CHECK_TYPES),
    )
    accepted_values_df = checks_df.select(
        "column_name", F.explode("accepted").alias("listed_value")
    )
    summary_df = store(_count_field_values(feed_df, checks_df, accepted_values_df))

    check_kind = F.col("check_kind")
    is_unaccepted = ~F.coalesce(
        F.array_contains("accepted", F.col("listed_value")), F.lit(False)
    )

    def count_failures(
        null_count: Column, duplicate_count_col: str, unaccepted_count_col: str
    ) -> Column:
        count = (
            F.when(check_kind == "not_null", null_count)
            .when(check_kind == "unique", F.col(duplicate_count_col))
            .when(is_unaccepted, F.col(unaccepted_count_col))
        )
        return F.when(F.col("is_valid"), F.coalesce(F.sum(count), F.lit(0)))

    failure_counts_df = (
        checks_df.join(summary_df, "column_name", "left")
        .groupBy("check_id", "is_valid")
        .agg(
            count_failures(F.col("null_rows"), "repeated_rows", "value_rows").alias(
                "failing_rows"
            ),
            count_failures(F.lit(0), "repeated_values", "values").alias(
                "failing_values"
            ),
        )
    )
    verdict = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("failing_rows") == 0, "pass")
        .otherwise("fail")
    )
    return failure_counts_df.select(
        "check_id", verdict.alias("verdict"), "failing_rows", "failing_values"
    )
