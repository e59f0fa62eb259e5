"""Exact quantiles of non-negative monetary values, using the nearest rank ceiling(p * n) without interpolation."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.joins import lookup_join

GROUP_ROWS = "group_rows"


def _reaches_quantile(rank_col: str, probability: Fraction) -> Column:
    return (
        F.col(rank_col) * probability.denominator
        >= F.col(GROUP_ROWS) * probability.numerator
    )


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    spread_by: Sequence[str],
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with `GROUP_ROWS` and one column per quantile. `value` must not be null.

    Avoids sorting whole groups. The first pass builds a histogram and finds the buckets that contain the
    target ranks; the second counts rows per distinct value in those buckets. The bucket index is the
    square root of the value in cents, so decimal(12,2) has at most a million buckets of at most two
    million values each, which bounds both windows regardless of row count.
    """
    bucketed_df = rows.withColumn(
        "_band", F.floor(F.sqrt(F.col(value).cast("double") * 100))
    )
    bucket_cum_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_band"))
    histogram_df = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .select(
            *keys,
            "_band",
            (bucket_cum_count - F.col("count")).alias("_before"),
            bucket_cum_count.alias("_through"),
            F.sum("count").over(Window.partitionBy(*keys)).alias(GROUP_ROWS),
        )
    )
    contains_quantile = [
        _reaches_quantile("_through", p) & ~_reaches_quantile("_before", p)
        for p in probabilities.values()
    ]
    target_buckets_df = histogram_df.filter(reduce(or_, contains_quantile)).drop(
        "_through"
    )

    candidates_df = lookup_join(
        bucketed_df, target_buckets_df, [*keys, "_band"], spread_by, "inner"
    )
    value_counts_df = (
        candidates_df.groupBy(*keys, "_band", "_before", GROUP_ROWS, value)
        .count()
        .repartition(*keys)
    )
    value_cum_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    quantile_aggs = [
        F.min(F.when(_reaches_quantile("_through", p), F.col(value))).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        value_counts_df.withColumn("_through", value_cum_count)
        .groupBy(*keys, GROUP_ROWS)
        .agg(*quantile_aggs)
    )


def with_counted_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    result: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the group median and `GROUP_ROWS` to each row. Suits a few huge groups, whose rows stay distributed."""
    return lookup_join(
        rows,
        group_quantiles(rows, keys, value, spread_by, {result: Fraction(1, 2)}),
        keys,
        spread_by,
    )


def with_sorted_median(
    rows: DataFrame, keys: Sequence[str], value: str, result: str
) -> DataFrame:
    """Add the group median and `GROUP_ROWS` to each row. Suits many groups that each fit in a single task."""
    group_window = Window.partitionBy(*keys)
    in_lower_half = (
        2 * F.row_number().over(group_window.orderBy(value)) <= F.col(GROUP_ROWS) + 1
    )
    return (
        rows.withColumn(GROUP_ROWS, F.count("*").over(group_window))
        .withColumn(result, F.when(in_lower_half, F.col(value)))
        .withColumn(result, F.max(result).over(group_window))
    )
