"""Iterative sigma clipping per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.joins import lookup_join
from txnlake.scratch import (
    SizedDataFrame,
    store,
    materialize_with_metrics,
    materialize_with_size,
)

# Prevents floating-point error from removing a value that is exactly on the cutoff.
_TOLERANCE = 1e-12


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Per group, repeatedly remove values above mean + `num_stddevs` standard deviations until convergence.

    Returns the input count (`values`), the outlier count (`removed`), the number of iterations that removed
    outliers (`passes`) and the final cutoff (`cut`). The input is scanned once to build a histogram. All groups
    are then iterated together, and each is excluded from further iterations once it converges.
    """
    x, weight = F.col(value_col), F.col("count")
    histogram_df = store(df.groupBy(*keys, value_col).count())
    initial_state = materialize_with_size(
        histogram_df.groupBy(*keys).agg(
            F.sum(weight).alias("values"),
            F.lit(-1).alias("passes"),
            (F.sum(x * weight) / F.sum(weight)).alias("centre"),
            F.max(x).alias("cut"),
        )
    )
    # Compute moments about the previous mean to keep the variance numerically stable.
    offset = x - F.col("centre")
    mean_shift = F.sum(offset * weight) / F.sum(weight)
    variance = F.greatest(
        F.sum(offset * offset * weight) / F.sum(weight) - mean_shift * mean_shift,
        F.lit(0.0),
    )
    cutoff = F.when(F.min(x) == F.max(x), F.max(x)).otherwise(
        F.col("centre") + mean_shift + num_stddevs * F.sqrt(variance)
    )
    aggregates = [
        (F.col("values") - F.sum(weight)).alias("removed"),
        (F.col("centre") + mean_shift).alias("mean"),
        cutoff.alias("cut"),
        (F.max(x) > cutoff + _TOLERANCE).alias("unsettled"),
    ]

    active_df, result_df = initial_state.rows, None
    while True:
        with_cutoffs_df = lookup_join(
            histogram_df,
            SizedDataFrame(active_df, initial_state.size_bytes),
            keys,
            [value_col],
            "inner",
        )
        inliers_df = with_cutoffs_df.filter(x <= F.col("cut") + _TOLERANCE)
        stats_df = inliers_df.groupBy(
            *keys, "values", (F.col("passes") + 1).alias("passes"), "centre"
        ).agg(*aggregates)
        stats_df, metrics = materialize_with_metrics(
            stats_df, unsettled=F.count_if("unsettled")
        )
        converged_df = stats_df.filter(~F.col("unsettled")).select(
            *keys, "values", "removed", "passes", "cut"
        )
        result_df = (
            converged_df if result_df is None else result_df.unionByName(converged_df)
        )
        if metrics["unsettled"] == 0:
            return result_df
        active_df = stats_df.filter("unsettled").select(
            *keys, "values", "passes", F.col("mean").alias("centre"), "cut"
        )
