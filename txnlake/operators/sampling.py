"""Deterministic random numbers and sampling. Values are hash-based, so task retries produce the same results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.joins import join_on


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on `seeds`."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(2**52)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per group without replacement, adding `sample_no` and `group_rows`.

    Sampling is uniform, treats duplicate rows as separate candidates, and is independent of input order.
    Each row gets an exponentially distributed sort key and the smallest keys are selected. For n
    identical rows only the `size` smallest keys are generated: the gap between the i-th and the next is
    exponential with rate n - i.
    """
    columns = df.columns
    candidates_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *[F.col(column).isNull() for column in columns]
    )
    exploded_df = candidates_df.withColumn("_identity", row_hash).withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(0), F.least(F.col("_copies"), F.lit(size)) - 1)),
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(0), F.col("_copy")),
        F.lit(0.0),
        lambda acc, i: acc
        - F.log(deterministic_uniform("_identity", i)) / (F.col("_copies") - i),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(sort_key, *columns)
    )
    sampled_df = exploded_df.select(*columns, row_number.alias("sample_no")).filter(
        F.col("sample_no") <= size
    )
    return join_on(
        sampled_df, df.groupBy(*keys).agg(F.count("*").alias("group_rows")), keys
    )
