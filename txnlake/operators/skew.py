"""Detect data skew: hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.reshape import optimization_barrier
from txnlake.scratch import materialize_with_metrics
from txnlake.session import get_shuffle_partitions

SPLIT_POINTS = "_cuts"
NUM_SPLITS = "_pieces"

# Session config: skip hot key detection for tables below this row count, since they fit in a single task.
MIN_ROWS_SETTING = "spark.txnlake.skew.minRows"
_DEFAULT_MIN_ROWS = 5_000

_MIN_SAMPLE_ROWS = 255
_SAMPLE_ROWS_PER_PARTITION = 8
_HOT_KEY_MIN_SPLITS = 4


def max_split_points(df: DataFrame) -> int:
    """Return the cap on total split points from `find_hot_keys`. It depends on shuffle partitions, not the data."""
    return 2 * max(
        _MIN_SAMPLE_ROWS,
        _SAMPLE_ROWS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], split_cols: Sequence[str]
) -> DataFrame | None:
    """Return keys that fill about half a shuffle partition or more, with a broadcast hint; None if there are none.

    `split_cols` must uniquely identify rows within a key. `SPLIT_POINTS` holds a sorted sample of their
    values, which splits the key's rows into ranges of roughly equal size. The sample affects only
    partitioning, never results, and is materialized so that every task sees the same split points.
    """
    row_count = df.count()
    if row_count < int(
        df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))
    ):
        return None
    limit = max_split_points(df)
    stride = row_count // (limit // 2) + 1
    sample_df = df.filter(
        F.pmod(F.xxhash64(*keys, *split_cols), F.lit(stride)) == 0
    ).limit(limit)
    split_points_df = sample_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct(*split_cols))).alias(SPLIT_POINTS)
    )
    hot_keys_df, metrics = materialize_with_metrics(
        split_points_df.filter(F.size(SPLIT_POINTS) >= _HOT_KEY_MIN_SPLITS),
        keys=F.count("*"),
    )
    return F.broadcast(hot_keys_df) if metrics["keys"] else None


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Find hot keys from per-key row counts. Like `find_hot_keys`, but with `NUM_SPLITS` instead of split points.

    Each split is a fixed fraction of the total row count, which bounds the result regardless of input size.
    """
    rows_per_split = (counts_df.agg(F.sum(count_col)).first()[0] or 0) // (
        max_split_points(counts_df) // 2
    ) + 1
    hot_keys_df = counts_df.filter(
        F.col(count_col) >= _HOT_KEY_MIN_SPLITS * rows_per_split
    )
    return F.broadcast(
        hot_keys_df.select(
            *keys, (F.col(count_col) / rows_per_split).cast("int").alias(NUM_SPLITS)
        )
    )


def with_bucket_index(
    df: DataFrame, splits_col: str, value_col: str, max_splits: int, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of elements in the sorted array `splits_col` at or below `value_col`.

    Uses a binary search with one projection per step. Unlike a higher-order function, this stays within
    whole-stage codegen, where the array is shared by all rows instead of being copied into each.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        condition = f"get(`{splits_col}`, `{output_col}` + {step - 1}) <= `{value_col}`"
        df = df.withColumn(
            output_col, F.expr(f"`{output_col}` + if({condition}, {step}, 0)")
        )
    # Each step references the previous one twice, so inlining would double the expression size per step.
    return df.withColumn(output_col, optimization_barrier(F.col(output_col)))
