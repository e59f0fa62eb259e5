"""Deduplication: flag duplicates or keep one row per key. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.bloom import bloom_lookup_join
from txnlake.operators.joins import KEY_ROW_COUNT, key_row_count, lookup_join
from txnlake.scratch import SizedDataFrame

FIRST_ARRIVAL = "_first_arrival"
COPIES = "copies"
# Using this as a key's first arrival flags all of its rows as duplicates.
MIN_ARRIVAL_SENTINEL = -(2**63)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the duplicated keys, with their minimum `arrival_col` as `FIRST_ARRIVAL` and their `KEY_ROW_COUNT`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(arrival_col).alias(FIRST_ARRIVAL), key_row_count())
        .filter(F.col(KEY_ROW_COUNT) > 1)
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    flag_col: str,
    duplicate_keys: SizedDataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`: true if a row with the same key has a lower value in `arrival_col`, which must be unique.

    Only the key and arrival columns are shuffled to find the few duplicated keys. A window would shuffle full
    rows and send every row of a placeholder key to one task. Pass `duplicate_keys` if `df` is a subset of the
    data and `find_duplicate_keys` has already been computed for the full dataset.
    """
    if duplicate_keys is None:
        joined_df = bloom_lookup_join(
            df, find_duplicate_keys(df, keys, arrival_col), keys, arrival_col
        )
    else:
        joined_df = lookup_join(df, duplicate_keys, keys, [arrival_col])
    is_duplicate = F.coalesce(F.col(arrival_col) > F.col(FIRST_ARRIVAL), F.lit(False))
    return joined_df.withColumn(flag_col, is_duplicate).drop(FIRST_ARRIVAL)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`.

    Spark applies this limit in every task before the shuffle, so a hot key sends one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ascending `order_by` (nulls first), with the key's row count in `COPIES`.

    Existing `COPIES` counts are summed, so partial results can be merged by deduplicating again.
    """
    weight = F.col(COPIES) if COPIES in df.columns else F.lit(1)
    payload = F.struct(*df.drop(*keys, COPIES).columns)
    deduped_df = df.groupBy(*keys).agg(
        F.min_by(payload, F.struct(*order_by)).alias("_first"),
        F.sum(weight).alias(COPIES),
    )
    return deduped_df.select(*keys, "_first.*", COPIES).select(
        *df.drop(COPIES).columns, COPIES
    )
