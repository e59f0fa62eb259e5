"""Global ranking without the single-task bottleneck of an unpartitioned window.

A row's rank is one plus the number of rows with a greater value. Nulls rank last, and ties share a rank.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType

from txnlake.operators.joins import join_on
from txnlake.operators.skew import with_bucket_index
from txnlake.session import get_shuffle_partitions

_SPLIT_POINTS = "_cuts"
_BUCKET_INDEX = "_reached"
_RANGE = "_range"
_MIN_RANGES = 255
_ROWS_PER_RANGE = 1_000_000


def _number_array(numbers: list, element_type: DataType) -> Column:
    # Use a single string literal; `F.lit` on a list would make one JVM call per element.
    string_array = (
        F.split(F.lit(",".join(map(str, numbers))), ",") if numbers else F.array()
    )
    return string_array.cast(ArrayType(element_type))


def _assign_quantile_buckets(
    df: DataFrame, value_col: str, num_quantiles: int
) -> tuple[DataFrame, int]:
    """Return `df` with a bucket index (the number of quantiles at or below each value), and the non-null count."""
    probabilities = _number_array(
        [i / num_quantiles for i in range(1, num_quantiles + 1)], DoubleType()
    )
    split_points, count = df.agg(
        F.percentile_approx(value_col, probabilities, 4 * num_quantiles),
        F.count(value_col),
    ).first()
    with_splits_df = df.withColumn(
        _SPLIT_POINTS, _number_array(split_points or [], df.schema[value_col].dataType)
    )
    return (
        with_bucket_index(
            with_splits_df, _SPLIT_POINTS, value_col, num_quantiles, _BUCKET_INDEX
        ),
        count,
    )


def approximate_rank(
    df: DataFrame, value_col: str, output_col: str, tolerance: float = 0.01
) -> DataFrame:
    """Add a rank of the non-null `value_col`, with an error of at most one plus `tolerance` times the row count.

    Ranks come from a quantile sketch, so the input is scanned twice and never shuffled. Equal values
    get equal ranks, and a greater value never gets a greater rank number.
    """
    num_quantiles = round(4 / tolerance)
    bucketed_df, count = _assign_quantile_buckets(df, value_col, num_quantiles)
    rows_above = F.floor(
        (num_quantiles - F.col(_BUCKET_INDEX)) * (max(count - 1, 0) / num_quantiles)
    )
    return bucketed_df.withColumn(output_col, rows_above + 1).drop(
        _SPLIT_POINTS, _BUCKET_INDEX
    )


def exact_rank(
    df: DataFrame, value_col: str, spread_by: str, output_col: str
) -> DataFrame:
    """Add the exact rank. The input is scanned three times and shuffled once.

    Quantiles split the values into ranges. Each range is ranked independently and offset by the number
    of rows in higher ranges. A very frequent value is always a quantile and gets its own range; since
    all its rows tie, they are salted by `spread_by` to distribute them across tasks.
    """
    num_quantiles = max(_MIN_RANGES, df.count() // _ROWS_PER_RANGE)
    bucketed_df, _ = _assign_quantile_buckets(df, value_col, num_quantiles)
    is_split_point = F.coalesce(
        F.get(_SPLIT_POINTS, F.col(_BUCKET_INDEX) - 1) == F.col(value_col), F.lit(False)
    )
    # Ranges are numbered in descending value order. Odd ranges hold a single value; the last one holds nulls.
    is_single_value = (is_split_point | F.col(value_col).isNull()).cast("int")
    ranged_df = bucketed_df.withColumn(
        _RANGE, 2 * (num_quantiles - F.col(_BUCKET_INDEX)) + is_single_value
    ).drop(_SPLIT_POINTS, _BUCKET_INDEX)

    range_counts = dict(ranged_df.groupBy(_RANGE).count().collect())
    rank_offsets = list(
        accumulate(
            (range_counts.get(index, 0) for index in range(2 * num_quantiles + 1)),
            initial=0,
        )
    )

    salt = F.when(
        F.col(_RANGE) % 2 == 1,
        F.pmod(F.hash(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    local_rank = F.rank().over(
        Window.partitionBy(_RANGE, salt).orderBy(F.desc(value_col))
    )
    return ranged_df.withColumn(
        output_col,
        F.get(_number_array(rank_offsets, LongType()), F.col(_RANGE)) + local_rank,
    ).drop(_RANGE)


def range_partition_id(df: DataFrame, sort_key: Column, num_partitions: int) -> Column:
    """Return a 0-based ID that splits rows by `sort_key` into at most `num_partitions` similarly sized ranges."""
    probabilities = [i / num_partitions for i in range(1, num_partitions + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(sort_key, probabilities, 100)).first()[0] or []
    )
    return sum(((sort_key > bound).cast("int") for bound in upper_bounds), F.lit(0))


def top_n_rows(
    df: DataFrame, value_col: str, tiebreaker_col: str, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows with their ranks. The limit is applied before the window."""
    top_df = df.orderBy(F.desc_nulls_last(value_col), tiebreaker_col).limit(limit)
    return top_df.withColumn(
        output_col,
        F.rank().over(Window.orderBy(F.desc_nulls_last(value_col))).cast("long"),
    )


def top_n_with_ties(
    df: DataFrame, value_col: str, max_rank: int, output_col: str
) -> DataFrame:
    """Return all rows ranked `max_rank` or better, including ties. The top values are broadcast."""
    top_values_df = top_n_rows(
        df.select(value_col), value_col, value_col, max_rank, output_col
    ).distinct()
    return join_on(df, F.broadcast(top_values_df), [value_col], "inner")
