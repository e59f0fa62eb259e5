"""Corpus table readers and helpers for associating results with their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.sources.archive import table_path

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_MAX_ID = 2**63 - 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text` and, where known, `lang`."""
    return spark.read.parquet(table_path(folder, "documents"))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: `item_id` and `text`."""
    return spark.read.parquet(table_path(folder, "benchmark"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the toxicity labels for a subset of documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(table_path(folder, "labels"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(ids_repeat: bool = True) -> Column:
    """Build a sortable document key: a non-null `id`, and a `variant` that distinguishes texts sharing that id."""
    variant = F.xxhash64(text_or_empty()) if ids_repeat else F.lit(0).cast("long")
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        variant.alias("variant"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original `doc_id` from a `document_key`."""
    return F.nullif(key["id"], F.lit(_MAX_ID))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` in a deterministic, uniform split. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Append the fields of the struct `result` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, result)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def first_row_per_group(
    df: DataFrame, group_key: Column, sort_key: Column
) -> DataFrame:
    """Return the row with the lowest `sort_key` in each group, breaking ties by a hash of the whole row.

    Partial aggregation emits one row per group from each task, so groups can be arbitrarily large.
    """
    row = F.struct("*")
    first = F.min_by(row, F.struct(sort_key, F.xxhash64(row.cast("string"))))
    return df.groupBy(group_key.alias("group")).agg(first.alias("row")).select("row.*")
