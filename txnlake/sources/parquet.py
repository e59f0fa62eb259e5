"""Helpers for reading and writing plain Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txnlake.folders import validate_overwrite_path


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema`. The optimizer recognizes it as empty and eliminates joins with it."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the rows as Parquet, overwriting the entire directory."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(validate_overwrite_path(rows.sparkSession, path), mode="overwrite")


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with the rows and read them back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving under `path` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
