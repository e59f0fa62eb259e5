"""Readers for the archive, a directory of Parquet tables holding the feed, its source files and the load history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake import schema


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an archive table."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def _read(
    spark: SparkSession, folder: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(table_path(folder, table_name))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw feed, with its fields as unvalidated strings."""
    return _read(spark, folder, "raw_transactions", schema.FEED_SCHEMA)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contents of the delivered CSV files, one row per line."""
    return _read(spark, folder, "feed_lines", schema.LINES_SCHEMA)


def booked(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transactions accepted into the warehouse, one row per transaction ID."""
    return _read(spark, folder, "booked_transactions", schema.BOOKED_SCHEMA)


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records rejected by earlier loads, with their original rejection reasons. The table has no key."""
    return _read(spark, folder, "quarantined_transactions", schema.QUARANTINED_SCHEMA)


def column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the user-defined checks on feed columns."""
    return _read(spark, folder, "column_checks", schema.COLUMN_CHECKS_SCHEMA)


def delivery_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sender's control totals for the batches of each delivery."""
    return _read(spark, folder, "delivery_controls", schema.DELIVERY_CONTROLS_SCHEMA)
