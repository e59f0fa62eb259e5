"""Helpers for building small test DataFrames. Transactions are synthetic, with valid defaults for every field."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake import schema

NOON = dt.datetime(2026, 1, 5, 12)
VALID_ROW = {
    "account_id": "ACC100001",
    "transaction_type": "TRANSFER",
    "channel": "MOBILE",
    "amount": "42.50",
    "currency": "EUR",
    "status": "COMPLETED",
    "transaction_timestamp": NOON.isoformat(),
    "feed_date": dt.date(2026, 1, 6),
}
HEADER = ",".join(schema.FIELDS)


def table(spark: SparkSession, table_schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def feed(spark: SparkSession, *changes: dict, first: int = 1) -> DataFrame:
    """Create feed rows in arrival order, with default IDs t1, t2 and so on."""
    rows = [
        VALID_ROW | {"arrival_seq": n, "transaction_id": f"t{n}"} | change
        for n, change in enumerate(changes, first)
    ]
    return table(spark, schema.FEED_SCHEMA, rows)


def _with_decimal_amount(row: dict) -> dict:
    return row | {"amount": None if row["amount"] is None else Decimal(row["amount"])}


def booked(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create booked rows with default IDs b1, b2 and so on."""
    defaults = VALID_ROW | {"transaction_timestamp": NOON}
    rows = [
        defaults | {"transaction_id": f"b{n}"} | change
        for n, change in enumerate(changes, 1)
    ]
    return table(spark, schema.BOOKED_SCHEMA, list(map(_with_decimal_amount, rows)))


def quarantined(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create quarantined rows with default IDs q1, q2 and so on."""
    defaults = VALID_ROW | {"reject_reason": "INVALID_CHANNEL;"}
    rows = [
        defaults | {"transaction_id": f"q{n}"} | change
        for n, change in enumerate(changes, 1)
    ]
    return table(
        spark, schema.QUARANTINED_SCHEMA, list(map(_with_decimal_amount, rows))
    )


def csv_line(transaction_id: str, **changes: str) -> str:
    """Build a CSV record with fields in `HEADER` order."""
    row = VALID_ROW | {"transaction_id": transaction_id} | changes
    return ",".join(row[name] for name in schema.FIELDS)


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by `order_by` (defaults to the column itself)."""
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def pairs(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} repeats"
    return dict(rows)
