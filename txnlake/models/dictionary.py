"""Data dictionary for the published relations and their columns, exposed to SQL users through the catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.models.facts import FACT_TABLE, FEED_TABLE, STAGING_VIEW, build_staging_sql
from txnlake.operators.reshape import explode_entries
from txnlake.schema import FIELDS, HIGH_VALUE_THRESHOLD
from txnlake.sources.warehouse import NAMESPACE, TableDescription, Warehouse

_RAW_COLUMN_DESCRIPTIONS = {
    "arrival_seq": "Place in the order of arrival; lower is earlier.",
    "transaction_id": "The sender's id of the transaction. It repeats when a row is sent again.",
    "account_id": "The account, as sent.",
    "transaction_type": "DEPOSIT, WITHDRAWAL, TRANSFER or PAYMENT, as sent and never checked.",
    "channel": "Where the transaction was made, as sent.",
    "amount": "The signed amount as text, which may be unreadable.",
    "currency": "The currency of the amount, as sent. Amounts are never converted.",
    "status": "The state of processing, as sent.",
    "transaction_timestamp": "When the transaction happened, as text without a zone.",
}
_STAGING_COLUMN_DESCRIPTIONS = _RAW_COLUMN_DESCRIPTIONS | {
    "transaction_id": "The sender's id of the transaction; unique here.",
    "account_id": "The account without surrounding spaces; null if blank.",
    "channel": "Where the transaction was made, trimmed and in upper case. Unknown channels stay.",
    "amount": "The signed amount, unrounded; null if it was missing or unreadable.",
    "status": "The state of processing, trimmed and in upper case. Unknown states stay.",
    "transaction_timestamp": "When the transaction happened, without a zone; null if missing or unreadable.",
}
_FACT_COLUMN_DESCRIPTIONS = _STAGING_COLUMN_DESCRIPTIONS | {
    "account_id": "The account without surrounding spaces; never null.",
    "transaction_timestamp": "When the transaction happened, without a zone; never null.",
    "transaction_date": "The date of the transaction.",
    "transaction_hour": "The hour of the transaction, from 0 to 23.",
    "day_of_week": "The English name of the transaction's weekday.",
    "is_weekend": "Whether it happened on a Saturday or Sunday.",
    "is_high_value": f"Whether the absolute amount is above {HIGH_VALUE_THRESHOLD}.",
}
DESCRIPTIONS = {
    FEED_TABLE: TableDescription(
        "Every row of the feed as text, with null for empty text.",
        _RAW_COLUMN_DESCRIPTIONS,
    ),
    STAGING_VIEW: TableDescription(
        "The earliest row of each transaction id, typed, whether valid or not.",
        _STAGING_COLUMN_DESCRIPTIONS,
    ),
    FACT_TABLE: TableDescription(
        "The staged rows with an account and a time that are no negative deposits.",
        _FACT_COLUMN_DESCRIPTIONS,
    ),
}


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Create the staging view over the warehouse's feed table and read it by name. The view reflects every reload."""
    warehouse.define_view(
        STAGING_VIEW,
        build_staging_sql(f"{NAMESPACE}.{FEED_TABLE}"),
        DESCRIPTIONS[STAGING_VIEW],
    )
    return warehouse.table(STAGING_VIEW)


def _describe_relation(spark: SparkSession, namespace: str, relation: str) -> DataFrame:
    full_name = f"`{namespace}`.`{relation}`"
    df = spark.table(full_name)
    kind = "view" if spark.catalog.getTable(full_name).tableType == "VIEW" else "table"
    columns = {
        field.name: {
            "relation_kind": F.lit(kind),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.col("rows"),
            "null_count": F.col("rows") - F.col(field.name),
            "description": F.lit(field.metadata.get("comment")),
        }
        for field in df.schema
        if field.name in FIELDS
    }
    counts_df = df.agg(
        F.count("*").alias("rows"),
        *[F.count(column).alias(column) for column in columns],
    )
    return counts_df.select(
        F.lit(relation).alias("relation_name"), explode_entries("column_name", columns)
    )


def build_data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """List the eight fields of each published relation with kind, type, counts and description, via the catalog."""
    return reduce(
        DataFrame.union,
        [_describe_relation(spark, namespace, relation) for relation in DESCRIPTIONS],
    )
