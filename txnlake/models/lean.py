"""Lean cleaning pipeline for ad hoc analysis: deduplicate and filter, without standardising strings.

A duplicate with a null timestamp sorts first and is then filtered out as incomplete, so its ID is dropped
entirely. `comparison` shows where this makes the output differ from the other two pipelines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txnlake.functions.money import percentage
from txnlake.models.enrich import cast_feed_types
from txnlake.models.facts import is_reportable
from txnlake.operators.dedup import COPIES, deduplicate_with_counts, keep_first


def lean_dedup_order() -> list[Column]:
    """Return the sort order for lean deduplication: timestamp (nulls first), then arrival sequence."""
    return [F.col("transaction_timestamp"), F.col("arrival_seq")]


def clean_rows(feed_df: DataFrame) -> DataFrame:
    """Cast the feed columns, keep the earliest row per ID, then filter to reportable rows."""
    return keep_first(
        cast_feed_types(feed_df), ["transaction_id"], lean_dedup_order()
    ).filter(is_reportable())


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Return the earliest typed row per ID, with its `copies` count and an `is_kept` flag for reportable rows."""
    return deduplicate_with_counts(
        cast_feed_types(feed_df), ["transaction_id"], lean_dedup_order()
    ).withColumn("is_kept", is_reportable())


def funnel_aggregates() -> list[Column]:
    """Return aggregates for `deduplicate_feed` output: row counts per stage, rows removed and the pass rate."""
    raw_count = F.coalesce(F.sum(COPIES), F.lit(0))
    deduped_count = F.count("*")
    clean_count = F.count_if("is_kept")
    return [
        raw_count.alias("raw_count"),
        deduped_count.alias("deduped_count"),
        clean_count.alias("clean_count"),
        (raw_count - deduped_count).alias("duplicates_removed"),
        (deduped_count - clean_count).alias("filtered_out"),
        percentage(clean_count, raw_count, DecimalType(4, 1)).alias("pass_rate_pct"),
    ]


def funnel(feed_df: DataFrame) -> DataFrame:
    """Compute `funnel_aggregates` as a single row. Shuffles IDs and sort keys rather than full rows."""
    is_kept = F.min_by(is_reportable(), F.struct(*lean_dedup_order()))
    per_id_df = (
        cast_feed_types(feed_df)
        .groupBy("transaction_id")
        .agg(F.count("*").alias(COPIES), is_kept.alias("is_kept"))
    )
    return per_id_df.agg(*funnel_aggregates())
