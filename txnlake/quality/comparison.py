"""Compare the rows retained by the three cleaning paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.models.enrich import cast_feed_types
from txnlake.models.facts import staging_dedup_order, is_reportable
from txnlake.models.lean import lean_dedup_order
from txnlake.operators.joins import KEY_ROW_COUNT, key_row_count, lookup_join
from txnlake.operators.rules import passes
from txnlake.quality import gate


def compare_cleaning_paths(feed_df: DataFrame) -> DataFrame:
    """Return feed rows retained by some, but not all, of the quality gate, fact model and lean path.

    Instead of running each path separately, a single aggregation finds the row each one would keep when
    deduplicating. The result is joined back only for duplicate IDs.
    """
    typed_df = cast_feed_types(
        feed_df.withColumn("passes_rules", passes(gate.row_rules()))
    )
    dedup_choices_df = typed_df.groupBy("transaction_id").agg(
        key_row_count(),
        F.min("arrival_seq").alias("gate_choice"),
        F.min_by("arrival_seq", F.struct(*staging_dedup_order())).alias("model_choice"),
        F.min_by("arrival_seq", F.struct(*lean_dedup_order())).alias("lean_choice"),
    )
    eligibility_df = typed_df.select(
        "arrival_seq",
        "transaction_id",
        F.col("passes_rules").alias("gate_allows"),
        (is_reportable() & (F.trim("account_id") != "")).alias("model_allows"),
        is_reportable().alias("lean_allows"),
    )

    def is_retained_by(path: str) -> Column:
        is_selected = F.coalesce(f"{path}_choice", "arrival_seq") == F.col(
            "arrival_seq"
        )
        return (is_selected & F.col(f"{path}_allows")).alias(f"in_{path}")

    flags_df = lookup_join(
        eligibility_df,
        dedup_choices_df.filter(F.col(KEY_ROW_COUNT) > 1),
        ["transaction_id"],
        ["arrival_seq"],
    ).select(
        "arrival_seq", "transaction_id", *map(is_retained_by, ("gate", "model", "lean"))
    )
    return flags_df.filter(
        (F.col("in_gate") != F.col("in_model"))
        | (F.col("in_model") != F.col("in_lean"))
    )
