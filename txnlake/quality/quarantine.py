"""Root cause analysis, resolution tracking and review sampling for quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date, truncate_to_month
from txnlake.functions.parsing import read_time
from txnlake.operators.rules import REASON, passes
from txnlake.operators.sampling import sample_per_group
from txnlake.quality import gate
from txnlake.schema import CHANNELS, FIELDS


def summarise_root_causes(quarantined_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Count rejections by month, channel and rule, with their share of the rows ingested for that month and channel.

    Unknown channels are grouped as 'OTHER'. Rows without a parseable timestamp fall back to their delivery month.
    """
    timestamp = F.col("transaction_timestamp")
    channel = (
        F.when(F.col("channel").isin(*CHANNELS), F.col("channel"))
        .otherwise("OTHER")
        .alias("channel")
    )
    rejected_month = truncate_to_month(
        F.coalesce(to_calendar_date(read_time(timestamp)), "feed_date")
    ).alias("month")
    reason_code = F.explode(
        F.array_remove(F.array_distinct(F.split(REASON, ";")), "")
    ).alias("code")
    group_cols = ["month", "channel"]

    all_rows_df = quarantined_df.select(rejected_month, channel).unionAll(
        booked_df.select(truncate_to_month(timestamp), channel)
    )
    ingested_counts_df = all_rows_df.groupBy(*group_cols).agg(
        F.count("*").alias("ingested_rows")
    )
    reason_codes_df = quarantined_df.select(rejected_month, channel, reason_code)
    rejected_counts_df = reason_codes_df.groupBy(*group_cols, "code").agg(
        F.count("*").alias("rejected_rows")
    )
    return rejected_counts_df.join(ingested_counts_df, group_cols).withColumn(
        "reject_rate", F.col("rejected_rows") / F.col("ingested_rows")
    )


def get_resolution_status(
    quarantined_df: DataFrame, booked_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return the first matching `state` for each quarantined ID: 'booked', 'resent' (and passes the gate) or 'open'.

    All three inputs have one row per ID by the time they are joined, so placeholder IDs cause no join skew.
    """
    has_id = F.col("transaction_id") != ""
    rejections_df = (
        quarantined_df.filter(has_id)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("times_rejected"),
            F.min("feed_date").alias("first_rejected"),
        )
    )
    # Only the first row per ID can pass the gate; later rows are rejected as duplicates.
    valid_resend_date = F.min_by(
        F.when(passes(gate.row_rules()), F.col("feed_date")), "arrival_seq"
    )
    resent_df = (
        feed_df.filter(has_id)
        .groupBy("transaction_id")
        .agg(valid_resend_date.alias("resent_on"))
    )
    booked_ids_df = booked_df.select("transaction_id", F.lit(True).alias("is_booked"))
    state = (
        F.when(F.col("is_booked"), "booked")
        .when(F.col("resent_on").isNotNull(), "resent")
        .otherwise("open")
    )
    return (
        rejections_df.join(booked_ids_df, "transaction_id", "left")
        .join(resent_df, "transaction_id", "left")
        .select(
            *rejections_df.columns,
            state.alias("state"),
            F.when(state == "resent", F.datediff("resent_on", "first_rejected")).alias(
                "days_to_resend"
            ),
        )
    )


def sample_for_review(
    quarantined_df: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to `sample_size` rows per full reject reason, for manual review."""
    sample_df = sample_per_group(
        quarantined_df.select(REASON, *FIELDS, "feed_date"), [REASON], sample_size, seed
    )
    return sample_df.select(
        REASON,
        "sample_no",
        F.col("group_rows").alias("reason_rows"),
        *FIELDS,
        "feed_date",
    )
