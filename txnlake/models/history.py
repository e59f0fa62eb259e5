"""Transaction status history as a Type 2 slowly changing dimension."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import read_time
from txnlake.operators import ordered
from txnlake.operators.joins import join_on
from txnlake.operators.skew import find_hot_keys
from txnlake.schema import STATUSES
from txnlake.scratch import store

Scan = Callable[..., DataFrame]

_ID = ["transaction_id"]


def _collect_status_observations(booked_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    timestamp = F.col("transaction_timestamp")
    updates_df = feed_df.filter(
        (F.col("transaction_id") != "") & F.col("status").isin(*STATUSES)
    ).select(*_ID, "status", read_time(timestamp).alias("seen_at"), "arrival_seq")
    # Booked rows have a null `arrival_seq` and nulls sort first, so they precede feed rows on timestamp ties.
    combined_df = booked_df.select(
        *_ID, "status", timestamp.alias("seen_at")
    ).unionByName(updates_df, allowMissingColumns=True)
    return combined_df.filter(F.col("seen_at").isNotNull())


def _find_status_changes(observations_df: DataFrame, scan: Scan) -> DataFrame:
    """Return the observations where a transaction's status changes, with their positions among all its observations."""
    numbered_df = scan(
        observations_df,
        _ID,
        ["seen_at", "arrival_seq"],
        place=ordered.position(),
        last_place=ordered.group_size(),
        status_before=ordered.lag("status"),
    )
    return numbered_df.filter(~F.col("status").eqNullSafe(F.col("status_before")))


def _build_versions(changes_df: DataFrame, scan: Scan) -> DataFrame:
    """Build validity intervals by pairing each status change with the next one."""
    versions_df = scan(
        changes_df,
        _ID,
        ["seen_at", "arrival_seq"],
        version=ordered.position(),
        valid_to=ordered.lead("seen_at"),
        next_place=ordered.lead("place"),
    )
    return versions_df.select(
        *_ID,
        "version",
        "status",
        F.col("seen_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        (F.coalesce("next_place", F.col("last_place") + 1) - F.col("place")).alias(
            "observations"
        ),
    )


def status_history(booked_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return one row per transaction and consecutive run of the same status, valid until the next run starts.

    Observations come from booked rows and from feed rows with an ID, an accepted status and a parseable
    timestamp. Regular IDs are shuffled and sorted once. Hot keys, such as placeholder IDs, are split into blocks.
    """
    observations_df = _collect_status_observations(booked_df, feed_df)
    hot_keys_df = find_hot_keys(feed_df, _ID, ["arrival_seq"])
    regular_df = (
        observations_df
        if hot_keys_df is None
        else join_on(observations_df, hot_keys_df, _ID, "anti")
    )
    versions_df = _build_versions(
        _find_status_changes(regular_df, ordered.scan_small_groups),
        ordered.scan_small_groups,
    )
    if hot_keys_df is None:
        return versions_df
    skewed_df = store(join_on(observations_df, hot_keys_df, _ID, "semi"))
    return versions_df.unionByName(
        _build_versions(
            store(_find_status_changes(skewed_df, ordered.scan_groups)),
            ordered.scan_groups,
        )
    )
