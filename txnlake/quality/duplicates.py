"""Detect duplicate transactions, whether resent with the same ID or a new one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import micros_between
from txnlake.functions.text import empty_to_null, concat_matching_names
from txnlake.models.enrich import cast_to_warehouse_types, nullify_empty_strings
from txnlake.operators import ordered
from txnlake.operators.components import connected_components
from txnlake.operators.dedup import FIRST_ARRIVAL, find_duplicate_keys
from txnlake.operators.joins import key_row_count, lookup_join, salted_join
from txnlake.schema import FIELDS
from txnlake.scratch import SizedDataFrame, store, materialize_with_size
from txnlake.session import run_concurrently

_ID = ["transaction_id"]
_ARRIVAL = ["arrival_seq"]
_CONTENT_FIELDS = FIELDS[1:]


def find_duplicate_conflicts(feed_df: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflicting fields for each duplicate ID.

    A single version indicates a harmless retry. Duplicate IDs are found first, so full rows are shuffled
    only for those IDs.
    """
    with_id_df = nullify_empty_strings(feed_df).filter(
        F.col("transaction_id").isNotNull()
    )
    duplicates_df = lookup_join(
        with_id_df,
        find_duplicate_keys(with_id_df, _ID, "arrival_seq"),
        _ID,
        _ARRIVAL,
        "semi",
    )
    versions_df = duplicates_df.groupBy(*FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("feed_date").alias("first_day"),
        F.max("feed_date").alias("last_day"),
    )
    # Empty strings were converted to null above, so "" is a safe null sentinel for the comparison.
    null_safe_values = {name: F.coalesce(name, F.lit("")) for name in _CONTENT_FIELDS}
    return versions_df.groupBy(*_ID).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        concat_matching_names(
            {
                name: F.min(value) != F.max(value)
                for name, value in null_safe_values.items()
            }
        ).alias("differing_columns"),
        F.min("first_day").alias("first_feed_date"),
        F.max("last_day").alias("last_feed_date"),
    )


def diff_against_booked(feed_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Return the differing fields and amount change for each feed row whose ID is already booked."""
    string_cols = [name for name, dtype in booked_df.dtypes if dtype == "string"]
    booked_values_df = booked_df.withColumns(
        {name: empty_to_null(F.col(name)) for name in string_cols}
    ).select(*_ID, *[F.col(name).alias(f"booked_{name}") for name in _CONTENT_FIELDS])
    resent_df = cast_to_warehouse_types(
        salted_join(
            feed_df.filter(F.col("transaction_id") != ""),
            booked_values_df,
            _ID,
            _ARRIVAL,
            "inner",
        )
    )
    diff_conditions = {
        name: ~F.col(name).eqNullSafe(F.col(f"booked_{name}"))
        for name in _CONTENT_FIELDS
    }
    return resent_df.select(
        "arrival_seq",
        "transaction_id",
        concat_matching_names(diff_conditions).alias("differing_columns"),
        (F.col("amount") - F.col("booked_amount")).alias("amount_change"),
    )


def find_double_posts(booked_df: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find transactions posted under a different ID within `within_seconds` of the previous matching posting."""
    posting_keys = ["account_id", "transaction_type", "channel", "currency", "amount"]
    order_cols = ["transaction_timestamp", "transaction_id"]
    with_previous_df = ordered.scan_groups(
        booked_df.filter(F.col("amount").isNotNull()).select(
            *posting_keys, *order_cols
        ),
        posting_keys,
        order_cols,
        previous_id=ordered.lag("transaction_id"),
        previous_time=ordered.lag("transaction_timestamp"),
    )
    event_time = F.col("transaction_timestamp")
    previous_time = F.col("previous_time")
    return with_previous_df.filter(
        event_time <= previous_time + F.make_dt_interval(secs=F.lit(within_seconds))
    ).select(
        "transaction_id",
        "previous_id",
        "account_id",
        "amount",
        micros_between(previous_time, event_time).alias("gap_micros"),
    )


def find_retry_clusters(feed_df: DataFrame) -> DataFrame:
    """Cluster feed rows that are duplicates of the same transaction, excluding rows with no duplicates.

    Two rows are linked if they share an ID, or share account, amount and timestamp. Each cluster is a
    connected component, identified by its lowest `arrival_seq`. To avoid generating row pairs, each
    duplicate group is represented by its first row, and only rows in both an ID group and a posting
    group create an edge.
    """
    posting_keys = ["account_id", "amount", "transaction_timestamp"]
    typed_df = store(
        cast_to_warehouse_types(feed_df).select("arrival_seq", *_ID, *posting_keys)
    )

    def find_duplicate_groups(keys: list[str], group_col: str) -> SizedDataFrame:
        groups_df = find_duplicate_keys(
            typed_df.dropna(subset=keys), keys, "arrival_seq"
        )
        return materialize_with_size(
            groups_df.withColumnRenamed(FIRST_ARRIVAL, group_col)
        )

    id_groups, posting_groups = run_concurrently(
        feed_df.sparkSession,
        lambda: find_duplicate_groups(_ID, "id_group"),
        lambda: find_duplicate_groups(posting_keys, "posting_group"),
    )
    with_groups_df = lookup_join(
        lookup_join(typed_df, posting_groups, posting_keys, _ARRIVAL).drop(
            *posting_keys
        ),
        id_groups,
        _ID,
        _ARRIVAL,
    )
    linked_df = store(
        with_groups_df.withColumn(
            "node", F.coalesce("id_group", "posting_group")
        ).filter(F.col("node").isNotNull())
    )

    components = connected_components(linked_df, "id_group", "posting_group")
    members_df = lookup_join(linked_df, components, ["node"], _ARRIVAL).withColumn(
        "cluster_id", F.coalesce("component", "node")
    )
    is_first_for_id = F.coalesce("id_group", "arrival_seq") == F.col("arrival_seq")
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_rows"),
        F.count_if(is_first_for_id & F.col("transaction_id").isNotNull()).alias(
            "cluster_ids"
        ),
        key_row_count(),
    )
    return lookup_join(
        members_df.select("arrival_seq", "cluster_id"),
        cluster_sizes_df,
        ["cluster_id"],
        _ARRIVAL,
    )
