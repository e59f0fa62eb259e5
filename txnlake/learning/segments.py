"""Segment accounts by channel mix, weekend activity and typical amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import is_weekend
from txnlake.operators import ordered
from txnlake.schema import CHANNELS
from txnlake.scratch import store

FEATURES = (
    *[f"{channel.lower()}_share" for channel in CHANNELS],
    "weekend_share",
    "log_size",
)

Centroids = dict[int, list[float]]


def build_account_features(booked: DataFrame) -> DataFrame:
    """Compute each account's share of rows per channel and on weekends, and log10(1 + mean absolute amount)."""
    conditions = [F.col("channel") == channel for channel in CHANNELS] + [
        is_weekend(F.col("transaction_timestamp"))
    ]
    values = [F.count_if(condition) / F.count("*") for condition in conditions]
    values.append(
        F.log10(
            1 + F.coalesce(F.avg(F.abs(F.col("amount").cast("double"))), F.lit(0.0))
        )
    )
    return booked.groupBy("account_id").agg(
        *[value.alias(name) for name, value in zip(FEATURES, values)]
    )


def _squared_distance(centroid: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(FEATURES, centroid)
        )
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = [
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in centroids.items()
    ]
    return F.array_min(F.array(*distances))["segment"]


def _update_centroids(
    accounts: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of accounts reassigned from their `previous_segment`."""
    groups = (
        accounts.withColumns({"segment": segment, "before": previous_segment})
        .groupBy("segment")
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("centre"),
            F.count("*").alias("members"),
            F.count_if(F.col("segment") != F.col("before")).alias("moved"),
        )
        .collect()
    )
    reassignment_rate = sum(group.moved for group in groups) / max(
        sum(group.members for group in groups), 1
    )
    return {group.segment: group.centre for group in groups}, reassignment_rate


def segment_accounts(
    booked: DataFrame, num_segments: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Assign each account a `segment` using k-means, along with its `distance` from that segment's centroid.

    Segments are initialised as equal-sized buckets by typical amount, so the result is deterministic and no
    worse than that baseline. Iteration stops once at most a `tolerance` fraction of accounts would be reassigned.
    Each iteration runs one aggregation over the accounts and collects only the per-segment results.
    """
    features = store(build_account_features(booked).withColumn("everyone", F.lit(0)))
    ranked = ordered.scan_groups(
        features,
        ["everyone"],
        ["log_size", "account_id"],
        place=ordered.position(),
        accounts=ordered.group_size(),
    )
    bucket_size = F.floor(F.col("accounts") / num_segments)
    remainder = F.col("accounts") % num_segments
    boundary_flags = [
        (F.col("place") > bucket_size * n + F.least(remainder, F.lit(n))).cast("int")
        for n in range(1, num_segments)
    ]
    accounts = store(
        ranked.select(
            "account_id", *FEATURES, sum(boundary_flags, F.lit(0)).alias("size_group")
        )
    )

    segment = F.col("size_group")
    centroids, _ = _update_centroids(accounts, segment, segment)
    while centroids:
        nearest = _nearest_centroid(centroids)
        new_centroids, reassignment_rate = _update_centroids(accounts, nearest, segment)
        if reassignment_rate <= tolerance:
            break
        segment, centroids = nearest, new_centroids

    distances = [
        F.when(F.col("segment") == segment_id, F.sqrt(_squared_distance(centroid)))
        for segment_id, centroid in centroids.items()
    ]
    return accounts.withColumn("segment", segment).select(
        "account_id",
        "weekend_share",
        "log_size",
        "segment",
        F.coalesce(*distances, F.lit(0.0)).alias("distance"),
    )
