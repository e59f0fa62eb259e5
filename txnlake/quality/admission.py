"""Determine which daily deliveries meet the quality threshold, evaluating any number of days in a few passes.

Whether a row is a duplicate depends on which earlier days were loaded, which in turn depends on their
failure rates. The set of held days is therefore computed by fixed-point iteration. Each pass finalises
at least one more day, and the second pass nearly always confirms the first.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators import rules
from txnlake.operators.dedup import MIN_ARRIVAL_SENTINEL, FIRST_ARRIVAL
from txnlake.operators.joins import KEY_ROW_COUNT, key_row_count
from txnlake.operators.rules import UniqueRule
from txnlake.quality import gate
from txnlake.scratch import store, materialize_with_size

_ID_AND_DAY = ["transaction_id", "feed_date"]


@dataclass(frozen=True)
class AdmissionResult:
    """A delivery's total and failed row counts, and whether it is held for exceeding the failure threshold."""

    total_records: int
    failed_records: int
    is_held: bool


def _collect_dates_per_id(feed: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return one row per id, with a `known` flag (already loaded) and a small `days` array of per-day stats."""
    first_passes = F.min_by(rules.passes(gate.row_rules()), "arrival_seq").alias(
        "first_passes"
    )
    daily_stats = feed.groupBy(*_ID_AND_DAY).agg(
        F.min("arrival_seq").alias(FIRST_ARRIVAL), key_row_count(), first_passes
    )
    entries = daily_stats.select(
        "transaction_id", F.struct(*daily_stats.columns[1:]).alias("day")
    )
    combined = entries.unionByName(
        loaded_ids.select("transaction_id"), allowMissingColumns=True
    )
    is_known = F.bool_or(F.col("day").isNull()).alias("known")
    return store(
        combined.groupBy("transaction_id").agg(
            is_known, F.collect_list("day").alias("days")
        )
    )


def _flag_previously_seen(
    dates_per_id: DataFrame, held_days: Collection[str]
) -> DataFrame:
    """Return one row per id and day, with `came_before` set if the id appeared on an earlier day that is not held."""
    first_loaded = F.array_min(
        F.filter("days.feed_date", lambda day: ~day.cast("string").isin(*held_days))
    )
    daily_stats = (
        dates_per_id.withColumn("first_loaded", first_loaded)
        .select("*", F.inline("days"))
        .drop("days")
    )
    loaded_earlier = (F.col("first_loaded") < F.col("feed_date")).eqNullSafe(True)
    return daily_stats.withColumn("came_before", F.col("known") | loaded_earlier)


def evaluate_deliveries(
    feed: DataFrame, loaded_ids: DataFrame, max_failure_rate: float
) -> tuple[DataFrame, dict[str, AdmissionResult]]:
    """Return the rows tagged with reason codes, and the admission results keyed by ISO `feed_date` string.

    A day is held if its failure rate exceeds `max_failure_rate`, and its ids are then ignored when checking
    later days for duplicates. Empty strings in `feed` must already be null. `loaded_ids` contains the
    feed's ids that previous runs have loaded.
    """
    dates_per_id = _collect_dates_per_id(feed, loaded_ids)
    previous_held_days = None
    held_days = set()
    while held_days != previous_held_days:
        daily_stats = _flag_previously_seen(dates_per_id, held_days)
        previous_held_days = held_days
        passed_count = F.count_if(F.col("first_passes") & ~F.col("came_before"))
        by_day = daily_stats.groupBy(F.col("feed_date").cast("string"))
        counts = by_day.agg(
            F.sum(KEY_ROW_COUNT), F.sum(KEY_ROW_COUNT) - passed_count
        ).collect()
        results = {
            day: AdmissionResult(total, failed, failed / total > max_failure_rate)
            for day, total, failed in counts
        }
        held_days = {day for day, result in results.items() if result.is_held}

    first_arrival = (
        F.when(F.col("came_before"), MIN_ARRIVAL_SENTINEL)
        .otherwise(F.col(FIRST_ARRIVAL))
        .alias(FIRST_ARRIVAL)
    )
    duplicates = daily_stats.filter(F.col("came_before") | (F.col(KEY_ROW_COUNT) > 1))
    duplicate_keys = materialize_with_size(
        duplicates.select(*_ID_AND_DAY, first_arrival, KEY_ROW_COUNT)
    )
    by_day = [
        (
            replace(rule, keys=_ID_AND_DAY, repeated=duplicate_keys)
            if isinstance(rule, UniqueRule)
            else rule
        )
        for rule in gate.standard_rules()
    ]
    return rules.tag_reasons(feed, by_day), results
