"""Score feed rows for anomalies against each account's booked history.

An account's profile covers the mean and variance of its log absolute amounts, and its distribution over channels
and time-of-day buckets. Profiles are smoothed with a global prior, which avoids overfitting short histories and
provides a baseline for unknown accounts. A score is a sum of surprisal values, in nats: 0 is the account's
most typical transaction, and each additional 2.3 is ten times less likely.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.models.enrich import cast_feed_types
from txnlake.operators.joins import lookup_join
from txnlake.schema import CHANNELS
from txnlake.scratch import SizedDataFrame, materialize_with_size

# Weight of the global prior in each account's profile, as a pseudo-count of transactions.
_PRIOR_ROWS = 8
# Variance floor for log amounts, so a small increase is not flagged for an account with constant amounts.
_MIN_VARIANCE = 0.05
_HOURS_PER_BUCKET = 4
_CATEGORY_CARDINALITIES = {
    "channel": len(CHANNELS) + 1,
    "hour": 24 // _HOURS_PER_BUCKET,
}

ANOMALY_THRESHOLD = 7.0


def _with_features(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.withColumns(
        {
            "log_size": F.log1p(F.abs(F.col("amount").cast("double"))),
            # Channels not in CHANNELS map to index 0.
            "channel_index": F.array_position(
                F.lit(list(CHANNELS)), F.col("channel")
            ).cast("int"),
            "hour_index": (F.hour("transaction_timestamp") / _HOURS_PER_BUCKET).cast(
                "int"
            ),
        }
    )


@dataclass(frozen=True)
class AccountProfiles:
    """Additive statistics per account (`accounts`) and their global totals (`everyone`)."""

    accounts: SizedDataFrame
    everyone: dict[str, float]


def build_account_profiles(booked_df: DataFrame) -> AccountProfiles:
    """Build account profiles with a single aggregation over the booked history."""
    log_size = F.col("log_size")
    statistics = {
        "sizes": F.count(log_size),
        "size_sum": F.sum(log_size),
        "size_squares": F.sum(log_size * log_size),
    }
    for feature, cardinality in _CATEGORY_CARDINALITIES.items():
        statistics |= {
            f"{feature}_{index}": F.count_if(F.col(f"{feature}_index") == index)
            for index in range(cardinality)
        }
    agg_exprs = [expr.alias(name) for name, expr in statistics.items()]
    account_stats = materialize_with_size(
        _with_features(booked_df).groupBy("account_id").agg(*agg_exprs)
    )
    totals = account_stats.rows.agg(
        *[F.sum(name).alias(name) for name in statistics]
    ).first()
    return AccountProfiles(
        account_stats, {name: totals[name] or 0 for name in statistics}
    )


def _smooth_with_prior(statistic: str, prior_mean: float) -> Column:
    return F.coalesce(statistic, F.lit(0)) + _PRIOR_ROWS * prior_mean


def _category_anomaly_score(feature: str, global_stats: dict[str, float]) -> Column:
    count_columns = [
        f"{feature}_{index}" for index in range(_CATEGORY_CARDINALITIES[feature])
    ]
    smoothed_total = sum(global_stats[name] + 1 for name in count_columns)
    weights = [
        _smooth_with_prior(name, (global_stats[name] + 1) / smoothed_total)
        for name in count_columns
    ]
    return F.log(
        F.greatest(*weights) / F.get(F.array(*weights), F.col(f"{feature}_index"))
    )


def score(
    feed_df: DataFrame, profiles: AccountProfiles, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each feed row on amount, channel and hour, adding the total and the top contributor as `main_reason`.

    Amounts only contribute when above the account's typical amount. Missing or unparseable values contribute 0.
    """
    global_stats = profiles.everyone
    mean, mean_square = (
        _smooth_with_prior(name, global_stats[name] / max(global_stats["sizes"], 1))
        / _smooth_with_prior("sizes", 1)
        for name in ("size_sum", "size_squares")
    )
    excess = F.greatest(F.col("log_size") - mean, F.lit(0.0))
    feature_scores = {
        "amount": excess
        * excess
        / (2 * F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))),
        **{
            feature: F.coalesce(
                _category_anomaly_score(feature, global_stats), F.lit(0.0)
            )
            for feature in _CATEGORY_CARDINALITIES
        },
    }
    history_rows = sum(
        F.col(f"hour_{index}") for index in range(_CATEGORY_CARDINALITIES["hour"])
    )
    scored_df = lookup_join(
        _with_features(cast_feed_types(feed_df)),
        profiles.accounts,
        ["account_id"],
        ["arrival_seq"],
    ).select(
        "arrival_seq",
        "transaction_id",
        "account_id",
        "channel",
        "amount",
        "transaction_timestamp",
        F.coalesce(history_rows, F.lit(0)).alias("history_rows"),
        F.expm1(mean).alias("usual_amount"),
        *[
            expr.alias(f"{feature}_surprise")
            for feature, expr in feature_scores.items()
        ],
    )
    score_columns = {
        feature: F.col(f"{feature}_surprise") for feature in feature_scores
    }
    total_score = sum(score_columns.values())
    max_score = F.greatest(*score_columns.values())
    main_reason = F.coalesce(
        *[
            F.when((column == max_score) & (column > 0), feature)
            for feature, column in score_columns.items()
        ]
    )
    return scored_df.withColumns(
        {
            "anomaly_score": total_score,
            "main_reason": main_reason,
            "is_unusual": total_score > threshold,
        }
    )
