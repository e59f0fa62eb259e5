"""Predict the probability that a transaction fails.

Each channel's failure rate is the baseline, which a ridge logistic regression adjusts for type, amount,
time of day and weekend. If those features carry no signal, regularisation keeps predictions at the baseline.
"""

import datetime
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.folders import Location
from txnlake.functions.dates import to_calendar_date, is_weekend
from txnlake.operators.joins import lookup_join
from txnlake.schema import TRANSACTION_TYPES
from txnlake.scratch import materialize_with_metrics
from txnlake.sources.parquet import write_parquet

# L2 penalty, expressed as the precision of a normal prior on each coefficient so its effect shrinks with more data.
_PRIOR_PRECISION = 4.0
_MAX_LOG_ODDS = 30.0
_COEFFICIENTS_FILE = "_coefficients.json"


def failed() -> Column:
    """Return the label column: whether the transaction failed, or null while it is pending."""
    return F.when(F.col("status") != "PENDING", F.col("status") == "FAILED")


def _feature_columns() -> dict[str, Column]:
    """Build low-cardinality features, so any amount of history aggregates to a few thousand groups per channel."""
    timestamp = F.col("transaction_timestamp")
    flags = {
        f"is_{txn_type.lower()}": F.col("transaction_type") == txn_type
        for txn_type in TRANSACTION_TYPES
    }
    flags |= {
        "is_night": F.hour(timestamp) < 6,
        "is_evening": F.hour(timestamp) >= 18,
        "is_weekend": is_weekend(timestamp),
    }
    # Order of magnitude relative to an amount of 100, rounded to the nearest 0.25. A null amount is treated as 100.
    magnitude = F.rint(F.log10(F.abs("amount") + 1) * 4) / 4 - 2
    features = flags | {"magnitude": magnitude}
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in features.items()
    }


@dataclass(frozen=True)
class FailureModel:
    """Baseline log odds of failure per channel, plus the regression intercept and feature coefficients."""

    channels: DataFrame
    intercept: float
    coefficients: dict[str, float]

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        spark = self.channels.sparkSession
        write_parquet(self.channels, f"{path}/channels")
        regression_params = {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
        }
        (Location(spark, path) / _COEFFICIENTS_FILE).write_json(regression_params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load a model written by `save`."""
        channels_df = spark.read.schema(
            "channel string, channel_log_odds double"
        ).parquet(f"{path}/channels")
        return cls(
            channels_df, **(Location(spark, path) / _COEFFICIENTS_FILE).read_json()
        )

    def score(self, transactions_df: DataFrame) -> DataFrame:
        """Add `failure_probability`, strictly between 0 and 1. Unseen channels use baseline log odds of 0."""
        features = _feature_columns()
        log_odds = F.coalesce("channel_log_odds", F.lit(0.0)) + self.intercept
        for name, coefficient in self.coefficients.items():
            log_odds += features[name] * coefficient
        clipped_log_odds = F.greatest(
            F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        joined_df = lookup_join(
            transactions_df, self.channels, ["channel"], ["transaction_id"]
        )
        return joined_df.select(
            *transactions_df.columns,
            (1 / (1 + F.exp(-clipped_log_odds))).alias("failure_probability"),
        )


def train(history_df: DataFrame) -> FailureModel:
    """Fit the model to the settled transactions in `history_df`, which is scanned once."""
    features = _feature_columns()
    counts_df, metrics = materialize_with_metrics(
        history_df.filter(failed().isNotNull())
        .groupBy("channel", *[expr.alias(name) for name, expr in features.items()])
        .agg(F.count("*").alias("rows"), F.count_if(failed()).alias("failures")),
        rows=F.sum("rows"),
        failures=F.sum("failures"),
    )
    odds = (F.sum("failures") + 1) / (F.sum("rows") - F.sum("failures") + 1)
    channels_df = counts_df.groupBy("channel").agg(
        F.log(odds).alias("channel_log_odds")
    )
    if metrics["failures"] in (None, 0, metrics["rows"]):
        return FailureModel(channels_df, 0.0, {})

    # MLlib scales the penalty by the sum of the working weights, which is about n * p * (1 - p).
    fisher_information = metrics["failures"] * (
        1 - metrics["failures"] / metrics["rows"]
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="rows",
        offsetCol="channel_log_odds",
        regParam=_PRIOR_PRECISION / fisher_information,
        tol=1e-3,
    )
    training_df = counts_df.join(channels_df, "channel").withColumns(
        {
            "features": array_to_vector(F.array(*features)),
            "label": F.col("failures") / F.col("rows"),
        }
    )
    model = regression.fit(training_df)
    return FailureModel(
        channels_df,
        model.intercept,
        dict(zip(features, map(float, model.coefficients))),
    )


def split_by_date(
    booked_df: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into those before `cutoff` and those on or after it."""
    is_before_cutoff = to_calendar_date(F.col("transaction_timestamp")) < cutoff
    return booked_df.filter(is_before_cutoff), booked_df.filter(~is_before_cutoff)
