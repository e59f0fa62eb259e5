"""Profile feed columns and detect drift in categorical values and amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.dates import truncate_to_month
from txnlake.functions.parsing import read_money
from txnlake.functions.text import strip_upper
from txnlake.operators.assertions import find_unaccepted_cells
from txnlake.schema import CHANNELS, CURRENCIES, FIELDS, STATUSES, TRANSACTION_TYPES

KNOWN_VALUES = {
    "status": STATUSES,
    "channel": CHANNELS,
    "transaction_type": TRANSACTION_TYPES,
    "currency": CURRENCIES,
}
# Inclusive upper bounds of the absolute amount bands. A final band holds amounts above the last bound.
AMOUNT_BAND_EDGES = (10, 100, 1_000, 10_000)


def profile_columns(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Return null, empty and space-padded counts per string column, plus exact statistics on non-empty values.

    The input is scanned once and pre-aggregated by value, so a skewed value shuffles only one row per task.
    Ties for `top_value` go to the lowest value.
    """
    cells_df = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    value_counts_df = cells_df.groupBy("position", "value").count()
    value, count = F.col("value"), F.col("count")
    is_non_empty = value != ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count))

    stats_df = value_counts_df.groupBy("position").agg(
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_non_empty).alias("empty_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.count_if(is_non_empty).alias("distinct_count"),
        F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
        F.min(F.when(is_non_empty, F.struct((-count).alias("rarity"), value))).alias(
            "top"
        ),
    )
    column_names_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("position", "column_name")
    )
    count_cols = ["null_count", "empty_count", "padded_count", "distinct_count"]
    top_value_cols = [
        F.col("top.value").alias("top_value"),
        (-F.col("top.rarity")).alias("top_count"),
    ]
    return (
        column_names_df.join(stats_df, "position", "left")
        .fillna(0, count_cols)
        .select("column_name", *count_cols, "max_length", *top_value_cols)
    )


def detect_enum_drift(feed_df: DataFrame) -> DataFrame:
    """Report how often and when each unknown categorical value appeared.

    `repairs_to` is the known value it matches after trimming and uppercasing, if any.
    """
    unknown_values_df = find_unaccepted_cells(
        feed_df,
        {name: ("", *known_values) for name, known_values in KNOWN_VALUES.items()},
        "raw_value",
    )
    occurrences_df = unknown_values_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("occurrences"),
        F.min("feed_date").alias("first_seen"),
        F.max("feed_date").alias("last_seen"),
        F.count_distinct("feed_date").alias("days_seen"),
    )
    normalised = strip_upper(F.col("raw_value"))
    repair_exprs = [
        F.when(
            (F.col("column_name") == name) & normalised.isin(*known_values), normalised
        )
        for name, known_values in KNOWN_VALUES.items()
    ]
    return occurrences_df.withColumn("repairs_to", F.coalesce(*repair_exprs))


def _band_counts(
    df: DataFrame, keys: Sequence[str], prefix: str, band_edges: Sequence[int]
) -> DataFrame:
    band_index = sum((F.abs("amount") > edge).cast("int") for edge in band_edges)
    counts_df = (
        df.withColumn("band", band_index)
        .groupBy(*keys)
        .agg(
            F.count("band").alias(f"{prefix}_rows"),
            F.array(
                *[
                    F.count_if(F.col("band") == index)
                    for index in range(len(band_edges) + 1)
                ]
            ).alias(f"{prefix}_bands"),
        )
    )
    return counts_df.filter(F.col(f"{prefix}_rows") > 0)


def compute_amount_drift(
    feed_df: DataFrame,
    booked_df: DataFrame,
    band_edges: Sequence[int] = AMOUNT_BAND_EDGES,
) -> DataFrame:
    """Measure amount distribution drift per channel and delivery month against the channel's booked history.

    `drift` is the population stability index (PSI) over absolute amount bands. Add-one smoothing keeps it
    finite when a band is empty. Values above about 0.25 usually indicate a significant shift.
    """
    num_bands = len(band_edges) + 1
    parsed_feed_df = feed_df.withColumns(
        {
            "month": truncate_to_month(F.col("feed_date")),
            "amount": read_money(F.col("amount")),
        }
    )
    band_counts_df = _band_counts(
        parsed_feed_df, ["channel", "month"], "feed", band_edges
    ).join(_band_counts(booked_df, ["channel"], "booked", band_edges), "channel")

    def smoothed_proportion(prefix: str, index: int) -> Column:
        return (F.get(f"{prefix}_bands", index) + 1) / (
            F.col(f"{prefix}_rows") + num_bands
        )

    def psi_term(index: int) -> Column:
        actual = smoothed_proportion("feed", index)
        expected = smoothed_proportion("booked", index)
        return (actual - expected) * F.log(actual / expected)

    return band_counts_df.select(
        "channel",
        "month",
        "feed_rows",
        "booked_rows",
        sum(map(psi_term, range(num_bands))).alias("drift"),
    )
