"""Many-to-one joins against a lookup table with one row per key. All joins are null-safe."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.skew import (
    SPLIT_POINTS,
    NUM_SPLITS,
    find_hot_keys_from_counts,
    find_hot_keys,
)
from txnlake.scratch import SizedDataFrame, materialize_with_size

KEY_ROW_COUNT = "_key_rows"

_SALT = "_salt"


def join_on(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join. Use it where neither side can have a hot key."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def key_row_count() -> Column:
    """Return an aggregate that counts rows per key. Including it in a lookup table avoids sampling for hot keys."""
    return F.count("*").alias(KEY_ROW_COUNT)


def _hot_key_salt_counts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame | None:
    if KEY_ROW_COUNT in lookup_df.columns:
        return find_hot_keys_from_counts(lookup_df, keys, KEY_ROW_COUNT)
    hot_keys_df = find_hot_keys(df, keys, spread_by)
    return (
        None
        if hot_keys_df is None
        else hot_keys_df.select(*keys, F.size(SPLIT_POINTS).alias(NUM_SPLITS))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `df` to distribute it across tasks.

    The salt is a hash of the `spread_by` columns, which should distinguish rows with the same key. Each key's
    salt count is proportional to its row count, and only the lookup rows for hot keys are replicated.
    """
    hot_keys_df = _hot_key_salt_counts(df, lookup_df, keys, spread_by)
    if hot_keys_df is None:
        return join_on(df, lookup_df, keys, how)
    num_salts = F.coalesce(NUM_SPLITS, F.lit(1))
    salted_df = join_on(df, hot_keys_df, keys).withColumn(
        _SALT, F.pmod(F.hash(*spread_by), num_salts)
    )
    replicated_df = join_on(lookup_df, hot_keys_df, keys).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(
        salted_df.drop(NUM_SPLITS), replicated_df.drop(NUM_SPLITS), [*keys, _SALT], how
    ).drop(_SALT)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(sized_df: SizedDataFrame) -> bool:
    """Return whether the DataFrame's size is within the session's broadcast threshold."""
    return sized_df.size_bytes <= broadcast_limit(sized_df.rows.sparkSession)


def broadcast_if_small(sized_df: SizedDataFrame) -> DataFrame:
    """Return the DataFrame, with a broadcast hint if it fits. Use it for joins where neither side has a hot key."""
    return F.broadcast(sized_df.rows) if fits_broadcast(sized_df) else sized_df.rows


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each row of `df` to its matching row in `lookup_df`, typically an aggregate of `df`.

    The lookup table is materialised once and its size measured. If it is within the broadcast threshold,
    it is broadcast and `df` is not shuffled; otherwise the join is salted.
    """
    if not isinstance(lookup_df, SizedDataFrame):
        lookup_df = materialize_with_size(lookup_df)
    if fits_broadcast(lookup_df):
        return join_on(df, F.broadcast(lookup_df.rows), keys, how).drop(KEY_ROW_COUNT)
    return salted_join(df, lookup_df.rows, keys, spread_by, how).drop(KEY_ROW_COUNT)
