"""Detect bursts of rapid transactions per account in an out-of-order stream."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.dates import to_calendar_date
from txnlake.functions.money import total
from txnlake.schema import MONEY_TOTAL, build_schema
from txnlake.sources.batch_table import BatchTable
from txnlake.streaming import runner

_SESSION_KEY = ["account_id", "burst_start", "burst_end"]
_SESSIONS_SCHEMA = build_schema(
    account_id=StringType(),
    burst_start=TimestampNTZType(),
    burst_end=TimestampNTZType(),
    transaction_count=LongType(),
    total_value=MONEY_TOTAL,
)


class AccountBursts:
    """Sessionize transactions per account, starting a new session after inactivity longer than `gap`.

    Spark's session windows require a watermark, which drops late rows, and shuffle all of an account's rows
    to one task. Instead, each batch is pre-aggregated to one partial session per account and time bucket,
    then merged with stored sessions within `gap`. This limits an account to one row per bucket and lets
    arbitrarily late rows merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: datetime.timedelta = datetime.timedelta(minutes=15),
    ):
        self.root, self.gap = root, gap
        # A session merged into a longer one is rewritten as a tombstone with a count of zero.
        self.sessions = BatchTable(
            spark,
            f"{root}/sessions",
            _SESSIONS_SCHEMA,
            _SESSION_KEY,
            lookup_by=["account_id"],
        )

    def start(
        self, transactions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available typed transactions and stop, or keep running at `trigger_interval` if set."""
        projected_df = transactions_df.select(
            "account_id", "transaction_timestamp", "amount"
        )
        return runner.start(
            projected_df, f"{self.root}/checkpoint", self.handle, trigger_interval
        )

    def handle(self, transactions_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that a batch creates, extends or merges."""
        event_time = F.col("transaction_timestamp")
        # The bucket width equals the gap, so an account's transactions in one bucket always share a session.
        time_bucket = F.window(event_time, f"{self.gap.total_seconds()} seconds")
        partial_sessions_df = transactions_df.groupBy("account_id", time_bucket).agg(
            F.min(event_time).alias("burst_start"),
            F.max(event_time).alias("burst_end"),
            F.count("*").alias("transaction_count"),
            total("amount").alias("total_value"),
        )
        new_df = partial_sessions_df.drop("window").withColumn("is_new", F.lit(True))
        stored_df = self._within_reach(transactions_df, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        self.sessions.write(batch_id, self._changes(new_df.unionByName(stored_df)))

    def _within_reach(self, transactions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions within `gap` of the batch's time range for each account and day."""
        event_time = F.col("transaction_timestamp")
        daily_bounds_df = transactions_df.groupBy(
            "account_id", to_calendar_date(event_time).alias("day")
        ).agg(
            F.min(event_time - self.gap).alias("earliest"),
            F.max(event_time + self.gap).alias("latest"),
        )
        overlaps = (F.col("burst_end") >= F.col("earliest")) & (
            F.col("burst_start") <= F.col("latest")
        )
        return self.sessions.read_keys(
            daily_bounds_df.drop("day"), batch_id, overlaps
        ).filter(F.col("transaction_count") > 0)

    def _changes(self, sessions_df: DataFrame) -> DataFrame:
        """Merge partial and stored sessions. Return the changed sessions and tombstones for those they replace."""
        account_window = Window.partitionBy("account_id").orderBy(
            "burst_start", "is_new"
        )
        session_cutoff = F.max(F.col("burst_end") + self.gap).over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = sessions_df.withColumn(
            "opens", F.col("burst_start") > session_cutoff
        )
        sessionized_df = flagged_df.withColumn(
            "session", F.count_if("opens").over(account_window)
        )

        session_window = Window.partitionBy("account_id", "session")
        changed_df = sessionized_df.withColumns(
            {
                "start": F.min("burst_start").over(session_window),
                "end": F.max("burst_end").over(session_window),
                "is_changed": F.bool_or("is_new").over(session_window),
            }
        ).filter("is_changed")
        # Every row contributes its totals to the merged session. A stored row also emits a tombstone for its old key.
        contribution = F.struct(
            F.col("start").alias("burst_start"),
            F.col("end").alias("burst_end"),
            F.lit(True).alias("adds"),
        )
        tombstone = F.when(
            ~F.col("is_new"),
            F.struct("burst_start", "burst_end", F.lit(False).alias("adds")),
        )
        entries_df = changed_df.select(
            "account_id",
            "transaction_count",
            "total_value",
            F.inline(F.array(contribution, tombstone)),
        )
        return (
            entries_df.filter(F.col("adds").isNotNull())
            .groupBy(*_SESSION_KEY)
            .agg(
                F.sum(
                    F.when(F.col("adds"), F.col("transaction_count")).otherwise(0)
                ).alias("transaction_count"),
                F.sum(F.when(F.col("adds"), F.col("total_value"))).alias("total_value"),
            )
        )

    def read(self, min_transactions: int = 5) -> DataFrame:
        """Return sessions with at least `min_transactions` transactions, including those that may still be open."""
        return self.sessions.read().filter(
            F.col("transaction_count") >= max(min_transactions, 1)
        )
