"""Match pending transactions to their outcomes, regardless of arrival order."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.dates import to_calendar_date
from txnlake.functions.parsing import read_time
from txnlake.operators.joins import lookup_join
from txnlake.schema import STATUSES, build_schema
from txnlake.scratch import materialize_with_size
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable
from txnlake.streaming import runner

UNSETTLED = "UNSETTLED"

_ID_KEY = ["transaction_id"]
_TIMESTAMP_TYPE = TimestampNTZType()
_MATCHES_SCHEMA = build_schema(
    transaction_id=StringType(),
    pending_at=_TIMESTAMP_TYPE,
    outcome=StringType(),
    outcome_at=_TIMESTAMP_TYPE,
)
_OUTCOMES_SCHEMA = build_schema(
    transaction_id=StringType(),
    day=DateType(),
    status=StringType(),
    at=_TIMESTAMP_TYPE,
    arrival_seq=LongType(),
)


class PendingOutcomes:
    """Track each pending ID's earliest pending timestamp and its first terminal status within `deadline`.

    A stream-stream join would evict rows older than its watermark, and join every pending row of a
    placeholder ID to every outcome. Instead, all outcomes are stored in a narrow table, and each
    batch recomputes matches only for the pending IDs that appear in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deadline: datetime.timedelta = datetime.timedelta(hours=72),
    ):
        self.spark = spark
        self.root = root
        self.deadline = deadline
        self.matches = BatchTable(
            spark, f"{root}/matches", _MATCHES_SCHEMA, _ID_KEY, lookup_by=_ID_KEY
        )
        # Including the day in the lookup key reduces skew from placeholder IDs and limits the outcomes read.
        self.outcomes = BatchTable(
            spark, f"{root}/outcomes", _OUTCOMES_SCHEMA, lookup_by=[*_ID_KEY, "day"]
        )

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at `trigger_interval` if set."""
        valid_df = feed_df.filter(
            (F.col("transaction_id") != "") & F.col("status").isin(*STATUSES)
        )
        events_df = valid_df.select(
            *_ID_KEY,
            "status",
            read_time(F.col("transaction_timestamp")).alias("at"),
            "arrival_seq",
        )
        return runner.start(
            events_df, f"{self.root}/checkpoint", self.handle, trigger_interval
        )

    def handle(self, events_df: DataFrame, batch_id: int) -> None:
        """Append a batch's outcomes and upsert the match for every pending ID that appears in it."""
        event_time = F.col("at")
        pending_at = F.col("pending_at")
        is_pending = F.col("status") == "PENDING"
        timestamped_df = events_df.filter(event_time.isNotNull())
        affected_ids_df = timestamped_df.groupBy(*_ID_KEY).agg(
            F.min(F.when(is_pending, event_time)).alias("newly_pending_at")
        )
        pending = affected_ids_df.join(
            self.matches.read_keys(timestamped_df, batch_id), _ID_KEY, "left"
        ).select(*_ID_KEY, F.least("newly_pending_at", pending_at).alias("pending_at"))
        pending, _ = run_concurrently(
            self.spark,
            lambda: materialize_with_size(pending.filter(pending_at.isNotNull())),
            lambda: self.outcomes.write(
                batch_id,
                timestamped_df.filter(~is_pending).withColumn(
                    "day", to_calendar_date(event_time)
                ),
            ),
        )

        lookup_days = F.explode(
            F.sequence(
                to_calendar_date(pending_at),
                to_calendar_date(pending_at + self.deadline),
            )
        )
        outcomes_df = self.outcomes.read_keys(
            pending.rows.select(*_ID_KEY, lookup_days.alias("day")), batch_id + 1
        )
        candidates_df = lookup_join(
            outcomes_df, pending, _ID_KEY, ["arrival_seq"], "inner"
        )
        within_deadline_df = candidates_df.filter(
            event_time.between(pending_at, pending_at + self.deadline)
        )
        first_outcome_df = within_deadline_df.groupBy(*_ID_KEY).agg(
            F.min(F.struct(event_time, "arrival_seq", "status")).alias("first")
        )
        matches_df = pending.rows.join(first_outcome_df, _ID_KEY, "left").withColumns(
            {
                "outcome": F.coalesce("first.status", F.lit(UNSETTLED)),
                "outcome_at": F.col("first.at"),
            }
        )
        self.matches.write(batch_id, matches_df)

    def read(self) -> DataFrame:
        """Return the current match for every ID that has been pending."""
        return self.matches.read()
