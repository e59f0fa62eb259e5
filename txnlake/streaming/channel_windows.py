"""Aggregate traffic and failures per channel over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.money import total
from txnlake.functions.text import is_one_of
from txnlake.models.enrich import cast_to_warehouse_types
from txnlake.quality.timeliness import delay_days
from txnlake.schema import CHANNELS, FEED_SCHEMA, MONEY_TOTAL, build_schema
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable
from txnlake.streaming import runner

_WINDOWS_SCHEMA = build_schema(
    channel=StringType(),
    window_start=TimestampNTZType(),
    row_count=LongType(),
    failed_count=LongType(),
    total_value=MONEY_TOTAL,
)
_EXCLUDED_SCHEMA = StructType([*FEED_SCHEMA, StructField("excluded_as", StringType())])


class ChannelWindows:
    """Aggregate feed rows over sliding windows, routing invalid or overly late rows to a separate table.

    Lateness is measured against each row's `feed_date`. A watermark would measure it against previously
    seen data, making the result depend on batch boundaries, and would drop rows silently.
    The state holds one small entry per channel and window, regardless of data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        max_delay_days: int = 3,
    ):
        self.spark, self.root = spark, root
        self.length = length
        self.slide = slide
        self.max_delay_days = max_delay_days
        self.windows = BatchTable(
            spark, f"{root}/windows", _WINDOWS_SCHEMA, ["channel", "window_start"]
        )
        self.set_aside = BatchTable(spark, f"{root}/set_aside", _EXCLUDED_SCHEMA)

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at `trigger_interval` if set."""
        is_known_channel = is_one_of(F.col("channel"), CHANNELS)
        delay = delay_days()
        # Use `isin` rather than a range filter, which would parse the timestamp once for each bound.
        is_eligible = is_known_channel & delay.isin(
            *range(self.max_delay_days + 1)
        ).eqNullSafe(True)
        exclusion_reason = (
            F.when(~is_known_channel, "unlisted_channel")
            .when(delay.isNull(), "undated")
            .when(delay < 0, "future")
        )
        excluded_df = feed_df.filter(~is_eligible).withColumn(
            "excluded_as", exclusion_reason.otherwise("too_late")
        )
        windows_df = (
            cast_to_warehouse_types(feed_df.filter(is_eligible))
            .groupBy(
                "channel", F.window("transaction_timestamp", self.length, self.slide)
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("status") == "FAILED").alias("failed_count"),
                total("amount").alias("total_value"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        # One query writes both tables, so they share a checkpoint and always cover the same input rows.
        combined_df = windows_df.unionByName(excluded_df, allowMissingColumns=True)
        return runner.start(
            combined_df, f"{self.root}/checkpoint", self.handle, trigger_interval
        )

    def handle(self, combined_df: DataFrame, batch_id: int) -> None:
        """Upsert the windows updated by a batch and append its excluded rows."""
        is_window = F.col("excluded_as").isNull()
        run_concurrently(
            self.spark,
            lambda: self.windows.write(batch_id, combined_df.filter(is_window)),
            lambda: self.set_aside.write(batch_id, combined_df.filter(~is_window)),
        )

    def read(self) -> DataFrame:
        """Return all non-empty windows, including those that are still open."""
        return self.windows.read()
