"""Streaming jobs downstream of the quality gate. `start` expects a stream with the feed schema."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from txnlake.folders import Location
from txnlake.functions.dates import to_calendar_date
from txnlake.functions.money import is_high_value, mean_from_totals
from txnlake.functions.parsing import read_amount, read_time
from txnlake.models.enrich import cast_to_warehouse_types, enrich, cast_feed_types
from txnlake.operators import ordered, rules
from txnlake.operators.joins import lookup_join
from txnlake.quality import gate, report
from txnlake.schema import (
    DERIVED_FIELDS,
    HIGH_VALUE_THRESHOLD,
    MONEY_TOTAL,
    LINEAGE_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
    build_schema,
)
from txnlake.scratch import SizedDataFrame, materialize_with_size
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable
from txnlake.streaming import runner

_COUNT_TYPE = LongType()
_ARRIVAL_FIELDS = {"arrival_seq": LongType(), "feed_date": DateType(), **LINEAGE_FIELDS}
_CLEAN_SCHEMA = build_schema(**_ARRIVAL_FIELDS, **TYPED_FIELDS, **DERIVED_FIELDS)
_QUARANTINE_SCHEMA = build_schema(
    **_ARRIVAL_FIELDS,
    **TEXT_FIELDS | {"amount": DoubleType()},
    reject_reason=StringType(),
)
_DAILY_KPIS_SCHEMA = build_schema(
    transaction_date=DateType(),
    transaction_count=_COUNT_TYPE,
    amount_count=_COUNT_TYPE,
    total_value=MONEY_TOTAL,
)
_REASON_COUNTS_SCHEMA = build_schema(
    feed_date=DateType(), reject_reason=StringType(), records=_COUNT_TYPE
)
_ALERT_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "channel",
    "status",
    "transaction_timestamp",
)
_ALERTS_SCHEMA = build_schema(
    arrival_seq=LongType(),
    **{name: TYPED_FIELDS[name] for name in _ALERT_FIELDS},
    account_alert_no=_COUNT_TYPE,
)
_ALERT_COUNTS_SCHEMA = build_schema(account_id=StringType(), raised=_COUNT_TYPE)


class ValidatedStreamJob(ABC):
    """Base class for jobs on rows tagged by the quality gate. The checkpoint and tables are stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at `trigger_interval` if set."""
        return runner.start_validated_stream(
            feed_df,
            self.wanted(),
            f"{self.root}/checkpoint",
            self.handle,
            trigger_interval,
        )

    def wanted(self) -> Column:
        """Return the filter for rows passed to `handle`. IDs of other rows are still tracked for deduplication."""
        return F.lit(True)

    @abstractmethod
    def handle(self, tagged_df: DataFrame, batch_id: int) -> None:
        """Write the output of a micro-batch. Implementations must be idempotent."""


class FeedIngest(ValidatedStreamJob):
    """Append enriched valid rows to the clean table, and quarantine invalid rows with their reject reasons."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean = BatchTable(spark, f"{root}/clean", _CLEAN_SCHEMA)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)
        self._highest_arrivals = Location(spark, root) / "highest_arrival"

    def handle(self, tagged_df: DataFrame, batch_id: int) -> None:
        lineage_defaults = {
            name: F.lit(None)
            for name in LINEAGE_FIELDS
            if name not in tagged_df.columns
        }
        new_df = self._not_yet_ingested(tagged_df, batch_id).withColumns(
            lineage_defaults
        )
        run_concurrently(
            self.spark,
            lambda: self.clean.write(batch_id, enrich(rules.accepted(new_df))),
            lambda: self.quarantine.write(batch_id, gate.quarantine_rows(new_df)),
        )

    def rows(self, before_batch_id: int | None = None) -> DataFrame:
        """Union the clean and quarantine tables with matching types. `target` identifies each row's table."""
        clean_df = self.clean.read(before_batch_id).withColumn("target", F.lit("clean"))
        rejected_df = self.quarantine.read(before_batch_id).withColumns(
            {
                "target": F.lit("rejected"),
                "transaction_timestamp": read_time(F.col("transaction_timestamp")),
            }
        )
        return clean_df.unionByName(rejected_df, allowMissingColumns=True)

    def outcomes(self, before_batch_id: int | None = None) -> DataFrame:
        """Return the target table and any reject reasons for each ingested row."""
        columns = (
            "arrival_seq",
            "transaction_id",
            "target",
            rules.REASON,
            "transaction_date",
            "is_high_value",
        )
        return self.rows(before_batch_id).select(*columns)

    def _not_yet_ingested(self, tagged_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop rows whose `arrival_seq` was already ingested, as when a file is redelivered under a new name.

        Each batch records a high-water mark. The tables are read only if a batch has rows at or below the previous one.
        """
        arrival_seq = F.col("arrival_seq")
        min_seq, max_seq = tagged_df.agg(F.min(arrival_seq), F.max(arrival_seq)).first()
        prev_max_seq = (
            (self._highest_arrivals / f"{batch_id - 1}.json").read_json()
            if batch_id
            else None
        )
        high_water_mark = max(
            (seq for seq in (prev_max_seq, max_seq) if seq is not None), default=None
        )
        (self._highest_arrivals / f"{batch_id}.json").write_json(high_water_mark)

        if None not in (min_seq, prev_max_seq) and min_seq <= prev_max_seq:
            tagged_df = tagged_df.join(
                self.outcomes(batch_id).filter(arrival_seq.between(min_seq, max_seq)),
                "arrival_seq",
                "anti",
            )
        return tagged_df


class DailyKpis(ValidatedStreamJob):
    """Maintain the count and total value of clean rows per transaction date. Late rows restate their date's totals."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = BatchTable(
            spark, f"{root}/days", _DAILY_KPIS_SCHEMA, ["transaction_date"]
        )

    def handle(self, tagged_df: DataFrame, batch_id: int) -> None:
        # Rows without a parseable timestamp are counted under a null date so that the table reconciles.
        increments_df = cast_to_warehouse_types(rules.accepted(tagged_df)).select(
            to_calendar_date(F.col("transaction_timestamp")).alias("transaction_date"),
            F.lit(1).alias("transaction_count"),
            F.col("amount").isNotNull().cast("int").alias("amount_count"),
            F.col("amount").alias("total_value"),
        )
        self.days.accumulate(batch_id, increments_df)

    def read(self) -> DataFrame:
        """Return the current transaction count, total and mean amount per date."""
        daily_df = self.days.read().filter(F.col("transaction_date").isNotNull())
        mean_amount = mean_from_totals(F.col("total_value"), F.col("amount_count"))
        return daily_df.withColumn("avg_transaction_value", mean_amount).drop(
            "amount_count"
        )


class QualityMonitor(ValidatedStreamJob):
    """Count violations of each data quality rule per feed date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = BatchTable(
            spark, f"{root}/counts", _REASON_COUNTS_SCHEMA, ["feed_date", rules.REASON]
        )

    def handle(self, tagged_df: DataFrame, batch_id: int) -> None:
        self.counts.accumulate(batch_id, tagged_df.withColumn("records", F.lit(1)))

    def read(self, max_violation_rate: float = 0.05) -> DataFrame:
        """Return one row per feed date and rule, with `is_alert` set where the rate exceeds `max_violation_rate`."""
        violations_df = report.count_violations(self.counts.read(), by=["feed_date"])
        is_alert = F.col("violations") / F.col("total_records") > max_violation_rate
        return violations_df.select(
            "feed_date",
            "rule_name",
            "total_records",
            "violations",
            is_alert.alias("is_alert"),
        )


class HighValueAlerts(ValidatedStreamJob):
    """Append one alert per clean high-value transaction, numbered per account. Retries never duplicate alerts."""

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = HIGH_VALUE_THRESHOLD
    ):
        super().__init__(spark, root)
        self.threshold = threshold
        self.alerts = BatchTable(spark, f"{root}/alerts", _ALERTS_SCHEMA)
        self.counts = BatchTable(
            spark,
            f"{root}/counts",
            _ALERT_COUNTS_SCHEMA,
            ["account_id"],
            lookup_by=["account_id"],
        )

    def wanted(self) -> Column:
        return is_high_value(read_amount(F.col("amount")), self.threshold)

    def handle(self, tagged_df: DataFrame, batch_id: int) -> None:
        account_key = ["account_id"]
        arrival_key = ["arrival_seq"]
        new_alerts = materialize_with_size(
            cast_feed_types(rules.accepted(tagged_df)).select(
                *arrival_key, *_ALERT_FIELDS
            )
        )

        def append_alerts() -> None:
            numbered_df = ordered.scan_groups(
                new_alerts.rows, account_key, arrival_key, place=ordered.position()
            )
            # The lookup returns at most one narrow row per new alert, so the alerts' size is an upper bound.
            prior_counts = SizedDataFrame(
                self.counts.read_keys(new_alerts.rows, batch_id), new_alerts.size_bytes
            )
            joined_df = lookup_join(numbered_df, prior_counts, account_key, arrival_key)
            alert_number = F.col("place") + F.coalesce("raised", F.lit(0))
            self.alerts.write(
                batch_id, joined_df.withColumn("account_alert_no", alert_number)
            )

        def update_alert_counts() -> None:
            self.counts.accumulate(
                batch_id, new_alerts.rows.withColumn("raised", F.lit(1))
            )

        run_concurrently(self.spark, append_alerts, update_alert_counts)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()
