"""A Parquet store partitioned by transaction date, with append-only backfill of late-arriving rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from txnlake.folders import Location
from txnlake.functions.dates import to_calendar_date
from txnlake.functions.money import total
from txnlake.models.enrich import cast_to_warehouse_types
from txnlake.operators.dedup import keep_first
from txnlake.operators.rules import passes
from txnlake.quality import gate
from txnlake.schema import BOOKED_FIELDS, FIELDS, build_schema
from txnlake.scratch import scratch_scope, store
from txnlake.session import get_shuffle_partitions
from txnlake.sources.batch_table import BatchTable
from txnlake.sources.parquet import write_parquet

_ID = ["transaction_id"]
_STORE_SCHEMA = build_schema(
    **BOOKED_FIELDS, is_backfilled=BooleanType(), transaction_date=DateType()
)


@dataclass(frozen=True)
class DatePartitionedStore:
    """Transactions in `path/transaction_date=YYYY-MM-DD`, sorted by account within each file.

    A bucketed id index is stored alongside the data, so a backfill neither scans nor moves existing rows.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all rows. Filtering on `transaction_date` enables partition pruning."""
        return self.spark.read.schema(_STORE_SCHEMA).parquet(self.path)

    def _laid_out(self, transactions: DataFrame, is_backfilled: bool) -> DataFrame:
        with_date = transactions.select(
            *FIELDS,
            F.lit(is_backfilled).alias("is_backfilled"),
            to_calendar_date(F.col("transaction_timestamp")).alias("transaction_date"),
        )
        # Range partitioning writes one file for a low-volume date and splits a high-volume date across tasks.
        # Ordering dates by hash keeps the long tail of old, low-volume dates from landing in a single task.
        sort_columns = ["transaction_date", "account_id", "transaction_id"]
        partitioned = with_date.repartitionByRange(
            get_shuffle_partitions(self.spark),
            F.hash("transaction_date"),
            *sort_columns,
        )
        return partitioned.sortWithinPartitions(*sort_columns)

    @property
    def _ids(self) -> BatchTable:
        schema = build_schema(transaction_id=StringType())
        return BatchTable(
            self.spark, f"{self.path}/_txnlake/ids", schema, lookup_by=_ID
        )

    def _begun(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self.path}/_txnlake/begun-{batch_id}")

    def _list_ids_if_behind(self) -> int:
        """Rebuild the id index if it is missing or an interrupted write left it stale. Return the next batch id."""
        batch_id = self._ids.next_batch()
        if batch_id == 0 or self._begun(batch_id).exists():
            self._ids.replace(batch_id, self.read())
            return batch_id + 1
        return batch_id

    def start_from(self, booked: DataFrame) -> None:
        """Overwrite the entire store with the booked transactions."""
        write_parquet(self._laid_out(booked, False), self.path, ["transaction_date"])
        self._ids.replace(0, booked)

    def backfill(self, feed: DataFrame) -> None:
        """Append the feed's clean rows that have an id and a parseable timestamp to their date partitions.

        The backfill is append-only and idempotent: existing ids are skipped, so a rerun or a retry
        after an interruption adds only the missing rows.
        """
        Location(self.spark, self.path).make_folder()
        batch_id = self._list_ids_if_behind()
        with scratch_scope(self.spark):
            deduplicated = keep_first(
                feed.filter(F.col("transaction_id") != ""), _ID, ["arrival_seq"]
            )
            clean = deduplicated.filter(
                passes([*gate.row_rules(), *gate.booking_rules()])
            )
            new_rows = store(
                cast_to_warehouse_types(
                    clean.join(self._ids.read_keys(feed), _ID, "anti")
                )
            )
            if new_rows.isEmpty():
                return
            self._begun(batch_id).touch()
            self._laid_out(new_rows, True).write.parquet(
                self.path, mode="append", partitionBy="transaction_date"
            )
            self._ids.write(batch_id, new_rows)

    def summary(self) -> DataFrame:
        """Return the booked row count, backfilled row count and total amount for each date."""
        return (
            self.read()
            .groupBy("transaction_date")
            .agg(
                F.count_if(~F.col("is_backfilled")).alias("booked_rows"),
                F.count_if("is_backfilled").alias("added_rows"),
                total("amount").alias("total_value"),
            )
        )
