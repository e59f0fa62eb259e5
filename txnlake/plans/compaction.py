"""Compact small files from daily loads into a few large files per month, sorted by account and timestamp."""

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions.dates import to_calendar_date
from txnlake.functions.money import total
from txnlake.operators.assertions import ChecksFailedError
from txnlake.operators.joins import key_row_count, lookup_join
from txnlake.schema import BOOKED_SCHEMA, FIELDS
from txnlake.session import run_concurrently
from txnlake.sources.partitioned import TableFolders, PartitionedTables

MAX_ROWS_PER_FILE = 1_000_000

_TABLE = "transactions"
_SORT_COLUMNS = ("account_id", "transaction_timestamp", "transaction_id")

log = logging.getLogger(__name__)


def _month() -> Column:
    return F.trunc(to_calendar_date(F.col("transaction_timestamp")), "month")


@dataclass(frozen=True)
class CompactionResult:
    """Compaction statistics for one monthly partition."""

    month: str
    rows: int
    files_before: int
    files_after: int
    bytes_before: int
    bytes_after: int


class MonthlyStore:
    """Booked transactions partitioned by transaction month."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PartitionedTables(spark, root, {_TABLE: BOOKED_SCHEMA})

    def append(self, booked_df: DataFrame) -> None:
        """Append rows like a daily load, writing one new file per date, or several for a very large date."""
        day = to_calendar_date(F.col("transaction_timestamp"))
        rebalanced_df = booked_df.withColumn("day", day).hint("rebalance", "day")
        self.tables.commit(
            {
                _TABLE: self.tables.write_partitions(
                    _TABLE, rebalanced_df, _month(), day=day
                )
            }
        )

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read rows with their `month`. If `months` is given (e.g. '2025-01-01'), list and read only those partitions."""
        return self.tables.read(_TABLE, self.tables.folders(_TABLE, months)).withColumn(
            "month", _month()
        )

    def with_file_numbers(self) -> DataFrame:
        """Return all rows with their `month` and `file_no`, the 1-based file index within that month."""
        df = self._with_files(self.tables.folders(_TABLE))
        file_window = Window.partitionBy("month").orderBy(F.length("file"), "file")
        files_df = (
            df.groupBy("month", "file")
            .agg(key_row_count())
            .withColumn("file_no", F.row_number().over(file_window))
        )
        return lookup_join(
            df, files_df.drop("month"), ["file"], ["transaction_id"]
        ).select(*FIELDS, "month", "file_no")

    def compact(self, rows_per_file: int = MAX_ROWS_PER_FILE) -> list[CompactionResult]:
        """Rewrite each month modified since its last compaction into files of at most `rows_per_file` rows.

        The old files are replaced only after the new ones are read back with a matching row count, total
        and checksum for every month. Otherwise `ChecksFailedError` is raised and the store is unchanged.
        """
        compaction_state = self.tables.notes().get("compact", {})
        all_folders = self.tables.folders(_TABLE)
        old_folders = {
            month: folders
            for month, folders in all_folders.items()
            if compaction_state.get(month) != [rows_per_file, *folders]
        }
        if not old_folders:
            return []
        stats_before = self._figures(old_folders)
        rewrite_tasks = [
            partial(
                self._rewrite,
                {month: old_folders[month]},
                stats_before[month].content.rows,
                rows_per_file,
            )
            for month in old_folders
        ]
        new_folders = {
            month: folders
            for written in run_concurrently(self.tables.spark, *rewrite_tasks)
            for month, folders in written.items()
        }
        stats_after = self._figures(new_folders)
        if mismatched_months := [
            month
            for month in old_folders
            if month not in stats_after
            or stats_after[month].content != stats_before[month].content
        ]:
            raise ChecksFailedError(
                {"months_unchanged_by_compaction": len(mismatched_months)}
            )
        compaction_state |= {
            month: [rows_per_file, *folders] for month, folders in new_folders.items()
        }
        self.tables.commit(
            {_TABLE: new_folders}, {_TABLE: old_folders}, compact=compaction_state
        )

        results = [
            CompactionResult(
                month,
                before.content.rows,
                before.files,
                stats_after[month].files,
                before.size,
                stats_after[month].size,
            )
            for month, before in sorted(stats_before.items())
        ]
        for result in results:
            log.info("%s", result)
        return results

    def _rewrite(
        self, folders: TableFolders, row_count: int, rows_per_file: int
    ) -> TableFolders:
        """Range-partition, sort and write one month. A range oversized by sampling error rolls over to a second file."""
        repartitioned_df = self.tables.read(_TABLE, folders).repartitionByRange(
            math.ceil(row_count / rows_per_file), *_SORT_COLUMNS
        )
        [month] = folders
        sorted_df = repartitioned_df.sortWithinPartitions(*_SORT_COLUMNS)
        return self.tables.write_partition(
            _TABLE, sorted_df, month, maxRecordsPerFile=rows_per_file
        )

    def _with_files(self, folders: TableFolders) -> DataFrame:
        metadata = (
            F.col("_metadata")
            if folders
            else F.struct(F.lit("").alias("file_path"), F.lit(0).alias("file_size"))
        )
        columns = {
            "month": _month(),
            "file": metadata["file_path"],
            "size": metadata["file_size"],
        }
        return self.tables.read(_TABLE, folders).withColumns(columns)

    def _figures(self, folders: TableFolders) -> dict[str, Row]:
        checksum = F.sum(F.xxhash64(*FIELDS).cast("decimal(20)"))
        aggregates = (
            F.count("*").alias("rows"),
            total("amount").alias("total"),
            checksum.alias("checksum"),
        )
        file_stats_df = (
            self._with_files(folders).groupBy("month", "file", "size").agg(*aggregates)
        )
        control_totals = F.struct(
            *[F.sum(name).alias(name) for name in ("rows", "total", "checksum")]
        )
        month_stats_df = file_stats_df.groupBy(
            F.col("month").cast("string").alias("month")
        ).agg(
            control_totals.alias("content"),
            F.count("*").alias("files"),
            F.sum("size").alias("size"),
        )
        return {row.month: row for row in month_stats_df.collect()}
