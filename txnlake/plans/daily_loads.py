"""Daily incremental warehouse loads that hold back low-quality deliveries and support rollback."""

import datetime
import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from txnlake.models.enrich import enrich, nullify_empty_strings
from txnlake.operators import rules
from txnlake.operators.assertions import ChecksFailedError
from txnlake.operators.dedup import keep_first
from txnlake.operators.joins import lookup_join
from txnlake.operators.rules import REASON
from txnlake.quality import admission, gate
from txnlake.quality.report import MAX_FAILURE_RATE
from txnlake.schema import (
    DERIVED_FIELDS,
    FEED_SCHEMA,
    TEXT_FIELDS,
    TYPED_FIELDS,
    build_schema,
)
from txnlake.scratch import scratch_scope, store, materialize_with_metrics
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable
from txnlake.sources.partitioned import TableFolders, PartitionedTables

CLEAN = "clean"
REJECTED = "rejected"
HELD = "held"
WITHDRAWN = "withdrawn"
RUN_LOG = "run_log"

_ID = ["transaction_id"]
_DUPLICATE_CODE = "DUPLICATE_TRANSACTION_ID"
_TEXT, _COUNT = StringType(), LongType()
_ARRIVAL_FIELDS = {"arrival_seq": LongType(), "feed_date": DateType()}
_REJECTED_FIELDS = _ARRIVAL_FIELDS | TEXT_FIELDS | {REASON: _TEXT}
_LOADED_IDS_SCHEMA = build_schema(transaction_id=_TEXT, feed_date=DateType())
_LOG_COUNTS = ("total_records", "failed_records", "clean_rows", "rejected_rows")
_SCHEMAS = {
    CLEAN: build_schema(
        **_ARRIVAL_FIELDS, **TYPED_FIELDS, **DERIVED_FIELDS, old_target=_TEXT
    ),
    REJECTED: build_schema(**_REJECTED_FIELDS),
    HELD: build_schema(**_REJECTED_FIELDS),
    WITHDRAWN: build_schema(**_REJECTED_FIELDS, old_target=_TEXT),
    RUN_LOG: build_schema(
        run_date=DateType(), outcome=_TEXT, **dict.fromkeys(_LOG_COUNTS, _COUNT)
    ),
}

log = logging.getLogger(__name__)


def _feed_date_string() -> Column:
    return F.col("feed_date").cast("string")


def _build_clean_rows(tagged: DataFrame, old_target: str) -> DataFrame:
    return enrich(rules.accepted(tagged)).withColumn("old_target", F.lit(old_target))


@dataclass(frozen=True)
class RollbackResult:
    """Counts of rows withdrawn by a rollback and of rows promoted from the rejected to the clean table."""

    withdrawn_rows: int
    released_rows: int


class DailyWarehouse:
    """Clean, rejected, held and withdrawn tables, partitioned by `feed_date`.

    Clean rows are enriched; the other tables store rows as strings with their reason codes. Every change
    writes only the affected partitions and commits atomically across all tables. `arrival_seq` must be
    unique across deliveries, and determines which duplicate replaces a withdrawn row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = PartitionedTables(spark, root, _SCHEMAS)
        self._ids = BatchTable(spark, f"{root}/ids", _LOADED_IDS_SCHEMA, lookup_by=_ID)

    def run_log(self) -> DataFrame:
        """Return one row per calendar day processed by `load`, with the resulting clean and rejected table sizes."""
        return self.tables.read(RUN_LOG)

    def next_arrival(self) -> int:
        """Return the starting `arrival_seq` for a feed that has no sequence numbers of its own."""
        return self.tables.notes().get("last_arrival", 0) + 1

    def outcomes(self) -> DataFrame:
        """Return every row ever loaded, with its `old_target`, current `target` and, if still rejected, its reasons."""
        extra_columns = {
            CLEAN: {REASON: F.lit(None)},
            REJECTED: {"old_target": F.lit(REJECTED)},
            WITHDRAWN: {REASON: F.lit(None)},
        }
        clean, rejected, withdrawn = (
            self.tables.read(table)
            .withColumns(columns)
            .select(
                *_ARRIVAL_FIELDS,
                *_ID,
                "old_target",
                F.lit(table).alias("target"),
                REASON,
            )
            for table, columns in extra_columns.items()
        )
        return clean.union(rejected).union(withdrawn)

    def start_from(self, feed: DataFrame) -> None:
        """Bootstrap an empty warehouse from a historical feed, applying the quality gate in arrival order."""
        if self.tables.notes():
            raise FileExistsError(f"{self.tables.root.path} has been loaded already")
        with scratch_scope(self.spark):
            row_counts = dict(feed.groupBy(_feed_date_string()).count().collect())
            self._add(
                gate.tag_feed(feed.select(*FEED_SCHEMA.names)),
                [],
                {},
                sizes=row_counts,
                last_day=max(row_counts, default=""),
            )

    def load(
        self,
        feed: DataFrame,
        max_failure_rate: float = MAX_FAILURE_RATE,
        through: datetime.date | None = None,
    ) -> None:
        """Process every day since the last run, up to and including `through` (default: the latest feed date).

        Each daily delivery is loaded, or held back entirely if its failure rate exceeds `max_failure_rate`.
        Previously processed days are skipped. After the commit, `ChecksFailedError` is raised if a day was
        held or empty, or if the feed's row count for a past day differs from the recorded count.
        """
        metadata = self.tables.notes()
        last_day = metadata.get("last_day", "")
        recorded_counts = metadata.get("sizes", {})
        row_counts = dict(feed.groupBy(_feed_date_string()).count().collect())
        end_day = str(through or max(row_counts, default=""))
        late_days = [
            day
            for day, count in row_counts.items()
            if day <= last_day and count != recorded_counts.get(day)
        ]
        failures = {
            "delivery_in_time": len(late_days),
            "delivery_present": int(not row_counts and not through),
        }
        if end_day > last_day:
            pending_counts = {
                day: count
                for day, count in row_counts.items()
                if last_day < day <= end_day
            }
            with scratch_scope(self.spark):
                pending_rows = nullify_empty_strings(
                    feed.filter(_feed_date_string().isin(*pending_counts)).select(
                        *FEED_SCHEMA.names
                    )
                )
                loaded_days = [
                    *self.tables.folders(CLEAN),
                    *self.tables.folders(REJECTED),
                ]
                loaded_ids = self._ids.read_keys(
                    pending_rows, metadata.get("loads", 0)
                ).filter(_feed_date_string().isin(*loaded_days))
                tagged, results = admission.evaluate_deliveries(
                    pending_rows, loaded_ids, max_failure_rate
                )
                held_days = [day for day, result in results.items() if result.is_held]
                entries = self._log_entries(results, last_day, end_day)
                log_folders = self.tables.write_partition(
                    RUN_LOG, self.spark.createDataFrame(entries).coalesce(1), end_day
                )
                self._add(
                    tagged,
                    held_days,
                    {RUN_LOG: log_folders},
                    sizes=recorded_counts | pending_counts,
                    last_day=end_day,
                )
            failures |= {
                "failure_rate": len(held_days),
                "delivery_present": len(entries) - len(pending_counts),
            }
        if any(failures.values()):
            raise ChecksFailedError(
                {check: count for check, count in failures.items() if count}
            )

    def withdraw(self, days: Collection[datetime.date]) -> RollbackResult:
        """Roll back the deliveries for `days`, moving their clean and rejected rows to the withdrawn table.

        If an id's first occurrence is removed, its next occurrence is no longer a duplicate and is promoted
        to the clean table unless it failed other rules. Days that are not in the tables are ignored.
        """
        removed_folders = {
            table: self.tables.folders(table, map(str, days))
            for table in (CLEAN, REJECTED)
        }
        if not any(removed_folders.values()):
            return RollbackResult(0, 0)
        with scratch_scope(self.spark):
            clean = self.tables.read(CLEAN, removed_folders[CLEAN])
            string_casts = {name: F.col(name).cast("string") for name in TEXT_FIELDS}
            clean_as_strings = clean.withColumns(string_casts | {REASON: F.lit("")})
            rejected = self.tables.read(REJECTED, removed_folders[REJECTED]).withColumn(
                "old_target", F.lit(REJECTED)
            )
            withdrawn = rejected.unionByName(clean_as_strings.select(*rejected.columns))

            original_ids = withdrawn.filter(
                ~rules.has_reason_code(_DUPLICATE_CODE)
            ).select(*_ID)
            duplicates = self.tables.read(REJECTED).filter(
                rules.has_reason_code(_DUPLICATE_CODE)
                & ~_feed_date_string().isin(*removed_folders[REJECTED])
            )
            replacements = keep_first(
                lookup_join(duplicates, original_ids, _ID, ["arrival_seq"], "semi"),
                _ID,
                ["arrival_seq"],
            )
            replacements = store(
                replacements.withColumn(
                    REASON, F.replace(REASON, F.lit(f"{_DUPLICATE_CODE};"))
                )
            )
            released_by_day = dict(
                replacements.groupBy(_feed_date_string())
                .agg(F.count_if(F.col(REASON) == ""))
                .collect()
            )
            affected_rejected = self.tables.read(
                REJECTED, self.tables.folders(REJECTED, released_by_day)
            )
            unchanged = affected_rejected.join(replacements, "arrival_seq", "anti")

            changed = {
                WITHDRAWN: withdrawn,
                CLEAN: _build_clean_rows(replacements, REJECTED),
            }
            written_folders = self._write(
                changed
                | {REJECTED: unchanged.unionByName(rules.rejected(replacements))}
            )
            result = RollbackResult(withdrawn.count(), sum(released_by_day.values()))
            self.tables.commit(
                written_folders,
                {
                    CLEAN: removed_folders[CLEAN],
                    REJECTED: [*removed_folders[REJECTED], *released_by_day],
                },
            )
        log.info(
            "withdrew %d rows and released %d",
            result.withdrawn_rows,
            result.released_rows,
        )
        return result

    def _log_entries(
        self, results: dict[str, admission.AdmissionResult], last_day: str, end_day: str
    ) -> pa.Table:
        start_ordinal, end_ordinal = (
            datetime.date.fromisoformat(day).toordinal()
            for day in (last_day or min([end_day, *results]), end_day)
        )
        clean_count, rejected_count = (
            self.tables.read(table).count() for table in (CLEAN, REJECTED)
        )
        entries = []
        for day in map(
            datetime.date.fromordinal,
            range(start_ordinal + bool(last_day), end_ordinal + 1),
        ):
            result = results.get(str(day), admission.AdmissionResult(0, 0, False))
            outcome = (
                HELD
                if result.is_held
                else "loaded" if result.total_records else "empty"
            )
            if not result.is_held:
                clean_count += result.total_records - result.failed_records
                rejected_count += result.failed_records
            entries.append(
                (
                    day,
                    outcome,
                    result.total_records,
                    result.failed_records,
                    clean_count,
                    rejected_count,
                )
            )
        return pa.table(list(zip(*entries)), _SCHEMAS[RUN_LOG].names)

    def _write(self, tables: dict[str, DataFrame]) -> dict[str, TableFolders]:
        writes = [
            partial(self.tables.write_partitions, table, df, _feed_date_string())
            for table, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _add(
        self,
        tagged: DataFrame,
        held_days: list[str],
        extra_folders: dict[str, TableFolders],
        **metadata,
    ) -> None:
        tagged, metrics = materialize_with_metrics(
            tagged, last_arrival=F.max("arrival_seq")
        )
        loaded = tagged.filter(~_feed_date_string().isin(*held_days))
        load_count = self.tables.notes().get("loads", 0)
        held = tagged.filter(_feed_date_string().isin(*held_days))
        rows_by_table = {
            CLEAN: _build_clean_rows(loaded, CLEAN),
            REJECTED: rules.rejected(loaded),
            HELD: held,
        }
        written_folders, _ = run_concurrently(
            self.spark,
            lambda: self._write(rows_by_table),
            lambda: self._ids.write(
                load_count, loaded.select(*_ID, "feed_date").distinct()
            ),
        )
        last_arrival = max(metrics["last_arrival"] or 0, self.next_arrival() - 1)
        self.tables.commit(
            written_folders | extra_folders,
            loads=load_count + 1,
            last_arrival=last_arrival,
            **metadata,
        )
