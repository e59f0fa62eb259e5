"""Incrementally update booked and quarantined transactions by merging feeds and replaying the quarantine."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from txnlake.folders import Location
from txnlake.functions.parsing import read_money, read_time
from txnlake.functions.text import empty_to_null, strip_upper
from txnlake.models.enrich import cast_to_warehouse_types
from txnlake.operators import rules
from txnlake.operators.dedup import keep_first
from txnlake.quality import gate
from txnlake.schema import (
    BOOKED_FIELDS,
    CHANNELS,
    FIELDS,
    REJECTED_FIELDS,
    STATUSES,
    build_schema,
)
from txnlake.scratch import store
from txnlake.session import run_concurrently
from txnlake.sources.batch_table import BatchTable

_ID = ["transaction_id"]
_CLEAN_SCHEMA = build_schema(**BOOKED_FIELDS, merge_action=StringType())
_QUARANTINE_SCHEMA = build_schema(
    **REJECTED_FIELDS,
    feed_date=DateType(),
    arrival_seq=LongType(),
    amount_text=StringType(),
)


class TransactionStore:
    """The clean and quarantine tables under one root directory, updated atomically.

    Each commit writes one batch per table, followed by a commit marker. Until the marker exists, readers
    ignore both batches and the next commit overwrites them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._clean = BatchTable(
            spark, f"{root}/clean", _CLEAN_SCHEMA, _ID, lookup_by=_ID
        )
        self._quarantine = BatchTable(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)
        self._markers = Location(spark, root) / "changes"

    def changes_made(self) -> int:
        """Return the number of completed commits."""
        return len(self._markers.names())

    def transactions(self) -> DataFrame:
        """Return one row per booked transaction ID, with its most recent `merge_action`."""
        return self._clean.read(self.changes_made())

    def quarantined(self) -> DataFrame:
        """Return quarantined rows with their reject reasons and, if rejected by a merge, the raw `amount_text`."""
        return self._quarantine.read(self.changes_made())

    def start_from(
        self, booked_df: DataFrame, quarantined_df: DataFrame | None = None
    ) -> None:
        """Overwrite the contents of both tables."""
        empty_df = self._quarantine.read(0)
        initial_quarantine_df = (
            empty_df
            if quarantined_df is None
            else empty_df.unionByName(quarantined_df, allowMissingColumns=True)
        )
        self._change(
            lambda batch_id: self._clean.replace(
                batch_id, booked_df.withColumn("merge_action", F.lit("unchanged"))
            ),
            lambda batch_id: self._quarantine.replace(batch_id, initial_quarantine_df),
        )

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Upsert the feed's valid transactions and quarantine its invalid rows.

        Only changed rows are written, and merging the same feed again is idempotent.
        """
        tagged_df = rules.tag_reasons(
            feed_df, [*gate.row_rules(), *gate.booking_rules()]
        )
        upserts_df = compute_upserts(
            cast_to_warehouse_types(rules.accepted(tagged_df)),
            self._clean.read_keys(feed_df, self.changes_made()),
        )
        dedup_key = F.struct(
            "feed_date",
            "arrival_seq",
            "amount_text",
            *[name for name in FIELDS if name != "amount"],
        )
        quarantined_keys_df = (
            self.quarantined()
            .filter(F.col("arrival_seq").isNotNull())
            .select(dedup_key.alias("held"))
        )
        rejected_df = rules.rejected(tagged_df).withColumn(
            "amount_text", F.col("amount")
        )
        # Distinct dates are few enough to broadcast, which keeps rows quarantined on other dates out of the shuffle.
        feed_dates_df = F.broadcast(feed_df.select("feed_date").distinct())
        quarantined_keys_df = quarantined_keys_df.join(
            feed_dates_df, F.col("held.feed_date") == F.col("feed_date"), "semi"
        )
        rejected_df = rejected_df.join(
            quarantined_keys_df, dedup_key == F.col("held"), "anti"
        )
        self._change(
            lambda batch_id: self._clean.write(batch_id, upserts_df),
            lambda batch_id: self._quarantine.write(
                batch_id, rejected_df.withColumn("amount", read_money(F.col("amount")))
            ),
        )

    def replay_quarantine(self) -> DataFrame:
        """Book and return the quarantined rows that pass validation after text normalization.

        All other rows stay in quarantine, including duplicates of a released row.
        """
        # Quarantined rows have no key, so assign surrogate IDs and materialize to keep them stable.
        quarantined_df = store(
            self.quarantined().withColumn("row_no", F.monotonically_increasing_id())
        )
        released_df = store(
            find_replayable_rows(
                quarantined_df,
                self._clean.read_keys(quarantined_df, self.changes_made()),
            )
        )
        self._change(
            lambda batch_id: self._clean.write(
                batch_id, released_df.withColumn("merge_action", F.lit("released"))
            ),
            lambda batch_id: self._quarantine.replace(
                batch_id, quarantined_df.join(released_df, "row_no", "anti")
            ),
        )
        return released_df.select(*FIELDS, "feed_date")

    def _change(
        self,
        write_clean: Callable[[int], None],
        write_quarantine: Callable[[int], None],
    ) -> None:
        batch_id = self.changes_made()
        run_concurrently(
            self.spark,
            lambda: write_clean(batch_id),
            lambda: write_quarantine(batch_id),
        )
        (self._markers / str(batch_id)).touch()


def compute_upserts(valid_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Return the typed feed rows to upsert into `booked_df`, marked 'inserted' or 'updated'.

    Deduplicates by ID, keeping the latest timestamp and breaking ties by latest arrival. That row fully
    replaces the booked row, unless the booked row is newer or identical in every field.
    """
    latest_df = keep_first(
        valid_df, _ID, [F.desc("transaction_timestamp"), F.desc("arrival_seq")]
    )
    existing_df = booked_df.select(*_ID, F.struct(*FIELDS).alias("booked"))
    is_new = F.col("booked").isNull()
    is_not_older = F.col("transaction_timestamp") >= F.col(
        "booked.transaction_timestamp"
    )
    is_unchanged = reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"booked.{name}")) for name in FIELDS[1:]]
    )
    return (
        latest_df.join(existing_df, _ID, "left")
        .filter(is_new | (is_not_older & ~is_unchanged))
        .select(
            *FIELDS,
            F.when(is_new, "inserted").otherwise("updated").alias("merge_action"),
        )
    )


def find_replayable_rows(quarantined_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Return one normalized, typed row per unbooked ID with a quarantined row that now passes validation.

    Normalizes channel and status. Deduplication keeps the earliest feed date, then the lowest field values.
    """
    normalized_df = quarantined_df.withColumns(
        {
            "transaction_type": empty_to_null(F.col("transaction_type")),
            "currency": empty_to_null(F.col("currency")),
            "channel": strip_upper(F.col("channel"), CHANNELS),
            "status": strip_upper(F.col("status"), STATUSES),
        }
    )
    valid_df = normalized_df.filter(
        rules.passes([*gate.row_rules(), *gate.booking_rules()])
    )
    typed_df = valid_df.withColumn(
        "transaction_timestamp", read_time(F.col("transaction_timestamp"))
    )
    return keep_first(
        typed_df, _ID, ["feed_date", *map(F.asc_nulls_last, FIELDS[1:])]
    ).join(booked_df, _ID, "anti")
