"""Incrementally merge deliveries into the fact table, with the same result as a full rebuild."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructType

from txnlake.models import facts
from txnlake.operators.dedup import COPIES, deduplicate_with_counts, keep_first
from txnlake.operators.joins import lookup_join
from txnlake.schema import FIELDS, TYPED_FIELDS, build_schema
from txnlake.scratch import store
from txnlake.sources.batch_table import BatchTable

_ID = ["transaction_id"]
_STAGING_SCHEMA = build_schema(
    arrival_seq=LongType(), **TYPED_FIELDS, copies=LongType()
)
_DELIVERY_SCHEMA = build_schema(
    feed_date=DateType(), row_count=LongType(), checksum=DecimalType(38)
)
_WATERMARK_SCHEMA = build_schema(last_arrival=LongType())

log = logging.getLogger(__name__)


class IncrementalFacts:
    """A staging table with one row per id seen so far. Its reportable rows form the fact table.

    Non-reportable rows are retained because later duplicates must be compared against them. This lets a
    merge insert, update or delete a fact without rereading earlier deliveries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._staged = BatchTable(
            spark, f"{root}/facts", _STAGING_SCHEMA, _ID, lookup_by=_ID
        )
        self._deliveries = BatchTable(
            spark,
            f"{root}/deliveries",
            StructType([*_DELIVERY_SCHEMA, *_WATERMARK_SCHEMA]),
        )

    def read(self) -> DataFrame:
        """Return the fact table. `copies` is the number of feed rows for each id."""
        return self._staged.read().filter(facts.is_reportable())

    def merged_deliveries(self) -> DataFrame:
        """Return the `feed_date`, `row_count`, `checksum` and `last_arrival` of every merged delivery."""
        return self._deliveries.read(self._staged.next_batch())

    def next_arrival(self) -> int:
        """Return the first `arrival_seq` after all merged rows, for a feed with no sequence numbers of its own."""
        return (self.merged_deliveries().agg(F.max("last_arrival")).first()[0] or 0) + 1

    def merge(self, feed: DataFrame) -> int:
        """Merge complete deliveries in any order and return the number of rows skipped as already merged.

        Rows are grouped into deliveries by `feed_date`, and by `file_name` if present. A delivery is skipped
        only if the same rows were already received for that date, so a different file for the date is merged.

        Deliveries are recorded first but count as merged only once their rows are written, so an interrupted
        merge is safe to retry. Only the ids present in `feed` are written.
        """
        batch_id = self._staged.next_batch()
        delivery_keys = [
            name for name in ("feed_date", "file_name") if name in feed.columns
        ]
        checksum = F.sum(F.xxhash64(*FIELDS).cast("decimal(28)")).alias("checksum")
        aggregates = (
            F.count("*").alias("row_count"),
            checksum,
            F.max("arrival_seq").alias("last_arrival"),
        )
        incoming_deliveries = store(feed.groupBy(*delivery_keys).agg(*aggregates))
        distinct_deliveries = keep_first(
            incoming_deliveries, _DELIVERY_SCHEMA.names, delivery_keys
        )
        new_deliveries = store(
            distinct_deliveries.join(
                self.merged_deliveries(), _DELIVERY_SCHEMA.names, "anti"
            )
        )
        skipped_count = (
            incoming_deliveries.join(new_deliveries, delivery_keys, "anti")
            .agg(F.sum("row_count"))
            .first()[0]
            or 0
        )
        if skipped_count:
            log.warning(
                "%d rows belong to deliveries that have been merged before",
                skipped_count,
            )
        self._deliveries.write(batch_id, new_deliveries)

        new_rows = (
            lookup_join(
                feed,
                new_deliveries.select(*delivery_keys),
                delivery_keys,
                ["arrival_seq"],
                "semi",
            )
            if skipped_count
            else feed
        )
        standardised = facts.standardise_feed(
            new_rows.select("arrival_seq", *FIELDS, F.lit(1).alias(COPIES))
        )
        combined = standardised.unionByName(
            self._staged.read_keys(standardised, batch_id)
        )
        self._staged.write(
            batch_id,
            deduplicate_with_counts(combined, _ID, facts.staging_dedup_order()),
        )
        return skipped_count
