"""A Parquet table written incrementally in numbered batches, avoiding a full rewrite on every change."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnlake.folders import Location
from txnlake.operators.dedup import keep_first
from txnlake.operators.joins import fits_broadcast, join_on
from txnlake.scratch import SizedDataFrame, estimate_size_bytes
from txnlake.sources.buckets import BucketedStore
from txnlake.sources.parquet import create_empty_df

_BATCH_COLUMN = "batch"
_CHANGES_MARKER = "_COMMITTED_CHANGES"
_SNAPSHOT_MARKER = "_COMMITTED_SNAPSHOT"


@dataclass(frozen=True)
class BatchTable:
    """A table that stores batch n in `path/batch=n` and commits it with a marker file.

    A partially written batch is invisible to readers, and a retry overwrites it. Without `keys`, batches
    are appended. With `keys`, they are upserted: a batch has at most one row per key, and the latest wins.
    Every `compact_after` upserts, the table is compacted into a snapshot and readers skip earlier batches.
    Those are never deleted here, but are safe to delete after the next commit. Assumes a single writer.

    With `lookup_by`, the files are bucketed by those columns so that `read_keys` never shuffles the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    compact_after: int = 32
    lookup_by: Sequence[str] = ()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs, starting from the latest snapshot."""
        markers = [
            path.partition("=")[2].split("/")
            for path in self._root.matches(f"{_BATCH_COLUMN}=*/_COMMITTED_*")
        ]
        committed = [
            (int(batch_id), marker)
            for batch_id, marker in markers
            if before is None or int(batch_id) < before
        ]
        snapshot_id = max(
            (batch_id for batch_id, marker in committed if marker == _SNAPSHOT_MARKER),
            default=0,
        )
        return sorted(batch_id for batch_id, _ in committed if batch_id >= snapshot_id)

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return max(self.batches(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given batch."""
        batch_ids = self.batches(before)
        if not self.keys or len(batch_ids) <= 1:
            return self._scan(batch_ids).drop(_BATCH_COLUMN)
        changes_df = self._scan(batch_ids[1:])
        unchanged_df = self._versions_of(changes_df, batch_ids[:1], how="anti").drop(
            _BATCH_COLUMN
        )
        return unchanged_df.unionByName(self._latest(changes_df, batch_ids[1:]))

    def read_keys(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Like `read`, but return only rows that match `lookup_df` on `lookup_by`, or on `keys` if that is unset.

        `condition` is an extra predicate on the keys and other columns of `lookup_df`. The table is scanned,
        but only matching rows are shuffled, so a small change to a large table stays cheap.
        """
        batch_ids = self.batches(before)
        return self._latest(
            self._versions_of(lookup_df, batch_ids, condition), batch_ids
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Append or upsert the rows as the given batch."""
        if self.keys and len(self.batches(batch_id)) >= self.compact_after:
            changes_df = self._conformed(rows)
            self.replace(
                batch_id,
                self._untouched(self.read(batch_id), changes_df).unionByName(
                    changes_df
                ),
            )
        else:
            self._commit(batch_id, rows, _CHANGES_MARKER)

    def accumulate(self, batch_id: int, increments_df: DataFrame) -> None:
        """Increment the counts and sums in a keyed table and upsert the affected keys.

        `increments_df` may have multiple rows per key. They are merged with the stored totals in one aggregation.
        """
        measure_cols = [name for name in self.schema.names if name not in self.keys]
        batch_ids = self.batches(batch_id)
        versions_df = (
            self._versions_of(increments_df, batch_ids)
            if self.lookup_by
            else self._scan(batch_ids)
        )
        combined_df = versions_df.unionByName(
            self._conformed(increments_df), allowMissingColumns=True
        )
        is_increment = F.col(_BATCH_COLUMN).isNull()
        totals = []
        for name in measure_cols:
            stored_total = F.max_by(name, _BATCH_COLUMN)
            increment = F.sum(F.when(is_increment, F.col(name)))
            totals.append(
                F.coalesce(stored_total + increment, stored_total, increment).alias(
                    name
                )
            )
        merged_df = combined_df.groupBy(*self.keys).agg(
            *totals, F.bool_or(is_increment).alias("_touched")
        )
        self.write(batch_id, merged_df.filter("_touched"))

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the table's contents by committing the rows as a snapshot at the given batch."""
        self._commit(batch_id, rows, _SNAPSHOT_MARKER)

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"{_BATCH_COLUMN}={batch_id}"

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*[self._folder(batch_id).path for batch_id in batch_ids])

    def _versions_of(
        self,
        lookup_df: DataFrame,
        batch_ids: Sequence[int],
        condition: Column | None = None,
        how: str = "semi",
    ) -> DataFrame:
        """Return the stored row versions that match `lookup_df`, or those with no matching key if `how` is 'anti'."""
        if not batch_ids:
            return self._scan(batch_ids)
        join_keys = self.keys if how == "anti" else self.lookup_by or self.keys
        lookup_df = lookup_df.select(*join_keys) if condition is None else lookup_df
        can_broadcast = fits_broadcast(
            SizedDataFrame(lookup_df, estimate_size_bytes(lookup_df))
        )
        lookup_df = lookup_df.select(
            F.struct(*join_keys).alias("_wanted"), *lookup_df.drop(*join_keys).columns
        ).distinct()
        predicate = F.lit(True) if condition is None else condition
        if join_keys == self.lookup_by and not can_broadcast:
            folders = [f"{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]
            versions_df = BucketedStore(self._root, join_keys).filter_by(
                folders, self.schema, lookup_df, "_wanted", predicate, how
            )
            return versions_df.withColumn(
                _BATCH_COLUMN, F.substring_index("folder", "=", -1).cast("long")
            ).drop("folder")
        keys_match = F.struct(*join_keys) == F.col("_wanted")
        return self._scan(batch_ids).join(
            F.broadcast(lookup_df) if can_broadcast else lookup_df,
            keys_match & predicate,
            how,
        )

    def _latest(self, versions_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        if self.keys and len(batch_ids) > 1:
            versions_df = keep_first(versions_df, self.keys, [F.desc(_BATCH_COLUMN)])
        return versions_df.drop(_BATCH_COLUMN)

    def _untouched(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return join_on(rows, changes_df.select(*self.keys), self.keys, "anti")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _commit(self, batch_id: int, rows: DataFrame, marker: str) -> None:
        if self.lookup_by:
            BucketedStore(self._root, self.lookup_by).write(
                f"{_BATCH_COLUMN}={batch_id}", self._conformed(rows)
            )
        else:
            self._conformed(rows).write.parquet(
                self._folder(batch_id).path, mode="overwrite"
            )
        (self._folder(batch_id) / marker).touch()
