"""Parquet directories in Spark's bucketed layout, supporting lookups without shuffling the stored data."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.folders import Location, literal_pattern
from txnlake.session import get_shuffle_partitions

_HASH_COLUMN = "_hash"


@dataclass(frozen=True)
class BucketedStore:
    """Directories under `root` that share the same bucketing on the `by` columns.

    The bucket column is a non-null hash of those columns, because a null-safe join on the keys would make
    Spark ignore the buckets. The bucket count is the number of shuffle partitions at the first write.
    """

    root: Location
    by: Sequence[str]

    def write(self, folder: str, rows: DataFrame) -> None:
        """Overwrite `folder` with the rows. Skewed buckets are written by multiple tasks."""
        num_buckets = self._count()
        rebalanced_df = rows.withColumn(
            _HASH_COLUMN, F.xxhash64(F.struct(*self.by))
        ).hint("rebalance", num_buckets, _HASH_COLUMN)
        with self._catalog_name() as table_name:
            path = (self.root / folder).qualified()
            rebalanced_df.write.bucketBy(num_buckets, _HASH_COLUMN).saveAsTable(
                table_name, "parquet", "overwrite", path=path
            )

    def filter_by(
        self,
        folders: Sequence[str],
        schema: StructType,
        lookup_df: DataFrame,
        join_key: str,
        condition: Column,
        how: str,
    ) -> DataFrame:
        """Semi or anti join the stored rows with `lookup_df`, adding each row's source `folder`.

        Rows match when the `by` columns equal the `join_key` struct and `condition` holds.
        """
        spark = self.root.spark
        num_buckets = self._count()
        location = f"{literal_pattern(self.root.qualified())}/{{{','.join(folders)}}}"
        with self._catalog_name() as table_name:
            layout = f"USING parquet CLUSTERED BY ({_HASH_COLUMN}) INTO {num_buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, {_HASH_COLUMN} BIGINT) {layout} LOCATION ?",
                [location],
            )
            stored_df = spark.table(table_name)
        stored_df = stored_df.withColumn(
            "folder", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )
        hashed_lookup_df = lookup_df.withColumn(
            "_wanted_hash", F.xxhash64(join_key)
        ).repartition(num_buckets, "_wanted_hash")
        # Compare keys with array_contains: a plain equality would become a join key and disable the bucketed join.
        keys_match = (F.col(_HASH_COLUMN) == F.col("_wanted_hash")) & F.array_contains(
            F.array(join_key), F.struct(*self.by)
        )
        return stored_df.join(
            hashed_lookup_df.hint("shuffle_hash"), keys_match & condition, how
        ).drop(_HASH_COLUMN)

    def _count(self) -> int:
        metadata_file = self.root / "_buckets.json"
        if not metadata_file.exists():
            metadata_file.write_json(get_shuffle_partitions(self.root.spark))
        return metadata_file.read_json()

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only supports bucketing on catalog tables.

        The table is external, so dropping it on exit keeps the files.
        """
        table_name = f"txnlake_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.root.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
