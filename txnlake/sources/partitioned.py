"""Parquet tables that support atomically replacing selected day or month partitions across multiple tables."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake.folders import Location, Manifest
from txnlake.sources.parquet import create_empty_df

# Maps each partition of a table to its data directories, relative to the root.
TableFolders = dict[str, list[str]]


class PartitionedTables:
    """Tables whose writes go to new directories and become visible on a manifest commit. Assumes a single writer.

    If a job fails at any point, every row remains readable exactly once. Data is never deleted here:
    `unused_folders` lists the directories that an operator can remove once no reader needs them.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._schemas = schemas
        self._manifest = Manifest(self.root / "manifest")

    def notes(self) -> dict:
        """Return the job metadata stored in the manifest."""
        return self._manifest.read().get("notes", {})

    def folders(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> TableFolders:
        """Return the directories of the table's committed partitions, optionally limited to `partitions`."""
        table_folders = self._manifest.read().get("tables", {}).get(table, {})
        return (
            table_folders
            if partitions is None
            else {
                name: table_folders[name]
                for name in partitions
                if name in table_folders
            }
        )

    def read(self, table: str, folders: TableFolders | None = None) -> DataFrame:
        """Read the current state of the table, or only the rows in `folders`."""
        table_folders = self.folders(table) if folders is None else folders
        paths = [
            (self.root / folder).path
            for partition_folders in table_folders.values()
            for folder in partition_folders
        ]
        reader = self.spark.read.schema(self._schemas[table]).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._schemas[table])
        )

    def write_partition(
        self, table: str, df: DataFrame, partition: str, **options
    ) -> TableFolders:
        """Stage a single partition for a later commit, preserving row order."""
        folder = f"{table}/{uuid.uuid4().hex}/part={partition}"
        self._declared(table, df).write.options(**options).parquet(
            (self.root / folder).path
        )
        return {partition: [folder]}

    def write_partitions(
        self, table: str, df: DataFrame, partition: Column, **subpartitions: Column
    ) -> TableFolders:
        """Stage any number of partitions for a later commit."""
        folder = f"{table}/{uuid.uuid4().hex}"
        partition_cols = {"part": partition} | subpartitions
        self._declared(table, df).withColumns(partition_cols).write.partitionBy(
            *partition_cols
        ).parquet((self.root / folder).path)
        return {
            name.removeprefix("part="): [f"{folder}/{name}"]
            for name in (self.root / folder).matches("part=*")
        }

    def commit(
        self,
        added: Mapping[str, TableFolders],
        removed: Mapping[str, Iterable[str]] | None = None,
        **notes,
    ) -> None:
        """Atomically drop the `removed` partitions, register the `added` directories and update the job metadata."""
        manifest = self._manifest.read()
        tables = {
            table: manifest.get("tables", {}).get(table, {}) for table in self._schemas
        }
        for table, partitions in (removed or {}).items():
            for partition in partitions:
                tables[table].pop(partition, None)
        for table, folders in added.items():
            for partition, partition_folders in folders.items():
                tables[table].setdefault(partition, []).extend(partition_folders)
        self._manifest.write(
            {"tables": tables, "notes": manifest.get("notes", {}) | notes}
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of orphaned directories left by dropped partitions or interrupted jobs."""
        in_use = {
            folder
            for table in self._schemas
            for partition_folders in self.folders(table).values()
            for folder in partition_folders
        }
        all_folders = [
            folder
            for table in self._schemas
            for folder in self.root.matches(f"{table}/*/part=*")
        ]
        return [
            (self.root / folder).path for folder in all_folders if folder not in in_use
        ]

    def _declared(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(
            *[df[field.name].cast(field.dataType) for field in self._schemas[table]]
        )
