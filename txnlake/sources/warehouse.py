"""Parquet tables registered in the Spark catalog and stored under a common root directory."""

import hashlib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from txnlake.folders import Location, Manifest
from txnlake.session import run_concurrently
from txnlake.sources.parquet import write_parquet

# Placeholder for the warehouse namespace in view SQL, so view definitions are portable across namespaces.
NAMESPACE = "<namespace>"


@dataclass(frozen=True)
class TableDescription:
    """Catalog comments for a table or view and its columns."""

    relation: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog namespace with tables stored under `root`. By default, `namespace` is derived from `root`.

    Each table has two directories. A load writes to the inactive one and then updates the manifest, so a
    failed load leaves all tables unchanged. The manifest also stores views and descriptions: opening the
    warehouse registers everything again, even in a non-persistent catalog. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = Location(spark, Location(spark, root).qualified())
        self.namespace = (
            namespace
            or f"txnlake_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self._manifest = Manifest(self.root / "manifest")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_literal(self.root.path)}"
        )
        self._register(self._manifest.read())

    def name_of(self, table: str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        return f"`{self.namespace}`.`{table}`"

    def path_of(self, name: str) -> str:
        """Return the directory path for a table or export."""
        return (self.root / name).path

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if table not in self._manifest.read():
            (self.root / table / "empty").make_folder()
            self._commit({table: self._entry(f"{table}/empty", schema)})

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self._commit(
            {
                table: self._entry(None, schema)
                | {"path": Location(self.spark, path).qualified()}
            }
        )

    def rebuild_all(
        self,
        tables: Mapping[str, DataFrame],
        descriptions: Mapping[str, TableDescription] | None = None,
    ) -> None:
        """Atomically create or replace multiple tables, using the schema of each DataFrame."""
        active_dirs = {entry.get("folder") for entry in self._manifest.read().values()}
        target_dirs = {
            table: f"{table}/b" if f"{table}/a" in active_dirs else f"{table}/a"
            for table in tables
        }
        writes = [
            partial(write_parquet, df, self.path_of(target_dirs[table]))
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        comments = descriptions or {}
        self._commit(
            {
                table: self._entry(
                    target_dirs[table], tables[table].schema, comments.get(table)
                )
                for table in tables
            }
        )

    def rebuild(
        self, table: str, df: DataFrame, description: TableDescription | None = None
    ) -> None:
        """Create or replace a single table. See `rebuild_all`."""
        self.rebuild_all({table: df}, {table: description})

    def replace_rows(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite existing tables, casting the new data to their declared schemas."""

        def cast_to_table_schema(table: str) -> DataFrame:
            return tables[table].select(
                *[F.col(f.name).cast(f.dataType) for f in self.table(table).schema]
            )

        self.rebuild_all({table: cast_to_table_schema(table) for table in tables})

    def define_view(
        self, view: str, query: str, description: TableDescription | None = None
    ) -> None:
        """Create or replace a persistent view. `query` must qualify warehouse tables with `NAMESPACE`."""
        self._commit(
            {
                view: {
                    "select": query,
                    "description": asdict(description or TableDescription()),
                }
            }
        )

    def table(self, table: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.name_of(table))

    @staticmethod
    def _entry(
        folder: str | None,
        schema: StructType,
        description: TableDescription | None = None,
    ) -> dict:
        return {
            "folder": folder,
            "schema": schema.jsonValue(),
            "description": asdict(description or TableDescription()),
        }

    def _commit(self, entries: dict[str, dict]) -> None:
        self._manifest.write(self._manifest.read() | entries)
        self._register(entries)

    def _register(self, entries: dict[str, dict]) -> None:
        for name in sorted(entries, key=lambda name: "select" in entries[name]):
            register = (
                self._register_view
                if "select" in entries[name]
                else self._register_table
            )
            register(
                self.name_of(name),
                entries[name],
                TableDescription(**entries[name]["description"]),
            )

    def _register_table(
        self, name: str, entry: dict, description: TableDescription
    ) -> None:
        path = entry.get("path") or self.path_of(entry["folder"])
        comments = {
            column: {"comment": text} for column, text in description.columns.items()
        }
        stored_schema = StructType.fromJson(entry["schema"]).toNullable()
        schema = StructType(
            [
                StructField(f.name, f.dataType, True, comments.get(f.name))
                for f in stored_schema
            ]
        )
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(path)}"
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        table_comment = _quote_sql_literal(description.relation)
        storage_clause = f"USING parquet LOCATION {_quote_sql_literal(path)}"
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) {storage_clause} COMMENT {table_comment}"
        )

    def _register_view(
        self, name: str, entry: dict, description: TableDescription
    ) -> None:
        query = entry["select"].replace(NAMESPACE, f"`{self.namespace}`")
        column_names = self.spark.sql(query).columns
        columns_ddl = ", ".join(
            f"`{c}` COMMENT {_quote_sql_literal(description.columns.get(c, ''))}"
            for c in column_names
        )
        view_comment = _quote_sql_literal(description.relation)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {view_comment} AS {query}"
        )
