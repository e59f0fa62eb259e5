"""Temporary tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss and gives the planner accurate size statistics.
Every directory created here is removed when the application ends, or earlier by `scratch_scope`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from txnlake.folders import OwnedFolder
from txnlake.session import is_local

_ROW_OVERHEAD_BYTES = 24
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, OwnedFolder] = {}


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(
        spark, f"{_get_shared_root(spark).rstrip('/')}/txnlake-{uuid.uuid4().hex}"
    )
    folder.create()
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path on shared storage."""
    folder = _scope.get()
    if folder is None:
        cache_key = f"{spark.sparkContext.applicationId} {_get_shared_root(spark)}"
        if cache_key not in _application_folders:
            _application_folders[cache_key] = _create_scratch_folder(spark)
        folder = _application_folders[cache_key]
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the temporary tables created inside the block on exit.

    Intended for jobs that write their results elsewhere: DataFrames built on these tables are invalid after exit.
    """
    folder = _create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def store(
    rows: DataFrame,
    target_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Eagerly materialize `rows` to Parquet and read them back, using `target_session` if given.

    `compression` overrides the session's Parquet codec, which is worthwhile when copying an entire input.
    """
    spark = target_session or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, target_session: SparkSession | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` with `store` and compute aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        target_session,
    )
    return stored_df, observation.get


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame paired with its in-memory size in bytes, or an upper bound on that size."""

    rows: DataFrame
    size_bytes: int


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) * 4 + 8
    return F.lit(8)


def estimate_row_bytes(schema: StructType) -> Column:
    """Build an expression that estimates the per-row in-memory size of the columns in `schema`."""
    return sum(
        map(_estimate_field_bytes, schema), F.lit(_ROW_OVERHEAD_BYTES).cast("long")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning it."""
    return rows.agg(F.sum(estimate_row_bytes(rows.schema))).first()[0] or 0


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Materialize `rows` with `store` and estimate the uncompressed size, which can far exceed the file size."""
    stored_df, metrics = materialize_with_metrics(
        rows, size_bytes=F.sum(estimate_row_bytes(rows.schema))
    )
    return SizedDataFrame(stored_df, metrics["size_bytes"] or 0)
