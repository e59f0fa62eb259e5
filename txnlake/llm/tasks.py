"""Run NumPy code over text columns in Spark tasks, in size-bounded batches."""

import contextvars
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

import txnlake
from txnlake.folders import Location
from txnlake.llm.corpus import text_or_empty
from txnlake.scratch import scratch_path

# Intermediate arrays use a few dozen times the batch size in memory.
BATCH_BYTES = 2 << 20

# Per-row operations gain little from large batches, so they use half the batch size.
_STEP_BYTES = BATCH_BYTES // 2
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_applications_with_library: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors' Python workers and limit the Arrow batch size.

    The batch size is a session config and is set only if the session does not already define it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package_dir = Path(txnlake.__file__).parent
    # If the library was imported from an archive, that archive was submitted with the application.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Executors added later also fetch the archive, so it must outlive the caller's scratch scope.
        target = Location(
            spark, contextvars.Context().run(scratch_path, spark, "library") + ".zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified())
    _applications_with_library.add(sc.applicationId)


def batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split `texts` into batches. A batch exceeds `batch_bytes` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    byte_offsets = np.cumsum(sizes) - sizes
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // batch_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    spark: SparkSession, schema: str, batch_fn: Callable[..., dict], *extra_cols: Column
) -> Column:
    """Apply `batch_fn` to the text column as an Arrow UDF and return a struct column with the DDL `schema`.

    `batch_fn` receives a non-empty array of non-null texts, plus one array per column in `extra_cols`, and
    returns a dict of values keyed by field name. No other columns are sent to Python.
    """
    prepare_workers(spark)
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def to_struct(values: dict) -> pa.Array:
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = batches(columns[0], _STEP_BYTES)
        return pa.concat_arrays(
            [
                to_struct(batch_fn(*[column[chunk] for column in columns]))
                for chunk in chunks
            ]
        )

    return F.arrow_udf(apply, result_type)(text_or_empty(), *extra_cols)
