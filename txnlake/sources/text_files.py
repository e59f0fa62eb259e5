"""CSV and JSON readers and writers configured to preserve values on a round trip.

With Spark's defaults, the CSV writer trims values and escapes quotes with backslashes, and both formats
truncate timestamps to milliseconds. The only remaining loss is that CSV reads empty strings back as null.
For files delivered by upstream senders, see `deliveries`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.folders import validate_overwrite_path

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# RFC 4180. Quoted values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIME_FORMAT,
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Cap the file size, because `read_csv` reads each file in a single task.
_CSV_ROWS_PER_FILE = 500_000
# Gzipped files are not splittable either.
_JSON_ROWS_PER_FILE = 250_000


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> int:
    """Overwrite `path` with CSV files, including headers, and return the number of rows written."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write.partitionBy(
        *partition_by
    )
    writer.options(
        **CSV_OPTIONS,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(
        validate_overwrite_path(rows.sparkSession, path),
        mode="overwrite",
        compression=compression,
    )
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. The job fails if a header or value does not match the schema."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).select(*schema.names)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON Lines files, gzipped because every line repeats the column names."""
    writer = rows.write.options(
        timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=_JSON_ROWS_PER_FILE
    )
    writer.json(
        validate_overwrite_path(rows.sparkSession, path),
        mode="overwrite",
        compression="gzip",
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_json`, using `schema` to restore the original types."""
    return spark.read.json(path, schema, mode="FAILFAST")
