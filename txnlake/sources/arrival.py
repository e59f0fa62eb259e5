"""Arrival order for rows read from files, which Spark does not preserve.

Large files are still read in parallel: each task numbers the rows in its splits, and each split is then
offset by the total row count of the preceding splits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators import ordered
from txnlake.operators.joins import (
    KEY_ROW_COUNT,
    broadcast_if_small,
    key_row_count,
    lookup_join,
)
from txnlake.scratch import SizedDataFrame, store, materialize_with_size

FILE_NAME = "file_name"
FILE_DATE = "file_date"
LINE_NO = "line_no"

_SPLIT_KEY = ["_file", "_offset"]


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


class OrderedScan:
    """A file scan that tracks row positions. It is materialized so that positions are stable across task retries."""

    def __init__(self, scan_df: DataFrame):
        self._columns = scan_df.columns
        metadata_cols = {
            "_file": F.col("_metadata.file_path"),
            "_offset": F.col("_metadata.file_block_start"),
            "_modified": F.unix_seconds("_metadata.file_modification_time"),
            "_counter": F.monotonically_increasing_id(),
        }
        self._counted = store(scan_df.withColumns(metadata_cols), compression="zstd")
        file_date = F.date_from_unix_date(
            F.floor(F.max("_modified") / 86_400).cast("int")
        ).alias(FILE_DATE)
        splits_df = self._counted.groupBy(*_SPLIT_KEY).agg(
            key_row_count(), F.min("_counter").alias("_first"), file_date
        )
        self._splits = materialize_with_size(
            splits_df.withColumn(FILE_NAME, _decode_uri(F.col("_file")))
        )

    def first_values(self, column: str) -> DataFrame:
        """Return each `FILE_NAME` with the value of `column` in that file's first row."""
        is_first_split = F.col("_offset") == 0
        first_ids_df = self._splits.rows.filter(is_first_split).select(
            FILE_NAME, F.col("_first").alias("_counter")
        )
        # The filter is pushed down to the scan, so only the first split of a large file is re-read.
        first_splits_df = self._counted.filter(is_first_split)
        first_rows_df = first_splits_df.join(
            broadcast_if_small(SizedDataFrame(first_ids_df, self._splits.size_bytes)),
            "_counter",
        )
        return first_rows_df.select(FILE_NAME, column)

    def numbered(
        self, sequence_column: str, file_metadata_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows with a 1-based `sequence_column`, assigned by file path and position within the file.

        Also adds `FILE_NAME`, `LINE_NO` and `FILE_DATE`, the file's modification date in UTC.
        The columns of `file_metadata_df`, which has one row per `FILE_NAME`, are added in the same join.
        """
        splits_df = self._splits.rows.withColumn("_all", F.lit(0))
        ends_df = ordered.scan_groups(
            splits_df,
            ["_all"],
            [FILE_NAME, "_offset"],
            _end=ordered.running_sum(KEY_ROW_COUNT),
        )
        starts_df = ends_df.select(
            *self._splits.rows.columns,
            (F.col("_end") - F.col(KEY_ROW_COUNT) + 1).alias("_start"),
        )
        starts_df = starts_df.withColumn(
            "_file_start", F.min("_start").over(Window.partitionBy(FILE_NAME))
        )
        if file_metadata_df is not None:
            starts_df = starts_df.join(file_metadata_df, FILE_NAME, "left")

        row_number = F.col("_start") + F.col("_counter") - F.col("_first")
        return lookup_join(self._counted, starts_df, _SPLIT_KEY, ["_counter"]).select(
            row_number.alias(sequence_column),
            *self._columns,
            *([FILE_NAME] if file_metadata_df is None else file_metadata_df.columns),
            FILE_DATE,
            (row_number - F.col("_file_start") + 1).alias(LINE_NO),
        )
