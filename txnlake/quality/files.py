"""File-level checks to run on deliveries before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import is_integer, read_amount, read_time
from txnlake.functions.text import empty_to_null
from txnlake.operators import ordered
from txnlake.operators.assertions import Check, expect_no_rows
from txnlake.operators.joins import lookup_join
from txnlake.schema import FIELDS
from txnlake.scratch import store
from txnlake.sources.arrival import LINE_NO
from txnlake.sources.deliveries import (
    BLANK,
    HEADER,
    MALFORMED,
    SHORT,
    ParsedDeliveries,
    unquote,
)

_TYPES = ("integer", "double", "timestamp", "string")


def audit(deliveries: ParsedDeliveries) -> DataFrame:
    """Count each file's records and malformed, short and blank lines, and compare its header to the standard one."""
    line_kind = F.col("kind")
    expected_header = F.lit(list(FIELDS))
    line_counts_df = deliveries.lines.groupBy("file_name").agg(
        F.count_if(~line_kind.isin(HEADER, BLANK)).alias("record_count"),
        F.count_if(line_kind == MALFORMED).alias("malformed_count"),
        F.count_if(line_kind == SHORT).alias("short_count"),
        F.count_if(line_kind == BLANK).alias("blank_count"),
    )
    header_diff_df = deliveries.headers.select(
        "file_name",
        F.array_join(F.array_except(expected_header, "header"), ",").alias(
            "missing_columns"
        ),
        F.array_size(F.filter("header", lambda name: ~name.isin(*FIELDS))).alias(
            "extra_column_count"
        ),
        (F.col("header") == expected_header).alias("is_standard"),
    )
    return line_counts_df.join(header_diff_df, "file_name")


def infer_types(deliveries: ParsedDeliveries) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column: 'integer', 'double', 'timestamp' or 'string'.

    Empty fields are ignored, but missing-value tokens are not: a single `N/A` makes a numeric column 'string'.
    """
    cells_df = deliveries.well_formed().select(
        "file_name", F.posexplode("fields").alias("index", "field")
    )
    value = F.col("value")
    type_index = (
        F.when(value == "", None)
        .when(is_integer(value), _TYPES.index("integer"))
        .when(read_amount(value).isNotNull(), _TYPES.index("double"))
        .when(read_time(value).isNotNull(), _TYPES.index("timestamp"))
        .otherwise(_TYPES.index("string"))
    )
    observed_types_df = (
        cells_df.withColumn("value", unquote(F.col("field")))
        .withColumn("type", type_index)
        .groupBy("file_name", "index")
        .agg(
            F.min("type").alias("lowest"),
            F.max("type").alias("highest"),
            F.count("type").alias("value_count"),
        )
    )
    # Integers widen to double. Any other mix of types falls back to string.
    has_common_type = (F.col("lowest") == F.col("highest")) | (
        F.col("highest") == _TYPES.index("double")
    )
    columns_df = deliveries.headers.select(
        "file_name", F.posexplode("header").alias("index", "column_name")
    )
    return columns_df.join(observed_types_df, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        F.when(has_common_type, F.get(F.lit(list(_TYPES)), F.col("highest")))
        .otherwise("string")
        .alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def _cast_to_inferred_type(text: Column, inferred_type: str) -> Column:
    parsers = {
        "integer": lambda col: col.try_cast("long"),
        "double": read_amount,
        "timestamp": read_time,
    }
    return parsers.get(inferred_type, empty_to_null)(text)


def parse_values(deliveries: ParsedDeliveries) -> DataFrame:
    """Return one row per well-formed record and source column, with the value cast to its `inferred_type`.

    The value goes in `integer_value`, `double_value`, `timestamp_value` or `string_value`. All four are null
    if the value is missing.
    """
    column_spec = F.struct("column_position", "column_name", "inferred_type")
    schemas_df = (
        infer_types(deliveries)
        .groupBy("file_name")
        .agg(F.collect_list(column_spec).alias("columns"))
    )
    metadata_cols = [
        name
        for name in ("line_seq", "file_name", LINE_NO)
        if name in deliveries.lines.columns
    ]
    records_df = lookup_join(
        deliveries.well_formed().select(*metadata_cols, "fields"),
        schemas_df,
        ["file_name"],
        ["line_seq"],
        "inner",
    )
    cells_df = records_df.select(*metadata_cols, "fields", F.inline("columns"))
    text = unquote(F.get("fields", F.col("column_position") - 1))
    typed_values = {
        f"{name}_value": F.when(
            F.col("inferred_type") == name, _cast_to_inferred_type(F.col("text"), name)
        )
        for name in _TYPES
    }
    return (
        cells_df.withColumn("text", text)
        .withColumns(typed_values)
        .drop("fields", "text")
    )


def parse_file_as_table(deliveries: ParsedDeliveries, file_name: str) -> DataFrame:
    """Return one file's well-formed records, with `line_seq` followed by its columns cast to their inferred types.

    Empty or duplicate column names are suffixed with the column position.
    """
    is_target_file = F.col("file_name") == file_name
    delivery = ParsedDeliveries(
        deliveries.headers.filter(is_target_file),
        deliveries.lines.filter(is_target_file),
    )
    columns = {"line_seq": F.col("line_seq")}
    for _, position, name, inferred_type, _ in sorted(infer_types(delivery).collect()):
        while not name or name.lower() in map(str.lower, columns):
            name = f"{name}_{position}"
        columns[name] = _cast_to_inferred_type(
            unquote(F.get("fields", position - 1)), inferred_type
        )
    return delivery.well_formed().select(
        *[value.alias(name) for name, value in columns.items()]
    )


def _fingerprint(digest_col: str) -> Column:
    """Aggregate a column of SHA-256 digests into an order-independent 240-bit fingerprint."""
    words = [
        F.conv(F.substring(digest_col, start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    ]
    return F.array(*map(F.bit_xor, words))


def find_redelivered_files(lines_df: DataFrame) -> DataFrame:
    """Map each file to its `original_file`, the earliest delivered file with identical lines in the same order.

    Files are never reassembled on a single node. An order-independent checksum rules out most files without
    shuffling their lines. Only the remaining candidates have their lines numbered and hashed with the line number.
    """
    checksum = F.sum(F.xxhash64("line_text").cast("decimal(20,0)"))
    files_df = store(
        lines_df.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.min("line_seq").alias("first_seq"),
            checksum.alias("checksum"),
        )
    )
    duplicate_checksums_df = (
        files_df.groupBy("line_count", "checksum").count().filter(F.col("count") > 1)
    )
    candidates_df = files_df.join(
        duplicate_checksums_df, ["line_count", "checksum"], "semi"
    ).select("file_name", "first_seq")

    candidate_lines_df = store(
        lookup_join(lines_df, candidates_df, ["file_name"], ["line_seq"], "inner")
    )
    numbered_df = ordered.scan_groups(
        candidate_lines_df, ["file_name"], ["line_seq"], line_no=ordered.position()
    )
    fingerprints_df = (
        numbered_df.withColumn(
            "digest", F.sha2(F.concat_ws(":", "line_no", "line_text"), 256)
        )
        .groupBy("file_name", "first_seq")
        .agg(_fingerprint("digest").alias("fingerprint"))
    )
    fingerprints_df = store(fingerprints_df)
    originals_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min_by("file_name", "first_seq").alias("original_file")
    )
    original_file = F.coalesce("original_file", "file_name")
    return files_df.join(
        fingerprints_df.join(originals_df, "fingerprint"), "file_name", "left"
    ).select(
        "file_name",
        "line_count",
        original_file.alias("original_file"),
        (original_file != F.col("file_name")).alias("is_redelivery"),
    )


def delivery_checks() -> dict[str, Check]:
    """Return the checks that should block a load, to run on `audit` output joined with `find_redelivered_files`."""
    return {
        "files_with_missing_columns": expect_no_rows(F.col("missing_columns") != ""),
        "files_with_malformed_lines": expect_no_rows(F.col("malformed_count") > 0),
        "redelivered_files": expect_no_rows(F.col("is_redelivery")),
    }
