"""Parser for delivered CSV files of any size, with LF or CRLF line endings and per-file headers.

Spark's CSV reader applies one header to all files, silently repairs invalid quoting, and reads each file
in a single task in multiline mode. Deliveries are therefore read as text lines, in parallel across file
splits, and parsed with built-in functions.

Fields are comma-separated. A field either contains no `"` or is fully quoted with inner quotes doubled. A
record is *malformed* if its quoting is invalid or it has more fields than its header, and *short* if it has fewer.
A header with invalid quoting has no fields. Empty lines after the header are *blank* and are ignored.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.folders import list_hidden_entries, literal_pattern
from txnlake.functions.text import empty_to_null, token_to_null
from txnlake.operators import ordered
from txnlake.operators.joins import broadcast_if_small, key_row_count, lookup_join
from txnlake.operators.reshape import optimization_barrier
from txnlake.schema import FIELDS, LINES_SCHEMA
from txnlake.scratch import store, materialize_with_metrics, materialize_with_size
from txnlake.sources.arrival import FILE_DATE, LINE_NO, OrderedScan
from txnlake.sources.parquet import write_parquet

MALFORMED_FOLDER = "malformed_lines"
HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"
SHORT = "short"
COMPLETE = "complete"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Optional sender-provided columns for each record's arrival sequence number and delivery date.
SENDER_SEQUENCE = "arrival_seq"
SENDER_DATE = "feed_date"
# A multiline record is assembled in one task. If it exceeds this limit, all its lines are marked malformed.
MAX_RECORD_LINES_SETTING = "spark.txnlake.csv.maxRecordLines"
MAX_RECORD_LINES = 10_000

log = logging.getLogger(__name__)


class HiddenFilesError(OSError):
    """Raised when a delivery directory contains files that Spark would skip as hidden."""


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


@dataclass(frozen=True)
class ParsedDeliveries:
    """The parsed headers and lines of delivered files."""

    # One row per file: `file_name` and `header`, the list of its column names.
    headers: DataFrame
    # One row per line: `line_seq`, `file_name`, `line_text`, `fields` and `kind`, plus the file's header layout.
    # Lines read directly from files also have a `line_no`.
    lines: DataFrame
    # The sender-provided sequence number column, if any.
    sequence_column: str | None = None

    def well_formed(self) -> DataFrame:
        """Return the lines that contain a short or complete record."""
        return self.lines.filter(F.col("kind").isin(SHORT, COMPLETE))

    def malformed(self) -> DataFrame:
        """Return the raw malformed lines with their file name and position."""
        position_cols = [
            name
            for name in ("file_name", LINE_NO, "line_seq")
            if name in self.lines.columns
        ]
        return self.lines.filter(F.col("kind") == MALFORMED).select(
            *position_cols, "line_text"
        )

    def set_malformed_aside(self, path: str) -> None:
        """Overwrite a Parquet directory with the `malformed` lines, and log a warning if there are any."""
        observation = Observation()
        write_parquet(
            self.malformed().observe(observation, F.count("*").alias("lines")), path
        )
        if observation.get["lines"]:
            log.warning(
                "%d malformed lines are kept in %s", observation.get["lines"], path
            )

    def records(self) -> DataFrame:
        """Return the well-formed records: `line_seq`, `file_name` and the eight string fields, resolved by name.

        A field is null if it is absent from the header or record, empty, or a missing-value token.
        Values are not trimmed or cast. The sender's sequence number, if any, replaces `line_seq`.
        """
        return self._named_fields(
            token_to_null, self._sequence(1).alias("line_seq"), F.col("file_name")
        )

    def extract(self, malformed_path: str) -> DataFrame:
        """Write the malformed lines to `malformed_path` and return the well-formed `records`."""
        self.set_malformed_aside(malformed_path)
        return self.records()

    def feed(self, start_seq: int = 1, missing_tokens: bool = False) -> DataFrame:
        """Return well-formed file records as a feed: `arrival_seq`, `feed_date`, `file_name`, `line_no` and the fields.

        Lines are numbered from `start_seq` unless the sender provides sequence numbers. The date defaults to the
        file's modification date. Tokens such as `NA` are converted to null only if `missing_tokens` is set.
        """
        feed_date = F.coalesce(
            unquote(F.get("fields", "_at_date")).try_cast("date"), FILE_DATE
        )
        metadata_cols = (
            self._sequence(start_seq).alias("arrival_seq"),
            feed_date.alias("feed_date"),
            "file_name",
            LINE_NO,
        )
        return self._named_fields(
            token_to_null if missing_tokens else empty_to_null, *metadata_cols
        )

    def _sequence(self, start_seq: int) -> Column:
        return (
            _parse_sequence_number()
            if self.sequence_column
            else F.col("line_seq") + (start_seq - 1)
        )

    def _named_fields(
        self, missing_to_null: Callable[[Column], Column], *metadata_cols: Column | str
    ) -> DataFrame:
        fields_df = self.well_formed().select(
            *metadata_cols,
            *[F.get("fields", f"_at_{name}").alias(name) for name in FIELDS],
        )
        unquoted_df = fields_df.withColumns(
            {name: unquote(F.col(name)) for name in FIELDS}
        )
        return unquoted_df.withColumns(
            {name: missing_to_null(F.col(name)) for name in FIELDS}
        )


def _parse_sequence_number() -> Column:
    return unquote(F.get("fields", "_at_sequence")).try_cast("long")


def _parse_headers(first_lines_df: DataFrame) -> DataFrame:
    column_names = F.transform(
        split_fields(F.regexp_replace("line_text", r"^\x{FEFF}", "")), unquote
    )
    return first_lines_df.withColumn(
        "header", F.coalesce(column_names, F.array())
    ).drop("line_text")


def _build_header_layouts(
    headers_df: DataFrame, sequence_column: str | None = None
) -> DataFrame:
    """Add each header's field count and the index of each expected column."""
    expected_cols = {f"_at_{name}": name for name in FIELDS} | {"_at_date": SENDER_DATE}
    if sequence_column:
        expected_cols["_at_sequence"] = sequence_column
    indexes = {
        index_col: (F.array_position("header", name) - 1).cast("int")
        for index_col, name in expected_cols.items()
    }
    return headers_df.withColumns({"_width": F.array_size("header"), **indexes})


def _classify_lines(lines_df: DataFrame, is_header: Column) -> DataFrame:
    extra_field_count = F.array_size("fields") - F.col("_width")
    is_missing_sequence = (
        _parse_sequence_number().isNull()
        if "_at_sequence" in lines_df.columns
        else F.lit(False)
    )
    is_overlong = (
        F.col("_overlong") if "_overlong" in lines_df.columns else F.lit(False)
    )
    kind = (
        F.when(is_overlong, MALFORMED)
        .when(is_header, HEADER)
        .when(F.col("line_text") == "", BLANK)
        .when(is_missing_sequence, MALFORMED)
        .when(extra_field_count == 0, COMPLETE)
        .when(extra_field_count < 0, SHORT)
        .otherwise(MALFORMED)
    )
    return lines_df.withColumn(
        "fields", optimization_barrier(split_fields(F.col("line_text")))
    ).withColumn("kind", kind)


def parse_lines(lines_df: DataFrame) -> ParsedDeliveries:
    """Parse a DataFrame of CSV lines. Each file's lines stay distributed across the tasks that read them."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_seq").alias("_header_seq"),
        F.min_by("line_text", "line_seq").alias("line_text"),
        key_row_count(),
    )
    layouts = materialize_with_size(
        _build_header_layouts(_parse_headers(first_lines_df))
    )
    with_layout_df = lookup_join(lines_df, layouts, ["file_name"], ["line_seq"]).drop(
        "header"
    )
    is_header = F.col("line_seq") == F.col("_header_seq")
    return ParsedDeliveries(
        layouts.rows.select("file_name", "header"),
        _classify_lines(with_layout_df, is_header),
    )


def _scan_lines(spark: SparkSession, source: str | Sequence[str]) -> OrderedScan:
    if isinstance(source, str) and (hidden := list_hidden_entries(spark, source)):
        raise HiddenFilesError(
            f"Spark cannot read {', '.join(hidden)} in {source}; remove the leading '_' or '.'"
        )
    paths = source if isinstance(source, str) else list(map(literal_pattern, source))
    scan_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return OrderedScan(scan_df.select(F.col("value").alias("line_text")))


def _strip_line_endings(lines_df: DataFrame) -> DataFrame:
    line = F.col("line_text")
    return lines_df.withColumn(
        "line_text",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def _mark_overlong(
    lines_df: DataFrame, spans_df: DataFrame, max_lines: int
) -> DataFrame:
    """Flag the lines covered by `spans_df` as `_overlong`, using a binned range join.

    Every span exceeds `max_lines`, so a bin of that size overlaps at most two spans.
    """

    def get_bin_id(position_col: str) -> Column:
        return F.expr(f"{position_col} div {max_lines}")

    span = F.struct(F.col("_record").alias("first"), F.col("line_seq").alias("last"))
    bins = spans_df.withColumn(
        "_block", F.explode(F.sequence(get_bin_id("_record"), get_bin_id("line_seq")))
    )
    bins = materialize_with_size(
        bins.groupBy("_block").agg(F.collect_list(span).alias("_spans"))
    )
    joined_df = lines_df.withColumn("_block", get_bin_id("line_seq")).join(
        broadcast_if_small(bins), "_block", "left"
    )
    is_in_span = F.exists(
        "_spans", lambda span: F.col("line_seq").between(span["first"], span["last"])
    )
    return joined_df.withColumn("_overlong", is_in_span).drop("_block", "_spans")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each record with multiline quoted values into a single row.

    Only the first and last lines of such a record have an odd number of quotes. These few boundary lines
    can be paired in file order, so no task has to read the file from the start.
    """
    text = F.col("line_text")
    has_odd_quotes = text.contains('"') & (
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
    )
    quote_appended = F.concat(text, F.lit('"'))
    quote_prepended = F.concat(F.lit('"'), F.rtrim(text, F.lit("\r")))
    boundaries_df = lines_df.filter(
        has_odd_quotes
        & (
            quote_appended.rlike(_RECORD_PATTERN)
            | quote_prepended.rlike(_RECORD_PATTERN)
        )
    )
    boundaries_df, metrics = materialize_with_metrics(
        boundaries_df.select("file_name", "line_seq"), rows=F.count("*")
    )
    if metrics["rows"] == 0:
        return lines_df
    measures = {"place": ordered.position(), "_record": ordered.lag("line_seq")}
    end_lines_df = ordered.scan_groups(
        boundaries_df, ["file_name"], ["line_seq"], **measures
    ).filter(F.col("place") % 2 == 0)
    max_lines = int(
        lines_df.sparkSession.conf.get(MAX_RECORD_LINES_SETTING, str(MAX_RECORD_LINES))
    )
    is_within_limit = F.col("line_seq") - F.col("_record") < max_lines
    spans_df, metrics = materialize_with_metrics(
        end_lines_df.select("_record", "line_seq"),
        overlong=F.count_if(~is_within_limit),
    )
    valid_spans_df = spans_df.filter(is_within_limit)
    line_to_record = materialize_with_size(
        valid_spans_df.select(
            "_record", F.explode(F.sequence("_record", "line_seq")).alias("line_seq")
        )
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct(*lines_df.columns)))
    grouped_df = (
        lines_df.join(broadcast_if_small(line_to_record), "line_seq")
        .groupBy("_record")
        .agg(sorted_lines.alias("parts"))
    )
    record = F.col("parts")[0].withField(
        "line_text", F.array_join("parts.line_text", "\n")
    )
    merged_df = store(grouped_df.select(F.inline(F.array(record))))
    records_df = lines_df.join(
        broadcast_if_small(line_to_record), "line_seq", "anti"
    ).unionByName(merged_df)
    return (
        _mark_overlong(records_df, spans_df.filter(~is_within_limit), max_lines)
        if metrics["overlong"]
        else records_df
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every file under `folder`. Arrival order follows file path order."""
    return _strip_line_endings(_scan_lines(spark, folder).numbered("line_seq")).select(
        *LINES_SCHEMA.names
    )


def read_deliveries(
    spark: SparkSession,
    source: str | Sequence[str],
    sequence_column: str | None = None,
    multi_line: bool = False,
    detect_sequence: bool = False,
) -> ParsedDeliveries:
    """Parse a directory or a list of files. Raise `HiddenFilesError` if the directory contains hidden files.

    If `sequence_column` is set, records without a number in that column are malformed. `detect_sequence` uses
    `SENDER_SEQUENCE` as that column if every file has it. With `multi_line`, quoted values may contain line
    breaks, but an unclosed quote merges all lines up to the next one into a single malformed record. If a record
    exceeds the session's `MAX_RECORD_LINES_SETTING`, each of its lines is malformed.
    """
    scan = _scan_lines(spark, source)
    headers_df = _parse_headers(_strip_line_endings(scan.first_values("line_text")))
    if detect_sequence:
        headers_df, metrics = materialize_with_metrics(
            headers_df, numbered=F.bool_and(F.array_contains("header", SENDER_SEQUENCE))
        )
        sequence_column = SENDER_SEQUENCE if metrics["numbered"] else sequence_column
    lines_df = scan.numbered(
        "line_seq", _build_header_layouts(headers_df, sequence_column).drop("header")
    )
    records_df = _strip_line_endings(
        _merge_multiline_records(lines_df) if multi_line else lines_df
    )
    return ParsedDeliveries(
        headers_df, _classify_lines(records_df, F.col(LINE_NO) == 1), sequence_column
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    malformed_path: str,
    multi_line: bool = False,
    start_seq: int = 1,
) -> DataFrame:
    """Return `ParsedDeliveries.feed` for the files under `folder`, writing malformed lines to `malformed_path`."""
    deliveries = read_deliveries(
        spark, folder, multi_line=multi_line, detect_sequence=True
    )
    deliveries.set_malformed_aside(malformed_path)
    return deliveries.feed(start_seq)
