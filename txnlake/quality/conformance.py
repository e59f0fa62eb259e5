"""Validate the feed against the warehouse schema, which Parquet tables do not enforce themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.parsing import is_unparseable, read_amount, read_money, read_time
from txnlake.models.enrich import cast_to_warehouse_types, nullify_empty_strings
from txnlake.operators.dedup import flag_duplicates
from txnlake.operators.reshape import explode_entries
from txnlake.operators.rules import REASON
from txnlake.quality import gate
from txnlake.schema import FIELDS

_VIOLATION_COLUMNS = {name: f"_breach_{name}" for name in FIELDS}


class UnparseableValueError(ValueError):
    """Raised in strict mode when an amount or timestamp cannot be parsed."""


def _unparseable_text_by_field() -> dict[str, Column]:
    """Map each typed field to an expression that yields its raw text if unparseable, otherwise null."""
    parsers = {"amount": read_amount, "transaction_timestamp": read_time}
    return {
        name: F.when(is_unparseable(F.col(name), parse(F.col(name))), F.col(name))
        for name, parse in parsers.items()
    }


def _find_unparseable_cells(feed_df: DataFrame) -> DataFrame:
    """Return one row per feed row and unparseable field, adding `column_name` and `bad_text`."""
    bad_text_by_field = _unparseable_text_by_field()
    cells = explode_entries(
        "column_name",
        {name: {"bad_text": text} for name, text in bad_text_by_field.items()},
    )
    return (
        feed_df.filter(F.coalesce(*bad_text_by_field.values()).isNotNull())
        .select("*", cells)
        .filter(F.col("bad_text").isNotNull())
    )


def require_parseable(feed_df: DataFrame, arrival_col: str = "arrival_seq") -> None:
    """Raise `UnparseableValueError` with an example if any amount or timestamp in the feed cannot be parsed."""
    if (
        example := _find_unparseable_cells(feed_df)
        .select(arrival_col, "column_name", "bad_text")
        .first()
    ):
        raise UnparseableValueError(
            f"row {example[arrival_col]}: unreadable {example.column_name} {example.bad_text!r}"
        )


def find_unparseable_values(feed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return every unparseable amount and timestamp, with a `passes_gate` flag for its row.

    If `strict` is set, raise `UnparseableValueError` when any are found.
    """
    if strict:
        require_parseable(feed_df)
    passes_gate = (F.col(REASON) == "").alias("passes_gate")
    return _find_unparseable_cells(gate.tag_feed(feed_df)).select(
        "arrival_seq", "column_name", "bad_text", passes_gate
    )


def check_schema(feed_df: DataFrame) -> DataFrame:
    """Annotate each row with per-field schema violations, for use by `violations` or `filter_conforming_rows`.

    The schema requires all eight fields, an amount that fits decimal(12,2), a valid timestamp and a unique ID.
    """
    amount = F.col("amount")
    timestamp = F.col("transaction_timestamp")
    amount_violation = F.when(read_amount(amount).isNull(), "unreadable").otherwise(
        "out_of_range"
    )
    violation_exprs = {name: F.when(F.col(name).isNull(), "missing") for name in FIELDS}
    violation_exprs["amount"] = violation_exprs["amount"].when(
        read_money(amount).isNull(), amount_violation
    )
    violation_exprs["transaction_timestamp"] = violation_exprs[
        "transaction_timestamp"
    ].when(read_time(timestamp).isNull(), "unreadable")
    checked_df = nullify_empty_strings(feed_df).withColumns(
        {_VIOLATION_COLUMNS[name]: violation_exprs[name] for name in FIELDS}
    )
    flagged_df = flag_duplicates(
        checked_df, ["transaction_id"], "arrival_seq", "_repeat"
    )
    key_violation = violation_exprs["transaction_id"].when(
        F.col("_repeat"), "duplicate_key"
    )
    return flagged_df.withColumn(_VIOLATION_COLUMNS["transaction_id"], key_violation)


def violations(checked_df: DataFrame) -> DataFrame:
    """Return one row per feed row and invalid field, with the first `violation` that applies."""
    cells = explode_entries(
        "column_name",
        {
            name: {"violation": F.col(violation_col)}
            for name, violation_col in _VIOLATION_COLUMNS.items()
        },
    )
    invalid_df = checked_df.filter(F.coalesce(*_VIOLATION_COLUMNS.values()).isNotNull())
    return invalid_df.select("arrival_seq", cells).filter(
        F.col("violation").isNotNull()
    )


def filter_conforming_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows with no violations, cast to the warehouse types."""
    return cast_to_warehouse_types(
        checked_df.filter(F.coalesce(*_VIOLATION_COLUMNS.values()).isNull())
    ).select(*FIELDS)
