"""Reconcile row counts and amounts for received and rejected records. `tagged` is the output of `gate.tag_feed`.

Amounts are summed at cent precision. Rows with an invalid amount are counted but excluded from amount totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.money import total
from txnlake.functions.parsing import read_money
from txnlake.operators.dedup import keep_first
from txnlake.operators.reshape import explode_entries
from txnlake.operators.rules import REASON, has_reason_code, rejected
from txnlake.quality.gate import REASON_CODES
from txnlake.schema import MONEY_TOTAL


def _aggregate_by_reason(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    total_amount = total(read_money(F.col("amount")))
    return tagged.groupBy(*by, REASON).agg(
        F.count("*").alias("rows"), total_amount.alias("value")
    )


def _rows(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))


def _value(condition: Column) -> Column:
    return F.coalesce(
        total(F.when(condition, F.col("value"))), F.lit(0).cast(MONEY_TOTAL)
    )


def compute_delivery_totals(tagged: DataFrame) -> DataFrame:
    """Compute row counts and amounts per delivery and validation outcome, for reconciliation with the sender.

    `received` is the sum of `passed`, `repeated` (duplicate ids) and `faulty` (all other rejected rows).
    Only the `faulty` rows need to be resent.
    """
    is_valid = F.col(REASON) == ""
    is_duplicate = has_reason_code("DUPLICATE_TRANSACTION_ID")
    outcomes = {
        "received": F.lit(True),
        "passed": is_valid,
        "repeated": is_duplicate,
        "faulty": ~is_valid & ~is_duplicate,
    }
    agg_exprs = []
    for outcome, condition in outcomes.items():
        agg_exprs += [
            _rows(condition).alias(f"{outcome}_rows"),
            _value(condition).alias(f"{outcome}_value"),
        ]
    return (
        _aggregate_by_reason(tagged, ["feed_date"]).groupBy("feed_date").agg(*agg_exprs)
    )


def reconcile_control_totals(feed: DataFrame, controls: DataFrame) -> DataFrame:
    """Compare each delivery with the sender's control totals, the only way to detect rows lost in transit.

    Uses the latest control record per batch. A daily control total is null if it is missing for any batch.
    `finding` is the first match among 'not_announced', 'rows_lost', 'rows_gained', 'value_differs',
    'unverifiable' and 'agreed'.
    """

    def sum_if_complete(column: str) -> Column:
        return F.when(F.count(column) == F.count("*"), F.sum(column))

    control_totals = (
        keep_first(controls, ["feed_date", "batch_no"], [F.desc("control_id")])
        .groupBy("feed_date")
        .agg(
            F.count("*").alias("batches"),
            sum_if_complete("row_count").alias("announced_rows"),
            sum_if_complete("amount_total").cast(MONEY_TOTAL).alias("announced_value"),
        )
    )
    amount = read_money(F.col("amount"))
    received_totals = feed.groupBy("feed_date").agg(
        F.count("*").alias("rows"), total(amount).alias("value")
    )
    row_count = F.coalesce("rows", F.lit(0))
    total_amount = F.coalesce("value", F.lit(0).cast(MONEY_TOTAL))
    finding = (
        F.when(F.col("batches").isNull(), "not_announced")
        .when(row_count < F.col("announced_rows"), "rows_lost")
        .when(row_count > F.col("announced_rows"), "rows_gained")
        .when(total_amount != F.col("announced_value"), "value_differs")
        .when(
            F.col("announced_rows").isNull() | F.col("announced_value").isNull(),
            "unverifiable",
        )
        .otherwise("agreed")
    )
    joined = control_totals.join(received_totals, "feed_date", "full")
    return joined.withColumns(
        {"received_rows": row_count, "received_value": total_amount, "finding": finding}
    ).drop("rows", "value")


def compute_rule_impact(
    tagged: DataFrame, codes: Sequence[str] = REASON_CODES
) -> DataFrame:
    """Compute each rule's `violations` and the count and total amount of rows that fail only that rule.

    `sole_rows` is the number of rows that would pass if that violation were fixed, which helps prioritize fixes.
    """
    metrics_by_rule = {
        code.lower(): {
            "violations": _rows(has_reason_code(code)),
            "sole_rows": _rows(F.col(REASON) == f"{code};"),
            "sole_value": _value(F.col(REASON) == f"{code};"),
        }
        for code in codes
    }
    return _aggregate_by_reason(rejected(tagged)).agg(
        explode_entries("rule_name", metrics_by_rule)
    )
