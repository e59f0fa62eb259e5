"""Summaries of a quality gate run, computed from `records` counts per `reject_reason`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txnlake.functions.money import percentage
from txnlake.operators.reshape import explode_entries
from txnlake.operators.rules import REASON, has_reason_code
from txnlake.quality.gate import REASON_CODES

MAX_FAILURE_RATE = 0.10


def _records(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("records"))), F.lit(0))


def _aggregate_counts(
    counts: DataFrame, codes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return counts.groupBy(*by).agg(
        _records(F.lit(True)).alias("total_records"),
        _records(F.col(REASON) == "").alias("passed_records"),
        _records(F.col(REASON) != "").alias("failed_records"),
        F.array(*[_records(has_reason_code(code)) for code in codes]).alias("per_rule"),
    )


def count_violations(
    counts: DataFrame, codes: Sequence[str] = REASON_CODES, by: Sequence[str] = ()
) -> DataFrame:
    """Count `violations` per rule, including zero counts. A row is counted once for each rule it fails."""
    metrics_by_rule = {
        code.lower(): {
            "rule_order": F.lit(index + 1),
            "violations": F.get("per_rule", index),
        }
        for index, code in enumerate(codes)
    }
    return _aggregate_counts(counts, codes, by).select(
        *by, "total_records", explode_entries("rule_name", metrics_by_rule)
    )


def summary(counts: DataFrame, codes: Sequence[str] = REASON_CODES) -> DataFrame:
    """Return one row with record counts, `per_rule` violations, pass and fail percentages, and text for logging."""
    denominator = F.greatest("total_records", F.lit(1))
    percentages = {
        f"{outcome}_pct": percentage(
            F.col(f"{outcome}_records"), denominator, DecimalType(4, 1)
        )
        for outcome in ("passed", "failed")
    }
    lines = [
        F.format_string("Total records processed : %s", "total_records"),
        F.format_string(
            "Passed validation       : %s (%s%%)", "passed_records", "passed_pct"
        ),
        F.format_string(
            "Failed validation       : %s (%s%%)", "failed_records", "failed_pct"
        ),
        F.lit("Violations by rule"),
        *[
            F.concat(F.lit(f"  {code.lower()}: "), F.get("per_rule", index))
            for index, code in enumerate(codes)
        ],
    ]
    return (
        _aggregate_counts(counts, codes)
        .withColumns(percentages)
        .withColumn("report_text", F.concat_ws("\n", *lines))
    )


def compute_failure_rates(
    counts: DataFrame, by: Sequence[str] = (), max_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Compute the failure rate per group, setting `is_alert` when it is strictly above `max_rate`."""
    rate = F.try_divide("failed_records", "total_records")
    return _aggregate_counts(counts, (), by).select(
        *by,
        "total_records",
        "failed_records",
        rate.alias("failure_rate"),
        F.coalesce(rate > max_rate, F.lit(False)).alias("is_alert"),
    )


@dataclass(frozen=True)
class QualityReport:
    """A run summary as plain Python values, for jobs to log and return."""

    total_records: int
    passed_records: int
    failed_records: int
    violations: dict[str, int]
    text: str

    @classmethod
    def of(
        cls, counts: DataFrame, codes: Sequence[str] = REASON_CODES
    ) -> "QualityReport":
        row = summary(counts, codes).first()
        violations = {code.lower(): count for code, count in zip(codes, row.per_rule)}
        return cls(
            row.total_records,
            row.passed_records,
            row.failed_records,
            violations,
            row.report_text,
        )

    @property
    def failure_rate(self) -> float:
        return self.failed_records / self.total_records if self.total_records else 0.0
