"""Row-level data quality rules: define rules, tag rows with violations, and split accepted from rejected rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.text import is_one_of, is_missing
from txnlake.operators.dedup import flag_duplicates
from txnlake.scratch import SizedDataFrame

REASON = "reject_reason"


@dataclass(frozen=True, eq=False)
class RowRule:
    """A rule evaluated on each row independently. A null result is not a violation."""

    code: str
    broken: Column


@dataclass(frozen=True, eq=False)
class UniqueRule:
    """A rule violated by all but the first row to arrive per key, even if that first row fails another rule."""

    code: str
    keys: Sequence[str]
    arrival: str
    # Result of `dedup.find_duplicate_keys` on the full dataset, when tagging only its latest increment.
    repeated: SizedDataFrame | None = None


Rule = RowRule | UniqueRule


def required(code: str, column: str) -> RowRule:
    """Require the column to be non-null and non-empty."""
    return RowRule(code, is_missing(F.col(column)))


def allowed_values(code: str, column: str, values: Iterable[str]) -> RowRule:
    """Require the column to exactly match one of `values`; null is not allowed."""
    return RowRule(code, ~is_one_of(F.col(column), values))


def forbid(code: str, condition: Column) -> RowRule:
    """Reject rows where `condition` is true."""
    return RowRule(code, condition)


def _build_reject_reason(rules: Iterable[RowRule]) -> Column:
    return F.concat_ws("", *[F.when(rule.broken, f"{rule.code};") for rule in rules])


def passes(rules: Iterable[RowRule]) -> Column:
    """Return true if the row violates none of the rules; never null."""
    return ~reduce(or_, [rule.broken for rule in rules], F.lit(False)).eqNullSafe(True)


def has_reason_code(code: str) -> Column:
    """Return true if a tagged row's reject reason includes `code`."""
    return F.col(REASON).startswith(f"{code};") | F.col(REASON).contains(f";{code};")


def tag_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `REASON` column listing the codes of all violated rules, in order, each followed by `;`.

    Every rule is evaluated on every row. Valid rows get an empty string.
    """
    rules_by_flag = {f"_broken_{index}": rule for index, rule in enumerate(rules)}
    # Evaluate row rules first so that uniqueness checks shuffle their flags instead of their input columns.
    flagged_df = df.withColumns(
        {
            flag: rule.broken
            for flag, rule in rules_by_flag.items()
            if isinstance(rule, RowRule)
        }
    )
    for flag, rule in rules_by_flag.items():
        if isinstance(rule, UniqueRule):
            flagged_df = flag_duplicates(
                flagged_df, rule.keys, rule.arrival, flag, rule.repeated
            )
    reason = _build_reject_reason(
        RowRule(rule.code, F.col(flag)) for flag, rule in rules_by_flag.items()
    )
    return flagged_df.select(*df.drop(REASON).columns, reason.alias(REASON))


def accepted(tagged_df: DataFrame) -> DataFrame:
    """Return the rows with no violations, dropping the `REASON` column."""
    return tagged_df.filter(F.col(REASON) == "").drop(REASON)


def rejected(tagged_df: DataFrame) -> DataFrame:
    """Return each invalid row once, with all its reject reasons."""
    return tagged_df.filter(F.col(REASON) != "")


def count_tagged(tagged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as `records`, grouped by the `by` columns and `REASON`."""
    return tagged_df.groupBy(*by, REASON).agg(F.count("*").alias("records"))


def count_reasons(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `count_tagged(tag_reasons(df, rules), by)`, skipping the tagging step where possible.

    A single uniqueness rule needs no join: every row is initially counted as a duplicate, and then the
    first row of each key is moved from the duplicate count to the non-duplicate count.
    """
    unique_rules = [rule for rule in rules if isinstance(rule, UniqueRule)]
    if len(unique_rules) != 1 or len(rules) > 63:
        return count_tagged(tag_reasons(df, rules), by)

    # Encode violations as a bitmask so that the per-key aggregation stays hash-based.
    rule_bits = {rule: 1 << index for index, rule in enumerate(rules)}
    violation_bits = [
        F.when(rule.broken, rule_bits[rule]).otherwise(0)
        for rule in rules
        if isinstance(rule, RowRule)
    ]
    flagged_df = df.withColumn("_bits", sum(violation_bits, F.lit(0).cast("long")))
    first_rows_df = flagged_df.groupBy(
        *[F.col(key).alias(f"_key_{key}") for key in unique_rules[0].keys]
    ).agg(
        *[
            F.min_by(column, unique_rules[0].arrival).alias(column)
            for column in (*by, "_bits")
        ]
    )

    def build_delta(extra_bits: int, count_delta: int) -> Column:
        return F.struct(
            (F.col("_bits") + extra_bits).alias("_bits"),
            F.lit(count_delta).alias("records"),
        )

    duplicate_bit = rule_bits[unique_rules[0]]
    deltas_df = flagged_df.select(
        *by, F.inline(F.array(build_delta(duplicate_bit, 1)))
    ).unionByName(
        first_rows_df.select(
            *by, F.inline(F.array(build_delta(duplicate_bit, -1), build_delta(0, 1)))
        )
    )
    counts_df = (
        deltas_df.groupBy(*by, "_bits")
        .agg(F.sum("records").alias("records"))
        .filter(F.col("records") > 0)
    )
    reason = _build_reject_reason(
        RowRule(rule.code, F.col("_bits").bitwiseAND(rule_bits[rule]) != 0)
        for rule in rules
    )
    return counts_df.select(*by, reason.alias(REASON), "records")
