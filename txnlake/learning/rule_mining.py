"""Mine data quality rules from historical data and dry-run them on the feed before they are enabled.

A candidate rule is a constraint that nearly all booked rows satisfy. Some are inferred from booked rows alone,
others from values and value pairs that are overrepresented in quarantine. All are ranked by lift: the ratio of
the quarantined to the booked violation rate. `newly_rejected` counts the additional feed rows that the quality
gate would reject with the rule enabled.
"""

import bisect
import itertools
import urllib.parse
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from txnlake.functions.parsing import read_amount
from txnlake.functions.text import is_missing
from txnlake.operators import rules
from txnlake.operators.reshape import explode_entries
from txnlake.operators.rules import REASON, RowRule
from txnlake.quality import gate
from txnlake.schema import FIELDS
from txnlake.scratch import store

CATEGORY_FIELDS = ("transaction_type", "channel", "currency", "status")

# Maximum fraction of booked rows that may violate a candidate rule, since historical data also has errors.
_MAX_VIOLATION_RATE = 0.01
# Minimum share for a value to count as frequent. This also caps each field at 200 frequent values.
_MIN_SUPPORT = 0.005
# Flag an absent combination only if its expected row count under independence is at least this high.
_MIN_EXPECTED_ROWS = 20
# Minimum lift for violations to count as overrepresented in quarantine, and the minimum rows needed as evidence.
_MIN_LIFT = 5
_MIN_QUARANTINED_ROWS = 3
_AMOUNT_QUANTILES = (0.001, 0.999)


@dataclass(frozen=True)
class RuleSuggestion:
    """A candidate rule. `rule` can be passed directly to the quality gate."""

    kind: str
    description: str
    rule: RowRule


def _parsed_amount() -> Column:
    return read_amount(F.col("amount").cast("string"))


def _feature_columns() -> dict[str, Column]:
    sign = F.when(_parsed_amount() < 0, "negative").when(
        _parsed_amount() > 0, "positive"
    )
    return {name: F.col(name) for name in CATEGORY_FIELDS} | {"amount": sign}


def _amount_bound() -> Column:
    """Round the amount away from zero to a power of ten, so that ranges do not overfit one month's extremes."""
    magnitude = F.greatest(F.abs(_parsed_amount()), F.lit(1))
    return (F.signum(_parsed_amount()) * F.pow(10, F.ceil(F.log10(magnitude)))).cast(
        "long"
    )


def _suggest_required_fields(
    bucket_stats: Sequence[Row], row_count: int
) -> Iterator[RuleSuggestion]:
    for name in FIELDS:
        if (
            sum(row[f"missing_{name}"] for row in bucket_stats)
            <= _MAX_VIOLATION_RATE * row_count
        ):
            yield RuleSuggestion(
                "required",
                f"{name} is filled",
                rules.required(f"REQUIRE_{name.upper()}", name),
            )


def _suggest_amount_range(bucket_stats: Sequence[Row]) -> Iterator[RuleSuggestion]:
    counts = sorted(
        (row.amount_limit, row.rows)
        for row in bucket_stats
        if row.amount_limit is not None
    )
    if counts:
        limits = [limit for limit, _ in counts]
        cumulative = list(itertools.accumulate(count for _, count in counts))
        lowest, highest = (
            limits[bisect.bisect_left(cumulative, q * cumulative[-1])]
            for q in _AMOUNT_QUANTILES
        )
        low, high = min(lowest, 0), max(highest, 0)
        rule = rules.forbid("AMOUNT_OUT_OF_RANGE", ~_parsed_amount().between(low, high))
        yield RuleSuggestion("range", f"amount is between {low} and {high}", rule)


def _infer_allowed_values(shares: dict[str, dict[str, float]]) -> dict[str, list[str]]:
    """Return the frequent values of each field where those values cover nearly all rows."""
    enum_fields = [
        name
        for name in CATEGORY_FIELDS
        if sum(shares[name].values()) >= 1 - _MAX_VIOLATION_RATE
    ]
    return {name: sorted(shares[name]) for name in enum_fields}


def _suggest_allowed_values(
    allowed_values: dict[str, list[str]],
) -> Iterator[RuleSuggestion]:
    for name, values in allowed_values.items():
        rule = rules.forbid(f"UNKNOWN_{name.upper()}", ~F.col(name).isin("", *values))
        yield RuleSuggestion(
            "allowed_values", f"{name} is one of {', '.join(values)}", rule
        )


def _sanitize_rule_code(value: str) -> str:
    """Percent-encode a value for use in a rule code, which must not contain semicolons or line breaks."""
    return urllib.parse.quote(value, safe="")


def _suggest_forbidden_combination(
    field_a: str, value_a: str, field_b: str, value_b: str
) -> RuleSuggestion:
    features = _feature_columns()
    code = f"{field_a.upper()}_{_sanitize_rule_code(value_a)}_WITH_{field_b.upper()}_{_sanitize_rule_code(value_b)}"
    rule = rules.forbid(
        code, (features[field_a] == value_a) & (features[field_b] == value_b)
    )
    return RuleSuggestion(
        "forbidden_combination",
        f"{field_a} {value_a} never comes with {field_b} {value_b}",
        rule,
    )


def _suggest_from_absent_combinations(
    feature_counts: DataFrame, shares: dict[str, dict[str, float]], row_count: int
) -> Iterator[RuleSuggestion]:
    frequent = {
        name: F.when(F.col(name).isin(*values), F.col(name))
        for name, values in shares.items()
    }
    field_pairs = list(itertools.combinations(shares, 2))
    pairs = explode_entries(
        "fields",
        {
            f"{a} {b}": {"one": frequent[a], "other": frequent[b]}
            for a, b in field_pairs
        },
    )
    seen = set(map(tuple, feature_counts.select(pairs).distinct().collect()))
    for a, b in field_pairs:
        for value_a, value_b in itertools.product(sorted(shares[a]), sorted(shares[b])):
            if (f"{a} {b}", value_a, value_b) not in seen and shares[a][
                value_a
            ] * shares[b][value_b] * row_count >= _MIN_EXPECTED_ROWS:
                yield _suggest_forbidden_combination(a, value_a, b, value_b)


def _frequent_value_shares(feature_counts: DataFrame) -> dict[str, dict[str, float]]:
    """Return each feature's frequent values and their shares of the rows where that feature is non-empty."""
    names = feature_counts.drop("count").columns
    values = feature_counts.unpivot("count", names, "field", "value").filter(
        F.col("value") != ""
    )
    counts = values.groupBy("field", "value").agg(F.sum("count").alias("rows"))
    totals = values.groupBy("field").agg(F.sum("count").alias("filled"))
    frequent = counts.join(totals, "field").filter(
        F.col("rows") >= _MIN_SUPPORT * F.col("filled")
    )
    shares = {name: {} for name in names}
    for row in frequent.collect():
        shares[row.field][row.value] = row.rows / row.filled
    return shares


def _lift(
    quarantined_violations: Column,
    quarantined_total: Column | int,
    booked_violations: Column,
    booked_total: Column | int,
) -> Column:
    """Divide the quarantined violation rate by the booked rate, which is add-one smoothed to keep the ratio finite."""
    return F.try_divide(quarantined_violations, F.lit(quarantined_total)) / (
        (booked_violations + 1) / (booked_total + 1)
    )


def _count_patterns(feature_counts: DataFrame, count_col: str) -> DataFrame:
    """Count the rows matching each `pattern`, an array of one or two feature-value pairs."""
    items = [
        F.struct(F.lit(name).alias("trait"), F.col(name).alias("value"))
        for name in _feature_columns()
    ]
    patterns = F.array(
        *[
            F.array(*itemset)
            for size in (1, 2)
            for itemset in itertools.combinations(items, size)
        ]
    )
    exploded = feature_counts.select(F.explode(patterns).alias("pattern"), "count")
    non_empty = exploded.filter(F.forall("pattern.value", lambda value: value != ""))
    return non_empty.groupBy("pattern").agg(F.sum("count").alias(count_col))


def _suggest_from_quarantine(
    booked_feature_counts: DataFrame,
    booked_total: int,
    quarantined: DataFrame,
    allowed_values: dict[str, list[str]],
) -> Iterator[RuleSuggestion]:
    """Suggest rules that forbid patterns that are frequent in quarantined rows and rare in booked rows.

    Skip redundant patterns: those excluded by `allowed_values`, and pairs where either value has its own rule.
    """
    features = _feature_columns()
    quarantined_total = quarantined.count()
    quarantined_count = F.col("held")
    booked_count = F.coalesce("booked", F.lit(0))
    feature_counts = quarantined.groupBy(
        *[feature.alias(name) for name, feature in features.items()]
    ).count()
    frequent = _count_patterns(feature_counts, "held").filter(
        quarantined_count
        >= max(_MIN_QUARANTINED_ROWS, _MIN_SUPPORT * quarantined_total)
    )
    joined = frequent.join(
        _count_patterns(booked_feature_counts, "booked"), "pattern", "left"
    )
    is_candidate = (booked_count <= _MAX_VIOLATION_RATE * booked_total) & (
        _lift(quarantined_count, quarantined_total, booked_count, booked_total)
        >= _MIN_LIFT
    )
    candidates = {
        tuple(map(tuple, row.pattern)) for row in joined.filter(is_candidate).collect()
    }
    for pattern in sorted(candidates):
        if any(
            value not in allowed_values.get(name, [value]) for name, value in pattern
        ):
            continue
        if len(pattern) == 1:
            [(name, value)] = pattern
            rule = rules.forbid(
                f"{name.upper()}_IS_{_sanitize_rule_code(value)}",
                features[name] == value,
            )
            yield RuleSuggestion("forbidden_value", f"{name} is never {value!r}", rule)
        elif not any((item,) in candidates for item in pattern):
            yield _suggest_forbidden_combination(*pattern[0], *pattern[1])


def suggest_rules(booked: DataFrame, quarantined: DataFrame) -> list[RuleSuggestion]:
    """Mine candidate rules from both tables. Only frequent values and power-of-ten amount buckets are collected."""
    features = _feature_columns()
    counts = {"rows": F.count("*")} | {
        f"missing_{name}": F.count_if(is_missing(F.col(name))) for name in FIELDS
    }
    keys = [
        *[feature.alias(name) for name, feature in features.items()],
        _amount_bound().alias("amount_limit"),
    ]
    summary = store(
        booked.groupBy(*keys).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
    )

    bucket_stats = (
        summary.groupBy("amount_limit")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .collect()
    )
    row_count = sum(row.rows for row in bucket_stats)
    feature_counts = summary.select(*features, F.col("rows").alias("count"))
    shares = _frequent_value_shares(feature_counts)
    allowed_values = _infer_allowed_values(shares)
    suggestions = [
        *_suggest_required_fields(bucket_stats, row_count),
        *_suggest_allowed_values(allowed_values),
        *_suggest_amount_range(bucket_stats),
        *_suggest_from_absent_combinations(feature_counts, shares, row_count),
        *_suggest_from_quarantine(
            feature_counts, row_count, quarantined, allowed_values
        ),
    ]
    return list(
        {suggestion.rule.code: suggestion for suggestion in suggestions}.values()
    )


def evaluate_suggestions(
    suggestions: Sequence[RuleSuggestion],
    booked: DataFrame,
    quarantined: DataFrame,
    feed: DataFrame,
) -> DataFrame:
    """Return one row per candidate rule with its violations per table, `lift`, `rank` by lift, and `advice`.

    `advice` is 'enforce' if the rule meets the lift threshold and would newly reject at most the
    tolerated share of the feed, otherwise 'monitor'. Each table is scanned once for all candidates.
    """

    def count_violations(df: DataFrame, source: Column) -> DataFrame:
        violations = F.array(
            *[F.count_if(suggestion.rule.broken) for suggestion in suggestions]
        )
        return df.groupBy(source.alias("source")).agg(
            F.count("*").alias("rows"), violations.alias("broken")
        )

    feed_source = F.when(F.col(REASON) == "", "clean feed").otherwise("rejected feed")
    source_counts = (
        count_violations(booked, F.lit("booked"))
        .unionByName(count_violations(quarantined, F.lit("quarantined")))
        .unionByName(count_violations(gate.tag_feed(feed), feed_source))
    )
    candidates = {
        suggestion.rule.code: {
            "rule_kind": F.lit(suggestion.kind),
            "description": F.lit(suggestion.description),
            "violations": F.get("broken", index),
        }
        for index, suggestion in enumerate(suggestions)
    }

    def sum_for_sources(column: str, *sources: str) -> Column:
        return F.sum(F.when(F.col("source").isin(*sources), F.col(column)).otherwise(0))

    metrics = []
    sources_by_table = {
        "booked": ["booked"],
        "quarantined": ["quarantined"],
        "feed": ["clean feed", "rejected feed"],
    }
    for table, sources in sources_by_table.items():
        metrics.append(
            sum_for_sources("violations", *sources).alias(f"{table}_violations")
        )
        metrics.append(
            F.try_divide(
                sum_for_sources("violations", *sources),
                sum_for_sources("rows", *sources),
            ).alias(f"{table}_rate")
        )
    newly_rejected = sum_for_sources("violations", "clean feed")
    within_tolerance = newly_rejected <= _MAX_VIOLATION_RATE * sum_for_sources(
        "rows", *sources_by_table["feed"]
    )
    lift = _lift(
        *[
            sum_for_sources(column, table)
            for table in ("quarantined", "booked")
            for column in ("violations", "rows")
        ]
    )
    advice = F.when(within_tolerance & (lift >= _MIN_LIFT), "enforce").otherwise(
        "monitor"
    )
    return (
        source_counts.select("source", "rows", explode_entries("rule_code", candidates))
        .groupBy("rule_code", "rule_kind", "description")
        .agg(
            *metrics,
            newly_rejected.alias("newly_rejected"),
            lift.alias("lift"),
            advice.alias("advice"),
        )
        .withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("lift"), "rule_code"))
        )
    )
