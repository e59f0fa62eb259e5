"""Evaluate the ML models against simple baselines on held-out data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect, collect_tuples
from tests.rows import NOON, booked, feed, pairs, quarantined
from txnlake.learning import anomalies, failure_risk, forecast, queries, rule_mining
from txnlake.operators import rules
from txnlake.quality import gate
from txnlake.schema import CHANNELS
from txnlake.sources import archive

ARCHIVES = ["medium_archive", "large_archive"]


@pytest.mark.parametrize("name", [*ARCHIVES, "awkward_archive"])
def test_segments_converge_with_lower_inertia_than_amount_quartiles(
    spark, request, name
):
    data_dir = request.getfixturevalue(name)
    channel_shares = ", ".join(
        f"avg((channel = '{channel}')::INT)" for channel in CHANNELS
    )
    sql = f"""SELECT account_id, {channel_shares}, avg((isodow(transaction_timestamp) > 5)::INT),
                  log10(1 + coalesce(avg(abs(amount)), 0)) AS log_size
              FROM booked_transactions GROUP BY 1 ORDER BY log_size, account_id"""
    accounts = connect(data_dir).sql(sql).fetchall()
    features = np.array([row[1:] for row in accounts])
    by_account = (
        queries.account_segments(spark, data_dir).toPandas().set_index("account_id")
    )
    result = by_account.loc[[row[0] for row in accounts]]

    assert set(result.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(features)), result.segment]
    )
    assert np.mean(distances.argmin(axis=1) != result.segment) <= 0.02
    baseline_inertia = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(features, 4)
    )
    assert (result.distance**2).sum() <= baseline_inertia


def log_loss(probabilities, labels):
    probabilities = np.array(probabilities)
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("name", ARCHIVES)
def test_failure_risk_beats_channel_rate_baseline_on_holdout(spark, request, name):
    data_dir = request.getfixturevalue(name)
    sql = """WITH settled AS (
                 SELECT *, status = 'FAILED' AS failed, transaction_timestamp < '2025-10-01' AS known
                 FROM booked_transactions WHERE status <> 'PENDING')
             SELECT transaction_id, failed,
                 (count(*) FILTER (known AND failed) OVER same + 1) / (count(*) FILTER (known) OVER same + 2)
             FROM settled WINDOW same AS (PARTITION BY channel) QUALIFY NOT known"""
    ids, labels, baseline = zip(*connect(data_dir).sql(sql).fetchall())
    scored_df = queries.failure_risk_model(spark, data_dir)
    risks = pairs(scored_df, "transaction_id", "failure_probability")
    assert pairs(scored_df.dropna(), "transaction_id", "failed") == dict(
        zip(ids, labels)
    )
    assert all(0 < risk < 1 for risk in risks.values())
    assert log_loss([risks[txn_id] for txn_id in ids], labels) < 0.98 * log_loss(
        baseline, labels
    )


def test_saved_risk_model_scores_unseen_and_missing_values(spark, tmp_path):
    train_df = booked(
        spark, *[{"status": "FAILED", "amount": "9000"}] * 20, *[{"amount": "9"}] * 20
    )
    failure_risk.train(train_df).save(str(tmp_path))
    unseen = {"channel": "FAX", "transaction_type": None, "amount": None}
    test_df = booked(spark, {"amount": "9000"}, unseen, {"amount": "9"})
    scored_df = failure_risk.FailureModel.load(spark, str(tmp_path)).score(test_df)
    risks = pairs(scored_df, "transaction_id", "failure_probability")
    assert 1 > risks["b1"] > risks["b2"] > risks["b3"] > 0


@pytest.mark.parametrize("name", ARCHIVES)
@pytest.mark.parametrize("cutoff", [dt.date(2025, 3, 12), dt.date(2025, 12, 1)])
def test_forecast_beats_seasonal_naive_baseline(spark, request, name, cutoff):
    data_dir = request.getfixturevalue(name)
    sql = "SELECT (channel, transaction_timestamp::DATE), count(*) FROM booked_transactions GROUP BY 1"
    counts = dict(connect(data_dir).sql(sql).fetchall())
    forecast_rows = collect_tuples(
        queries.daily_volume_forecast(spark, data_dir, cutoff)
    )
    assert len(forecast_rows) == 28 * len(CHANNELS)
    errors, naive_errors = [], []
    for channel, day, predicted, actual in forecast_rows:
        assert actual == counts.get((channel, day), 0)
        errors.append(predicted - actual)
        naive_errors.append(
            counts.get((channel, cutoff + dt.timedelta((day - cutoff).days % 7 - 7)), 0)
            - actual
        )
    assert np.linalg.norm(errors) < np.linalg.norm(naive_errors)


def test_forecast_does_not_leak_future_data(spark, small_archive):
    booked_df = archive.booked(spark, small_archive)
    cutoff = dt.date(2025, 12, 1)
    train_only_df = forecast.forecast_daily_volume(
        failure_risk.split_by_date(booked_df, cutoff)[0], cutoff
    )
    full_df = forecast.forecast_daily_volume(booked_df, cutoff)
    assert_same_rows(
        collect_tuples(train_only_df.drop("actual_count")),
        collect_tuples(full_df.drop("actual_count")),
    )


def test_forecast_uses_oldest_day_of_partial_week(spark):
    def forecast_total(oldest_day_count):
        ages = [*range(1, 400), *[400] * oldest_day_count]
        history_df = booked(
            spark,
            *[{"transaction_timestamp": NOON - dt.timedelta(age)} for age in ages],
        )
        return (
            forecast.forecast_daily_volume(history_df, NOON.date())
            .agg(F.sum("forecast_count"))
            .first()[0]
        )

    assert forecast_total(200) < forecast_total(1) == pytest.approx(28, rel=0.01)


def test_anomaly_score_depends_on_account_profile(spark):
    def make_history(account_id, amount, channel, hour):
        base_row = {
            "account_id": account_id,
            "channel": channel,
            "transaction_timestamp": NOON.replace(hour=hour),
        }
        return [base_row | {"amount": str(amount + n % 7)} for n in range(400)]

    history_df = booked(
        spark,
        *make_history("modest", 40, "MOBILE", 12),
        *make_history("grand", 9000, "BRANCH", 2),
    )
    profiles = anomalies.build_account_profiles(history_df)
    night = {"transaction_timestamp": "2026-01-05T02:00:00"}
    feed_df = feed(
        spark,
        {"account_id": "modest"},
        {"account_id": "modest", "amount": "9000"},
        {"account_id": "modest", "channel": "BRANCH"},
        {"account_id": "modest"} | night,
        {"account_id": "grand", "amount": "9000", "channel": "BRANCH"} | night,
        {
            "account_id": None,
            "amount": "oops",
            "channel": None,
            "transaction_timestamp": None,
        },
    )
    normal, high_amount, new_channel, off_hours, normal_high, all_null = (
        anomalies.score(feed_df, profiles).orderBy("arrival_seq").collect()
    )
    assert [
        row.main_reason for row in (high_amount, new_channel, off_hours, all_null)
    ] == ["amount", "channel", "hour", None]
    assert (
        max(normal.anomaly_score, normal_high.anomaly_score, all_null.anomaly_score)
        < 0.1
    )
    assert (
        high_amount.is_unusual
        and min(new_channel.anomaly_score, off_hours.anomaly_score) > 4
    )


def test_inflated_amounts_get_higher_anomaly_scores(spark, medium_archive):
    is_inflated = F.xxhash64("arrival_seq") % 50 == 0
    amount = F.when(
        is_inflated, (F.col("amount").try_cast("double") * 1000).cast("string")
    ).otherwise(F.col("amount"))
    feed_df = archive.feed(spark, medium_archive).withColumn("amount", amount)
    scored_df = anomalies.score(
        feed_df, anomalies.build_account_profiles(archive.booked(spark, medium_archive))
    )
    result = scored_df.select(
        is_inflated.alias("inflated"), "anomaly_score", "is_unusual"
    ).toPandas()
    assert len(result) == feed_df.count()
    assert result.anomaly_score.rank(pct=True)[result.inflated].mean() > 0.9
    assert result.is_unusual[~result.inflated].mean() < 0.02


def test_suggested_rules_reproduce_existing_rules_and_run_in_quality_gate(
    spark, medium_archive
):
    history_df = archive.booked(spark, medium_archive)
    feed_df = archive.feed(spark, medium_archive)
    quarantine_df = archive.quarantined(spark, medium_archive)
    suggestions = {
        suggestion.description: suggestion
        for suggestion in rule_mining.suggest_rules(history_df, quarantine_df)
    }
    assert "account_id is filled" in suggestions
    assert "channel is one of ATM, BRANCH, MOBILE, ONLINE, POS" in suggestions
    assert "transaction_type DEPOSIT never comes with amount negative" in suggestions

    metrics = {
        row.description: row
        for row in queries.suggest_quality_rules(spark, medium_archive).collect()
    }
    assert metrics.keys() == suggestions.keys()
    assert (
        metrics["account_id is filled"].newly_rejected
        == 0
        < metrics["account_id is filled"].quarantined_violations
    )
    strict_df = gate.tag_feed(feed_df, [suggestions["currency is one of EUR"].rule])
    newly_rejected = (
        rules.rejected(strict_df).count()
        - rules.rejected(gate.tag_feed(feed_df)).count()
    )
    assert metrics["currency is one of EUR"].newly_rejected == newly_rejected > 0


def test_quarantine_only_pattern_is_recommended_for_enforcement(spark):
    history_df = booked(
        spark,
        *[{}] * 200,
        *[{"currency": "CHF"}, {"channel": "ATM"}] * 10,
        *[{"status": "a;b"}] * 2,
    )
    bad_pair = {"currency": "CHF", "channel": "ATM"}
    bad_value = {"status": "a;b"}
    unknown_channel = {"channel": "FAX"}
    quarantine_df = quarantined(
        spark, *[bad_pair] * 6, *[bad_value, unknown_channel] * 4
    )
    baseline_codes = {
        suggestion.rule.code
        for suggestion in rule_mining.suggest_rules(
            history_df, quarantined(spark, *[{}] * 10)
        )
    }
    evaluation_df = rule_mining.evaluate_suggestions(
        rule_mining.suggest_rules(history_df, quarantine_df),
        history_df,
        quarantine_df,
        feed(spark, {}),
    ).orderBy("rank")
    new_rules = [
        (row.rule_code, row.advice)
        for row in evaluation_df.collect()
        if row.rule_code not in baseline_codes
    ]
    assert new_rules == [
        ("CHANNEL_ATM_WITH_CURRENCY_CHF", "enforce"),
        ("STATUS_IS_a%3Bb", "enforce"),
    ]
    assert (
        pairs(evaluation_df, "rule_code", "advice")["REQUIRE_ACCOUNT_ID"] == "monitor"
    )
