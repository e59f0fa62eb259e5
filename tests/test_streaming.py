"""Tests for the streaming jobs across restarts, crashes and duplicate deliveries."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import HEADER, NOON, booked, collect_column, csv_line, feed, pairs
from txnlake.schema import BOOKED_SCHEMA, FEED_SCHEMA
from txnlake.session import SHUFFLE_PARTITIONS
from txnlake.sources.parquet import stream_parquet
from txnlake.streaming.bursts import AccountBursts
from txnlake.streaming.channel_windows import ChannelWindows
from txnlake.streaming.gated import (
    DailyKpis,
    FeedIngest,
    HighValueAlerts,
    QualityMonitor,
)
from txnlake.streaming.inbox import Inbox
from txnlake.streaming.settlement import PendingOutcomes


class StreamingJobHarness:
    """Runs a streaming job on test input, creating a new job instance for each run to simulate a restart."""

    def __init__(self, spark, folder, job_type):
        self.spark, self.job_type = spark, job_type
        self.inbox = folder / "inbox"
        self.root = folder / "job"
        self.deliveries = self.rows = 0

    @property
    def job(self):
        return self.job_type(self.spark, str(self.root))

    def run(self):
        schema = BOOKED_SCHEMA if self.job_type is AccountBursts else FEED_SCHEMA
        query = self.job.start(stream_parquet(self.spark, str(self.inbox), schema))
        query.awaitTermination()
        return query

    def drop_in(self, df):
        self.deliveries += 1
        df.coalesce(1).write.parquet(str(self.inbox / str(self.deliveries)))

    def deliver(self, *row_overrides):
        df = feed(self.spark, *row_overrides, first=self.rows + 1)
        self.rows += len(row_overrides)
        self.drop_in(df)
        self.run()
        return df

    def crash_and_resume(self):
        """Simulate a crash between the last batch's write and its checkpoint commit, then replay that batch."""
        commits_dir = self.root / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)
        assert self.run().lastProgress["batchId"] == last_batch_id


@pytest.fixture
def rig(spark, tmp_path):
    return lambda job_type: StreamingJobHarness(spark, tmp_path, job_type)


def at(**offset):
    return {"transaction_timestamp": str(NOON + dt.timedelta(**offset))}


def test_ingest_deduplicates_against_rejected_ids_and_ignores_redelivery(rig):
    harness = rig(FeedIngest)
    first_df = harness.deliver({"status": "LOST"}, {"transaction_id": None}, {})
    harness.deliver({"transaction_id": "t1"}, {"transaction_id": ""}, {})
    harness.crash_and_resume()
    assert (
        sum(progress["numInputRows"] for progress in harness.run().recentProgress) == 0
    )

    duplicated_df = feed(harness.spark, {}, first=7)
    for df in (first_df, duplicated_df, duplicated_df):
        harness.drop_in(df)
    harness.run()
    dup_reason = "DUPLICATE_TRANSACTION_ID;"
    expected = {
        1: "INVALID_STATUS;",
        2: None,
        3: None,
        4: dup_reason,
        5: dup_reason,
        6: None,
        7: None,
    }
    assert pairs(harness.job.outcomes(), "arrival_seq", "reject_reason") == expected
    assert collect_column(harness.job.clean.read(), "day_of_week") == ["Monday"] * 4


def test_raw_csv_files_are_ingested_exactly_once_across_a_crash(spark, tmp_path):
    inbox_dir = tmp_path / "in box"
    inbox_dir.mkdir()
    inbox = Inbox(spark, str(inbox_dir), str(tmp_path / "read"))
    job = FeedIngest(spark, str(tmp_path / "job"))
    (inbox_dir / "b [é+].csv").write_text(
        f"{HEADER}\r\n{csv_line('x')}\r\n\r\nbro\"ken\r\n", newline=""
    )
    (inbox_dir / "a.csv").write_text("status,transaction_id\nNA,y\n")
    assert inbox.run(job.start) == []

    (inbox_dir / "0.csv").write_text(f"{HEADER}\n{csv_line('y')}\n{csv_line('z')}")
    (inbox_dir / "_late.csv").write_text(HEADER)
    inbox.start().awaitTermination()
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "read" / "checkpoint" / "commits" / commit_file).unlink(
            missing_ok=True
        )
    for _ in range(2):
        assert inbox.run(job.start) == ["_late.csv"]
    ingested_df = (
        job.rows()
        .orderBy("arrival_seq")
        .select("file_name", "line_no", "transaction_id", "reject_reason")
    )
    assert ingested_df.collect() == [
        (
            "a.csv",
            2,
            "y",
            "MISSING_ACCOUNT_ID;MISSING_TIMESTAMP;INVALID_STATUS;INVALID_CHANNEL;",
        ),
        ("b [é+].csv", 2, "x", None),
        ("0.csv", 2, "y", "DUPLICATE_TRANSACTION_ID;"),
        ("0.csv", 3, "z", None),
    ]
    assert inbox.malformed.read().collect() == [("b [é+].csv", 4, 'bro"ken')]


def test_duplicate_file_in_same_batch_alerts_once(spark, rig):
    harness = rig(HighValueAlerts)
    for _ in range(2):
        harness.drop_in(feed(spark, {"amount": "20000"}))
    harness.run()
    assert pairs(harness.job.read(), "arrival_seq", "account_alert_no") == {1: 1}


def test_late_row_updates_daily_kpis_exactly_once(rig):
    harness = rig(DailyKpis)
    harness.deliver({"amount": "1.00"}, at(days=1) | {"amount": "oops"})
    harness.deliver({"amount": "2.005"}, {"transaction_id": "t1"})
    harness.crash_and_resume()
    assert harness.job.read().orderBy("transaction_date").collect() == [
        (dt.date(2026, 1, 5), 2, Decimal("3.01"), Decimal("1.51")),
        (dt.date(2026, 1, 6), 1, None, None),
    ]


def test_transaction_id_is_counted_once_with_duplicate_or_out_of_order_deliveries(
    spark, rig
):
    harness = rig(DailyKpis)
    second_df = feed(spark, {"amount": "1"}, {"amount": "20"}, first=5)
    harness.drop_in(second_df)
    harness.run()
    harness.drop_in(second_df)
    harness.deliver(
        {"transaction_id": "t6", "amount": "300"},
        {"amount": "4000"},
        {"transaction_id": "t2"},
    )
    harness.crash_and_resume()
    assert pairs(harness.job.read(), "transaction_count", "total_value") == {3: 4021}


def test_monitor_alerts_when_daily_violation_rate_exceeds_five_percent_across_batches(
    rig,
):
    harness = rig(QualityMonitor)
    harness.deliver({"status": "LOST"}, {"channel": "FAX"}, *[{}] * 8)
    harness.deliver({"status": "LOST"}, *[{}] * 9)
    harness.crash_and_resume()
    assert harness.job.read().filter("is_alert").collect() == [
        (dt.date(2026, 1, 6), "invalid_status", 20, 2, True)
    ]


def test_alert_numbers_continue_across_batches_without_duplicates_on_retry(rig):
    harness = rig(HighValueAlerts)
    high_value = {"amount": "-10000.004"}
    harness.deliver(
        high_value, {"amount": "10000"}, high_value | {"account_id": "other"}
    )
    harness.deliver(high_value | {"transaction_id": "t1"}, high_value, high_value)
    harness.crash_and_resume()
    assert pairs(harness.job.read(), "arrival_seq", "account_alert_no") == {
        1: 1,
        3: 1,
        5: 2,
        6: 3,
    }


def test_row_is_counted_in_four_sliding_windows_or_excluded(rig):
    harness = rig(ChannelWindows)
    harness.deliver(at(minutes=14), at(days=-3), at(days=2), {"channel": "FAX"})
    harness.deliver(at(minutes=15), {"transaction_timestamp": "soon"})
    harness.crash_and_resume()
    expected = {
        NOON + dt.timedelta(minutes=start): n
        for start, n in {-45: 1, -30: 2, -15: 2, 0: 2, 15: 1}.items()
    }
    assert pairs(harness.job.read(), "window_start", "row_count") == expected
    exclusion_reasons = pairs(
        harness.job.set_aside.read(), "arrival_seq", "excluded_as"
    )
    assert exclusion_reasons == {
        2: "too_late",
        3: "future",
        4: "unlisted_channel",
        6: "undated",
    }


def test_outcomes_are_matched_regardless_of_arrival_order(rig):
    def make_event(transaction_id, status, **offset):
        return {"transaction_id": transaction_id, "status": status} | at(**offset)

    harness = rig(PendingOutcomes)
    harness.deliver(
        make_event("outcome first", "FAILED", hours=72),
        make_event("too slow", "PENDING"),
        make_event("backdated", "PENDING", hours=100),
        make_event("backdated", "COMPLETED", hours=101),
        make_event("backdated", "REVERSED", hours=1),
    )
    assert pairs(harness.job.read(), "transaction_id", "outcome") == {
        "too slow": "UNSETTLED",
        "backdated": "COMPLETED",
    }
    harness.deliver(
        make_event("outcome first", "PENDING"),
        make_event("too slow", "COMPLETED", hours=72, microseconds=1),
        make_event("backdated", "PENDING"),
    )
    harness.crash_and_resume()
    outcomes = pairs(harness.job.read(), "transaction_id", "outcome")
    assert outcomes == {
        "outcome first": "FAILED",
        "too slow": "UNSETTLED",
        "backdated": "REVERSED",
    }


def test_late_row_merges_two_sessions(spark, rig):
    harness = rig(AccountBursts)

    def deliver(*minute_offsets):
        timestamps = [NOON + dt.timedelta(minutes=offset) for offset in minute_offsets]
        harness.drop_in(
            booked(
                spark,
                *[{"transaction_timestamp": ts, "amount": "1.00"} for ts in timestamps],
            )
        )
        harness.run()

    deliver(0, 1, 31, 32, 47.001, 10_000)
    assert harness.job.read().isEmpty()
    deliver(16)
    deliver(20)
    harness.crash_and_resume()
    assert harness.job.read().collect() == [
        ("ACC100001", NOON, NOON + dt.timedelta(minutes=32), 6, Decimal("6.00"))
    ]
    assert collect_column(
        harness.job.read(min_transactions=1), "transaction_count"
    ) == [1, 1, 6]


def test_window_state_uses_few_partitions_despite_high_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "500")
    harness = StreamingJobHarness(session, tmp_path, ChannelWindows)
    harness.drop_in(feed(session, {}))
    assert harness.run().lastProgress["stateOperators"][0]["numShufflePartitions"] == 8
    assert session.conf.get(SHUFFLE_PARTITIONS) == "500"


def test_starting_job_does_not_modify_session_config(spark, rig):
    original_conf = spark.conf.getAll
    rig(QualityMonitor).deliver({})
    assert spark.conf.getAll == original_conf
