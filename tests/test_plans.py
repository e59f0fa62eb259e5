"""Test batch job outputs, crash recovery and idempotency. All input files are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    HEADER,
    NOON,
    booked,
    collect_column,
    csv_line,
    feed,
    pairs,
    quarantined,
)
from txnlake.models import facts
from txnlake.models.dictionary import build_data_dictionary
from txnlake.operators.assertions import ChecksFailedError
from txnlake.plans import etl, lean_analysis, model_build, report_pack
from txnlake.plans.books import TransactionStore
from txnlake.plans.dated_store import DatePartitionedStore
from txnlake.plans.incremental_facts import IncrementalFacts
from txnlake.plans.staged import StagedRun, StageNotReadyError
from txnlake.quality.conformance import UnparseableValueError
from txnlake.schema import CLEAN_TABLE, FIELDS, MALFORMED_TABLE, REJECTED_TABLE
from txnlake.sources import archive, text_files
from txnlake.sources.batch_table import BatchTable
from txnlake.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def inject_write_failure(monkeypatch, folder: str):
    """Make every write to the batch table in `folder` fail."""
    for method_name in ("write", "replace"):
        original = getattr(BatchTable, method_name)

        def write_or_fail(table, batch, df, original=original):
            if table.path.endswith(folder):
                raise SimulatedCrash
            original(table, batch, df)

        monkeypatch.setattr(BatchTable, method_name, write_or_fail)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    lines = [
        csv_line("a", amount="15000"),
        csv_line("b", channel=" online "),
        csv_line("c", account_id="NULL"),
    ]
    (folder / "1.csv").write_text("\n".join([HEADER, *lines]))
    (folder / "2.csv").write_text(
        "\n".join([HEADER, csv_line("a", amount="1"), csv_line("d", amount="1.005")])
    )
    return folder


REASONS = {
    "a": "DUPLICATE_TRANSACTION_ID;",
    "b": "INVALID_CHANNEL;",
    "c": "MISSING_ACCOUNT_ID;",
}


def test_etl_accounts_for_every_record_and_is_idempotent(spark, inbox, warehouse):
    (inbox / "3.csv").write_text(f"{HEADER}\n{csv_line('e')},surplus\n")
    for _ in range(2):
        report = etl.run(str(inbox), warehouse)
        assert (report.total_records, report.passed_records, report.failed_records) == (
            5,
            2,
            3,
        )
        assert pairs(
            warehouse.table(CLEAN_TABLE), "transaction_id", "is_high_value"
        ) == {"a": True, "d": False}
        rejected_df = warehouse.table(REJECTED_TABLE)
        assert pairs(rejected_df, "transaction_id", "reject_reason") == REASONS
        exported_df = text_files.read_csv(
            spark, warehouse.path_of(etl.QUARANTINE_FOLDER), rejected_df.schema
        )
        assert_same_rows(collect_tuples(exported_df), collect_tuples(rejected_df))
        assert collect_column(warehouse.table(MALFORMED_TABLE), "line_text") == [
            f"{csv_line('e')},surplus"
        ]

    totals = pairs(
        report_pack.refresh_reports(warehouse), "report_name", "control_total"
    )
    assert (
        totals["daily_kpis"]
        == totals["mom_growth"]
        == totals["weekend_comparison"]
        == Decimal("15001.01")
    )
    assert warehouse.table("load_health").first().pass_rate_pct == 40


def test_strict_mode_fails_before_writing_tables(inbox, warehouse):
    etl.run(str(inbox), warehouse, strict=True)
    (inbox / "3.csv").write_text(
        f"{HEADER}\n{csv_line('e', transaction_timestamp='soon')}\n"
    )
    with pytest.raises(UnparseableValueError, match="transaction_timestamp 'soon'"):
        etl.run(str(inbox), warehouse, strict=True)
    assert collect_column(warehouse.table(CLEAN_TABLE), "transaction_id") == ["a", "d"]


def test_empty_or_invalid_feed_leaves_tables_unchanged(inbox, tmp_path, warehouse):
    etl.run(str(inbox), warehouse, guard=etl.LoadGuard(max_failure_rate=0.6))
    (tmp_path / "nothing").mkdir()
    (tmp_path / "nothing" / "_SUCCESS").touch()
    for load in (etl.run, model_build.load):
        with pytest.raises(ChecksFailedError, match="delivery_present"):
            load(str(tmp_path / "nothing"), warehouse)
    (inbox / "3.csv").write_text("\n".join([HEADER, *[csv_line("e")] * 3]))
    with pytest.raises(ChecksFailedError, match="failure_rate"):
        etl.run(str(inbox), warehouse, guard=etl.LoadGuard(max_failure_rate=0.6))
    assert collect_column(warehouse.table(CLEAN_TABLE), "transaction_id") == ["a", "d"]


def staged_load(folder: str, warehouse: Warehouse) -> None:
    StagedRun(folder, f"{folder}-work", warehouse).resume()


@pytest.mark.parametrize("load", [etl.run, model_build.load, staged_load])
def test_failed_run_preserves_malformed_lines_from_last_successful_run(
    inbox, tmp_path, warehouse, load
):
    (inbox / "3.csv").write_text(f'{HEADER}\nfirst"run\n')
    load(str(inbox), warehouse)
    (tmp_path / "ruined").mkdir()
    (tmp_path / "ruined" / "1.csv").write_text(f'{HEADER}\nsecond"run\n')
    with pytest.raises(ChecksFailedError, match="delivery_present"):
        load(str(tmp_path / "ruined"), warehouse)
    assert pairs(warehouse.table(MALFORMED_TABLE), "line_no", "line_text") == {
        2: 'first"run'
    }


@pytest.mark.parametrize("blocked", [f"{MALFORMED_TABLE}/a", etl.QUARANTINE_FOLDER])
def test_no_table_is_loaded_if_side_output_path_has_unrelated_files(
    spark, inbox, tmp_path, warehouse, blocked
):
    (tmp_path / "warehouse" / blocked).mkdir(parents=True)
    (tmp_path / "warehouse" / blocked / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        etl.run(str(inbox), warehouse)
    assert not spark.catalog.tableExists(warehouse.name_of(CLEAN_TABLE))


def test_staged_run_resumes_without_rerunning_completed_stages(
    inbox, tmp_path, warehouse
):
    run = StagedRun(str(inbox), str(tmp_path / "work"), warehouse)
    with pytest.raises(StageNotReadyError):
        run.run_stage("validate")
    assert run.resume(through="validate") == ["extract", "validate"]
    assert run.report().failed_records == 3
    with pytest.raises(StageNotReadyError):
        run.run_stage("load")

    (inbox / "3.csv").write_text(f"{HEADER}\n{csv_line('after the extract')}\n")
    assert StagedRun(str(inbox), str(tmp_path / "work"), warehouse).resume() == [
        "transform",
        "load",
    ]
    assert run.resume() == []
    assert pairs(warehouse.table(CLEAN_TABLE), "transaction_id", "amount") == {
        "a": 15000,
        "d": 1.005,
    }
    assert (
        pairs(warehouse.table(REJECTED_TABLE), "transaction_id", "reject_reason")
        == REASONS
    )

    run.run_stage("extract")
    assert run.finished() == ["extract"]


def test_total_intermediate_output_is_smaller_than_input(inbox, tmp_path, warehouse):
    input_file = inbox / "3.csv"
    input_file.write_text(
        "\n".join([HEADER, *[csv_line(f"t{n}", amount=f"{n}.25") for n in range(5000)]])
    )
    StagedRun(str(inbox), str(tmp_path / "work"), warehouse).resume()
    assert warehouse.table(CLEAN_TABLE).count() == 5002
    assert (
        0
        < sum(part.stat().st_size for part in (tmp_path / "work").rglob("part-*"))
        < input_file.stat().st_size
    )


def test_failed_model_checks_are_reported_without_dropping_rows(
    spark, inbox, warehouse
):
    (inbox / "3.csv").write_text(
        f"{HEADER}\n{csv_line('e', status='lost', amount='')}\n"
    )
    results = pairs(model_build.run(str(inbox), warehouse), "check_name", "passed")
    assert len(results) == 9
    assert {name for name, passed in results.items() if not passed} == {
        "stg_status_accepted",
        "fct_amount_not_null",
    }
    fact_rows = collect_tuples(warehouse.table(facts.FACT_TABLE))
    model_build.build(warehouse)
    assert_same_rows(collect_tuples(warehouse.table(facts.FACT_TABLE)), fact_rows)
    assert (
        len(fact_rows)
        == spark.sql(f"SELECT * FROM {warehouse.name_of(facts.STAGING_VIEW)}").count()
        == 5
    )


def test_published_models_are_visible_across_sessions_and_view_reflects_reload(
    spark, inbox, tmp_path, warehouse
):
    other_warehouse = Warehouse(spark, str(tmp_path / "neighbour"))
    for target in (warehouse, other_warehouse):
        model_build.load_feed(feed(spark, {}), target)
    model_build.build(warehouse)
    (inbox / "3.csv").write_text(
        f"{HEADER}\r\nshort,ACC1\r\n{csv_line('e')},surplus\r\n", newline=""
    )
    model_build.load(str(inbox), warehouse)
    assert other_warehouse.table(facts.STAGING_VIEW).count() == 1

    reopened = Warehouse(spark.newSession(), warehouse.root.path, "a_new_catalog")
    for namespace in (warehouse.namespace, reopened.namespace):
        entries = collect_tuples(build_data_dictionary(spark.newSession(), namespace))
        assert len(entries) == 24 and all(entry[-1] for entry in entries)
        assert sorted(entry[:-1] for entry in entries if entry[1] == "amount") == [
            ("fct_transactions", "amount", "table", "double", 1, 0),
            ("raw_transactions", "amount", "table", "string", 6, 1),
            ("stg_transactions", "amount", "view", "double", 5, 1),
        ]


def test_lean_analysis_overwrites_previous_results(spark, inbox, tmp_path):
    for _ in range(2):
        analysis = lean_analysis.run(spark, str(inbox), str(tmp_path / "out"))
    assert list(analysis.funnel.values()) == [5, 4, 4, 1, 0, 80]
    assert collect_column(analysis.clean_rows, "transaction_id") == ["a", "b", "c", "d"]
    assert analysis.clean_rows.columns == ["arrival_seq", *FIELDS]
    assert analysis.channel_summary.first() == (
        "MOBILE",
        3,
        Decimal("15043.51"),
        Decimal("5014.50"),
    )
    assert pairs(analysis.top_accounts, "account_id", "rank") == {
        "ACC100001": 1,
        "NULL": 2,
    }


def test_merge_feed_is_crash_safe_and_idempotent(spark, tmp_path, monkeypatch):
    store = TransactionStore(spark, str(tmp_path))
    store.start_from(booked(spark, {}, {}, {}))
    updates_df = feed(
        spark,
        {"transaction_id": "b1", "status": "FAILED"},
        {"transaction_id": "b1", "status": "REVERSED"},
        {
            "transaction_id": "b2",
            "status": "FAILED",
            "transaction_timestamp": "2025-01-01",
        },
        {"transaction_id": "b3"},
        {"transaction_id": "new"},
        {"transaction_id": "undated", "transaction_timestamp": "soon"},
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "quarantine")
        store.merge_feed(updates_df)
    assert collect_column(store.transactions(), "status") == ["COMPLETED"] * 3

    for _ in range(2):
        store.merge_feed(updates_df)
        actions = pairs(store.transactions(), "transaction_id", "merge_action")
        assert actions == {
            "b1": "updated",
            "b2": "unchanged",
            "b3": "unchanged",
            "new": "inserted",
        }
        assert (
            pairs(store.transactions(), "transaction_id", "status")["b1"] == "REVERSED"
        )
        assert pairs(store.quarantined(), "transaction_id", "reject_reason") == {
            "undated": "INVALID_TIMESTAMP;"
        }


def test_quarantine_preserves_raw_amounts_and_distinct_rows_with_same_arrival_seq(
    spark, tmp_path
):
    store = TransactionStore(spark, str(tmp_path))
    store.merge_feed(feed(spark, {"transaction_type": "DEPOSIT", "amount": "-0.004"}))
    store.merge_feed(feed(spark, {"status": "LOST", "amount": "12,50"}))
    assert pairs(store.quarantined(), "amount_text", "amount") == {
        "-0.004": 0,
        "12,50": None,
    }


def test_quarantine_replay_releases_one_row_per_id_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    repairable = {"transaction_id": "q", "channel": "\tonline "}
    store = TransactionStore(spark, str(tmp_path))
    quarantine_df = quarantined(
        spark, repairable, repairable, {"channel": "FAX"}, {"transaction_id": "b1"}
    )
    store.start_from(booked(spark, {}), quarantine_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "quarantine")
        store.replay_quarantine()

    for expected_released in ({"q": "ONLINE"}, {}):
        assert (
            pairs(store.replay_quarantine(), "transaction_id", "channel")
            == expected_released
        )
        assert collect_column(store.transactions(), "transaction_id") == ["b1", "q"]
        assert collect_column(store.quarantined(), "transaction_id") == [
            "b1",
            "q",
            "q3",
        ]


def test_backfill_is_append_only_and_idempotent(spark, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    store = DatePartitionedStore(spark, str(tmp_path))
    store.start_from(
        booked(spark, {}, {"transaction_timestamp": NOON - dt.timedelta(days=1)})
    )
    before = get_file_mtimes()
    late_df = feed(
        spark,
        {},
        {"transaction_timestamp": "2020-02-29"},
        {"transaction_id": "b2"},
        {"status": "LOST"},
    )
    store.backfill(late_df)
    after = get_file_mtimes()
    assert before.items() <= after.items()
    modified_dirs = {
        path.relative_to(tmp_path).parts[0] for path in after.keys() - before
    }
    assert modified_dirs == {
        "_txnlake",
        "transaction_date=2026-01-05",
        "transaction_date=2020-02-29",
    }
    store.backfill(late_df)
    assert get_file_mtimes() == after
    assert collect_column(store.read(), "transaction_id") == ["b1", "b2", "t1", "t2"]


def test_backfill_crash_before_id_index_write_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    store = DatePartitionedStore(spark, str(tmp_path))
    store.start_from(booked(spark, {}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "ids")
        store.backfill(feed(spark, {}))
    store.backfill(feed(spark, {}, {}))
    assert collect_column(store.read(), "transaction_id") == ["b1", "t1", "t2"]


def test_reading_merged_store_does_not_shuffle_base_table(spark_at_scale, tmp_path):
    store = TransactionStore(spark_at_scale, str(tmp_path))
    store.start_from(booked(spark_at_scale, {}, {}))
    store.merge_feed(feed(spark_at_scale, {}))
    plan = store.transactions()._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan[: plan.index("FileScan parquet")]
        and "Bucketed: true" in plan
    )


def test_second_same_day_delivery_is_merged_and_redelivery_is_reported(spark, tmp_path):
    fact_table = IncrementalFacts(spark, str(tmp_path))
    first_df = feed(spark, {})
    second_df = feed(spark, {}, first=2)
    assert [
        fact_table.merge(delivery_df)
        for delivery_df in (first_df, second_df, second_df)
    ] == [0, 0, 1]
    assert pairs(fact_table.read(), "transaction_id", "copies") == {"t1": 1, "t2": 1}


def test_out_of_order_merges_match_full_rebuild(
    spark, tmp_path, awkward_archive, monkeypatch
):
    feed_df = archive.feed(spark, awkward_archive)
    feed_dates = collect_column(feed_df.select("feed_date").distinct(), "feed_date")
    fact_table = IncrementalFacts(spark, str(tmp_path))
    fact_table.merge(feed_df.filter(feed_df.feed_date.isin(feed_dates[5:])))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "facts")
        fact_table.merge(feed_df)
    for batch_dates in (feed_dates[:2], feed_dates[:2], feed_dates[1:6]):
        fact_table.merge(feed_df.filter(feed_df.feed_date.isin(batch_dates)))

    assert_same_rows(
        collect_tuples(fact_table.read().drop("copies")),
        collect_tuples(facts.build_staging(feed_df).filter(facts.is_reportable())),
    )
    counts_by_id = pairs(
        facts.standardise_feed(feed_df).groupBy("transaction_id").count(),
        "transaction_id",
        "count",
    )
    assert (
        pairs(fact_table.read(), "transaction_id", "copies").items()
        <= counts_by_id.items()
    )
