"""End-to-end tests that run sequences of CLI commands on a synthetic feed."""

from pathlib import Path

import pytest

from tests.rows import HEADER, booked, collect_column, csv_line
from txnlake.catalog import all_queries
from txnlake.cli import main
from txnlake.plans.books import TransactionStore
from txnlake.plans.daily_loads import CLEAN, DailyWarehouse
from txnlake.plans.incremental_facts import IncrementalFacts
from txnlake.schema import CLEAN_TABLE
from txnlake.sources.warehouse import Warehouse


def run(*args) -> int:
    return main(list(map(str, args)))


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    assert run("generate", inbox_dir, "--rows", 1000, "--last-day", "2026-01-03") == 0
    return inbox_dir


def test_full_build_and_incremental_merge_have_same_fact_count(spark, inbox, tmp_path):
    assert run("--namespace", "marts", "models", inbox, tmp_path / "built") == 0
    assert run("--namespace", "marts", "dictionary", tmp_path / "built") == 0
    assert run("merge-facts", inbox, tmp_path / "merged") == 0
    merged_df = IncrementalFacts(spark, str(tmp_path / "merged")).read()
    assert merged_df.count() == spark.table("marts.fct_transactions").count()


def test_merge_and_replay_add_rows_to_transaction_store(
    spark, inbox, tmp_path, small_archive
):
    assert (
        run(
            "books",
            tmp_path,
            "--start-from",
            small_archive,
            "--merge",
            inbox,
            "--replay",
        )
        == 0
    )
    actions = (
        TransactionStore(spark, str(tmp_path))
        .transactions()
        .select("merge_action")
        .distinct()
        .collect()
    )
    assert sorted(actions) == [("inserted",), ("released",), ("unchanged",)]


def test_scheduled_run_fails_before_load_when_failure_rate_exceeded(
    spark, inbox, tmp_path
):
    assert (
        run(
            "stage",
            "resume",
            inbox,
            tmp_path / "work",
            tmp_path / "staged",
            "--max-failure-rate",
            0.01,
        )
        == 1
    )
    assert not spark.catalog.tableExists(
        Warehouse(spark, str(tmp_path / "staged")).name_of(CLEAN_TABLE)
    )


def test_daily_loads_accept_files_with_only_transaction_fields(spark, tmp_path):
    for day, ids in {"2026-01-01": "ab", "2026-01-02": "bcd"}.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "feed.csv").write_text(
            "\r\n".join([HEADER, *map(csv_line, ids)]), newline=""
        )
        assert (
            run(
                "daily",
                tmp_path / day,
                tmp_path / "daily",
                "--day",
                day,
                "--max-failure-rate",
                0.5,
            )
            == 0
        )
        assert run("merge-facts", tmp_path / day, tmp_path / "facts") == 0
    assert run("books", tmp_path / "books", "--merge", tmp_path / "2026-01-02") == 0
    assert run("withdraw", tmp_path / "daily", "2026-01-01") == 0
    assert collect_column(
        DailyWarehouse(spark, str(tmp_path / "daily")).tables.read(CLEAN),
        "transaction_id",
    ) == list("bcd")
    assert collect_column(
        IncrementalFacts(spark, str(tmp_path / "facts")).read(), "copies", "arrival_seq"
    ) == [1, 2, 1, 1]
    assert TransactionStore(spark, str(tmp_path / "books")).transactions().count() == 3


def test_compaction_prints_superseded_directories(spark, tmp_path, capsys):
    booked(spark, {}).write.parquet(str(tmp_path / "rows"))
    assert run("compact", tmp_path / "monthly", "--append", tmp_path / "rows") == 0
    assert capsys.readouterr().out.strip().endswith("part=2026-01-01")


def test_audit_fails_on_redelivered_file(spark, tmp_path, caplog):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for filename, exit_code in {"monday.csv": 0, "tuesday.csv": 1}.items():
        (inbox_dir / filename).write_text(f"{HEADER}\n{csv_line('a')}\n")
        assert run("audit", inbox_dir, tmp_path / "audit") == exit_code
    assert "failed checks: redelivered_files (1)" in caplog.text
    assert spark.read.parquet(str(tmp_path / "audit" / "files")).count() == 2


def test_every_query_is_listed_and_documented(capsys):
    assert run("queries") == 0
    listed_queries = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_queries == [name for name in all_queries() if f"`{name}`" in readme]


def test_results_are_printed_and_failed_checks_set_exit_code(
    spark, inbox, tmp_path, medium_archive, capsys
):
    assert run("analyse", inbox, tmp_path / "analysis") == 0
    assert "MOBILE" in capsys.readouterr().out
    assert (
        run(
            "query",
            "assertion_suite",
            medium_archive,
            "--output",
            tmp_path / "verdicts",
        )
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 9
