"""Validate, load and report on bank transaction feeds with Spark.

A command exits with status 1 if it completed but the data failed a check, so a scheduler can alert on that.
"""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.catalog import all_queries
from txnlake.models.dictionary import build_data_dictionary
from txnlake.operators.assertions import ChecksFailedError, require_passed, run_checks
from txnlake.plans import etl, lean_analysis, loads, model_build, report_pack
from txnlake.plans.books import TransactionStore
from txnlake.plans.compaction import MAX_ROWS_PER_FILE, MonthlyStore
from txnlake.plans.daily_loads import DailyWarehouse
from txnlake.plans.dated_store import DatePartitionedStore
from txnlake.plans.incremental_facts import IncrementalFacts
from txnlake.plans.staged import STAGES, StagedRun
from txnlake.quality import files
from txnlake.quality.conformance import UnparseableValueError
from txnlake.quality.report import MAX_FAILURE_RATE
from txnlake.schema import BOOKED_SCHEMA, CLEAN_TABLE, REJECTED_TABLE
from txnlake.scratch import store
from txnlake.session import build_session
from txnlake.sources import archive, deliveries, synthetic, text_files
from txnlake.sources.database import Database
from txnlake.sources.parquet import replace_parquet, stream_parquet
from txnlake.sources.warehouse import Warehouse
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

STREAM_JOBS = {
    "ingest": FeedIngest,
    "daily-kpis": DailyKpis,
    "quality-monitor": QualityMonitor,
    "high-value-alerts": HighValueAlerts,
    "channel-windows": ChannelWindows,
    "pending-outcomes": PendingOutcomes,
    "account-bursts": AccountBursts,
}
_POLL_INTERVAL_SECONDS = 300

log = logging.getLogger(__name__)


def _read_feed(
    spark: SparkSession, args: argparse.Namespace, first_arrival_seq: int = 1
) -> DataFrame:
    """Read the files in `args.feed`, writing malformed lines to a folder under `args.root` that readers skip."""
    malformed_path = f"{args.root}/_txnlake/{deliveries.MALFORMED_FOLDER}/{datetime.datetime.now():%Y%m%d-%H%M%S}"
    return deliveries.read_feed(
        spark, args.feed, malformed_path, args.multi_line, first_arrival_seq
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """write a synthetic feed with typical defects as CSV files"""
    feed_df = synthetic.generate_feed(spark, args.rows, args.last_day, seed=args.seed)
    log.info(
        "wrote %d rows",
        text_files.write_csv(
            synthetic.inject_defects(feed_df, seed=args.seed), args.output
        ),
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """check delivered CSV files for missing columns, malformed lines and redeliveries, before loading them"""
    lines_df = store(deliveries.read_lines(spark, args.feed))
    parsed = deliveries.parse_lines(lines_df)
    parsed.set_malformed_aside(f"{args.output}/{deliveries.MALFORMED_FOLDER}")
    audit_df = replace_parquet(
        files.audit(parsed).join(files.find_redelivered_files(lines_df), "file_name"),
        f"{args.output}/files",
    )
    require_passed(run_checks(audit_df, files.delivery_checks()))


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate delivered CSV files and overwrite the clean and rejected tables"""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    guard = etl.LoadGuard(args.max_failure_rate if args.hold else None)
    report = etl.run(
        args.feed,
        warehouse,
        strict=args.strict,
        guard=guard,
        multi_line=args.multi_line,
    )
    if report.failure_rate > args.max_failure_rate:
        raise ChecksFailedError({"failure_rate": report.failed_records})


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one stage of the daily pipeline, or resume all unfinished stages"""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    staged_run = StagedRun(
        args.feed,
        args.work,
        warehouse,
        etl.LoadGuard(args.max_failure_rate),
        args.multi_line,
    )
    if args.stage == "resume":
        staged_run.resume()
    else:
        staged_run.run_stage(args.stage)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the deliveries since the last run into the daily warehouse, holding back those that fail validation"""
    warehouse = DailyWarehouse(spark, args.root)
    feed_df = _read_feed(spark, args, warehouse.next_arrival())
    warehouse.load(
        feed_df.withColumn("feed_date", F.lit(args.day)) if args.day else feed_df,
        args.max_failure_rate,
        args.day,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """remove the given days' deliveries from the daily warehouse, and release the rows rejected as their duplicates"""
    DailyWarehouse(spark, args.root).withdraw(args.days)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """compact the small files in the monthly store, and print the folders that are no longer needed"""
    monthly_store = MonthlyStore(spark, args.root)
    if args.append:
        monthly_store.append(spark.read.parquet(args.append))
    monthly_store.compact(args.file_rows)
    print(*monthly_store.tables.unused_folders(), sep="\n")


def _models(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the feed as a table, build the staging and fact models, and check them"""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    if args.only is None:
        require_passed(
            model_build.run(args.feed, warehouse, multi_line=args.multi_line)
        )
    elif args.only == "load":
        model_build.load(args.feed, warehouse, multi_line=args.multi_line)
    elif args.only == "build":
        model_build.build(warehouse)
    else:
        require_passed(model_build.check(warehouse))


def _dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """show the types, counts and descriptions of the relations that the models publish"""
    build_data_dictionary(
        spark, Warehouse(spark, args.warehouse, args.namespace).namespace
    ).show(100, truncate=False)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """apply lightweight cleaning to a feed, summarise it by channel and rank its accounts"""
    analysis = lean_analysis.run(spark, args.feed, args.output)
    analysis.channel_summary.show()
    analysis.top_accounts.show()


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """refresh the seven dashboard reports"""
    report_pack.refresh_reports(Warehouse(spark, args.warehouse, args.namespace)).show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """overwrite both warehouse tables in the database at TXNLAKE_JDBC_URL"""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    loads.load_database(
        warehouse.table(CLEAN_TABLE),
        warehouse.table(REJECTED_TABLE),
        Database.from_environment(spark),
    )


def _books(spark: SparkSession, args: argparse.Namespace) -> None:
    """initialise the transaction store from an archive, merge a feed into it, or replay its quarantined rows"""
    transaction_store = TransactionStore(spark, args.root)
    if args.start_from:
        transaction_store.start_from(
            archive.booked(spark, args.start_from),
            archive.quarantined(spark, args.start_from),
        )
    if args.feed:
        transaction_store.merge_feed(_read_feed(spark, args))
    if args.replay:
        log.info("released %d rows", transaction_store.replay_quarantine().count())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """add a feed's new and late-arriving rows to the date-partitioned store"""
    partitioned_store = DatePartitionedStore(spark, args.root)
    if args.start_from:
        partitioned_store.start_from(archive.booked(spark, args.start_from))
    partitioned_store.backfill(_read_feed(spark, args))


def _merge_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge new deliveries into the incremental fact table"""
    facts = IncrementalFacts(spark, args.root)
    facts.merge(_read_feed(spark, args, facts.next_arrival()))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a streaming job on the files that arrive in a folder"""
    job = STREAM_JOBS[args.job](spark, args.root)
    if isinstance(job, AccountBursts):
        job.start(
            stream_parquet(spark, args.inbox, BOOKED_SCHEMA), args.every
        ).awaitTermination()
        return
    inbox = Inbox(
        spark, args.inbox, f"{args.root}/inbox", args.numbered, args.multi_line
    )
    if args.every:
        active_queries = [inbox.start(args.every), job.start(inbox.feed(), args.every)]
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in active_queries
        ):
            inbox.unread_files()
    elif unread_files := inbox.run(job.start):
        raise ChecksFailedError({"files_readable": len(unread_files)})


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a predefined query on an archive"""
    result_df = all_queries()[args.name](spark, args.archive)
    if args.output:
        result_df = replace_parquet(result_df, args.output)
    result_df.show(truncate=60)
    if {"check_name", "passed"} <= set(result_df.columns):
        require_passed(result_df)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlake", description=__doc__)
    parser.add_argument(
        "--namespace",
        help="catalog namespace of the warehouse (default: derived from its folder)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, /, *folder_args: str, **choice_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for choice_arg, values in choice_args.items():
            subparser.add_argument(
                choice_arg,
                choices=values,
                metavar=choice_arg,
                help="one of: " + ", ".join(values),
            )
        for folder_arg in folder_args:
            subparser.add_argument(folder_arg, help="a folder")
        return subparser

    def add_csv_command(*args, **choice_args: Sequence[str]) -> argparse.ArgumentParser:
        subparser = add_command(*args, **choice_args)
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted values",
        )
        return subparser

    generate_parser = add_command("generate", _generate, "output")
    generate_parser.add_argument("--rows", type=int, default=20_000)
    generate_parser.add_argument(
        "--last-day", type=datetime.date.fromisoformat, default=datetime.date.today()
    )
    generate_parser.add_argument("--seed", type=int, default=42)
    add_command("audit", _audit, "feed", "output")
    etl_parser = add_csv_command("etl", _etl, "feed", "warehouse")
    etl_parser.add_argument(
        "--strict",
        action="store_true",
        help="load nothing if any amount or time is unreadable",
    )
    etl_parser.add_argument(
        "--hold",
        action="store_true",
        help="load nothing if the failure rate is too high",
    )
    stage_parser = add_csv_command(
        "stage", _stage, "feed", "work", "warehouse", stage=[*STAGES, "resume"]
    )
    daily_parser = add_csv_command("daily", _daily, "feed", "root")
    daily_parser.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        help="take all files for this day's delivery",
    )
    for load_parser in (etl_parser, stage_parser, daily_parser):
        load_parser.add_argument(
            "--max-failure-rate",
            type=float,
            default=MAX_FAILURE_RATE,
            help="exit with 1 above this",
        )
    add_command("withdraw", _withdraw, "root").add_argument(
        "days", nargs="+", type=datetime.date.fromisoformat
    )
    compact_parser = add_command("compact", _compact, "root")
    compact_parser.add_argument(
        "--append", metavar="PARQUET", help="first add these booked rows"
    )
    compact_parser.add_argument("--file-rows", type=int, default=MAX_ROWS_PER_FILE)
    add_csv_command("models", _models, "feed", "warehouse").add_argument(
        "--only", choices=["load", "build", "check"]
    )
    add_command("dictionary", _dictionary, "warehouse")
    add_csv_command("analyse", _analyse, "feed", "output")
    add_command("reports", _reports, "warehouse")
    add_command("publish", _publish, "warehouse")
    books_parser = add_csv_command("books", _books, "root")
    books_parser.add_argument("--start-from", metavar="ARCHIVE")
    books_parser.add_argument("--merge", dest="feed")
    books_parser.add_argument("--replay", action="store_true")
    add_csv_command("backfill", _backfill, "feed", "root").add_argument(
        "--start-from", metavar="ARCHIVE"
    )
    add_csv_command("merge-facts", _merge_facts, "feed", "root")
    stream_parser = add_csv_command(
        "stream", _stream, "inbox", "root", job=list(STREAM_JOBS)
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--numbered",
        action="store_true",
        help="take the order from the files' column arrival_seq",
    )
    query_parser = add_command("query", _query, "archive", name=sorted(all_queries()))
    query_parser.add_argument(
        "--output", help="store the whole result in this Parquet folder"
    )
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnlake").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ChecksFailedError,
        UnparseableValueError,
        deliveries.HiddenFilesError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
