"""Tests for file, table and database sources. All file contents are synthetic, and some are deliberately malformed."""

import csv
import datetime as dt
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import HEADER, collect_column, csv_line, pairs, table
from txnlake import scratch
from txnlake.folders import OwnedFolder, validate_overwrite_path
from txnlake.quality import files, gate
from txnlake.quality.report import QualityReport
from txnlake.sources import synthetic, text_files
from txnlake.sources.batch_table import BatchTable
from txnlake.sources.deliveries import (
    HiddenFilesError,
    read_deliveries,
    read_feed,
    read_lines,
)
from txnlake.sources.parquet import replace_parquet
from txnlake.sources.warehouse import Warehouse

KEY_VALUE_SCHEMA = "key string, value int"


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "b.csv").write_text("\r\n".join(lines[2500:]), newline="")
    (tmp_path / "a.csv").write_text("\n".join(lines[:2500]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_column(lines_df, "line_text", "line_seq") == lines
    assert lines_df.select("line_seq").distinct().count() == len(lines)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    reordered_csv = (
        'status,"transaction_id",status,memo\n"a, ""b""", 007 ,second\n\n"NA",x\n'
    )
    (inbox / "1.csv").write_text(reordered_csv, "utf-8-sig")
    (inbox / "2.csv").write_text(
        'transaction_id,amount\nback\\slash\ntoo,many,fields\nbro"ken,1\n"open,1\n'
    )
    deliveries = read_deliveries(spark, str(inbox))
    records_df = (
        deliveries.records()
        .orderBy("line_seq")
        .select("transaction_id", "status", "amount")
    )
    assert records_df.collect() == [
        (" 007 ", 'a, "b"', None),
        ("x", None, None),
        ("back\\slash", None, None),
    ]

    deliveries.set_malformed_aside(str(tmp_path / "aside"))
    malformed_df = spark.read.parquet(str(tmp_path / "aside"))
    assert collect_column(malformed_df, "line_text", "line_seq") == [
        "too,many,fields",
        'bro"ken,1',
        '"open,1',
    ]
    audit_df = files.audit(deliveries).orderBy("file_name")
    counts_df = audit_df.select(
        "record_count", "malformed_count", "short_count", "blank_count"
    )
    assert counts_df.collect() == [(2, 0, 2, 1), (4, 3, 1, 0)]


def test_header_applies_to_all_splits_and_compressed_files(spark_at_scale, tmp_path):
    inbox = tmp_path / "inbox"
    amounts = list(map(str, range(3000)))
    inbox.mkdir()
    (inbox / "a.csv").write_text(
        "\n".join(["status,amount", *[f"x,{amount}" for amount in amounts[:2000]]])
    )
    (inbox / "b.csv").touch()
    (inbox / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(["amount", *amounts[2000:], "one,too many"]).encode())
    )
    spark_at_scale.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        deliveries = read_deliveries(spark_at_scale, str(inbox))
    finally:
        spark_at_scale.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        collect_column(
            deliveries.extract(str(tmp_path / "aside")), "amount", "line_seq"
        )
        == amounts
    )
    malformed_df = spark_at_scale.read.parquet(str(tmp_path / "aside"))
    assert pairs(malformed_df, "line_seq", "line_text") == {3003: "one,too many"}


def test_large_quoted_field_is_not_truncated(spark, tmp_path):
    status = 'he said "no", ' * 50_000
    (tmp_path / "1.csv").write_text('status\n"' + status.replace('"', '""') + '"\n')
    assert read_deliveries(spark, str(tmp_path)).records().first().status == status


def test_csv_and_json_round_trips_are_lossless(spark, tmp_path):
    rng = random.Random(11)
    alphabet = " ,\"\\\n\r\t#\x00'aé😀\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"

    def random_string():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    timestamps = [dt.datetime(1, 1, 1), dt.datetime(2026, 3, 8, 2, 30, 0, 1), None]
    numbers = [0.1 + 0.2, 1e-320, -0.0, None]
    rows = [
        (random_string(), rng.choice(numbers), rng.choice(timestamps), random_string())
        for _ in range(3000)
    ]
    schema = "first string, number double, time timestamp_ntz, last string"
    df = table(spark, schema, [*rows, ("NULL", 1.0, None, None)])

    assert text_files.write_csv(df, str(tmp_path / "csv")) == len(rows) + 1
    assert_same_rows(
        collect_tuples(text_files.read_csv(spark, str(tmp_path / "csv"), df.schema)),
        collect_tuples(df),
    )
    text_files.write_json(df, str(tmp_path / "json"))
    assert_same_rows(
        collect_tuples(text_files.read_json(spark, str(tmp_path / "json"), df.schema)),
        collect_tuples(df),
    )


def test_export_overwrites_all_previous_partitions(spark, tmp_path):
    first_df = table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)])
    second_df = table(spark, KEY_VALUE_SCHEMA, [("b", 3)])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for df in (first_df, second_df, second_df.limit(0)):
            text_files.write_csv(df, str(tmp_path), ["key"])
            assert_same_rows(
                collect_tuples(text_files.read_csv(spark, str(tmp_path), df.schema)),
                collect_tuples(df),
            )
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_missing_arrival_seq_is_derived_from_file_order(spark, tmp_path, ending):
    lines = [HEADER, csv_line("first", status='"two\nlines"'), csv_line("second")]
    (tmp_path / "feed.csv").write_text(ending.join(lines) + ending, newline="")
    feed_df = read_feed(
        spark, str(tmp_path / "feed.csv"), str(tmp_path / "aside"), multi_line=True
    )
    assert collect_column(feed_df, "status", "arrival_seq") == [
        "two\nlines",
        "COMPLETED",
    ]
    assert set(collect_column(feed_df, "transaction_timestamp")) == {
        "2026-01-05T12:00:00"
    }


def test_multiline_values_span_splits_and_deduplication_keeps_first_record(
    spark_at_scale, tmp_path
):
    rng = random.Random(12)
    statuses = [
        "".join(rng.choices('ab",\r\n', k=rng.randint(1, 30))) for _ in range(500)
    ]
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        file.write('status,transaction_id,currency\nstray"quote,0\n')
        csv.writer(file).writerows(
            (status, i % 250, status) for i, status in enumerate(statuses)
        )
    spark_at_scale.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        feed_df = read_feed(
            spark_at_scale,
            str(tmp_path / "feed.csv"),
            str(tmp_path / "aside"),
            multi_line=True,
        )
    finally:
        spark_at_scale.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(feed_df.inputFiles()) > 10
    tagged_rows = gate.tag_feed(feed_df).orderBy("arrival_seq").collect()
    assert (
        [row.status for row in tagged_rows]
        == [row.currency for row in tagged_rows]
        == statuses
    )
    assert ["DUPLICATE" in row.reject_reason for row in tagged_rows] == [
        False
    ] * 250 + [True] * 250
    assert pairs(
        spark_at_scale.read.parquet(str(tmp_path / "aside")), "line_no", "line_text"
    ) == {2: 'stray"quote,0'}


def test_record_exceeding_max_lines_is_quarantined_unless_limit_is_raised(
    spark, tmp_path
):
    long_value = "\n".join(["start", "", *["inner,line"] * 10_000, "end"])
    long_record = f'long,"{long_value}"'
    feed_path = tmp_path / "feed.csv"
    malformed_path = str(tmp_path / "aside")
    feed_path.write_text(
        f'transaction_id,status\nbefore,x\n{long_record}\nafter,"y\nz"\n'
    )
    expected = {"before": "x", "after": "y\nz"}
    assert (
        pairs(
            read_feed(spark, str(feed_path), malformed_path, multi_line=True),
            "transaction_id",
            "status",
        )
        == expected
    )
    assert collect_column(
        spark.read.parquet(malformed_path), "line_text", "line_no"
    ) == long_record.split("\n")
    spark.conf.set("spark.txnlake.csv.maxRecordLines", "10003")
    try:
        feed_df = read_feed(spark, str(feed_path), malformed_path, multi_line=True)
    finally:
        spark.conf.unset("spark.txnlake.csv.maxRecordLines")
    assert pairs(feed_df, "transaction_id", "status") == expected | {"long": long_value}


def test_write_json_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    text_files.write_json(df, str(tmp_path))
    reloaded_df = text_files.read_json(spark, str(tmp_path), df.schema)
    assert len(reloaded_df.inputFiles()) == 3
    assert reloaded_df.distinct().count() == reloaded_df.count() == 600_000


def test_hidden_files_error_lists_files_spark_would_skip(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "day [1]/.c.csv", "_SUCCESS", ".a.csv.crc"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    with pytest.raises(HiddenFilesError, match=r"read _b.csv, day \[1\]/.c.csv in"):
        read_deliveries(spark, str(tmp_path))


def test_parse_file_as_table_infers_schema(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(f"{HEADER}\n{csv_line('t1')}\n")
    deliveries = read_deliveries(spark, str(tmp_path))
    dtypes = dict(
        files.parse_file_as_table(
            deliveries, deliveries.headers.first().file_name
        ).dtypes
    )
    assert (dtypes["amount"], dtypes["status"]) == ("double", "string")
    assert dtypes["transaction_timestamp"].startswith("timestamp")


@pytest.mark.parametrize(
    "write", [text_files.write_csv, text_files.write_json, replace_parquet]
)
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "name",
    ["notes0.txt", "part-time staff.txt", "budget=final.xlsx", "day=1/notes.txt"],
)
def test_overwrite_validation_detects_unrelated_file_among_many_part_files(
    spark, tmp_path, name
):
    (tmp_path / "day=1").mkdir()
    for i in range(3000):
        (tmp_path / f"part-{i:05}-c000.parquet").touch()
    validate_overwrite_path(spark, str(tmp_path))
    (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=name):
        validate_overwrite_path(spark, str(tmp_path))


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    unscoped_df = scratch.store(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
    OwnedFolder(spark, str(tmp_path)).remove()
    assert tmp_path.exists()


def test_warehouse_discovers_existing_tables_from_root_path(spark, tmp_path):
    root = str(tmp_path / "it's here")
    Warehouse(spark, root).rebuild("numbers", spark.range(3))
    reopened = Warehouse(spark, root, "another_catalog")
    assert (
        reopened.table("numbers").count()
        == spark.sql(f"SELECT * FROM {reopened.name_of('numbers')}").count()
        == 3
    )


def test_failed_rebuild_leaves_all_tables_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for num_rows in (1, 2, 3):
        warehouse.rebuild_all(
            {"one": spark.range(num_rows), "other": spark.range(num_rows)}
        )
    failing_df = spark.range(4).select(
        F.when(F.col("id") == 3, F.raise_error("made-up failure"))
        .otherwise(1)
        .alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.rebuild_all({"one": spark.range(9), "other": failing_df})
    for reader in (warehouse, Warehouse(spark, str(tmp_path), "after_a_failure")):
        assert reader.table("one").count() == reader.table("other").count() == 3


def test_bucketed_lookup_shuffles_only_lookup_keys(spark_at_scale, tmp_path):
    bucketed = BatchTable(
        spark_at_scale,
        str(tmp_path / "it's 100%"),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        lookup_by=["key"],
    )
    for batch in range(2):
        bucketed.write(
            batch,
            table(
                spark_at_scale,
                KEY_VALUE_SCHEMA,
                [(key, batch) for key in [None, *map(str, range(100))]],
            ),
        )
    matched_df = bucketed.read_keys(
        table(spark_at_scale, KEY_VALUE_SCHEMA, [("7", 0), (None, 0), ("absent", 0)])
    )
    assert_same_rows(
        collect_tuples(matched_df), [("7", 0), ("7", 1), (None, 0), (None, 1)]
    )
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan[: plan.index("FileScan parquet")]
        and "Bucketed: true" in plan
    )


@pytest.mark.parametrize("lookup_by", [[], ["key"]])
def test_reads_latest_value_per_key_before_and_after_compaction(
    spark, tmp_path, either_join, lookup_by
):
    keyed_table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_after=3,
        lookup_by=lookup_by,
    )
    expected = {}
    for batch, upserts in enumerate(
        [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3, "b": 3}, {"c": 4}, {"a": 5}]
    ):
        keyed_table.write(batch, table(spark, KEY_VALUE_SCHEMA, list(upserts.items())))
        assert pairs(keyed_table.read(before=batch), "key", "value") == expected
        expected |= upserts
        assert pairs(keyed_table.read(), "key", "value") == expected
        keys_df = table(
            spark, KEY_VALUE_SCHEMA, [("a", 0), ("a", 0), (None, 0), ("absent", 0)]
        )
        assert pairs(keyed_table.read_keys(keys_df), "key", "value") == {
            "a": expected["a"],
            None: expected[None],
        }
    assert keyed_table.batches() == [3, 4]


def test_accumulate_updates_running_totals_and_writes_only_affected_keys(
    spark, tmp_path
):
    totals = BatchTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    totals.accumulate(
        0,
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [("a", 1), ("a", 2), ("b", None), (None, 5), ("c", None)],
        ),
    )
    totals.accumulate(1, table(spark, KEY_VALUE_SCHEMA, [("a", 10), (None, None)]))
    for _ in range(2):
        totals.accumulate(2, table(spark, KEY_VALUE_SCHEMA, [("a", 100), ("b", 7)]))
    assert pairs(totals.read(), "key", "value") == {
        "a": 113,
        "b": 7,
        None: 5,
        "c": None,
    }
    assert collect_column(spark.read.parquet(str(tmp_path / "batch=2")), "key") == [
        "a",
        "b",
    ]


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    append_table = BatchTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    append_table.write(0, table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table(spark, KEY_VALUE_SCHEMA, [("half", 0)]).write.parquet(
        str(tmp_path / "batch=1")
    )
    assert (append_table.next_batch(), collect_column(append_table.read(), "key")) == (
        1,
        ["a"],
    )
    for _ in range(2):
        append_table.write(1, table(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    assert collect_column(append_table.read(), "value") == [1, 2]


def test_synthetic_feed_matches_defect_rates_regardless_of_partitioning(spark):
    num_rows = 20_000
    clean_df = synthetic.generate_feed(spark, num_rows, dt.date(2026, 1, 31))
    dirty_df = synthetic.inject_defects(clean_df)
    assert_same_rows(
        collect_tuples(synthetic.inject_defects(clean_df.repartition(3))),
        collect_tuples(dirty_df),
    )
    assert clean_df.select("feed_date").distinct().count() == 30

    extra_rules = gate.extended_rules()
    reason_codes = [*gate.REASON_CODES, *(rule.code for rule in extra_rules)]
    report = QualityReport.of(
        gate.count_reasons(dirty_df, added_rules=extra_rules), reason_codes
    )
    rates = synthetic.DefectRates()
    assert (
        report.violations["duplicate_transaction_id"] == report.total_records - num_rows
    )
    assert report.total_records - num_rows == pytest.approx(
        rates.sent_twice * num_rows, rel=0.3
    )
    assert report.violations["missing_account_id"] == pytest.approx(
        rates.blank_account * num_rows, rel=0.3
    )
    assert report.violations["missing_timestamp"] == pytest.approx(
        rates.blank_timestamp * num_rows, rel=0.4
    )
    assert report.violations["invalid_status"] == pytest.approx(
        rates.unknown_status * num_rows, rel=0.5
    )
    assert report.failure_rate == pytest.approx(0.05, abs=0.005)
    assert not any(report.violations[rule.code.lower()] for rule in extra_rules)
