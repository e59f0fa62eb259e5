"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_transactions",
    "feed_lines",
    "booked_transactions",
    "quarantined_transactions",
    "column_checks",
    "delivery_controls",
)

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _row_sort_key(row: tuple) -> tuple:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        f"{value:.6e}" if isinstance(value, float) else repr(value)
        for value in floats_last
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` returns in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ]
        expected_columns = list(zip(expected.columns, map(str, expected.types)))
        assert columns == expected_columns, f"{columns} instead of {expected_columns}"
        assert_same_rows(collect_tuples(result), expected.fetchall())
