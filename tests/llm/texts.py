"""Helpers for building small document DataFrames. All text here and in the tests is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import collect_tuples

# Names that collide with the operators' output and intermediate columns, some differing only in case.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_found",
    "_digest",
    "_block",
    "_bits",
    "_marks",
    "_summary",
    "_prediction",
    "_numbers",
    "row",
    "group",
    "count",
    "Score",
    "n_words",
    "fingerprint",
    "length",
    "start",
    "offset",
    "a.b",
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "12 345 !?"),
    (5, "Straße\u00a0naïve 日本語 😀\x00 end"),
    (6, "twice the same row"),
    (6, "twice the same row"),
    (7, "one id"),
    (7, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-8, "word " * 60_000),
    (9, "x" * 50_000),
]


def table(
    spark: SparkSession,
    rows: list[tuple],
    table_schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), table_schema)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted by `repr` for a deterministic order."""
    return sorted(collect_tuples(df.select(*columns)), key=repr)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
