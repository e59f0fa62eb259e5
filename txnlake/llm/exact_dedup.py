"""Two-pass exact deduplication with a Bloom filter, using only built-in Spark functions.

Texts are duplicates if they are identical after removing whitespace. The first pass counts the hits on each
bit of a blocked Bloom filter and keeps the bits hit at least twice. The second pass probes that filter:
a text with any of its bits unset is unique and skips the shuffle. Only the remaining candidates are
shuffled and compared by SHA-256, so false positives affect performance but not correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.corpus import (
    WHITE_SPACE,
    doc_id_from_key,
    document_key,
    first_row_per_group,
    unique_column_name,
    text_or_empty,
)
from txnlake.llm.sieve import FILTER_BLOCKS, Sieve
from txnlake.operators.joins import key_row_count, lookup_join
from txnlake.scratch import store


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the text with whitespace removed."""
    return F.sha2(
        reduce(
            lambda text, char: F.replace(text, F.lit(char)),
            WHITE_SPACE,
            text_or_empty(),
        ),
        256,
    )


def split_duplicate_candidates(
    df: DataFrame, digest_col: str, filter_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Build and probe a Bloom filter on `digest_col`, returning (definitely unique rows, duplicate candidates)."""
    return Sieve.of_repeated(df, F.col(digest_col), filter_blocks).split(
        df, F.col(digest_col)
    )


def _dedup_sort_key() -> Column:
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        document_key(ids_repeat=False).alias("key"),
    )


def exact_duplicates(docs: DataFrame, filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Return only `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Each duplicate group keeps the text with the most characters, breaking ties by lowest id. Null, empty and blank
    texts form one group. Identical rows each count towards `group_size` and get the same result.
    """
    digests = store(
        docs.select(
            "doc_id", _dedup_sort_key().alias("own"), text_digest().alias("text_sha256")
        )
    )
    unique, candidates = split_duplicate_candidates(
        digests, "text_sha256", filter_blocks
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min("own").alias("best"), F.count("*").alias("size"), key_row_count()
    )
    candidate_results = lookup_join(candidates, groups, ["text_sha256"], ["own"])
    unique_results = unique.withColumns(
        {"best": F.col("own"), "size": F.lit(1).cast("long")}
    )
    return unique_results.unionByName(candidate_results).select(
        "doc_id",
        doc_id_from_key(F.col("best.key")).alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("own") == F.col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_blocks: int = FILTER_BLOCKS
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their columns. Identical rows are returned once."""
    digest_col = unique_column_name(docs, "digest")
    unique, candidates = split_duplicate_candidates(
        docs.withColumn(digest_col, text_digest()), digest_col, filter_blocks
    )
    return unique.union(
        first_row_per_group(candidates, F.col(digest_col), _dedup_sort_key())
    ).drop(digest_col)
