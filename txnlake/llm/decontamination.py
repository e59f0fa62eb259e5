"""Detect benchmark contamination in documents using word-level Wu-Manber search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window_words` consecutive words from a benchmark item, or the whole item if it is shorter. The benchmark is
broadcast in shards of bounded size. With one shard, the usual case, no documents are shuffled.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    interval_mask,
    distinct_pairs,
    find_marked_runs,
    concat_ranges,
)
from txnlake.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from txnlake.llm.findings import join_findings
from txnlake.llm.tasks import apply_text_udf
from txnlake.llm.words import Words, build_byte_class_table, split_words
from txnlake.llm.wu_manber import PatternTable
from txnlake.scratch import estimate_size_bytes, store, materialize_with_size

WINDOW_WORDS = 10
# Bytes of benchmark text per shard. A shard's search tables use about 15 times as much memory.
SHARD_BYTES = 8 << 20

_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


class _WindowIndex:
    """Index of equal-length windows. Each length has its own table, or a one-word item would disable skipping."""

    def __init__(self, windows: np.ndarray, window_to_item: np.ndarray):
        patterns, window_to_pattern = np.unique(windows, axis=0, return_inverse=True)
        self.table = PatternTable(patterns)
        pattern_idx, self._items = distinct_pairs(
            window_to_pattern.ravel(), window_to_item
        )
        self._item_bounds = np.searchsorted(pattern_idx, np.arange(len(patterns) + 1))

    def items_by_text(
        self, text_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) matches into (text, benchmark item) index pairs."""
        text_idx, pattern_idx = distinct_pairs(text_idx, pattern_idx)
        sizes = self._item_bounds[pattern_idx + 1] - self._item_bounds[pattern_idx]
        return (
            np.repeat(text_idx, sizes),
            self._items[concat_ranges(self._item_bounds[pattern_idx], sizes)],
        )


class _BenchmarkShard:
    """Search tables for one shard of benchmark items. Token ids start at 1; out-of-vocabulary words map to 0."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = _tokenize(items["text"].combine_chunks())
        vocabulary, vocab_idx = words.distinct()
        self._vocabulary = pd.Index(vocabulary.to_numpy(zero_copy_only=False))
        token_ids = (vocab_idx + 1).astype(np.uint32)
        lengths = np.minimum(words.counts, window_words)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_idx] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[
                concat_ranges(words.bounds[item_idx], window_counts)
            ]
            self._windows.append(
                _WindowIndex(windows, np.repeat(item_idx, window_counts))
            )

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count, matched word spans and matched benchmark item ids for each text."""
        words = _tokenize(texts)
        vocabulary, vocab_idx = words.distinct()
        token_ids = (
            self._vocabulary.get_indexer(vocabulary.to_numpy(zero_copy_only=False)) + 1
        ).astype(np.uint32)[vocab_idx]
        hit_mask = np.zeros(len(words), bool)
        matches = [np.empty((2, 0), np.int64)]
        for window_index in self._windows:
            starts, pattern_idx = window_index.table.search(token_ids)
            ends = starts + window_index.table.length
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = ends <= words.bounds[text_idx + 1]
            hit_mask |= interval_mask(
                starts[within_text], ends[within_text], len(words)
            )
            matches.append(
                window_index.items_by_text(
                    text_idx[within_text], pattern_idx[within_text]
                )
            )
        text_idx, item_idx = distinct_pairs(*np.hstack(matches))
        parents, starts, ends = find_marked_runs(hit_mask, words.bounds)
        spans = to_struct_array(
            start=starts - words.bounds[parents], end=ends - words.bounds[parents]
        )
        return {
            "n_words": words.counts,
            "hit_spans": to_list_array(parents, len(texts), spans),
            "item_ids": to_list_array(
                text_idx, len(texts), self._item_ids.take(item_idx)
            ),
        }


def _scan(items: DataFrame, window_words: int) -> Column:
    spark = items.sparkSession
    shard = spark.sparkContext.broadcast(_BenchmarkShard(items.toArrow(), window_words))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<{id_type}>"
    return apply_text_udf(spark, schema, lambda texts: shard.value.scan(texts))


def _summary(scan_result: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    spans = F.sort_array(scan_result["hit_spans"])
    initial = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")
    )
    return F.struct(
        scan_result["n_words"].alias("n_words"),
        F.aggregate(spans, initial, add_span)["words"].alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array(F.array_distinct(F.array_compact(scan_result["item_ids"]))).alias(
            "item_ids"
        ),
        (F.size(spans) > 0).alias("contaminated"),
    )


def _with_contamination_summary(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    num_shards = math.ceil(estimate_size_bytes(items) / shard_bytes)
    if num_shards <= 1:
        return docs.withColumn(output_col, _scan(items, window_words)).withColumn(
            output_col, _summary(F.col(output_col))
        )

    items = store(items.distinct())
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    scans = (
        _scan(items.where(shard_id == shard), window_words)
        for shard in range(num_shards)
    )
    shard_results = [
        store(docs.select(document_key().alias("key"), scan.alias("scan")))
        for scan in scans
    ]
    merged = F.struct(
        F.max("scan.n_words").alias("n_words"),
        *[
            F.flatten(F.collect_set(f"scan.{field}")).alias(field)
            for field in ("hit_spans", "item_ids")
        ],
    )
    findings = materialize_with_size(
        reduce(DataFrame.union, shard_results).groupBy("key").agg(merged.alias("found"))
    )
    return join_findings(docs, findings, output_col).withColumn(
        output_col, _summary(F.col(output_col))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` to every row.

    A word is a hit if any matched window covers it. Spans are half-open ranges of zero-based word positions;
    spans from different shards may overlap. Items with no words match nothing. Items with a null id produce
    hits but are omitted from `item_ids`. Duplicate items are listed once.
    """
    summary_col = unique_column_name(docs, "summary")
    return with_struct_fields(
        _with_contamination_summary(
            docs, summary_col, benchmark, window_words, shard_bytes
        ),
        F.col(summary_col),
    ).drop(summary_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    summary_col = unique_column_name(docs, "summary")
    scanned = _with_contamination_summary(
        docs, summary_col, benchmark, window_words, shard_bytes
    )
    return scanned.where(~F.col(summary_col)["contaminated"]).drop(summary_col)
