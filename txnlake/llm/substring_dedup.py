"""Remove substrings that also appear in an earlier document, using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences yield every residue (Burkhardt
and Kärkkäinen, 2003). For any two copies of a window, some common offset smaller than the period therefore
lands on a cover position in both. Short n-grams (anchors) are hashed at those positions only. Anchors shared
between documents are then expanded to the full windows that contain them, which are compared to confirm a match.

Neither stage generates document pairs. Hashes are shuffled to their buckets as packed records, and each batch
is deduplicated map-side, so a passage that occurs in millions of documents reaches its bucket once per batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    interval_mask,
    find_marked_runs,
    parent_indices,
    run_offsets,
)
from txnlake.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from txnlake.llm.packed_records import Fields, Records, pack, unpack
from txnlake.llm.tasks import batches, prepare_workers, apply_text_udf
from txnlake.llm.words import Words, split_words
from txnlake.session import get_shuffle_partitions

WINDOW_WORDS = 13
# Three in seven positions are anchors. A longer period needs fewer anchors, but they are shorter and less selective.
PERIOD = 7
# Bytes of input text per hash bucket. Each bucket is sorted in memory by a single task.
BUCKET_TEXT_BYTES = 16 << 20

_SEARCHED_PERIODS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Record schemas. Within a bucket, an n-gram is identified by `hash`, plus `check` for windows.
_POSITION_FIELDS = {"id": np.int64, "variant": np.int64, "position": np.int32}
_ANCHOR_FIELDS = _POSITION_FIELDS | {"hash": np.uint32}
_WINDOW_FIELDS = _ANCHOR_FIELDS | {"check": np.uint64}
_PACKED_SCHEMA = "bucket int, settled boolean, records binary"


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo `period`: minimal for short periods, else of size about 2 * sqrt(period)."""
    if period > _SEARCHED_PERIODS:
        root = math.isqrt(period - 1) + 1
        return tuple(
            sorted(
                {*range(root), *(step * root % period for step in range(1, root + 1))}
            )
        )
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _hash_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(
        np.random.PCG64(seed).random_raw(length) | np.uint64(1)
    ):
        hashes += word_hashes[offset:][starts] * factor
    return hashes


def _places(marks: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Decode per-text position bitmaps into the text index and batch-wide word index of each set bit."""
    bitmaps = [bitmap or b"" for bitmap in marks.to_pylist()]
    bit_offsets = 8 * sizes_to_offsets(list(map(len, bitmaps)))
    set_bits = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8)))
    text_idx = np.searchsorted(bit_offsets, set_bits, "right") - 1
    return text_idx, words.bounds[text_idx] + set_bits - bit_offsets[text_idx]


@dataclass(frozen=True)
class _AnchorLayout:
    window_words: int
    period: int

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    def anchors(self, words: Words, _: pa.RecordBatch) -> np.ndarray:
        """Return the start index of every anchor in the batch."""
        text_idx = parent_indices(words.bounds)
        position = np.arange(len(words)) - words.bounds[text_idx]
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        return np.flatnonzero(
            in_cover[position % self.period]
            & (position + self.anchor_words <= words.counts[text_idx])
        )

    def extensions(self, words: Words, rows: pa.RecordBatch) -> np.ndarray:
        """Return the start index of every window that contains a shared anchor from the `marks` column."""
        text_idx, anchor_starts = _places(rows["marks"], words)
        first = np.maximum(anchor_starts - self.period + 1, words.bounds[text_idx])
        last = np.minimum(anchor_starts, words.bounds[text_idx + 1] - self.window_words)
        return np.flatnonzero(
            interval_mask(first[first <= last], last[first <= last] + 1, len(words))
        )


def _flag_duplicates(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each record's hashes also occur in an earlier document, and in a later one."""
    order = np.argsort(records.get("check", records["hash"]))
    group_offsets = run_offsets(
        *[
            records[name][order]
            for name in ("bucket", "hash", "check")
            if name in records
        ]
    )
    ids = records["id"][order]
    group_sizes = np.diff(group_offsets)
    in_earlier, in_later = np.empty((2, len(ids)), bool)
    in_earlier[order] = ids > np.repeat(
        np.minimum.reduceat(ids, group_offsets[:-1]), group_sizes
    )
    in_later[order] = ids < np.repeat(
        np.maximum.reduceat(ids, group_offsets[:-1]), group_sizes
    )
    return in_earlier, in_later


def _pack_by_bucket(
    records: Records, fields: Fields, mask: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the selected records into one row per bucket. Position-only records are known matches, flagged `settled`."""
    order = np.flatnonzero(mask)
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    bucket_offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_offsets[:-1]]].astype(np.int32),
            "settled": np.full(len(bucket_offsets) - 1, fields == _POSITION_FIELDS),
            "records": pack(
                {name: records[name][order] for name in fields}, bucket_offsets
            ),
        }
    )


def _build_bitmaps(rows: pa.Table) -> pa.Table:
    """Aggregate packed positions into one row per document, with its `key` and the position bitmap `marks`."""
    records = unpack(rows["records"], _POSITION_FIELDS)
    order = np.lexsort((records["variant"], records["id"]))
    ids, variants, positions = (records[name][order] for name in _POSITION_FIELDS)
    runs = run_offsets(ids, variants)
    offsets = sizes_to_offsets(np.maximum.reduceat(positions, runs[:-1]) // 8 + 1)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[8 * offsets[parent_indices(runs)] + positions] = True
    data = np.packbits(bits).tobytes()
    bitmaps = pa.array(
        [data[start:end] for start, end in zip(offsets, offsets[1:])], pa.binary()
    )
    return pa.table(
        {
            "key": to_struct_array(id=ids[runs[:-1]], variant=variants[runs[:-1]]),
            "marks": bitmaps,
        }
    )


@dataclass(frozen=True)
class _HashExchange:
    """A shuffle stage that matches hashes of `length`-word n-grams at the positions returned by `starts`.

    A non-`final` stage reports every n-gram shared by two documents. Collisions there only cause extra
    work, so 32 bits within a bucket suffice. The final stage compares 96 bits and reports only later occurrences.
    """

    starts: Callable[[Words, pa.RecordBatch], np.ndarray]
    length: int
    buckets: int
    final: bool

    @property
    def _fields(self) -> Fields:
        return _WINDOW_FIELDS if self.final else _ANCHOR_FIELDS

    def _records(self, rows: pa.RecordBatch) -> Records:
        words = split_words(rows["text"])
        starts = self.starts(words, rows)
        hash_ngrams = partial(_hash_sequences, words.hashes(), starts, self.length)
        hashes = hash_ngrams(seed=1)
        text_idx = parent_indices(words.bounds)[starts]
        return {
            "id": rows["key"].field("id").to_numpy()[text_idx],
            "variant": rows["key"].field("variant").to_numpy()[text_idx],
            "position": (starts - words.bounds[text_idx]).astype(np.int32),
            "hash": (hashes >> np.uint64(32)).astype(np.uint32),
            "bucket": (hashes.astype(np.uint32) % self.buckets).astype(
                np.min_scalar_type(self.buckets)
            ),
        } | ({"check": hash_ngrams(seed=2)} if self.final else {})

    def _settled(
        self, records: Records, in_earlier: np.ndarray, in_later: np.ndarray
    ) -> pa.RecordBatch:
        """Pack the positions of matched records, bucketed by document key."""
        is_match = in_earlier if self.final else in_earlier | in_later
        key_hashes = (records["id"] ^ records["variant"]).view(
            np.uint64
        ) * _HASH_MULTIPLIER >> np.uint64(32)
        return _pack_by_bucket(
            records, _POSITION_FIELDS, is_match, key_hashes % self.buckets
        )

    def _deal(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in record_batches:
            for batch_slice in batches(rows["text"]):
                records = self._records(rows[batch_slice])
                in_earlier, in_later = _flag_duplicates(records)
                yield _pack_by_bucket(
                    records, self._fields, ~in_earlier, records["bucket"]
                )
                yield self._settled(records, in_earlier, in_later)

    def run(self, texts: DataFrame) -> DataFrame:
        """Return the `key` of each document with matches and a `marks` bitmap of their start positions."""

        def match_bucket(rows: pa.Table) -> pa.Table:
            is_known_match = rows["settled"].to_numpy()
            records = unpack(rows["records"].filter(~is_known_match), self._fields)
            matches = self._settled(records, *_flag_duplicates(records)).cast(
                rows.schema
            )
            return pa.Table.from_batches(
                [matches, *rows.filter(is_known_match).to_batches()]
            )

        # A record's destination depends on its batch, so sort to ensure that a retried task builds the same batches.
        bucketed_df = texts.sortWithinPartitions("key").mapInArrow(
            self._deal, _PACKED_SCHEMA
        )
        matched_df = bucketed_df.groupBy("bucket").applyInArrow(
            match_bucket, _PACKED_SCHEMA
        )
        return matched_df.groupBy("bucket").applyInArrow(
            _build_bitmaps, "key struct<id: long, variant: long>, marks binary"
        )


def _remove_marked_spans(texts: pa.Array, marks: pa.Array, window_words: int) -> dict:
    words = split_words(texts)
    _, windows = _places(marks, words)
    text_idx, starts, ends = find_marked_runs(
        interval_mask(windows, windows + window_words, len(words)), words.bounds
    )
    # Rebuild each text from its retained segments, which begin at the start of the text or the end of a removed span.
    segment_starts = np.sort(
        np.concatenate([words.text_bounds[:-1], words.ends[ends - 1]])
    )
    segment_ends = np.sort(
        np.concatenate([words.starts[starts], words.text_bounds[1:] - 1])
    )
    segments = [
        words.data[start:end]
        for start, end in zip(segment_starts.tolist(), segment_ends.tolist())
    ]
    offsets = np.searchsorted(segment_starts, words.text_bounds).tolist()
    spans = to_struct_array(
        start=starts - words.bounds[text_idx], end=ends - words.bounds[text_idx]
    )
    return {
        "text": [
            b"".join(segments[start:end]) for start, end in zip(offsets, offsets[1:])
        ],
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "removed_spans": to_list_array(text_idx, len(texts), spans),
    }


def dedup_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    period: int = PERIOD,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that also appears in an earlier document.

    Keeps every row and adds `n_words`, `n_removed` and `removed_spans` (half-open ranges of zero-based word
    indices). Words are split on ASCII whitespace and compared exactly; whitespace around a removed span is kept.
    Windows are matched against the original input. Duplicates within one document or id are kept, and null text
    becomes an empty string. `period` and `bucket_text_bytes` affect only performance, not the result.
    """
    if not 1 <= period <= window_words:
        raise ValueError("the period must lie between 1 and the length of a window")
    spark = docs.sparkSession
    prepare_workers(spark)
    sizes_df = docs.select(
        document_key(ids_repeat=False).alias("key"),
        F.octet_length(text_or_empty()).alias("size"),
    )
    num_rows, num_ids, total_bytes = sizes_df.agg(
        F.count("*"), F.count_distinct("key.id"), F.sum("size")
    ).first()
    num_buckets = max(
        get_shuffle_partitions(spark), (total_bytes or 0) // bucket_text_bytes
    )
    layout = _AnchorLayout(window_words, period)

    key_col = unique_column_name(docs, "key")
    marks_col = unique_column_name(docs, "marks")
    keyed_df = docs.withColumn(key_col, document_key(ids_repeat=num_ids < num_rows))
    cols = F.col(key_col).alias("key"), text_or_empty().alias("text")
    anchors_df = _HashExchange(
        layout.anchors, layout.anchor_words, num_buckets, final=False
    ).run(keyed_df.select(*cols))
    # Selecting `doc_id` lets both joins reuse one shuffle of the texts when the caller needs no other columns.
    candidates_df = keyed_df.join(anchors_df.toDF(key_col, marks_col), key_col, "left")
    candidates_df = candidates_df.select(
        "doc_id", *cols, F.col(marks_col).alias("marks")
    )
    windows_df = _HashExchange(
        layout.extensions, window_words, num_buckets, final=True
    ).run(candidates_df)

    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    deduped = apply_text_udf(
        spark,
        schema,
        partial(_remove_marked_spans, window_words=window_words),
        F.col(marks_col),
    )
    return with_struct_fields(
        keyed_df.join(windows_df.toDF(key_col, marks_col), key_col, "left"), deduped
    ).drop(key_col, marks_col)
