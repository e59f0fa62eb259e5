"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Only distinct fingerprints are searched, so exact copies add no search cost. Two fingerprints within Hamming
distance d match in at least one of d + 1 bit blocks, so Spark groups candidates by the value of each block.
Groups too large for one task are split the same way on their remaining bits, which loses no edges.
Tasks search their groups with `gray_index` and emit one edge per fingerprint rather than all pairs.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import sizes_to_offsets, concat_ranges
from txnlake.llm.corpus import (
    doc_id_from_key,
    document_key,
    first_row_per_group,
    unique_column_name,
)
from txnlake.llm.findings import join_findings
from txnlake.llm.gray_index import find_cluster_roots
from txnlake.llm.tasks import prepare_workers, apply_text_udf
from txnlake.llm.words import NOT_SPACE, split_words
from txnlake.operators.components import connected_components
from txnlake.operators.joins import KEY_ROW_COUNT, key_row_count, lookup_join
from txnlake.scratch import store, materialize_with_size
from txnlake.session import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Maximum number of fingerprints per candidate group, and the approximate size of one index.
MAX_GROUP_SIZE = 200_000

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    # Normalise to a single space after every word, so each shingle is a contiguous slice.
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(NOT_SPACE), bool).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    slices = map(
        slice,
        memoryview(word_offsets[first_words]),
        memoryview(word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(normalized.__getitem__, slices), repeat(_SEED)),
        "<u8",
        len(first_words),
    )

    row_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(row_offsets + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _refine_mask(mask: int, max_bits: int) -> list[int]:
    """Split the unset bits of `mask` into `max_bits + 1` blocks and return `mask` ORed with each, as signed int64."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [
        mask | sum(unset_bits[block :: max_bits + 1]) for block in range(max_bits + 1)
    ]


def _build_candidate_groups(
    fingerprints: DataFrame, max_bits: int, group_limit: int
) -> DataFrame:
    """Return `fingerprint` and `group` rows where any two fingerprints within `max_bits` share a size-bounded group."""
    pending, masks, completed = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while True:
        map_entries = [
            f"{mask}L, array({'L, '.join(map(str, _refine_mask(mask, max_bits)))}L)"
            for mask in masks
        ]
        candidates = pending.select(
            "fingerprint",
            F.explode(F.expr(f"map({', '.join(map_entries)})[mask]")).alias("mask"),
        )
        candidates = candidates.withColumn(
            "group", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized_groups = materialize_with_size(
            candidates.groupBy("mask", "group")
            .agg(key_row_count())
            .filter(F.col(KEY_ROW_COUNT) > group_limit)
        )
        if oversized_groups.size_bytes == 0:
            return reduce(DataFrame.unionByName, completed, candidates).drop("mask")
        completed.append(
            lookup_join(
                candidates, oversized_groups, ["mask", "group"], ["fingerprint"], "anti"
            )
        )
        pending = store(
            lookup_join(
                candidates, oversized_groups, ["mask", "group"], ["fingerprint"], "semi"
            )
        )
        masks = [
            row.mask
            for row in oversized_groups.rows.select("mask").distinct().collect()
        ]


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_bits` bits.

    `fingerprints` must be materialised and have unique values in its `fingerprint` column.
    """
    if group_limit < 2**max_bits:
        raise ValueError(
            f"groups of up to {2**max_bits} fingerprints cannot be split; raise group_limit"
        )

    def find_edges(table: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort to make a retried task return the same edges.
        table = table.sort_by("fingerprint")
        values = table["fingerprint"].to_numpy()
        roots = values[
            find_cluster_roots(
                values.view(np.uint64), table["group"].to_numpy(), max_bits
            )
        ]
        return pa.table(
            {"one": values[roots != values], "other": roots[roots != values]}
        )

    spark = fingerprints.sparkSession
    prepare_workers(spark)
    groups = _build_candidate_groups(fingerprints, max_bits, group_limit)
    n_buckets = max(2 * get_shuffle_partitions(spark), groups.count() // group_limit)
    bucketed = groups.withColumn("index", F.pmod("group", F.lit(n_buckets)))
    return bucketed.groupBy("index").applyInArrow(find_edges, "one long, other long")


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of each text in `docs` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles. A text shorter than a shingle counts as one shingle; a text with no words gives 0.
    """
    spark = docs.sparkSession
    return apply_text_udf(
        spark,
        "bits long",
        lambda texts: {"bits": _compute_fingerprints(texts, shingle_words)},
    )["bits"]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_bits: int, group_limit: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the minimum key (`first`) and `size` of its component."""
    doc_fingerprints = store(
        docs.select(
            document_key().alias("key"),
            fingerprint(docs, shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_bits, group_limit),
        "one",
        "other",
    )
    members = store(
        distinct_fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "key",
            "copies",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    agg_exprs = (
        F.min("key").alias("first"),
        F.sum("copies").alias("size"),
        key_row_count(),
    )
    duplicate_components = (
        members.groupBy("component").agg(*agg_exprs).filter(F.col("size") > 1)
    )
    component_lookup = lookup_join(
        members, duplicate_components, ["component"], ["fingerprint"], "inner"
    ).select("fingerprint", "first", "size", F.col("copies").alias(KEY_ROW_COUNT))
    return lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], ["key"]
    ).withColumns(
        {"first": F.coalesce("first", "key"), "size": F.coalesce("size", F.lit(1))}
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning only `doc_id`, `fingerprint`, `component_id` and `component_size` per row.

    Documents are connected if their fingerprints differ in at most `max_bits` bits. `component_id` is the
    earliest document in the connected component. Texts with no words are clustered like any others, and
    duplicate rows each count towards the size. `group_limit` bounds task memory and does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_bits, group_limit).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(F.col("first")).alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Keep the earliest row of each `near_duplicates` component, unchanged. Duplicate rows are reduced to one."""
    duplicates = _assign_components(docs, shingle_words, max_bits, group_limit).filter(
        F.col("size") > 1
    )
    counts = duplicates.groupBy(
        "key", (F.col("key") == F.col("first")).alias("found")
    ).count()
    # `found` is false for documents to drop, and true for retained documents that have multiple rows.
    findings = materialize_with_size(counts.filter("not found or count > 1"))
    found_col = unique_column_name(docs, "found")
    joined = join_findings(docs, findings, found_col)
    unflagged = joined.filter(F.col(found_col).isNull()).drop(found_col)
    if findings.rows.filter("found").isEmpty():
        return unflagged
    return unflagged.union(
        first_row_per_group(
            joined.filter(F.col(found_col)).drop(found_col), document_key(), F.lit(0)
        )
    )
