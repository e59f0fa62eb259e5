"""Line deduplication by pairwise alignment.

Each document containing a rare line is paired with the earliest document containing it. Each pair is aligned
by patience diff on its line hashes, and the matching blocks are removed from the later document. The text
is only read to hash lines and to remove duplicates.

A line can fail to align, for example when the earliest document has it twice or in a different order. For a
rare line, the document is then paired with the few other earlier documents containing it. Any remaining line
is aligned with the earliest document that also retained it, repeating until no two documents share one.

A frequent line, such as a cookie notice, is not enough to show that two documents overlap. However, every
line of a widely copied text is frequent, so frequent lines also produce a pair once they add up to a passage.

The shorter document of a pair is shuffled to the longer one, which is indexed once per split of its paired
documents. The cost of a pair therefore scales with its shorter side, even for a book quoted by a million pages.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.corpus import (
    WHITE_SPACE,
    doc_id_from_key,
    document_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from txnlake.llm.findings import join_findings
from txnlake.llm.patience import IndexedSequence, align
from txnlake.llm.sieve import Sieve
from txnlake.llm.tasks import prepare_workers
from txnlake.operators.joins import key_row_count, lookup_join
from txnlake.scratch import (
    SizedDataFrame,
    store,
    materialize_with_metrics,
    materialize_with_size,
)
from txnlake.session import get_shuffle_partitions

# A line is rare if it occurs in at most this many documents.
MAX_RARE_DOC_FREQUENCY = 20
# Shared lines that are consecutive, or that first occur in the same document, count as a passage once they
# total this many bytes or half of the later text.
PASSAGE_BYTES = 200

# A split's shorter documents total about this many times the longer one's lines, which amortises replicating it.
_SPLIT_WEIGHT = 8
# Tasks stream the shorter documents, so more splits per task than this would not improve load balancing.
_SPLITS_PER_TASK = 4


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and its non-blank `lines` as structs of `number`, `hash` and `size`."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.unhex(F.md5(line)).alias("hash"),
            F.octet_length(line).alias("size"),
        )

    trimmed = F.transform(
        _split_lines(), lambda line: F.trim(F.replace(line, F.lit("\r")))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["size"] > 0
    )
    return store(
        docs.select(document_key().alias("key"), lines.alias("lines")).distinct()
    )


def _distinct_hashes(hashes: Column) -> Column:
    """Deduplicate an array of hashes by sorting, because `array_distinct` takes quadratic time on binary values."""

    def drop_adjacent_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~value.eqNullSafe(F.get(sorted_hashes, i - 1)),
        )

    return F.transform(F.array(F.sort_array(hashes)), drop_adjacent_duplicates)[0]


def _find_candidate_lines(
    hashed_docs: DataFrame, max_rare_doc_frequency: int, passage_bytes: int
) -> DataFrame:
    """Find lines that first occur in an earlier document and are either rare or part of a passage.

    Returns the `document`, the earliest document with the line as `earlier`, and its `number`, `hash` and `rare` flag.
    """
    total_bytes = F.aggregate(
        "lines", F.lit(0).cast("long"), lambda acc, line: acc + line["size"]
    )
    document = F.struct("key", F.size("lines").alias("lines"))
    sized_docs = hashed_docs.withColumns({"document": document, "total": total_bytes})
    exploded = sized_docs.select(
        "document", "total", F.posexplode("lines").alias("place", "line")
    )
    occurrences = exploded.select("document", "total", "place", "line.*")
    doc_hashes = sized_docs.select(
        "document", F.explode(_distinct_hashes(F.col("lines.hash"))).alias("hash")
    )
    hash_stats = doc_hashes.groupBy("hash").agg(
        F.min("document").alias("earlier"),
        F.max("document.key.id").alias("last_id"),
        (F.count("*") <= max_rare_doc_frequency).alias("rare"),
        key_row_count(),
    )
    hash_stats = materialize_with_size(
        hash_stats.filter(F.col("earlier.key.id") < F.col("last_id")).drop("last_id")
    )
    _, candidates = Sieve.of_all(hash_stats.rows, F.col("hash")).split(
        occurrences, F.col("hash")
    )
    shared_lines = lookup_join(
        candidates, hash_stats, ["hash"], ["document"], "inner"
    ).filter(F.col("earlier") != F.col("document"))
    line_window = Window.partitionBy("document").orderBy("place")
    runs = shared_lines.withColumn(
        "run", F.col("place") - F.row_number().over(line_window)
    )
    shared_bytes = F.greatest(
        *[
            F.sum("size").over(Window.partitionBy("document", group_col))
            for group_col in ("run", "earlier")
        ]
    )
    flagged = runs.withColumn(
        "in_passage", shared_bytes >= F.least(F.lit(passage_bytes), F.col("total") / 2)
    )
    return flagged.filter("rare or in_passage").select(
        "document", "earlier", "number", "hash", "rare"
    )


def _pairs(lines: DataFrame) -> DataFrame:
    """Return each distinct (`document`, `earlier`) pair as `longer` and `shorter` keys with their line counts."""

    def to_pair_struct(longer: Column, shorter: Column) -> Column:
        line_counts = longer["lines"].alias("longer_lines"), shorter["lines"].alias(
            "shorter_lines"
        )
        return F.struct(
            longer["key"].alias("longer"), shorter["key"].alias("shorter"), *line_counts
        )

    earlier = F.col("earlier")
    later = F.col("document")
    pair = F.when(
        earlier["lines"] >= later["lines"], to_pair_struct(earlier, later)
    ).otherwise(to_pair_struct(later, earlier))
    distinct_pairs = (
        lines.filter(earlier["key"]["id"] < later["key"]["id"])
        .select(later, earlier)
        .distinct()
    )
    return distinct_pairs.select(pair.alias("pair")).select("pair.*")


def _build_alignment_splits(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Partition the paired documents into splits, with each document's `key`, line `hashes` and line `numbers`.

    Each split starts with a longer document, flagged by `leads`, followed by some of the shorter ones paired with it.
    """
    paired_ids = pairs.select(F.explode(F.array("longer.id", "shorter.id")).alias("id"))
    _, hashed_docs = Sieve.of_all(paired_ids, F.col("id")).split(
        hashed_docs, F.col("key.id")
    )

    def select_line_hashes(key_col: str) -> DataFrame:
        return hashed_docs.select("key", "lines.hash", "lines.number").toDF(
            key_col, "hashes", "numbers"
        )

    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    splits_by_size = F.ceil(
        F.sum("shorter_lines") / F.max("longer_lines") / _SPLIT_WEIGHT
    )
    num_splits = F.least(
        splits_by_size, F.lit(_SPLITS_PER_TASK * num_partitions)
    ).alias("shares")
    split_counts = store(pairs.groupBy("longer").agg(num_splits, key_row_count()))
    longer_rows = split_counts.join(select_line_hashes("longer"), "longer")
    longer_rows = longer_rows.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )

    salted_pairs = lookup_join(
        pairs, split_counts.filter(F.col("shares") > 1), ["longer"], ["shorter"]
    )
    salted_pairs = salted_pairs.select(
        "longer",
        "shorter",
        F.pmod(F.xxhash64("shorter"), F.nvl("shares", F.lit(1))).alias("share"),
    )
    shorter_lookup = (
        pairs.groupBy("shorter")
        .agg(key_row_count())
        .join(select_line_hashes("shorter"), "shorter")
    )
    shorter_rows = lookup_join(
        salted_pairs, shorter_lookup, ["shorter"], ["longer"], "inner"
    )

    combined = shorter_rows.unionByName(
        longer_rows.select("longer", "share", "hashes", "numbers"),
        allowMissingColumns=True,
    )
    partitioned = combined.repartition(num_partitions, "longer", "share")
    return partitioned.sortWithinPartitions(
        "longer", "share", F.asc_nulls_first("shorter")
    ).select(
        F.coalesce("shorter", "longer").alias("key"),
        "hashes",
        "numbers",
        F.isnull("shorter").alias("leads"),
    )


def _align_splits(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each pair from `_build_alignment_splits`.

    Yields the later document's `key`, the `earlier` key, and the `numbers` of the later document's duplicate lines.
    """
    for batch in stream:
        key_field = batch.schema.field("key")
        numbers_field = batch.schema.field("numbers")
        duplicates = []
        for document in batch.to_pylist():
            document["lines"] = IndexedSequence(document["hashes"])
            if document["leads"]:
                longer_doc = document
                continue
            earlier, later = sorted(
                (longer_doc, document), key=lambda doc: doc["key"]["id"]
            )
            duplicate_numbers = [
                later["numbers"][i] for _, i in align(earlier["lines"], later["lines"])
            ]
            duplicates.append(
                {
                    "key": later["key"],
                    "earlier": earlier["key"],
                    "numbers": duplicate_numbers,
                }
            )
        yield pa.RecordBatch.from_pylist(
            duplicates,
            pa.schema([key_field, key_field.with_name("earlier"), numbers_field]),
        )


def _copies(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Find duplicate lines by running `_align_splits` on the full documents in `pairs`."""
    key_type = hashed_docs.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, earlier {key_type}, numbers array<int>"
    return store(
        _build_alignment_splits(pairs, hashed_docs).mapInArrow(_align_splits, schema)
    )


def _filter_unaligned_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the `lines` that are not in `duplicates`."""
    aligned_lines = duplicates.select("key", F.explode("numbers").alias("number"))
    return store(
        lines.withColumn("key", F.col("document.key")).join(
            aligned_lines.hint("merge"), ["key", "number"], "anti"
        )
    )


def _find_fallback_pairs(unaligned: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Pair each `document` that has an unaligned rare line with all but the first document containing it, as `earlier`."""
    rare_line_docs = candidate_lines.filter("rare").select(
        "hash", F.col("document").alias("earlier")
    )
    return (
        unaligned.filter("rare")
        .select("hash", "document")
        .distinct()
        .join(rare_line_docs.distinct(), "hash")
    )


def _align_remaining_lines(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align each pair's `lines` and move the matched line numbers to the pair's top-level `numbers`.

    Each entry of `lines` holds its line numbers in the later document (`numbers`) and in the earlier one (`places`).
    """

    def build_sequence(
        lines: list[dict], field: str
    ) -> tuple[tuple[int, ...], IndexedSequence]:
        line_numbers, hashes = zip(
            *sorted((number, line["hash"]) for line in lines for number in line[field])
        )
        return line_numbers, IndexedSequence(hashes)

    for batch in stream:
        pairs = batch.to_pylist()
        for pair in pairs:
            (_, earlier), (line_numbers, later) = build_sequence(
                pair["lines"], "places"
            ), build_sequence(pair["lines"], "numbers")
            duplicate_numbers = {line_numbers[i] for _, i in align(earlier, later)}
            pair["numbers"] = sorted(duplicate_numbers)
            for line in pair["lines"]:
                line["numbers"] = [
                    number
                    for number in line["numbers"]
                    if number not in duplicate_numbers
                ]
        yield pa.RecordBatch.from_pylist(pairs, batch.schema)


def _find_remaining_duplicates(unaligned: DataFrame) -> Iterator[DataFrame]:
    """Repeatedly align each unaligned line with the earliest document that retains it, until no pairs remain.

    Pairs are aligned only on the lines that produced them, so pages that all contain a menu twice take one pass.
    Each pass drops the earliest document for every line, so even a pass that removes nothing leads to new pairs.
    """
    unaligned = unaligned.groupBy("key", "hash").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )
    while True:
        earliest_docs = unaligned.groupBy("hash").agg(
            F.min(F.struct("key", "numbers")).alias("keeper"),
            F.max("key.id").alias("last_id"),
            key_row_count(),
        )
        earliest_docs = materialize_with_size(
            earliest_docs.filter(F.col("keeper.key.id") < F.col("last_id")).drop(
                "last_id"
            )
        )
        if not earliest_docs.size_bytes:
            return
        later_lines = lookup_join(
            unaligned, earliest_docs, ["hash"], ["key"], "inner"
        ).filter(F.col("keeper.key.id") < F.col("key.id"))
        # Cap the earlier document's repeats at the later one's count, so extras neither block a match nor get shuffled.
        line = F.struct(
            "hash",
            "numbers",
            F.slice("keeper.numbers", 1, F.size("numbers")).alias("places"),
        )
        pairs = later_lines.groupBy("key", F.col("keeper.key").alias("earlier")).agg(
            F.collect_list(line).alias("lines")
        )
        pairs = pairs.withColumn("numbers", F.lit(None).cast("array<int>"))
        aligned = store(pairs.mapInArrow(_align_remaining_lines, pairs.schema))
        yield aligned.drop("lines")
        unaligned = (
            aligned.select("key", F.inline("lines"))
            .drop("places")
            .filter(F.size("numbers") > 0)
        )


def _find_lines_to_remove(
    docs: DataFrame, max_rare_doc_frequency: int, passage_bytes: int
) -> SizedDataFrame:
    """Return each affected document's `key` and a `found` struct of duplicate line `numbers` and their `sources`."""
    prepare_workers(docs.sparkSession)
    hashed_docs = _hash_lines(docs)
    candidate_lines = store(
        _find_candidate_lines(hashed_docs, max_rare_doc_frequency, passage_bytes)
    )
    pass_results = [_copies(store(_pairs(candidate_lines)), hashed_docs)]
    unaligned = _filter_unaligned_lines(candidate_lines, pass_results[-1])
    fallback_pairs, metrics = materialize_with_metrics(
        _pairs(_find_fallback_pairs(unaligned, candidate_lines)), pairs=F.count("*")
    )
    if metrics["pairs"]:
        pass_results.append(_copies(fallback_pairs, hashed_docs))
        unaligned = _filter_unaligned_lines(unaligned, pass_results[-1])
    duplicates = reduce(
        lambda acc, df: acc.unionByName(df),
        [*pass_results, *_find_remaining_duplicates(unaligned)],
    )
    findings = F.struct(
        F.sort_array(F.collect_set("number")).alias("numbers"),
        F.sort_array(F.collect_set(doc_id_from_key(F.col("earlier")))).alias("sources"),
    )
    duplicate_lines = duplicates.select(
        "key", "earlier", F.explode("numbers").alias("number")
    )
    return materialize_with_size(
        duplicate_lines.groupBy("key").agg(findings.alias("found"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        F.transform(F.array(_split_lines()), join_remaining_lines)[0]
    )


def dedup_lines(
    docs: DataFrame,
    max_rare_doc_frequency: int = MAX_RARE_DOC_FREQUENCY,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Remove the lines of each `text` that align with an earlier document, keeping every row.

    Adds `removed_lines` (zero-based line numbers) and `copied_from` (the documents they aligned with).
    Lines are split on line feeds and compared ignoring carriage returns and surrounding spaces. Blank lines
    and null texts are preserved. Alignment uses the original texts, and the first occurrence of a line is
    always kept. Duplicate rows count as one document and get the same result.
    """
    findings_col = unique_column_name(docs, "found")
    findings = F.col(findings_col)
    result = F.struct(
        _remove_lines(findings["numbers"]).alias("text"),
        F.coalesce(findings["numbers"], F.array()).alias("removed_lines"),
        F.coalesce(findings["sources"], F.array()).alias("copied_from"),
    )
    joined = join_findings(
        docs,
        _find_lines_to_remove(docs, max_rare_doc_frequency, passage_bytes),
        findings_col,
    )
    return with_struct_fields(joined, result).drop(findings_col)


def drop_duplicate_lines(
    docs: DataFrame,
    max_rare_doc_frequency: int = MAX_RARE_DOC_FREQUENCY,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but keep the input schema and drop rows that are reduced to whitespace."""
    findings_col = unique_column_name(docs, "found")
    joined = join_findings(
        docs,
        _find_lines_to_remove(docs, max_rare_doc_frequency, passage_bytes),
        findings_col,
    )
    joined = joined.withColumn("text", _remove_lines(F.col(findings_col)["numbers"]))
    return joined.filter(
        F.col(findings_col).isNull() | F.col("text").rlike(f"[^{WHITE_SPACE}]")
    ).drop(findings_col)
