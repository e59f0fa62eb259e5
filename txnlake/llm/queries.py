"""Queries that run each operator with its production settings on a full corpus in a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import (
    corpus,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    simhash,
    toxicity,
)
from txnlake.llm.substring_dedup import dedup_substrings
from txnlake.llm.token_counts import count_tokens
from txnlake.llm.tokenizer import Tokenizer


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of four folds, flagged `held_out`, is excluded from training."""
    docs = corpus.documents(spark, folder).withColumn("held_out", corpus.in_fold(2, 4))
    model = language_id.fit_language_model(docs.filter("not held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    docs = corpus.documents(spark, folder)
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "text", "removed_lines", "copied_from"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining words."""
    whitespace_pattern = f"[{corpus.WHITE_SPACE}]"
    normalized_text = F.trim(
        F.regexp_replace("text", f"{whitespace_pattern}{{2,}}|[\t-\r]", " ")
    )
    return dedup_substrings(corpus.documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages that match the benchmark, and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        corpus.documents(spark, folder), corpus.benchmark(spark, folder)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how many of its characters fit in the context window."""
    token_counts = count_tokens(corpus.documents(spark, folder), Tokenizer())
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in a training sequence, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(corpus.documents(spark, folder), Tokenizer())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the earliest document in its near-duplicate cluster."""
    groups = simhash.near_duplicates(corpus.documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace."""
    return exact_dedup.exact_duplicates(corpus.documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. One of five folds, flagged `held_out`, is excluded from training."""
    docs = corpus.documents(spark, folder)
    held_out = corpus.in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, corpus.labels(spark, folder).filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
