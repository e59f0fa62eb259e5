"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import (
    corpus,
    decontamination,
    language_id,
    line_dedup,
    packing,
    simhash,
)
from txnlake.llm.tokenizer import Tokenizer
from txnlake.scratch import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least half its words.

    The model is trained on documents with a `lang` label and applied to both labelled and unlabelled documents.
    If no document is labelled, only those without any letters are dropped.
    """
    model = language_id.fit_language_model(docs)
    return (
        language_id.filter_by_language(docs, model)
        if model
        else docs.filter(corpus.text_or_empty().rlike(r"\p{L}"))
    )


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, drop documents left empty, and recompute `n_chars`.

    Duplicate rows and documents that were already null or blank are retained.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row in each near-duplicate group. Documents with no words form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words never match."""
    return decontamination.drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a sequence and offset. Null text yields only the EOS token."""
    return packing.pack_chunks(packing.tokenize_and_chunk(docs, Tokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_copied_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
