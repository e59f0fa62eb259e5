"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import zlib
from importlib import resources
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import EDGE_CASE_ROWS, table, with_conflicting_columns
from txnlake.llm import corpus, queries
from txnlake.scratch import store

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.exact_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, medium_archive, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(medium_archive, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(
            (
                resources.files("txnlake.llm") / "sql" / f"{query.__name__}.sql"
            ).read_text()
        )
        result = query(spark, medium_archive)
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, medium_archive):
    result = queries.document_languages(spark, medium_archive).join(
        corpus.documents(spark, medium_archive), "doc_id"
    )
    rows = result.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_archive
):
    result = queries.toxicity_scores(spark, large_archive).filter("held_out")
    rates_df = (
        result.join(corpus.labels(spark, large_archive), "doc_id")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.03


def test_token_counts_and_checksums_match_reference_tokenizer(
    spark, medium_archive, library_ids
):
    ids_by_doc = {
        row.doc_id: library_ids(row.text)
        for row in corpus.documents(spark, medium_archive).collect()
    }
    counts_df = queries.document_tokens(spark, medium_archive).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    chunks = queries.packed_pieces(spark, medium_archive).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )
    for chunk in chunks:
        token_ids = np.array([*ids_by_doc[chunk.doc_id], 1], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )


def test_pipeline_excludes_duplicate_and_contaminated_documents(spark, medium_archive):
    def collect_doc_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    packed_ids = collect_doc_ids(corpus_pipeline.run(spark, medium_archive))
    groups = (
        queries.exact_duplicate_groups(spark, medium_archive)
        .select("doc_id", "keep_id")
        .collect()
    )
    assert (
        len({row.keep_id for row in groups if row.doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(groups)
    )
    unchanged_ids = collect_doc_ids(
        queries.deduplicated_lines(spark, medium_archive).filter(
            F.size("removed_lines") == 0
        )
    )
    contaminated_ids = collect_doc_ids(
        queries.benchmark_overlap(spark, medium_archive).filter("contaminated")
    )
    assert (
        contaminated_ids & unchanged_ids
        and not contaminated_ids & unchanged_ids & packed_ids
    )


@pytest.mark.parametrize(
    ("stage", "lang", "rows_out"),
    [
        ("language_id", "en", 8),
        ("language_id", None, 8),
        ("line_dedup", None, 13),
        ("simhash_near_dedup", None, 9),
        ("decontamination", None, 13),
        ("packing", None, 48),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_archive, stage, lang, rows_out
):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    docs = store(
        with_conflicting_columns(
            table(
                spark,
                [(*row, lang, None, None) for row in EDGE_CASE_ROWS],
                DOCUMENTS_SCHEMA,
            )
        )
    )
    result = store(stage_fn(spark, docs, small_archive))
    assert result.count() == rows_out
    assert stage == "packing" or result.dtypes == docs.dtypes
    assert store(stage_fn(spark, store(docs.limit(0)), small_archive)).count() == 0
