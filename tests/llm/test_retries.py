"""Verify that operator results are unaffected by task retries and input row order."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.texts import collect_sorted_rows
from txnlake.llm import corpus, exact_dedup, line_dedup, simhash, substring_dedup
from txnlake.scratch import store


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        line_dedup.dedup_lines,
        simhash.near_duplicates,
        substring_dedup.dedup_substrings,
    ],
)
def test_results_are_deterministic_under_task_retries_and_reordering(
    spark, small_archive, tmp_path, operator
):
    failure_marker = tmp_path / "a task failed"

    # Simulate a task failure on the first attempt to force a retry.
    @F.udf("boolean")
    def fail_on_first_attempt(doc_id):
        if doc_id % 50 == 0 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("executor lost")
        return True

    docs = corpus.documents(spark, small_archive)
    flaky_df = store(docs.repartition(3, "text")).filter(
        fail_on_first_attempt("doc_id")
    )
    assert collect_sorted_rows(operator(flaky_df), "*") == collect_sorted_rows(
        operator(docs), "*"
    )
    assert failure_marker.exists()
