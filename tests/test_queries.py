"""Compare every catalog query with its plain SQL equivalent on typical, very dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from txnlake.catalog import all_queries
from txnlake.plain_sql import has_plain_sql, load_plain_sql

QUERIES = all_queries()
# Spark session and archive fixture names for each test case.
CASES = {
    "ordinary": ("spark", "small_archive"),
    "dirty": ("spark", "awkward_archive"),
    "dirty_at_scale": ("spark_at_scale", "awkward_archive"),
    "empty": ("spark", "empty_archive"),
}


def _check_query(spark, query, data_dir):
    result_df = query(spark, data_dir)
    if has_plain_sql(query):
        assert_matches_sql(result_df, load_plain_sql(query), data_dir)
    else:
        result_df.toArrow()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for disallowed_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert disallowed_operator not in plan


@pytest.fixture(scope="module", params=CASES)
def checks(request):
    """Run the selected query checks concurrently, since queries on tables this small spend most of their time idle."""
    spark, data_dir = map(request.getfixturevalue, CASES[request.param])
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    query_names = [
        spec.params["name"]
        for spec in callspecs
        if spec and spec.params.get("checks") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(_check_query, spark, QUERIES[name], data_dir)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(checks, name):
    checks[name].result()
