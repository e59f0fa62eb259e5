"""Tests that job results are unchanged when tasks fail midway and are retried. All failures are injected."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from txnlake.models import history
from txnlake.quality import duplicates, gate, quarantine
from txnlake.reports import accounts
from txnlake.sources import archive


@pytest.fixture
def fragile(tmp_path):
    """Yield a function that wraps a DataFrame so its scan tasks fail partway through their first attempt."""
    failure_marker = tmp_path / "a task failed"

    @F.udf("boolean")
    def fail_on_first_attempt(row_hash):
        if row_hash % 150 == 0 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("executor lost")
        return True

    yield lambda df: df.filter(fail_on_first_attempt(F.xxhash64(*df.columns)))
    assert failure_marker.exists()


JOBS = {
    "gate": lambda feed_df, booked_df, quarantined_df: gate.tag_feed(feed_df),
    "statements": lambda feed_df, booked_df, quarantined_df: accounts.statements(
        booked_df
    ),
    "history": lambda feed_df, booked_df, quarantined_df: history.status_history(
        booked_df, feed_df
    ),
    "clusters": lambda feed_df, booked_df, quarantined_df: duplicates.find_retry_clusters(
        feed_df
    ),
    "sample": lambda feed_df, booked_df, quarantined_df: quarantine.sample_for_review(
        quarantined_df
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_results(
    spark_at_scale, awkward_archive, fragile, job
):
    input_dfs = [
        read(spark_at_scale, awkward_archive)
        for read in (archive.feed, archive.booked, archive.quarantined)
    ]
    assert_same_rows(
        collect_tuples(job(*map(fragile, input_dfs))), collect_tuples(job(*input_dfs))
    )
