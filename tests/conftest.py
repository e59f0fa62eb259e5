import os
from pathlib import Path

import pytest

from tests import awkward
from txnlake.operators.skew import MIN_ROWS_SETTING
from txnlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries enabled. Its time zone observes DST to expose time zone dependencies."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that simulates large tables: auto-broadcast is off and hot-key detection applies at any size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "0")
    return session


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with broadcast joins, then with salted joins as if the lookup tables were too large to broadcast."""
    if request.param == "salted":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set(MIN_ROWS_SETTING, "0")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset(MIN_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return awkward.write_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return awkward.write_archive(tmp_path_factory.mktemp("empty"), empty=True)
