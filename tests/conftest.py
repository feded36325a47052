import os

import pytest

from quotemill.operators.groups import BROADCAST_SETTING
from quotemill.session import SHARED_FOLDER_SETTING, build_session, with_setting
from quotemill.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", "America/New_York", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def planned_tasks(spark):
    """Disable AQE and automatic broadcast joins so shuffles keep all partitions, as they do on large data."""
    with (
        with_setting(spark, "spark.sql.adaptive.enabled", "false"),
        with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable broadcasting to force the join strategies used for large tables."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def generated():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def scattered(tmp_path_factory):
    """Write an edge-case dataset with a different seed and multiple files per table."""
    return write_dataset(
        tmp_path_factory.mktemp("scattered"),
        files=5,
        **generate_edge_case_tables(seed=8)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_dataset(request):
    return request.getfixturevalue(request.param)
