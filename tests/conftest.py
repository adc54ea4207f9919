"""Shared fixtures: the Spark session, the sample datasets, and the edge-case and empty fleets."""

import os

import pytest

from sunledger.session import get_or_create_session
from sunledger.sources.store import BUCKETS_SETTING
from tests.support.awkward_fleet import make_edge_case_tables
from tests.support.tables import write_fleet

# The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Cost tests sum the metrics of completed stages, so all stages must be retained.
            "spark.ui.retainedJobs": "1000000",
            "spark.ui.retainedStages": "1000000",
            "spark.ui.dagGraph.retainedRootRDDs": "1",
            "spark.sql.ui.retainedExecutions": "20",
            # A time zone with DST exposes any expression that shifts wall-clock timestamps.
            "spark.sql.session.timeZone": "Europe/Zurich",
            BUCKETS_SETTING: "2",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the samples {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_fleet(spark, tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_fleet(spark, tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
