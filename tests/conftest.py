"""Fixtures for the shared Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartcast.operators.skew import HOT_KEY_ROWS_SETTING
from cartcast.runtime import session_settings
from cartcast.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a zone with daylight saving to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Thousands of tiny tasks do not benefit from large memory pages or the optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small data spans multiple partitions, as large data would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def busy_users(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    """Lower the hot key threshold so that users with more than a few rows are handled like bot accounts."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "12"}):
        yield


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def no_buyers_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    views = [
        samples.make_event("2019-10-01 10:00:00", user_id=user_id)
        for user_id in range(30)
    ]
    return samples.write_tables(tmp_path_factory.mktemp("no_buyers"), views)
