"""Shared fixtures for the Spark session and the test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelwise.session import build_session
from tests.odd_tables import make_clustered_tables, make_edge_case_tables
from tests.support import write_tables

SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # Code generation takes far longer than execution on the small test datasets.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    # A large, fractional-hour UTC offset exposes any dependence on local time.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def dirty_dir() -> str:
    """The sample dataset with nulls and duplicates, falling back to the smallest dataset."""
    return get_test_data_path(
        "odd" if os.path.isdir(get_test_data_path("odd")) else "sf0.001"
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest sample dataset."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A sample dataset large enough for estimates to show approximation error."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A generated dataset with skew, ties and dirty records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def clubs_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A generated dataset with clusters of users who watch the same movies."""
    return write_tables(tmp_path_factory.mktemp("clubs"), **make_clustered_tables())
