"""Shared fixtures for the local Spark session and the sample data directories."""

import os

import pytest

from millwright.session import build_session
from millwright.sources.store import Store
from tests.helpers import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "millwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
