"""Shared fixtures for the Spark session, sample datasets and temporary input directories."""

import os
from pathlib import Path

import pytest

from matchmart.operators.skew import GROUP_ROWS_SETTING
from matchmart.runtime import build_session
from tests.building import write_input_folder

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the data set under TEST_DATA_DIR to compare results on",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the path to the sample dataset, which contains all input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a dataset with enough matches to measure a small gain in accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def limit_groups(spark):
    """Yield a function that sets the row count above which groups are treated as hot keys."""
    yield lambda max_rows: spark.conf.set(GROUP_ROWS_SETTING, max_rows)
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Return a function that writes input tables to a new temporary directory and runs a query on them."""
    return lambda query, **tables: query(
        spark, write_input_folder(tmp_path_factory.mktemp("input"), **tables)
    )
