"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from rollmatch.session import start_session
from tests import odd_data
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Reduce planning and scheduling overhead, which dominates runtime on tiny tables.
            "spark.default.parallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a zone with daylight saving time to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_sql(medium_dir):
    return connect_duckdb(medium_dir)


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return odd_data.write_edge_case_dataset(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return odd_data.write_empty_dataset(small_dir, tmp_path_factory.mktemp("empty"))
