"""Shared fixtures for the Spark session, sample data and edge-case tables."""

import os
from pathlib import Path

import pytest

from emberscope.session import get_session
from tests import odd_tables
from tests.limits import shrunk_limits


@pytest.fixture(scope="session")
def spark():
    session = get_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    # Use a large UTC offset to catch dates mistakenly computed in the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(folder, seed=7)
    return folder


@pytest.fixture
def tiny_limits(spark):
    with shrunk_limits(spark):
        yield
