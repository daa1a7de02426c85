"""Fixtures for the shared Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import untidy
from tidetable import build_session

pytest.register_assert_rewrite("tests.comparing", "tests.purposes")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional UTC offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tidetable-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of the generated tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory, small_dir) -> str:
    """Directory of the same tables, filled with the edge cases their data contracts allow."""
    return untidy.write_dataset(
        tmp_path_factory.mktemp("untidy"), small_dir, untidy.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Directory of the same tables with no rows."""
    empty_tables = {name: [] for name in untidy.tables()}
    return untidy.write_dataset(
        tmp_path_factory.mktemp("empty"), small_dir, empty_tables
    )
