"""Fixtures for the shared Spark session, the sample tables and small per-test data sources."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapledger.folders import CHECKPOINT_DIR
from tapledger.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tapledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST skips an hour here on 9 March 2025, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write an edge-case source with nulls, ties, duplicates, boundary timestamps and hot keys (a third of rows)."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a source in which every table is empty."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a source from lists of dicts. Omitted columns are null; omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small tables to use the query plans intended for large ones."""
    with settings(spark, LARGE_SCALE_CONF):
        yield
