"""Shared fixtures for the Spark session and the gauge network datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugehouse.session import build_session, settings_in_force
from tests.awkward import generate_edge_case_tables
from tests.builders import write_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session whose time zone has a DST transition on 2024-03-10, within the test readings.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            settings_in_force(spark, {name: value})
        )


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Path to the 10-station sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the 100-station sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case dataset full of invalid records, ties and boundary values."""
    return write_network(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def network(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a dataset from rows keyed by table name and returns its path."""
    return lambda **tables: write_network(tmp_path_factory.mktemp("network"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "target")
