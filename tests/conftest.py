"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberline.operators.skew import HOT_KEY_MIN_ROWS
from emberline.session import build_session
from tests.fleet import write_edge_case_fleet, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A time zone with a half-hour offset exposes expressions that incorrectly depend on local time.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(configure) -> None:
    """Force hot-key splitting even on small tables."""
    configure(HOT_KEY_MIN_ROWS, 1)
    configure("spark.sql.shuffle.partitions", 12)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001, sf0.01 and sf0.1",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
