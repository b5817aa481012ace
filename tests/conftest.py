"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables

hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Root directory of the sample datasets, set by ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_folder) -> str:
    """Path to a dataset with a few thousand sessions."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_folder) -> str:
    """Path to a dataset with about 30,000 sessions."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large(data_folder) -> str:
    """Path to a dataset with about 300,000 sessions."""
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path, with special characters, to a small dataset of ties, boundary values, nulls and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("tables") / "año 100%", **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which only the seed tables have rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate production-scale tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
