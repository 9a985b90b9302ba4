"""Shared pytest fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.odd_tables import write_dirty_tables
from tourcube.session import session_builder


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("tourcube-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample data at the smallest scale factor with enough series to evaluate an estimate."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample data with ten times as many territories as `sample_dir`."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and dirty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def input_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new input directory."""

    def create_input_dir(**rows_by_table: Iterable[dict]) -> str:
        return made_up.write_tables(tmp_path_factory.mktemp("input"), **rows_by_table)

    return create_input_dir


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return a temporary directory path for test output."""
    return str(tmp_path / "root")
