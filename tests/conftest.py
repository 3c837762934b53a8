"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tests.settings import LARGE_SCALE_CONF, changed
from tillhouse import Warehouse
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with daylight saving, which must not affect results."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # The tests run many tiny query plans, so full JIT optimisation is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed(spark, {key: value}))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with changed(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def retail_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
