"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stopclock.operators.ordered import GROUP_ROWS_SETTING
from stopclock.operators.sizing import BROADCAST_ROWS_SETTING
from stopclock.session import get_spark_session, overridden
from stopclock.sources.warehouse import Warehouse
from tests.builders import write_dataset
from tests.messy_network import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Query planning dominates on tiny inputs, so the C1 JIT compiler alone is fastest.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A half-hour offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return get_spark_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_input_paths(spark):
        yield


def get_sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def large_input_paths(spark: SparkSession) -> AbstractContextManager:
    """Force the large-input code paths by splitting groups and disabling broadcasts."""
    settings = {
        GROUP_ROWS_SETTING: "6",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return overridden(spark, settings)
