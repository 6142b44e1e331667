"""Shared SparkSession and warehouse fixtures."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milemarker.session import create_session
from tests import builders
from tests.messy_data import generate_messy_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local session with AQE partition coalescing off, so tiny inputs still span several tasks."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    """Sample warehouse with about 400 users."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse() -> str:
    """Sample warehouse with about 4,000 users, enough to evaluate a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small warehouse with nulls, duplicates, ties and orphaned foreign keys."""
    return builders.write_warehouse(
        tmp_path_factory.mktemp("messy"), **generate_messy_rows()
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Warehouse in which every table exists but is empty."""
    return builders.write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession):
    """Factory that builds a DataFrame from rows using the named table's declared schema."""
    return partial(builders.table, spark)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so unhinted joins shuffle, as they would at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
