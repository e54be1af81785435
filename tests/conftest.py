"""Shared fixtures for the Spark session, datasets and scratch tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from benefitmart import workspace
from benefitmart.session import build_session
from tests.odd_data import write_empty_datasets, write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks once, to mimic cluster behavior."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: it is not worth its overhead for thousands of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset directories by name: samples at three scale factors, a small edge-case set and an empty set."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    folders = {
        scale_factor: samples_dir / scale_factor
        for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
    }
    folders["odd"] = write_edge_case_datasets(tmp_path_factory.mktemp("odd"))
    folders["empty"] = write_empty_datasets(tmp_path_factory.mktemp("empty"))
    return {name: str(folder) for name, folder in folders.items()}


@pytest.fixture
def table(spark: SparkSession) -> str:
    """The name of a table that does not exist yet."""
    return workspace.new_scratch_table_name(spark, "test")
