from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skylift.registry import all_jobs
from skylift.session import build_session
from skylift.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import sorted_values
from tests.support.plans import LARGE_DATA_SETTINGS, settings
from tests.support.tables import INPUT_TABLES, land_file


def _add_empty_tables(directory: Path) -> str:
    for table in INPUT_TABLES:
        land_file(directory, table, [])
    return str(directory)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on daylight saving time or the JVM's default charset.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC",
            # These settings only reduce the overhead of running many small jobs.
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_large_data(spark: SparkSession) -> Iterator[None]:
    """Make Spark plan small tables as it would large ones: no broadcasts, many partitions."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the team's tables"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """Create a directory of empty input tables for the test to populate."""
    return _add_empty_tables(tmp_path / "data")


@pytest.fixture
def worked(spark: SparkSession, data_dir: str) -> Callable[..., list[tuple]]:
    """Return a helper that writes input rows, runs a job and collects the selected columns."""

    def run_job(job: str, columns: str = "*", **tables: list[dict]) -> list[tuple]:
        specs = {table.name: table for table in INPUT_TABLES}
        for name, rows in tables.items():
            land_file(data_dir, specs[name], rows)
        return sorted_values(all_jobs()[job](spark, data_dir).select(*columns.split()))

    return run_job


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _add_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory, seed=1)
    return str(directory)
