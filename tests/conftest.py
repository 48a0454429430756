"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.datasets import Record, generate_edge_case_tables, write_dataset
from tests.helpers import create_df
from trailmart.session import build_session
from trailmart.sources.layouts import TableLayout
from trailmart.sources.tables import ParquetTable

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    # Use only the C1 JIT compiler, which suits thousands of tiny jobs.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    session = build_session(
        "trailmart tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # The test data spans a DST transition in this zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dataset() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Callable[..., ParquetTable]:
    """Return a factory that creates a table under `tmp_path` and loads any given records."""

    def create_table(
        name: str, layout: TableLayout, records: Sequence[Record] = ()
    ) -> ParquetTable:
        parquet_table = ParquetTable(spark, str(tmp_path / name), layout)
        if records:
            parquet_table.replace(create_df(spark, layout, records))
        return parquet_table

    return create_table
