"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cyclewatch.session import build_session
from cyclewatch.sources.schemas import SCHEMAS
from tests.awkward import awkward_tables
from tests.helpers import collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to simulate task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables of a few thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with nulls, ties, duplicates, orphaned foreign keys and boundary amounts."""
    folder = tmp_path_factory.mktemp("awkward tables")
    for part in range(2):
        write_tables(
            folder, **{name: rows[part::2] for name, rows in awkward_tables().items()}
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An empty table for every schema."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def partitioned_dir(
    spark: SparkSession, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The edge-case billing records, partitioned by year and month so those columns exist only in directory names."""
    folder = tmp_path_factory.mktemp("partitioned")
    records = spark.read.parquet(f"{awkward_dir}/billing_data.parquet")
    records.write.partitionBy("bill_year", "bill_month").parquet(
        f"{folder}/billing_data.parquet"
    )
    return str(folder)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """An output directory with a space in its name."""
    return str(tmp_path / "audit output")


@pytest.fixture
def result_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Run a job on only the given tables and return its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path_factory.mktemp("example"), **tables))
    )
