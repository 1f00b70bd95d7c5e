"""Spark configuration fixtures for the text operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate execution on large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield
