"""DataFrame helpers shared across operators."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from cyclewatch.operators.frames import (
    join_lookup,
    split_by_candidate_keys,
    unique_column_name,
)
from cyclewatch.session import stage

# Clean up shuffle files after each step, and limit Arrow batches sent to Python to a few megabytes.
_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce memory and scratch disk usage."""
    with ExitStack() as stack:
        for name, value in _STEP_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` under ``lean_steps`` and stage the result in shared storage.

    The staged table survives executor loss, and Spark plans joins using its actual size.
    """
    with lean_steps(rows.sparkSession):
        return stage(rows)


def sort_merge_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``join_lookup`` as a sort-merge join, for inputs that both scale with the corpus and must not be broadcast.

    Spark estimates input size from compressed files and ignores the rows added by ``explode``,
    so an input estimated at a few megabytes can become a gigabyte-sized hash table.
    """
    return join_lookup(rows, lookup_table.hint("merge"), join_keys, how)


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``, making each group contiguous for ``rebatch_by_group``."""
    return rows.repartition(key).sortWithinPartitions(key)


def row_key() -> Column:
    """Hash a document's id and text into a key that distinguishes rows with null or duplicate ids."""
    return xxhash64("doc_id", "text").alias("row_key")


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, key: Column
) -> DataFrame:
    """Drop documents whose ``key`` appears in the single-column ``excluded_keys``, preserving all columns."""
    key_name = unique_column_name(docs)
    excluded_keys = materialize(excluded_keys.distinct()).toDF(key_name)
    candidates, non_candidates = split_by_candidate_keys(docs, excluded_keys, key)
    return non_candidates.union(
        candidates.join(excluded_keys, key == col(key_name), "anti")
    )
