"""Partition reports and exports so that a single cycle can be read without a full scan.

Most cycles have about a hundred rows, so partitioning by cycle would create millions of small files.
Instead, each partition covers a range of ids and its files are sorted by id. A lookup prunes to one
partition, and Parquet statistics skip the other cycles in it.
"""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cyclewatch.sources.warehouse import Transaction, Warehouse

_IDS_PER_FOLDER = 100_000


def write_by_cycle(
    txn: Transaction, table_name: str, df: DataFrame, key: str, order_by: Sequence[str]
) -> Future[DataFrame]:
    """Overwrite ``table_name`` with ``df``, sorted by the cycle ``key`` and then by ``order_by``.

    The sort range-partitions on all of these columns, so a very large cycle spans consecutive files.
    """
    partition_col = f"from_{key}"
    partitioned_df = df.withColumn(
        partition_col, expr(f"{key} - pmod({key}, {_IDS_PER_FOLDER})")
    )
    return txn.overwrite(
        table_name,
        partitioned_df.orderBy(partition_col, key, *order_by),
        partition_by=partition_col,
    )


def read_cycle(
    warehouse: Warehouse, table_name: str, key: str, value: int
) -> DataFrame:
    """Read the rows of one cycle from a table written by ``write_by_cycle``."""
    partition_col = f"from_{key}"
    df = warehouse.read(table_name).filter(
        col(partition_col) == value - value % _IDS_PER_FOLDER
    )
    return df.filter(col(key) == value).drop(partition_col)
