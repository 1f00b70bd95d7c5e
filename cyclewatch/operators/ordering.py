"""Row numbering, top-N selection and sampling without sorting a whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from cyclewatch.operators.frames import limit_fan_in
from cyclewatch.session import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the 1-based row number sorted by ``order_by``, which must have no ties.

    Rows are sorted globally and numbered within each partition. Only one count per partition is
    collected to the driver, to convert the local row numbers to global ones.
    """
    sorted_df, offset = _sort_with_partition_offsets(df, order_by, lit(1))
    return sorted_df.withColumn(
        "position", offset + col("_slot") % (1 << _ROW_BITS) + 1
    ).drop("_slot")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of an integer ``column``, using partition offsets."""
    sorted_df, offset = _sort_with_partition_offsets(df, order_by, col(column))
    partition_running_total = F.sum(column).over(
        Window.partitionBy(_partition_id()).orderBy("_slot")
    )
    return sorted_df.withColumn("running_total", offset + partition_running_total).drop(
        "_slot"
    )


def take_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with their 1-based ``position``."""
    top_df = limit_fan_in(df).orderBy(*order_by).limit(n)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key; each task deduplicates locally before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def sample_rows(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or return no rows if there are too few.

    The sample depends only on the seed and the values of the unique ``key``, not on row order
    or partitioning.
    """
    sample_df = df.orderBy(xxhash64(lit(seed).cast("bigint"), key), key).limit(
        sample_size
    )
    return sample_df.filter(df.select(count("*")).scalar() >= sample_size)


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, Column]:
    """Return the sorted rows with a ``_slot`` ID, and an offset column summing ``weight`` over earlier partitions."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_sums = dict(
        sorted_df.groupBy(_partition_id()).agg(F.sum(weight)).collect()
    )
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    return (
        sorted_df,
        from_json(lit(str(list(offsets))), "array<bigint>")[_partition_id()],
    )


def _partition_id() -> Column:
    return shiftright("_slot", _ROW_BITS).cast("int")
