"""DataFrame utilities: skew-tolerant lookup joins, filters that avoid pushdown, and literal tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# Enough tasks to keep a large cluster busy, but few enough for one task to merge their partial results.
_MAX_FAN_IN_TASKS = 10_000
_UNBOUNDED_PARTITIONS = 2**31 - 1
# The Bloom filter has at most 2 ** 20 words of 64 bits, regardless of the number of keys.
_CELL_BITS = 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that has one row per key.

    Spark broadcasts the lookup table if it is under the broadcast threshold. Otherwise, adaptive query
    execution splits skewed partitions, but only if the join has its own shuffles and shares none with
    an upstream or downstream aggregation. Adding a hash of the keys as an extra join key guarantees
    that. The join keys must have the same types on both sides.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = f"hash({', '.join(keys)}) AS _route"
    joined_df = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), [*keys, "_route"], how
    )
    return joined_df.drop("_route")


def with_exists_flag(
    df: DataFrame, other_df: DataFrame, keys: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether ``other_df`` has a row with the same keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    existing_keys_df = (
        other_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    )
    return join_lookup(df, existing_keys_df, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def with_metrics(df: DataFrame, metrics_df: DataFrame, key: str) -> DataFrame:
    """Left-join aggregated metrics on a unique key, replacing existing ones and filling numeric nulls with 0."""
    metric_columns = [name for name in metrics_df.columns if name != key]
    return (
        df.drop(*metric_columns).join(metrics_df, key, "left").fillna(0, metric_columns)
    )


def filter_by_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``other_df`` to enable Parquet data skipping.

    Use this before a join or aggregation where only the matching rows are needed.
    """
    min_key, max_key = other_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(min_key, max_key))


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df`` and definite non-matches.

    Only the candidates need to be shuffled for an exact join. The keys are broadcast as a single-hash
    Bloom filter of bounded size, so the false positive rate grows with the number of keys.
    """

    def hash_to_index_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value.cast("bigint"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return shiftrightunsigned(key_hash, 64 - _CELL_BITS), bit_mask

    word_index, bit_mask = hash_to_index_and_mask(keys_df[0])
    temp_columns = [f"{unique_column_name(df)}{suffix}" for suffix in ("cell", "bits")]
    bloom_filter_df = (
        keys_df.groupBy(word_index).agg(bit_or(bit_mask)).toDF(*temp_columns)
    )
    word_index, bit_mask = hash_to_index_and_mask(key)
    joined_df = df.join(
        broadcast(bloom_filter_df), word_index == col(temp_columns[0]), "left"
    )
    is_candidate = key.isNotNull() & (
        coalesce(col(temp_columns[1]).bitwiseAND(bit_mask), lit(0)) != 0
    )
    return joined_df.filter(is_candidate).drop(*temp_columns), joined_df.filter(
        ~is_candidate
    ).drop(*temp_columns)


def unique_column_name(df: DataFrame) -> str:
    """Generate a column name that avoids collisions by being longer than any in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without recomputing them.

    Catalyst pushes a regular filter towards the scan by inlining each column's definition at every
    reference, so a rule over parsed cells would parse each cell dozens of times. Exploding to zero
    or one row gives the same result and is not pushed down.
    """
    row_generator = explode(when(condition, array(lit(True))))
    return df.select("*", row_generator.alias("_kept")).drop("_kept")


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary to keep the generated method small enough for the JIT compiler.

    Spark does not fuse code across a coalesce, and this one neither shuffles nor merges partitions.
    """
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Cap the partition count before a step that merges one partial result per task."""
    return df.coalesce(_MAX_FAN_IN_TASKS)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_totals(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = union_by_name(dfs)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the plan, so reading it needs no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)
