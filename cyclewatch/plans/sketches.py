"""Approximate aggregations using fixed-size sketches, built in one scan without shuffling records or codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from cyclewatch.functions.periods import reporting_period_keys, has_valid_month
from cyclewatch.operators.cases import find_breaches
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import limit_fan_in
from cyclewatch.sources.warehouse import open_output, read_table

# 2^14 registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this.
_RANK_ACCURACY = 5000

# The frequent-items sketch has a count error of at most 3.5 / 16384 of the total item count.
_MAX_ITEMS_TRACKED = 12000
_FREQUENT_ITEM_THRESHOLD = 0.0015

# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 64


def approx_distinct_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct billing codes per month, per year and overall.

    Writes one HyperLogLog sketch per month to ``code_sketches``. All estimates come from that table,
    and ``estimate_codes`` can combine any other set of months without rescanning the records.
    """
    # Hash the codes first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("billing_code"), _REGISTER_BITS)
    records = limit_fan_in(
        read_table(spark, data_dir, "billing_data").filter(has_valid_month())
    )
    monthly_sketches = records.groupBy("bill_year", "bill_month").agg(
        count("*").alias("record_count"), sketch.alias("sketch")
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        sketches_write = txn.overwrite("code_sketches", monthly_sketches)
    return estimate_codes(
        sketches_write.result().withColumn("period", explode(reporting_period_keys()))
    )


def estimate_codes(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches by ``period`` into record counts and approximate distinct code counts."""
    merged = hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself
    # makes the estimate depend only on the set of codes.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return sketches.groupBy("period").agg(
        F.sum("record_count").alias("record_count"), estimate.alias("distinct_codes")
    )


def approx_deviation_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute deviation from the average per bill type, for threshold tuning.

    A threshold at the 95th percentile would be met by about 5% of records. Each ``deviation`` is an
    observed value, with a rank error of at most 0.02% of the bill type's records.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "deviations"))
    return (
        limit_fan_in(with_features(read_table(spark, data_dir, "billing_data")))
        .groupBy("bill_type")
        .agg(
            count("active_vs_avg").alias("value_count"),
            percentile_approx(
                F.abs("active_vs_avg"), probabilities, _RANK_ACCURACY
            ).alias("deviations"),
        )
        .select(
            "bill_type",
            "value_count",
            percentile_entries.alias("percentile", "deviation"),
        )
        .select("bill_type", "percentile", "value_count", "deviation")
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes that breach most frequently (heavy hitters), with approximate counts.

    Every code with more than 0.2% of all breaches is reported and none with less than 0.1%. The
    count error is less than 0.05% of all breaches.
    """
    partial_sketches = (
        find_breaches(read_table(spark, data_dir, "billing_data"))
        .selectExpr(
            "bill_type || ':' || billing_code AS item",
            f"spark_partition_id() % {_MERGE_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(item, {_MAX_ITEMS_TRACKED}) AS summary"),
            count("*").alias("breaches"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would raise an error.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {_MAX_ITEMS_TRACKED}) AS summary"),
            F.sum("breaches").alias("total"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(summary, {_MAX_ITEMS_TRACKED}))"
        )
        .filter(f"count >= {_FREQUENT_ITEM_THRESHOLD} * total")
        .selectExpr(
            "substring(item, instr(item, ':') + 1) AS billing_code",
            "substring_index(item, ':', 1) AS bill_type",
            "count AS estimated_breaches",
            "total AS total_breaches",
        )
    )
