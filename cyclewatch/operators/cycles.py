"""Filters and aggregations for stored billing cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from cyclewatch.functions.periods import month_key
from cyclewatch.operators.frames import limit_fan_in

RECENT_MONTHS = 6


def filter_recent_cycles(
    cycles: DataFrame, months: int = RECENT_MONTHS, as_of: str | None = None
) -> DataFrame:
    """Keep the cycles processed since ``months`` calendar months before ``as_of`` (default: the latest ``processed_at``)."""
    reference_time = (
        cycles.select(F.max("processed_at")).scalar()
        if as_of is None
        else lit(as_of).cast("timestamp_ntz")
    )
    return cycles.filter(
        col("processed_at") >= reference_time - expr(f"INTERVAL {months:d} MONTHS")
    )


def prune_older_cycles(df: DataFrame, cycles: DataFrame) -> DataFrame:
    """Filter out rows below the minimum ``cycle_id`` in ``cycles``, so that the Parquet scan can skip older data."""
    return df.filter(col("cycle_id") >= cycles.select(F.min("cycle_id")).scalar())


def filter_latest_cycles_with_candidates(
    records: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Keep the records of the latest cycles by id, going back far enough to include ``count`` of the ``candidates``."""
    latest = (
        limit_fan_in(candidates.select("cycle_id"))
        .orderBy(desc("cycle_id"))
        .take(count)
    )
    return (
        records.filter(col("cycle_id") >= latest[-1].cycle_id)
        if latest and len(latest) == count
        else records
    )


def count_records_by_cycle(
    audited: DataFrame, *extra_aggs: Column, key: str = "cycle_id"
) -> DataFrame:
    """Count each cycle's rows as ``total_records`` and its flagged rows as ``anomaly_count``, plus any ``extra_aggs``."""
    return audited.groupBy(key).agg(
        F.count("*").alias("total_records"),
        count_if("is_anomaly").alias("anomaly_count"),
        *extra_aggs,
    )


def summarize_months(cycle_counts: DataFrame) -> DataFrame:
    """Aggregate cycle, record and anomaly counts by billing month."""
    return cycle_counts.groupBy(month_key().alias("month_key")).agg(
        F.count("*").alias("cycles"),
        expr("coalesce(sum(total_records), 0) AS total_records"),
        expr("coalesce(sum(anomaly_count), 0) AS total_anomalies"),
    )
