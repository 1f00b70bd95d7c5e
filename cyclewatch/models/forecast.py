"""Forecast each billing code's monthly total one month ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regr_slope

from cyclewatch.domain import CODE_KEY
from cyclewatch.functions.periods import month_start_from_index, month_index
from cyclewatch.operators.ladders import filter_monthly_charges
from cyclewatch.sources.warehouse import read_table


def next_month_forecast(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Fit a linear trend to each code's monthly totals and extrapolate it to the next month.

    The forecast month follows the latest billed month across all codes. Months in which a code was
    not billed are excluded from its fit rather than treated as zero.
    """
    charges = filter_monthly_charges(
        read_table(spark, data_dir, "billing_data")
    ).filter("active_amount IS NOT NULL")
    trends = (
        charges.groupBy(*CODE_KEY, month_index().alias("month"))
        .agg(F.sum("active_amount").cast("double").alias("total"))
        .groupBy(*CODE_KEY)
        .agg(
            count("*").cast("int").alias("months_used"),
            regr_slope("total", "month").alias("monthly_slope"),
            avg("month").alias("mean_month"),
            avg("total").alias("mean_total"),
        )
        .filter(col("months_used") >= min_months)
    )
    return trends.withColumn(
        "next_month", charges.select(F.max(month_index()) + 1).scalar()
    ).select(
        *CODE_KEY,
        "months_used",
        "monthly_slope",
        month_start_from_index(col("next_month")).alias("forecast_month"),
        expr(
            "mean_total + monthly_slope * (next_month - mean_month) AS forecast_amount"
        ),
    )
