"""Management reports over the stored history.

Each report first aggregates the records to one row per code or type and month. Window functions run
over those rows, so window size is bounded by the number of months regardless of a code's record count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    row_number,
)

from cyclewatch.domain import BILL_TYPES, CODE_KEY, MONEY_TOTAL_TYPE
from cyclewatch.functions.amounts import sum_money, safe_divide
from cyclewatch.functions.periods import (
    reporting_period_keys,
    month_start_from_index,
    has_valid_month,
    month_index,
    month_key,
    year_key,
)
from cyclewatch.operators.cases import find_breaches, with_case_flag
from cyclewatch.operators.frames import join_lookup
from cyclewatch.operators.ladders import filter_monthly_charges
from cyclewatch.operators.rules import audit
from cyclewatch.session import materialize
from cyclewatch.sources.warehouse import read_table


def trend_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each bill type's total; null if the previous month is missing.

    Total rows are excluded to avoid double-counting their sheet.
    """
    previous_month_window = (
        Window.partitionBy("bill_type").orderBy("month").rangeBetween(-1, -1)
    )
    totals = _totals_by_month(spark, data_dir).withColumn(
        "previous_total", F.max("total_amount").over(previous_month_window)
    )
    change = expr("total_amount - previous_total")
    return totals.select(
        "bill_type",
        month_start_from_index(col("month")).alias("month_start"),
        "total_amount",
        "previous_total",
        change.cast(MONEY_TOTAL_TYPE).alias("change_amount"),
        safe_divide(change, col("previous_total")).alias("change_ratio"),
    )


def trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bill type's monthly and year-to-date totals year over year.

    Comparing the same calendar month controls for seasonality. Both prior-year values are null if the
    bill type has no records for that month of the prior year.
    """
    ytd_window = Window.partitionBy("bill_type", "bill_year").orderBy("month")
    prior_year_window = (
        Window.partitionBy("bill_type").orderBy("month").rangeBetween(-12, -12)
    )
    totals = _totals_by_month(spark, data_dir).repartition("bill_type")
    yoy_totals = totals.withColumn(
        "ytd_amount", F.sum("total_amount").over(ytd_window).cast(MONEY_TOTAL_TYPE)
    ).select(
        "bill_type",
        "bill_year",
        "bill_month",
        "total_amount",
        "ytd_amount",
        F.max("total_amount").over(prior_year_window).alias("prior_total"),
        F.max("ytd_amount").over(prior_year_window).alias("prior_ytd"),
    )
    return yoy_totals.withColumn(
        "yoy_ratio", safe_divide(expr("total_amount - prior_total"), col("prior_total"))
    )


def trend_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cycle number's billed total and anomaly rate with the previous calendar month.

    This exposes problems in a single billing run that the bill type total would mask.
    """
    previous_month_window = (
        Window.partitionBy("cycle_number").orderBy("month").rangeBetween(-1, -1)
    )
    totals = (
        filter_monthly_charges(
            audit(read_table(spark, data_dir, "billing_data"), "cycle_id")
        )
        .groupBy("cycle_number", month_index().alias("month"))
        .agg(
            F.count("*").alias("record_count"),
            sum_money().alias("total_amount"),
            (count_if("is_anomaly") / F.count("*")).alias("anomaly_rate"),
        )
    )
    previous_total = F.max("total_amount").over(previous_month_window)
    return totals.select(
        "cycle_number",
        month_start_from_index(col("month")).alias("month_start"),
        "record_count",
        "total_amount",
        safe_divide(col("total_amount") - previous_total, previous_total).alias(
            "change_ratio"
        ),
        "anomaly_rate",
        F.max("anomaly_rate").over(previous_month_window).alias("previous_rate"),
    )


def management_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billing volume and case rate, with subtotals by period and by bill type.

    ``period`` is 'YYYY-MM', 'YYYY' or 'all'. Only charges of the four bill types are included, and
    ``code_count`` is the exact number of distinct codes at every level.
    """
    charges = filter_monthly_charges(
        read_table(spark, data_dir, "billing_data")
    ).filter(col("bill_type").isin(*BILL_TYPES))
    totals = (
        with_case_flag(charges, read_table(spark, data_dir, "anomaly_cases"))
        .groupBy("bill_year", "bill_month", "bill_type")
        .agg(
            F.count("*").alias("records"),
            count_if("has_case").alias("cases"),
            sum_money().alias("amount"),
        )
        .withColumn("period", explode(reporting_period_keys()))
        .withColumn("bill_type", explode(array("bill_type", lit("all"))))
        .groupBy("period", "bill_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("cases").alias("case_count"),
            sum_money("amount").alias("total_amount"),
        )
    )
    return totals.join(
        _count_distinct_codes(charges), ["period", "bill_type"]
    ).selectExpr(
        "period",
        "bill_type",
        "record_count",
        "code_count",
        "case_count",
        "total_amount",
        "case_count / record_count AS case_rate",
    )


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top codes by absolute net change per bill type and month, with each one's share of the total.

    Each task keeps only its local top ``count`` rows per group before the ranking shuffle.
    """
    group_cols = ["bill_year", "bill_month", "bill_type"]
    net_changes = materialize(
        filter_monthly_charges(read_table(spark, data_dir, "billing_data"))
        .groupBy(*group_cols, "billing_code")
        .agg(sum_money("active_amount - amount_1_ago").alias("net_change"))
        .filter("net_change != 0")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.abs("net_change").desc(), "billing_code"
    )
    top_codes = net_changes.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= count)
    total_abs_change = net_changes.groupBy(*group_cols).agg(
        F.sum(F.abs("net_change")).alias("movement")
    )
    share = safe_divide(F.abs("net_change"), col("movement")).alias("movement_share")
    return join_lookup(top_codes, total_abs_change, group_cols).select(
        *group_cols, "billing_code", "position", "net_change", share
    )


def recurring_issues(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find codes that breach thresholds for at least ``min_months`` consecutive months, one row per streak.

    A streak suggests a persistent problem, or a threshold too tight for that code, rather than a one-off event.
    """
    breaches = find_breaches(
        read_table(spark, data_dir, "billing_data").filter(has_valid_month())
    )
    monthly_counts = breaches.groupBy(*CODE_KEY, month_index().alias("month")).count()
    # Gaps and islands: month index minus row number is constant within a streak, so it identifies the streak.
    streak_id = col("month") - row_number().over(
        Window.partitionBy(*CODE_KEY).orderBy("month")
    )
    streaks = (
        monthly_counts.withColumn("streak", streak_id)
        .groupBy(*CODE_KEY, "streak")
        .agg(
            month_start_from_index(F.min("month")).alias("first_month"),
            month_start_from_index(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("count").alias("breaches"),
        )
    )
    return streaks.filter(col("months") >= min_months).drop("streak")


def emerging_issues(
    spark: SparkSession,
    data_dir: str,
    recent_months: int = 3,
    growth: int = 2,
    min_cases: int = 2,
) -> DataFrame:
    """Find codes whose case rate (the share of records with a case) has risen in recent months.

    A code needs at least ``min_cases`` recent cases and a recent rate of at least ``growth`` times its
    earlier rate. Codes without earlier records have no baseline and are excluded.
    """
    records = read_table(spark, data_dir, "billing_data").filter(has_valid_month())
    is_recent = (
        month_index() > records.select(F.max(month_index()) - recent_months).scalar()
    )
    records_with_recency = records.select(
        "record_id", *CODE_KEY, is_recent.alias("is_recent")
    )
    counts = (
        with_case_flag(
            records_with_recency, read_table(spark, data_dir, "anomaly_cases")
        )
        .groupBy(*CODE_KEY)
        .agg(
            expr("count_if(is_recent) AS recent_records"),
            expr("count_if(is_recent AND has_case) AS recent_cases"),
            expr("count_if(NOT is_recent) AS earlier_records"),
            expr("count_if(NOT is_recent AND has_case) AS earlier_cases"),
        )
    )
    # Compare the rates by cross-multiplying, casting to decimal to avoid bigint overflow.
    growth_condition = (
        "CAST(recent_cases AS decimal(18,0)) * earlier_records"
        f" >= CAST({growth:d} * earlier_cases AS decimal(18,0)) * recent_records"
    )
    return counts.filter(
        f"recent_cases >= {min_cases:d} AND earlier_records > 0 AND {growth_condition}"
    )


def _count_distinct_codes(charges: DataFrame) -> DataFrame:
    """Count distinct codes per period and bill type.

    Each code's months are encoded as one bitmask per year, which reduces shuffled rows by up to 12x.
    """
    month_bitmasks = charges.groupBy(*CODE_KEY, "bill_year").agg(
        expr("bit_or(shiftleft(1, bill_month)) AS months")
    )
    grouping_sets = [
        ["billing_code", *year_cols, *type_cols]
        for year_cols in (["bill_year"], [])
        for type_cols in (["bill_type"], [])
    ]
    return (
        month_bitmasks.groupingSets(grouping_sets, *CODE_KEY, "bill_year")
        .agg(bit_or("months").alias("months"))
        .withColumn("bill_month", explode(lit([None, *range(1, 13)])))
        .filter(
            "bill_month IS NULL OR (bill_year IS NOT NULL AND bit_get(months, bill_month) = 1)"
        )
        .groupBy("bill_year", "bill_month", "bill_type")
        .agg(
            coalesce(month_key(), year_key(), lit("all")).alias("period"),
            F.count("*").alias("code_count"),
        )
        .fillna("all", ["bill_type"])
    )


def _totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    charges = filter_monthly_charges(read_table(spark, data_dir, "billing_data"))
    totals = charges.groupBy("bill_type", "bill_year", "bill_month").agg(
        sum_money().alias("total_amount")
    )
    return totals.withColumn("month", month_index())
