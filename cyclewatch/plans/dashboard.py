"""Metrics for the dashboard's cards, charts and filters.

The "recent" lookback window is measured from the latest processing time, or from ``as_of``, an ISO date or timestamp.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, grouping, row_number, when

from cyclewatch.domain import BILL_TYPES, CODE_KEY
from cyclewatch.functions.amounts import sum_money
from cyclewatch.functions.periods import has_valid_month, month_key
from cyclewatch.operators.cycles import (
    RECENT_MONTHS,
    filter_recent_cycles,
    prune_older_cycles,
)
from cyclewatch.operators.frames import (
    create_literal_df,
    join_lookup,
    cross_join_totals,
    with_metrics,
)
from cyclewatch.operators.ordering import take_top_n
from cyclewatch.sources.warehouse import read_table


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return one row of dashboard KPIs: total revenue and counts of cases, critical cases and cycles.

    Revenue and case counts are all-time and cover every row, including grand totals and duplicates.
    Only the cycle count is limited to the lookback window.
    """
    cases_df = read_table(spark, data_dir, "anomaly_cases")
    recent_cycles_df = filter_recent_cycles(
        read_table(spark, data_dir, "billing_cycles"), as_of=as_of
    )
    return cross_join_totals(
        read_table(spark, data_dir, "billing_data").select(
            sum_money().alias("total_revenue")
        ),
        cases_df.selectExpr(
            "count(*) AS anomalies_detected",
            "count_if(severity = 'critical') AS critical_issues",
        ),
        recent_cycles_df.selectExpr("count(*) AS processing_cycles"),
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by severity, by anomaly type and by both, excluding groups with empty values.

    ``breakdown`` identifies each row's grouping set, and the rolled-up column is set to 'all'.
    Unexpected spellings form separate groups so that they get noticed.
    """
    counts_df = (
        read_table(spark, data_dir, "anomaly_cases")
        .groupBy("severity", "anomaly_type")
        .count()
    )
    breakdown = (
        when(grouping("severity") == 1, "type")
        .when(grouping("anomaly_type") == 1, "severity")
        .otherwise("both")
    )
    return (
        counts_df.groupingSets(
            [["severity"], ["anomaly_type"], ["severity", "anomaly_type"]],
            "severity",
            "anomaly_type",
        )
        .agg(breakdown.alias("breakdown"), F.sum("count").alias("case_count"))
        .fillna("all", ["severity", "anomaly_type"])
        .filter("severity != '' AND anomaly_type != ''")
        .select("breakdown", "severity", "anomaly_type", "case_count")
    )


def anomalies_by_bill_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases for each of the four bill types, with 0 for a type that has none.

    The chart always shows the same four slices, so cases of any other type are excluded.
    """
    counts_df = (
        read_table(spark, data_dir, "anomaly_cases")
        .groupBy("bill_type")
        .agg(F.count("*").alias("case_count"))
    )
    return with_metrics(
        create_literal_df(spark, ({"bill_type": name} for name in BILL_TYPES)),
        counts_df,
        "bill_type",
    )


def top_anomaly_codes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the billing codes with the most anomaly cases.

    These codes create the most work for analysts, regardless of review outcome. Ties are broken by
    billing code and bill type.
    """
    counts_df = (
        read_table(spark, data_dir, "anomaly_cases")
        .groupBy(*CODE_KEY)
        .agg(F.count("*").alias("case_count"))
    )
    return take_top_n(counts_df, [desc("case_count"), *CODE_KEY], count)


def recent_cycles(
    spark: SparkSession,
    data_dir: str,
    months: int = RECENT_MONTHS,
    as_of: str | None = None,
) -> DataFrame:
    """List recently processed cycles with their record count, case count and billed amount.

    Records and cases are aggregated separately before joining to avoid join fan-out.
    """
    cycles_df = filter_recent_cycles(
        read_table(spark, data_dir, "billing_cycles"), months, as_of
    )
    record_totals_df = (
        prune_older_cycles(read_table(spark, data_dir, "billing_data"), cycles_df)
        .groupBy("cycle_id")
        .agg(F.count("*").alias("record_count"), sum_money().alias("total_amount"))
    )
    case_counts_df = (
        read_table(spark, data_dir, "anomaly_cases")
        .groupBy("cycle_id")
        .agg(F.count("*").alias("case_count"))
    )
    summary_df = with_metrics(
        with_metrics(cycles_df, record_totals_df, "cycle_id"),
        case_counts_df,
        "cycle_id",
    )
    return summary_df.select(
        "cycle_id", "processed_at", "record_count", "case_count", "total_amount"
    )


def monthly_totals(
    spark: SparkSession,
    data_dir: str,
    months: int = RECENT_MONTHS,
    as_of: str | None = None,
) -> DataFrame:
    """Sum the billed amounts of recent cycles by billing month and bill type.

    Records are pre-aggregated per cycle before the join, so no raw records are shuffled.
    """
    group_keys = ("bill_year", "bill_month", "bill_type")
    cycles_df = filter_recent_cycles(
        read_table(spark, data_dir, "billing_cycles"), months, as_of
    )
    records_df = prune_older_cycles(
        read_table(spark, data_dir, "billing_data"), cycles_df
    )
    cycle_totals_df = records_df.groupBy("cycle_id", *group_keys).agg(
        sum_money().alias("amount")
    )
    recent_totals_df = join_lookup(
        cycle_totals_df, cycles_df.select("cycle_id"), "cycle_id", "inner"
    )
    return recent_totals_df.groupBy(*group_keys).agg(
        sum_money("amount").alias("total_amount")
    )


def monthly_pivot(
    spark: SparkSession,
    data_dir: str,
    months: int = RECENT_MONTHS,
    as_of: str | None = None,
) -> DataFrame:
    """Pivot the latest monthly totals into one column for each of the chart's four bill types.

    A type with no records in a month is null, which the chart draws as a gap rather than zero.
    """
    columns = {
        f"{name.lower()}_total": f"max(if(bill_type = '{name}', total_amount, NULL))"
        for name in BILL_TYPES
    }
    totals_df = monthly_totals(spark, data_dir, months, as_of).filter(has_valid_month())
    pivot_df = totals_df.groupBy("bill_year", "bill_month").agg(
        *(expr(sql).alias(name) for name, sql in columns.items())
    )
    latest_df = (
        pivot_df.orderBy(desc("bill_year"), desc("bill_month"))
        .limit(months)
        .orderBy("bill_year", "bill_month")
    )
    return latest_df.select(month_key().alias("month_key"), *columns)


def month_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the billing months that have records, oldest first, for the month filter.

    Months come from the cycles rather than the records, because the filter matches on the cycle's month.
    """
    cycle_ids_df = (
        read_table(spark, data_dir, "billing_data").select("cycle_id").distinct()
    )
    cycles_df = (
        read_table(spark, data_dir, "billing_cycles")
        .filter(has_valid_month())
        .join(cycle_ids_df, "cycle_id")
    )
    months_df = cycles_df.select("bill_year", "bill_month").distinct()
    # This unpartitioned window runs in a single task, which is safe because the number of months is bounded.
    position = row_number().over(Window.orderBy("bill_year", "bill_month"))
    return months_df.select(
        month_key().alias("month_key"),
        expr(
            "date_format(make_date(2000, bill_month, 1), 'MMMM') || ' ' || bill_year AS month_label"
        ),
        position.alias("position"),
    )
