"""Reports for comparing detection rules and tuning their thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline

from cyclewatch.domain import BILL_TYPES
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import create_literal_df, join_lookup, with_metrics
from cyclewatch.operators.rules import (
    DEFAULT_BUSINESS_RULE,
    DEFAULT_STATISTICAL_RULE,
    audit,
    meets_thresholds,
)
from cyclewatch.sources.warehouse import read_table


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records flagged by both rules, by only one and by neither, per bill type.

    The single-rule counts are the alerts analysts would gain or lose if one rule replaced the other.
    """
    rule_flags = audit(read_table(spark, data_dir, "billing_data"), "cycle_id").select(
        "bill_type",
        col("is_anomaly").alias("statistical"),
        DEFAULT_BUSINESS_RULE.reason().isNotNull().alias("business"),
    )
    return rule_flags.groupBy("bill_type").agg(
        expr("count_if(statistical AND business) AS both_rules"),
        expr("count_if(statistical AND NOT business) AS statistical_only"),
        expr("count_if(business AND NOT statistical) AS business_only"),
        expr("count_if(NOT statistical AND NOT business) AS neither"),
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    absolute_limits: Sequence[int] = (10000, 25000, 50000, 100000),
    percent_limits: Sequence[int] = (10, 25, 50, 100),
) -> DataFrame:
    """Count the records and distinct codes that each threshold pair would flag, per bill type.

    All pairs are evaluated in a single per-code aggregation, so the records are scanned and shuffled once.
    """
    threshold_pairs = list(product(absolute_limits, percent_limits))
    records = with_features(
        read_table(spark, data_dir, "billing_data").filter(
            col("bill_type").isin(*BILL_TYPES)
        )
    )
    counts_by_code = records.groupBy("bill_type", "billing_code").agg(
        count("active_vs_avg").alias("tested"),
        *(
            count_if(meets_thresholds(f"{dollars:d}", f"{percent:d} / 100")).alias(
                f"alerts_{i}"
            )
            for i, (dollars, percent) in enumerate(threshold_pairs)
        ),
    )
    counts_by_type = counts_by_code.groupBy("bill_type").agg(
        F.sum("tested").alias("tested"),
        *(expr(f"sum(alerts_{i}) AS flagged_{i}") for i in range(len(threshold_pairs))),
        *(
            expr(f"count_if(alerts_{i} > 0) AS codes_{i}")
            for i in range(len(threshold_pairs))
        ),
    )
    all_types = with_metrics(
        create_literal_df(spark, ({"bill_type": name} for name in BILL_TYPES)),
        counts_by_type,
        "bill_type",
    )
    stack_args = ", ".join(
        f"{dollars:d}, {percent:d}, tested, flagged_{i}, codes_{i}"
        for i, (dollars, percent) in enumerate(threshold_pairs)
    )
    return all_types.selectExpr(
        "bill_type",
        f"stack({len(threshold_pairs)}, {stack_args}) AS (absolute_limit, percent_limit, tested, flagged, flagged_codes)",
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision of each clause of the two rules against analysts' case outcomes.

    A record counts toward every clause it matches. ``confirmed_share`` covers only records with a
    closed case, so a low value indicates a clause that mostly produces false positives.
    """
    clauses = {
        "z": DEFAULT_STATISTICAL_RULE.z_hit(),
        "percent": DEFAULT_STATISTICAL_RULE.percent_hit(),
        "threshold": DEFAULT_BUSINESS_RULE.over_limits(),
        "drop": col("drop_to_zero"),
        "new": col("new_code"),
    }
    audited = audit(read_table(spark, data_dir, "billing_data"), "cycle_id")
    clause_flags = audited.select(
        "record_id",
        *(condition.alias(f"by_{name}") for name, condition in clauses.items()),
    )
    flagged_records = clause_flags.filter(" OR ".join(f"by_{name}" for name in clauses))
    case_outcomes = (
        read_table(spark, data_dir, "anomaly_cases")
        .groupBy("record_id")
        .agg(
            expr("any(status = 'resolved') AS confirmed"),
            expr("any(status = 'false_positive') AS dismissed"),
        )
    )
    count_exprs = ", ".join(
        f"struct('{name}' AS clause, count_if(by_{name}) AS flagged, count_if(by_{name} AND confirmed) AS resolved,"
        f" count_if(by_{name} AND dismissed) AS false_positives)"
        for name in clauses
    )
    return (
        join_lookup(flagged_records, case_outcomes, "record_id")
        .selectExpr(f"array({count_exprs}) AS clauses")
        .select(inline("clauses"))
        .withColumn(
            "confirmed_share", expr("try_divide(resolved, resolved + false_positives)")
        )
    )
