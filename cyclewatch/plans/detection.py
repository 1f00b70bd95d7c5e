"""Feature computation and anomaly detection for stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cyclewatch.domain import AMOUNT_COLUMNS, SERIES_KEY
from cyclewatch.functions.periods import (
    month_start_from_index,
    has_valid_month,
    month_index,
)
from cyclewatch.operators.cases import (
    build_breach_details,
    find_breaches,
    with_case_flag,
)
from cyclewatch.operators.features import (
    cycle_moments,
    is_dropped,
    with_features,
    z_score,
)
from cyclewatch.operators.frames import (
    filter_without_pushdown,
    join_lookup,
    union_by_name,
)
from cyclewatch.operators.ladders import build_ladders
from cyclewatch.operators.rules import (
    Z_SCORE_THRESHOLD,
    BusinessRule,
    StatisticalRule,
    alarm_band,
    alarm_weight,
    audit,
    exceeds_with_tolerance,
)
from cyclewatch.operators.settings import build_rules
from cyclewatch.plans.maintenance import load_effective_settings
from cyclewatch.session import stage
from cyclewatch.sources.warehouse import Warehouse, open_output, read_table


def ladder_features(
    spark: SparkSession, data_dir: str, zero_base: str = "inf"
) -> DataFrame:
    """Compute features comparing each record's active amount with its five lagged amounts.

    Both rules use these features. ``drop_after_nonzero`` is a stricter drop flag that excludes codes
    with no nonzero billing history. ``zero_base`` is 'inf' or 'zero', as in
    ``with_features``.
    """
    return with_features(read_table(spark, data_dir, "billing_data"), zero_base).select(
        "record_id",
        "rolling_average",
        "active_vs_avg",
        "pct_vs_avg",
        "mom_change",
        "pct_mom",
        "drop_to_zero",
        is_dropped(after_nonzero=True).alias("drop_after_nonzero"),
        "new_code",
    )


def ladder_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each code's active and five lagged amounts from monthly billed totals across all feeds.

    The resulting history is independent of vendor restatements. A series is keyed by bill type, code
    and cycle number, and has a row for each month with an amount in that month or any of the previous
    five.
    """
    records = (
        read_table(spark, data_dir, "billing_data")
        .filter(has_valid_month())
        .filter("active_amount IS NOT NULL")
    )
    monthly_totals = records.groupBy(*SERIES_KEY, month_index().alias("month")).agg(
        F.sum("active_amount").alias("amount")
    )
    lagged_amounts = build_ladders(
        monthly_totals,
        SERIES_KEY,
        last_month=records.select(F.max(month_index())).scalar(),
    )
    month_start = month_start_from_index(col("month")).alias("month_start")
    return with_features(lagged_amounts).select(
        *SERIES_KEY, month_start, *AMOUNT_COLUMNS, "rolling_average"
    )


def configured_statistical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored records against the statistical rule as currently configured.

    Uses the latest thresholds in ``settings`` and ``config_changes``. ``z_hit`` and ``pct_hit`` report
    each condition separately, so the effect of a setting change can be traced.
    """
    rule, _ = _load_rules(spark, data_dir)
    return audit(read_table(spark, data_dir, "billing_data"), "cycle_id", rule).select(
        "record_id",
        "z_score",
        rule.z_hit().alias("z_hit"),
        rule.percent_hit().alias("pct_hit"),
        "is_anomaly",
    )


def configured_business_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged by the configured business rule, with the reason for each.

    Each row includes the two thresholds applied, the latest in ``settings`` and ``config_changes``.
    """
    _, rule = _load_rules(spark, data_dir)
    evaluated = with_features(
        read_table(spark, data_dir, "billing_data").filter(rule.covers())
    ).select(
        "record_id",
        "bill_type",
        rule.absolute_limit().alias("absolute_limit"),
        rule.percent_limit().alias("percent_limit"),
        rule.reason().alias("reason"),
    )
    return filter_without_pushdown(evaluated, col("reason").isNotNull())


def anomaly_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a review case, with a description and scores, for each threshold breach in the stored records.

    ``base_score`` is the change as a multiple of its thresholds and determines severity. The output table
    ``anomaly_details`` also includes the foreign keys, the current value and the recommended action.
    """
    details = build_breach_details(
        find_breaches(read_table(spark, data_dir, "billing_data"))
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        pending_write = txn.overwrite("anomaly_details", details)
    return pending_write.result().select(
        "record_id",
        "anomaly_type",
        "threshold",
        "expected_value",
        "percent_change",
        "base_score",
        "anomaly_score",
        "description",
        "severity",
        "business_impact",
        "status",
        "is_researched",
    )


def alarm_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's month-over-month change with an alarm weight from 0 to 1 and a band.

    The band sets the row colour in the dashboard. A record without a case is 'normal' regardless of
    the size of the change.
    """
    scored = with_features(
        read_table(spark, data_dir, "billing_data"), zero_base="zero"
    ).select(
        "record_id",
        expr("active_amount - amount_1_ago AS mom_change"),
        col("pct_mom").alias("mom_percent"),
        alarm_weight().alias("alarm_weight"),
    )
    flagged = with_case_flag(scored, read_table(spark, data_dir, "anomaly_cases"))
    return flagged.withColumn("band", alarm_band(col("alarm_weight"))).drop("has_case")


def iterative_zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    passes: int = 5,
    z_limit: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Find each cycle's z-score outliers by iterative removal, since extreme outliers mask smaller ones.

    Each later pass rescores only the cycles that had an outlier in the previous pass. Iteration stops
    early when a pass finds none.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    features = with_features(read_table(spark, data_dir, "billing_data"))
    remaining = features.select("record_id", "cycle_id", "active_vs_avg")
    outliers_by_pass = []
    for pass_number in range(1, passes + 1):
        scored = join_lookup(
            remaining, stage(cycle_moments(remaining, "cycle_id")), "cycle_id"
        )
        scored = stage(scored.select(*remaining.columns, z_score().alias("z_score")))
        is_outlier = exceeds_with_tolerance(F.abs("z_score"), z_limit)
        outliers = scored.filter(is_outlier)
        outliers_by_pass.append(
            outliers.select(
                "record_id",
                "cycle_id",
                lit(pass_number).alias("found_in_round"),
                "z_score",
            )
        )
        if outliers.isEmpty():
            break
        cycles_to_rescore = outliers.select("cycle_id").distinct()
        remaining = join_lookup(
            scored.filter(~is_outlier).drop("z_score"),
            cycles_to_rescore,
            "cycle_id",
            "semi",
        )
    return union_by_name(outliers_by_pass)


def _load_rules(
    spark: SparkSession, data_dir: str
) -> tuple[StatisticalRule, BusinessRule]:
    return build_rules(load_effective_settings(Warehouse(spark, data_dir)))
