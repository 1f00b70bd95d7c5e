"""Transformations that turn flagged records into anomaly cases for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, when

from cyclewatch.domain import CODE_KEY, MONEY_TYPE
from cyclewatch.functions.display import format_dollars, percent
from cyclewatch.operators.features import with_decimal_change, with_features
from cyclewatch.operators.frames import filter_without_pushdown, with_exists_flag
from cyclewatch.operators.ordering import first_per_key
from cyclewatch.operators.rules import DEFAULT_BUSINESS_RULE, BusinessRule

RECORD_KEY_COLUMNS = ("record_id", "cycle_id", "code_id", *CODE_KEY)

# Default text for new cases.
REASON_TEMPLATE = "Threshold exceeded: %s change (%s)"
CRITICAL_IMPACT = "High financial impact"
ORDINARY_IMPACT = "Moderate impact"
RECOMMENDED_ACTION = "Investigate billing code for potential issues"

# Minimum base score for each severity. A breach exactly at both limits scores 1 and is
# 'low', and each doubling raises the severity by one level.
_SEVERITY_SCORES = {"critical": 8, "high": 4, "medium": 2}


def find_breaches(
    records: DataFrame, rule: BusinessRule = DEFAULT_BUSINESS_RULE
) -> DataFrame:
    """Return the stored records that breach the limits of their bill type, with feature columns added."""
    return filter_without_pushdown(
        with_features(records.filter(rule.covers())), rule.breach()
    )


def build_breach_details(
    breaches: DataFrame,
    rule: BusinessRule = DEFAULT_BUSINESS_RULE,
    **extra_columns: Column,
) -> DataFrame:
    """Build a new case for each breach: foreign keys, type, score, reason, review defaults and ``extra_columns``."""
    score = (
        F.abs("active_vs_avg") / rule.absolute_limit()
        + F.abs("pct_vs_avg") / rule.percent_limit()
    ) / 2
    severity_bands = [
        when(col("base_score") >= min_score, name)
        for name, min_score in _SEVERITY_SCORES.items()
    ]
    scored = with_decimal_change(breaches).withColumn("base_score", score)
    return scored.withColumn("severity", coalesce(*severity_bands, lit("low"))).select(
        *RECORD_KEY_COLUMNS,
        expr("if(active_vs_avg > 0, 'spike', 'drop') AS anomaly_type"),
        rule.absolute_limit().try_cast("decimal(10,4)").alias("threshold"),
        col("active_amount").alias("current_value"),
        col("exact_average").cast(MONEY_TYPE).alias("expected_value"),
        col("pct_vs_avg").alias("percent_change"),
        "base_score",
        expr("least(base_score, 1) AS anomaly_score"),
        _breach_text().alias("description"),
        "severity",
        when(col("severity") == "critical", CRITICAL_IMPACT)
        .otherwise(ORDINARY_IMPACT)
        .alias("business_impact"),
        *_review_defaults(),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def with_dashboard_metrics(
    records: DataFrame, rule: BusinessRule = DEFAULT_BUSINESS_RULE
) -> DataFrame:
    """Add the dashboard metrics, each rounded once from its exact value.

    Percentages are expressed as fractions, and are 0 unless the denominator is positive. Only breaches
    get a score and a reason; the score is always 1 because a breach reaches both limits.
    """
    mom_change = "(active_amount - amount_1_ago)"

    def percent_to_fraction(change: str, base: str, percentage: str) -> Column:
        fraction_sql = f"CASE WHEN {base} > 0 THEN round({percentage}, 2) / 100 WHEN {change} IS NOT NULL THEN 0 END"
        return expr(fraction_sql).cast("decimal(25,4)")

    return with_decimal_change(with_features(records)).select(
        *records.columns,
        col("exact_average").cast(MONEY_TYPE).alias("rolling_average"),
        col("exact_change").cast("decimal(16,2)").alias("active_vs_avg"),
        percent_to_fraction("exact_change", "exact_average", "exact_percent").alias(
            "avg_percent"
        ),
        expr(mom_change).alias("mom_change"),
        percent_to_fraction(
            mom_change, "amount_1_ago", f"{mom_change} * 100 / amount_1_ago"
        ).alias("mom_percent"),
        when(rule.breach(), 1).cast("decimal(10,4)").alias("anomaly_score"),
        when(rule.breach(), _breach_text()).alias("anomaly_reason"),
        rule.absolute_limit().try_cast("decimal(10,4)").alias("threshold"),
    )


def build_flag_details(audited: DataFrame) -> DataFrame:
    """Build case details for each record flagged by the statistical rule, including the condition that triggered it."""
    anomaly_type = (
        when(col("drop_to_zero"), "zero_drop")
        .when(expr("coalesce(active_vs_avg, active_amount) > 0"), "spike")
        .otherwise("drop")
    )
    return audited.filter("is_anomaly").select(
        *RECORD_KEY_COLUMNS,
        anomaly_type.alias("anomaly_type"),
        "anomaly_reason",
        col("active_amount").alias("current_value"),
        col("rolling_average").try_cast(MONEY_TYPE).alias("expected_value"),
        col("pct_vs_avg").alias("percent_change"),
        "z_score",
        *_review_defaults(),
    )


def with_case_flag(records: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``has_case``: whether a case exists for the record, regardless of its status."""
    return with_exists_flag(records, cases, "record_id", "has_case")


def filter_records_with_cases(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Pre-filter to the records that have a case, before an outer join from cases to records.

    The outer join cannot broadcast the cases, however few there are. This semi join can, which
    avoids shuffling the unmatched records.
    """
    return records.join(cases.select("record_id").distinct(), "record_id", "semi")


def deduplicate_cases(cases: DataFrame) -> DataFrame:
    """Deduplicate cases by ``record_id``, keeping the one with the lowest ``anomaly_id``."""
    return first_per_key(cases, ["record_id"], ["anomaly_id"])


def _breach_text() -> Column:
    change = format_dollars(expr("round(abs(exact_change), 3)"), "#,##0.###")
    return format_string(
        REASON_TEMPLATE, change, percent(expr("round(exact_percent, 1)"))
    )


def _review_defaults() -> list[Column]:
    return [
        lit(RECOMMENDED_ACTION).alias("recommended_action"),
        lit("open").alias("status"),
        lit(False).alias("is_researched"),
    ]
