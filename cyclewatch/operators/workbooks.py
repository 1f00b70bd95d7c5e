"""Validate and audit parsed workbooks, treating each as a separate cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from cyclewatch.operators.features import (
    MOMENTS,
    cycle_moments,
    parse_amounts,
    with_features,
)
from cyclewatch.operators.files import is_incomplete
from cyclewatch.operators.frames import join_lookup
from cyclewatch.operators.rules import apply_anomaly_rule


def validate_workbooks(workbooks_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each workbook's ``outcome``, rejection ``reason`` and ``MOMENTS``, and drop its content.

    The outcome is 'unreadable', 'failed' (has an incomplete row) or 'stored' (accepted for storage).
    """
    # Error rows have no cell values, so they also match the incomplete filter.
    errors_df = (
        lines_df.filter(is_incomplete())
        .groupBy("workbook_id")
        .agg(
            F.max("error").alias("error"),
            count("*").alias("rows"),
            F.min(struct("sheet_no", "row_no", "sheet_name")).alias("at"),
        )
    )
    reason_sql = "rows || ' rows lack a required cell, the first being row ' || at.row_no || ' of ' || at.sheet_name"
    rejected_df = errors_df.selectExpr(
        "workbook_id",
        "if(error IS NULL, 'failed', 'unreadable') AS outcome",
        f"coalesce(error, {reason_sql}) AS reason",
    )
    return (
        workbooks_df.drop("content")
        .join(rejected_df, "workbook_id", "left")
        .join(
            cycle_moments(with_features(parse_amounts(lines_df)), "workbook_id"),
            "workbook_id",
            "left",
        )
        .fillna("stored", ["outcome"])
    )


def get_rejected_workbooks(validated_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the rejection reason."""
    return validated_df.filter("outcome != 'stored'").drop(*MOMENTS)


def audit_accepted_workbooks(lines_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Audit the rows of the workbooks that passed validation."""
    accepted_df = validated_df.filter("outcome = 'stored'").select(
        "workbook_id", *MOMENTS
    )
    return apply_anomaly_rule(
        with_features(
            parse_amounts(
                join_lookup(lines_df.drop("error"), accepted_df, "workbook_id", "inner")
            )
        )
    )
