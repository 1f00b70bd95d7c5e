"""Anomaly reports for analysts, built directly from the rows of delivered files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cyclewatch.domain import SHEET_NAME_BY_BILL_TYPE
from cyclewatch.operators.codes import with_lookup_description
from cyclewatch.operators.features import parse_amounts, with_features
from cyclewatch.operators.fine_amounts import FINE, parse_fine_amounts
from cyclewatch.operators.rules import (
    ABSOLUTE_THRESHOLDS,
    CHANGE_THRESHOLD,
    PERCENT_THRESHOLDS,
    Z_SCORE_THRESHOLD,
    BusinessRule,
    StatisticalRule,
    audit,
)
from cyclewatch.session import materialize, stage
from cyclewatch.sources.by_cycle import write_by_cycle
from cyclewatch.sources.warehouse import open_output, read_table
from cyclewatch.sources.workbook_writer import write_workbooks


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    z_limit: float = Z_SCORE_THRESHOLD,
    change_limit: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Report the statistical anomalies in every cycle file with their code descriptions.

    The ``anomaly_report`` table contains all amounts, features and flags and is overwritten on
    each run. Use ``read_cycle`` to read the rows for a single file.
    """
    anomalies = _materialize_anomalies(
        read_table(spark, data_dir, "sheet_rows"),
        data_dir,
        StatisticalRule(z_limit, change_limit),
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        report_write = write_by_cycle(
            txn, "anomaly_report", anomalies, "file_id", ["row_id"]
        )
    return report_write.result().select(
        "row_id",
        "file_id",
        "bill_type",
        "billing_code",
        "active_amount",
        "rolling_average",
        "active_vs_avg",
        "z_score",
        "description",
    )


def anomaly_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_id: int | None = None,
) -> DataFrame:
    """Export the anomaly report for each cycle file, or only for ``file_id``, as a formatted xlsx workbook.

    Writes ``Anomalies_file_<file_id>.xlsx`` files to a new directory under ``anomaly_workbook_files``
    and lists them in the ``anomaly_workbooks`` table. A file with no anomalies gets a header-only workbook.
    A report that exceeds the sheet row limit is split into one workbook per ``part``, and a warning is logged.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    if file_id is not None:
        sheet_rows = sheet_rows.filter(col("file_id") == file_id)
    anomalies = _materialize_anomalies(sheet_rows, data_dir, StatisticalRule())
    workbook_names = (
        sheet_rows.select("file_id")
        .distinct()
        .selectExpr("file_id", "'Anomalies_file_' || file_id AS name")
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        workbook_dir = txn.new_folder("anomaly_workbook_files")
        workbooks = write_workbooks(
            anomalies,
            workbook_names,
            {"Anomalies": lit(True)},
            ["row_id"],
            workbook_dir,
        )
        manifest_write = txn.overwrite(
            "anomaly_workbooks", workbooks.withColumn("folder", lit(workbook_dir))
        )
    return manifest_write.result().select("file_id", "part", "data_rows", "content")


def business_rule_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    absolute_limits: Mapping[str, float] | None = None,
    percent_limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Audit the four charge sheets against their respective thresholds, and write the report and full table.

    A row's ``audit_type`` is derived from its sheet name, regardless of its own bill type. The two limit
    arguments override the default thresholds by type. Writes the flagged rows to ``business_report`` and all
    rows to the CSV table ``full_cycle_table``.
    """
    thresholds = {**ABSOLUTE_THRESHOLDS, **(absolute_limits or {})}, {
        **PERCENT_THRESHOLDS,
        **(percent_limits or {}),
    }
    rule = BusinessRule(*thresholds, "audit_type", on_cells=True)
    sheet_name = col("sheet_name")
    audit_type = coalesce(
        *(
            when(sheet_name == name, bill_type)
            for bill_type, name in SHEET_NAME_BY_BILL_TYPE.items()
        )
    )
    charges = read_table(spark, data_dir, "sheet_rows").filter(
        sheet_name.isin(*SHEET_NAME_BY_BILL_TYPE.values())
    )
    rule_results = (
        with_features(parse_fine_amounts(charges.withColumn("audit_type", audit_type)))
        .withColumn("reason", rule.reason())
        .withColumn("is_anomaly", col("reason").isNotNull())
        .drop(FINE)
    )
    audited_rows = stage(
        with_lookup_description(
            rule_results, read_table(spark, data_dir, "code_descriptions"), "audit_type"
        )
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        txn.overwrite("full_cycle_table", audited_rows, "csv")
        txn.overwrite("business_report", audited_rows.filter("is_anomaly"))
    return audited_rows.select(
        "row_id",
        "file_id",
        "audit_type",
        "billing_code",
        "active_vs_avg",
        "is_anomaly",
        "reason",
    )


def _materialize_anomalies(
    rows: DataFrame, data_dir: str, rule: StatisticalRule
) -> DataFrame:
    """Materialize the anomalies with their code descriptions, since writing them takes two passes."""
    audited_rows = audit(parse_amounts(rows), "file_id", rule)
    code_descriptions = read_table(rows.sparkSession, data_dir, "code_descriptions")
    return materialize(
        with_lookup_description(audited_rows.filter("is_anomaly"), code_descriptions)
    )
