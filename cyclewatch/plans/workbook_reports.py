"""End-to-end pipeline from vendor xlsx files to the anomaly report and full export workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cyclewatch.functions.periods import cycle_label
from cyclewatch.operators.codes import with_lookup_description, with_master_description
from cyclewatch.operators.files import with_named_cycle
from cyclewatch.operators.frames import filter_by_key_range
from cyclewatch.plans.audit import AuditError
from cyclewatch.plans.exports import (
    EXPORT_ORDER,
    export_sheet_filters,
    build_workbook_names,
)
from cyclewatch.plans.loader import load_files
from cyclewatch.plans.run_log import logged_stage
from cyclewatch.plans.workbooks import read_delivered_workbooks, extract_new_workbooks
from cyclewatch.session import stage
from cyclewatch.sources.warehouse import Warehouse, open_output
from cyclewatch.sources.workbook_writer import write_workbooks


def workbooks_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xlsx_path: str | None = None,
    newest: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load each delivered workbook as a cycle, and write its anomaly report and full export.

    Reads the ``cycle_workbooks`` table, or the file or folder at ``xlsx_path`` if given. With
    ``newest``, only the latest workbook with a valid file name is processed. Output files are named by
    cycle label and id and written under ``cycle_report_files`` and ``cycle_export_files``. Files from
    earlier cycles are preserved.

    Returns each workbook's outcome: 'stored', 'skipped' (invalid file name) or 'failed'. Failures are
    logged and do not block other workbooks. With ``strict``, raises ``AuditError`` at the end if any
    workbook failed or none was stored. Reruns are idempotent and resume where the last run stopped.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    workbooks = read_delivered_workbooks(spark, data_dir, xlsx_path)
    if newest:
        candidates = with_named_cycle(workbooks).filter("well_named")
        latest_id = candidates.selectExpr(
            "max_by(workbook_id, struct(created_at, workbook_id))"
        ).first()[0]
        workbooks = workbooks.filter(col("workbook_id") == latest_id)
    with logged_stage(warehouse, "turning workbooks into reports"):
        extracted = extract_new_workbooks(warehouse, workbooks).select(
            "workbook_id", "file_id"
        )
        workbook_metadata = stage(
            with_named_cycle(workbooks.drop("content")).join(extracted, "workbook_id")
        )
        files = workbook_metadata.filter("file_id IS NOT NULL").drop("workbook_id")
        load_files(
            warehouse,
            files,
            filter_by_key_range(
                warehouse.read_declared("sheet_rows"), files, "file_id"
            ),
        )
        stored_cycles = (
            warehouse.read("file_outcomes")
            .filter("outcome = 'stored'")
            .join(files, "file_id", "semi")
        )
        _write_missing_workbooks(warehouse, stored_cycles)

    cycle_summary = stored_cycles.select(
        "file_id",
        "cycle_id",
        cycle_label().alias("cycle_label"),
        "total_records",
        "anomaly_count",
    )
    outcome_expr = "CASE WHEN NOT well_named THEN 'skipped' WHEN cycle_id IS NULL THEN 'failed' ELSE 'stored' END"
    if strict:
        counts = dict(
            workbook_metadata.join(cycle_summary, "file_id", "left")
            .groupBy(expr(outcome_expr))
            .count()
            .collect()
        )
        if "failed" in counts or "stored" not in counts:
            raise AuditError(
                f"{counts.get('failed', 0)} workbooks failed and {counts.get('stored', 0)} were stored"
            )
    for kind in ("report", "export"):
        output_workbooks = warehouse.read(f"cycle_{kind}s").selectExpr(
            "cycle_id", f"content AS `{kind}`"
        )
        cycle_summary = cycle_summary.join(output_workbooks, "cycle_id")
    result = workbook_metadata.join(cycle_summary, "file_id", "left").withColumn(
        "outcome", expr(outcome_expr)
    )
    return result.select(
        "workbook_id",
        "outcome",
        "cycle_label",
        "total_records",
        "anomaly_count",
        "report",
        "export",
    )


def _write_missing_workbooks(warehouse: Warehouse, cycles: DataFrame) -> None:
    """Write workbooks for cycles that have none, and record them in ``cycle_reports`` and ``cycle_exports``."""
    if warehouse.has("cycle_reports"):
        cycles = cycles.join(warehouse.read("cycle_reports"), "cycle_id", "anti")
        if cycles.isEmpty():
            return
    cycles = stage(cycles)
    records = filter_by_key_range(warehouse.read("billing_data"), cycles, "cycle_id")
    report = with_lookup_description(
        records.filter("is_anomaly"), warehouse.read("code_descriptions")
    )
    export = with_master_description(records, warehouse.read("billing_codes"))
    outputs = {
        "report": (
            report,
            build_workbook_names(cycles, "Anomalies"),
            {"Anomalies": lit(True)},
        ),
        "export": (
            export,
            build_workbook_names(cycles, "Full_Cycle_Data"),
            export_sheet_filters(),
        ),
    }
    with warehouse.transaction() as txn:
        for kind, (rows, workbook_names, sheet_filters) in outputs.items():
            folder = txn.new_folder(f"cycle_{kind}_files")
            written_files = write_workbooks(
                rows, workbook_names, sheet_filters, EXPORT_ORDER, folder, one_file=True
            )
            txn.append(
                f"cycle_{kind}s", written_files.withColumn("folder", lit(folder))
            )
