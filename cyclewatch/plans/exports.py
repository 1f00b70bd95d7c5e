"""Exports of stored cycles and records for use outside the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, desc_nulls_last, expr, lit

from cyclewatch.domain import CODE_KEY
from cyclewatch.functions.periods import cycle_label, month_start
from cyclewatch.operators.codes import with_lookup_description, with_master_description
from cyclewatch.operators.cycles import filter_latest_cycles_with_candidates
from cyclewatch.operators.features import cycle_moments, with_features
from cyclewatch.operators.frames import join_lookup, with_metrics, filter_by_key_range
from cyclewatch.operators.ordering import take_top_n, with_position
from cyclewatch.operators.rules import apply_anomaly_rule
from cyclewatch.session import materialize, stage
from cyclewatch.sources.by_cycle import write_by_cycle
from cyclewatch.sources.warehouse import Warehouse, open_output, read_table
from cyclewatch.sources.workbook_writer import MAX_SHEET_DATA_ROWS, write_workbooks

logger = logging.getLogger(__name__)

EXPORT_ORDER = ("bill_type", "billing_code", "record_id")


def export_cycle_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle_id: int | None = None,
) -> DataFrame:
    """Export one or all stored cycles with features, anomaly flags and master descriptions.

    Writes all rows to ``cycle_export`` and flagged rows to ``cycle_export_anomalies``; use
    ``read_cycle`` to read a single cycle from either. An unknown ``cycle_id`` raises ``LookupError``
    before anything is written.
    """
    export = _build_audited_export(
        spark, data_dir, _read_requested_cycles(spark, data_dir, cycle_id)
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        written = write_by_cycle(
            txn, "cycle_export", export, "cycle_id", EXPORT_ORDER
        ).result()
        write_by_cycle(
            txn,
            "cycle_export_anomalies",
            written.filter("is_anomaly"),
            "cycle_id",
            EXPORT_ORDER,
        )
    return written.select(
        "record_id",
        "cycle_id",
        "bill_type",
        "billing_code",
        "active_amount",
        "z_score",
        "is_anomaly",
        "code_description",
    )


def export_cycle_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle_id: int | None = None,
    rows_per_workbook: int = MAX_SHEET_DATA_ROWS,
) -> DataFrame:
    """Export one or all stored cycles as xlsx workbooks and return a file manifest.

    The 'All_Data' sheet contains all rows, and an 'Anomalies' sheet is added if any are flagged.
    A cycle is split across files only if it exceeds ``rows_per_workbook``, which defaults to the sheet
    row limit. Files are written to a new folder under ``cycle_workbook_files``. An unknown ``cycle_id``
    raises ``LookupError`` before anything is written.
    """
    cycles = _read_requested_cycles(spark, data_dir, cycle_id)
    export = _build_audited_export(spark, data_dir, cycles)
    workbook_names = build_workbook_names(cycles, "Full_Cycle_Data")
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        folder = txn.new_folder("cycle_workbook_files")
        workbooks = write_workbooks(
            export,
            workbook_names,
            export_sheet_filters(),
            EXPORT_ORDER,
            folder,
            rows_per_workbook,
        )
        manifest = workbooks.drop("content").withColumn("folder", lit(folder))
        pending_write = txn.overwrite("cycle_export_workbooks", manifest)
    return pending_write.result().select("cycle_id", "file_name", "data_rows")


def export_recent_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 100
) -> DataFrame:
    """Export up to ``count`` records from the latest cycles as CSV for viewing in a spreadsheet.

    Only ids are read from older cycles. Nothing is written if the warehouse has no records.
    """
    records = read_table(spark, data_dir, "billing_data")
    candidates = filter_latest_cycles_with_candidates(records, records, count)
    recent = materialize(take_top_n(candidates, [desc("cycle_id"), "record_id"], count))
    if not recent.isEmpty():
        with open_output(spark, data_dir, out_dir).transaction() as txn:
            txn.overwrite("recent_records", recent.drop("position"), "csv")
    return recent.select(
        "record_id", "position", "cycle_id", *CODE_KEY, "active_amount", "description"
    )


def processing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shown: int = 10
) -> DataFrame:
    """Return the load history, newest first, with record and error counts per cycle.

    Writes the result to the CSV table ``processing_history``, whose file names follow the sort order,
    and logs the latest ``shown`` cycles.
    """
    record_counts = (
        read_table(spark, data_dir, "billing_data")
        .groupBy("cycle_id")
        .agg(F.count("*").alias("total_records"))
    )
    error_stats = (
        read_table(spark, data_dir, "processing_log")
        .filter("log_level = 'ERROR'")
        .groupBy("cycle_id")
        .agg(
            F.count("*").alias("error_count"),
            expr("max_by(message, struct(logged_at, log_id)) AS last_error"),
        )
    )
    cycles = read_table(spark, data_dir, "billing_cycles")
    cycle_stats = with_metrics(
        with_metrics(cycles, record_counts, "cycle_id"), error_stats, "cycle_id"
    )
    history = with_position(
        cycle_stats, [desc_nulls_last("processed_at"), desc("cycle_id")]
    )
    history = history.withColumn("cycle_date", month_start())
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        txn.overwrite("processing_history", history, "csv")
        for cycle in history.take(shown):
            logger.info(
                "cycle %(cycle_id)s of %(cycle_date)s: %(total_records)s records, %(error_count)s errors (%(status)s)",
                cycle.asDict(),
            )
    return history.select(
        "cycle_id",
        "position",
        "cycle_date",
        "cycle_number",
        "status",
        "processed_at",
        "total_records",
        "error_count",
        "last_error",
    )


def write_spot_reports(
    warehouse: Warehouse, cycle_ids: Sequence[int], description_lookup: DataFrame
) -> None:
    """Write ``spot_report`` and ``spot_export`` for a few loaded cycles as CSV, partitioned by cycle."""
    records = warehouse.read("billing_data").filter(col("cycle_id").isin(*cycle_ids))
    outputs = {
        "spot_report": with_lookup_description(
            records.filter("is_anomaly"), description_lookup
        ),
        "spot_export": with_master_description(
            records, warehouse.read("billing_codes")
        ),
    }
    with warehouse.transaction() as txn:
        for name, df in outputs.items():
            txn.overwrite(
                name,
                df.orderBy("cycle_id", *EXPORT_ORDER),
                "csv",
                partition_by="cycle_id",
            )


def build_workbook_names(cycles: DataFrame, prefix: str) -> DataFrame:
    """Build a workbook name for each cycle from the prefix, cycle label and cycle id."""
    return cycles.select(
        "cycle_id", concat_ws("_", lit(prefix), cycle_label(), "cycle_id").alias("name")
    )


def export_sheet_filters() -> dict[str, Column]:
    """Return the row filter for each sheet of a full export."""
    return {"All_Data": lit(True), "Anomalies": col("is_anomaly")}


def _read_requested_cycles(
    spark: SparkSession, data_dir: str, cycle_id: int | None
) -> DataFrame:
    cycles = read_table(spark, data_dir, "billing_cycles")
    if cycle_id is None:
        return cycles
    requested = cycles.filter(col("cycle_id") == cycle_id)
    if requested.isEmpty():
        raise LookupError(f"cycle {cycle_id} is not stored")
    return requested


def _build_audited_export(
    spark: SparkSession, data_dir: str, cycles: DataFrame
) -> DataFrame:
    """Audit the records of the given cycles; a single join both filters them and adds per-cycle moments."""
    records = with_features(
        filter_by_key_range(
            read_table(spark, data_dir, "billing_data"), cycles, "cycle_id"
        )
    )
    moments = stage(
        cycle_moments(records, "cycle_id").join(cycles.select("cycle_id"), "cycle_id")
    )
    audited = apply_anomaly_rule(join_lookup(records, moments, "cycle_id", "inner"))
    return with_master_description(
        audited, read_table(spark, data_dir, "billing_codes")
    )
