"""Warehouse setup and table maintenance jobs."""

from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from cyclewatch.functions.amounts import sum_money
from cyclewatch.functions.periods import (
    month_start_from_index,
    has_valid_month,
    month_index,
)
from cyclewatch.operators.codes import get_code_ids, merge_codes
from cyclewatch.operators.cycles import count_records_by_cycle
from cyclewatch.operators.frames import (
    join_lookup,
    with_exists_flag,
    union_by_name,
    with_metrics,
)
from cyclewatch.operators.rules import audit
from cyclewatch.operators.settings import resolve_settings
from cyclewatch.session import materialize, stage
from cyclewatch.sources.ids import reserve_ids
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse, open_output

_STORED_TABLES = (
    "billing_cycles",
    "billing_codes",
    "billing_data",
    "processing_log",
    "anomaly_cases",
    "analyst_notes",
)


def load_effective_settings(warehouse: Warehouse) -> DataFrame:
    """Return the default settings overridden by ``settings`` and ``config_changes``, if present."""
    source_tables = filter(warehouse.has, ("settings", "config_changes"))
    return resolve_settings(warehouse.spark, *map(warehouse.read, source_tables))


def create_tables(warehouse: Warehouse, settings: DataFrame | None = None) -> DataFrame:
    """Create any missing tables, store ``settings`` if provided, and return the stored settings."""
    with warehouse.transaction() as txn:
        for name in _STORED_TABLES:
            if not warehouse.has(name):
                txn.clear(name, SCHEMAS[name])
        if not warehouse.has("settings"):
            txn.overwrite(
                "settings",
                resolve_settings(warehouse.spark) if settings is None else settings,
            )
        elif (
            settings is not None
            and not settings.subtract(warehouse.read("settings")).isEmpty()
        ):
            txn.overwrite("settings", settings)
    return warehouse.read("settings")


def reset_stored_tables(warehouse: Warehouse) -> None:
    """Create an empty version of each stored table that would otherwise fall back to the warehouse's source."""
    standalone_warehouse = Warehouse(warehouse.spark, warehouse.root)
    with warehouse.transaction() as txn:
        for name in filterfalse(standalone_warehouse.has, _STORED_TABLES):
            txn.clear(name, SCHEMAS[name])


def warehouse_setup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse by creating missing tables and storing the effective settings.

    Existing tables keep their rows, so the job is idempotent.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    settings = create_tables(warehouse, load_effective_settings(warehouse))
    return settings.select("config_name", "config_value", "numeric_value", "change_id")


def code_master_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the codes from all delivered files into the code master, overwriting changed descriptions.

    Returns each code and bill type as 'inserted', 'updated' or 'unchanged'. Existing codes keep their id
    and first-seen date, so foreign keys stay valid and the merge is idempotent.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    sheet_rows = warehouse.read_declared("sheet_rows")
    file_timestamps = warehouse.read("cycle_files").select("file_id", "created_at")
    with warehouse.transaction() as txn:
        id_offset = reserve_ids(
            txn, "code_id", *sheet_rows.selectExpr("min(row_id)", "max(row_id)").first()
        )
        incoming = join_lookup(sheet_rows, file_timestamps, "file_id", "inner")
        merged = materialize(
            merge_codes(warehouse.read("billing_codes"), incoming, id_offset)
        )
        txn.overwrite("billing_codes", merged.drop("action"))
    deduplicated = merged.join(get_code_ids(merged), "code_id", "semi")
    return deduplicated.select(
        "billing_code",
        "bill_type",
        "code_id",
        "description",
        "first_seen_date",
        "action",
    )


def cycle_stats_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the counts and totals in ``billing_cycles`` from the billing records.

    The metrics are the counts of records, anomalies, distinct codes and distinct bill types, and the
    total billed amount; all are 0 for a cycle without records.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    cycle_stats = count_records_by_cycle(
        audit(warehouse.read_declared("billing_data"), "cycle_id"),
        count_distinct("billing_code").alias("unique_codes"),
        count_distinct("bill_type").alias("bill_types"),
        sum_money().alias("total_amount"),
    )
    return _update_table_metrics(warehouse, "billing_cycles", cycle_stats, "cycle_id")


def code_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the code master with usage metrics: occurrences, anomalies, and first and last month.

    Unused codes get zero counts and null months, which marks them for retirement.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    month = when(has_valid_month(), month_index())
    usage = (
        audit(warehouse.read_declared("billing_data"), "cycle_id")
        .groupBy("code_id")
        .agg(
            count("*").alias("total_occurrences"),
            count_if("is_anomaly").alias("anomaly_count"),
            month_start_from_index(F.min(month)).alias("first_month"),
            month_start_from_index(F.max(month)).alias("last_month"),
        )
    )
    return _update_table_metrics(warehouse, "billing_codes", usage, "code_id")


def purge_cycles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, status: str = "void"
) -> DataFrame:
    """Delete cycles with the given status, cascading to their records and cases.

    Notes and log events are retained, with their references to deleted rows set to null. Existing
    orphaned references are left unchanged. Returns an entry for every deleted or updated row.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    cycles = stage(
        warehouse.read("billing_cycles")
        .filter(col("status") == status)
        .select("cycle_id")
    )
    records = stage(warehouse.read_matching("billing_data", cycles).select("record_id"))
    cases = with_exists_flag(
        warehouse.read("anomaly_cases"), cycles, "cycle_id", "_cycle_gone"
    )
    cases = with_exists_flag(cases, records, "record_id", "_record_gone")
    cases = stage(cases.filter("_cycle_gone OR _record_gone").select("anomaly_id"))
    all_notes = warehouse.read("analyst_notes")
    notes = with_exists_flag(
        with_exists_flag(all_notes, cycles, "cycle_id", "_cycle_gone"),
        cases,
        "anomaly_id",
        "_case_gone",
    )
    notes = notes.filter("_cycle_gone OR _case_gone")
    events = join_lookup(warehouse.read("processing_log"), cycles, "cycle_id", "semi")

    if not cycles.isEmpty():
        foreign_key_updates = {
            "cycle_id": expr("if(_cycle_gone, NULL, cycle_id)"),
            "anomaly_id": expr("if(_case_gone, NULL, anomaly_id)"),
        }
        with warehouse.transaction() as txn:
            for table in (
                "billing_data",
                "billing_cycles",
                "flagged_records",
                "cycle_feeds",
                "processing_log",
            ):
                txn.delete(table, cycles)
            txn.append(
                "processing_log",
                events.withColumn("cycle_id", lit(None).cast("bigint")),
            )
            txn.delete("anomaly_cases", cases)
            txn.upsert(
                "analyst_notes",
                notes.withColumns(foreign_key_updates).select(*all_notes.columns),
                ["note_id"],
            )

    action_expr = "CASE WHEN NOT _case_gone THEN 'cycle' WHEN NOT _cycle_gone THEN 'case' ELSE 'both' END || '_unlinked'"
    deletions = [
        ids.toDF("row_id").selectExpr(
            f"'{table}' AS table_name", "row_id", "'deleted' AS action"
        )
        for table, ids in {
            "billing_cycles": cycles,
            "billing_data": records,
            "anomaly_cases": cases,
        }.items()
    ]
    note_updates = notes.selectExpr(
        "'analyst_notes' AS table_name", "note_id AS row_id", f"{action_expr} AS action"
    )
    log_updates = events.selectExpr(
        "'processing_log' AS table_name",
        "log_id AS row_id",
        "'cycle_unlinked' AS action",
    )
    return union_by_name([*deletions, note_updates, log_updates])


def compact_table(
    spark: SparkSession, data_dir: str, table: str = "processing_log"
) -> DataFrame:
    """Compact a table in place, rewriting the small files from repeated appends into evenly sized files."""
    warehouse = Warehouse(spark, data_dir)
    df = warehouse.read(table)
    if len(warehouse.table(table).folders) > 1:
        with warehouse.transaction() as txn:
            txn.overwrite(
                table, df.repartitionByRange(df.columns[0], xxhash64(*df.columns))
            )
    return warehouse.read(table)


def _update_table_metrics(
    warehouse: Warehouse, table: str, metrics: DataFrame, join_key: str
) -> DataFrame:
    """Update a table's metric columns, leaving the others unchanged, and return the metrics for every row."""
    with warehouse.transaction() as txn:
        pending_write = txn.overwrite(
            table, with_metrics(warehouse.read(table), metrics, join_key)
        )
    return pending_write.result().select(*metrics.columns)
