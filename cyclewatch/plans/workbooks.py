"""Jobs that ingest raw vendor xlsx workbooks.

Cycle workbooks are read from the ``cycle_workbooks`` table, or from the files under ``xlsx_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, size, when

from cyclewatch.domain import RUN_FAILED, SHEET_NAME_BY_BILL_TYPE
from cyclewatch.operators.features import parse_amounts
from cyclewatch.operators.frames import (
    join_lookup,
    union_by_name,
    with_metrics,
    filter_by_key_range,
)
from cyclewatch.operators.ordering import with_position
from cyclewatch.operators.workbooks import (
    audit_accepted_workbooks,
    validate_workbooks,
    get_rejected_workbooks,
)
from cyclewatch.plans.run_log import log_errors
from cyclewatch.session import stage
from cyclewatch.sources.ids import reserve_ids
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Transaction, Warehouse, open_output, read_table
from cyclewatch.sources.workbook_reader import (
    HEADER_TO_COLUMN,
    read_workbook_folder,
    unpack_workbooks,
    unreadable_workbooks,
    parse_workbook_lines,
)

# File name prefixes of the code description workbooks, by bill type.
DESCRIPTION_LISTS = {
    "SEC": "Single_Event_Charges_Descriptions",
    "ACR": "Account_Corrections_Descriptions",
}


def read_workbook_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Read the rows of every sheet of every workbook into one typed DataFrame.

    Unreadable workbooks are excluded and recorded in the ``unreadable_workbooks`` table.
    """
    workbooks = read_delivered_workbooks(spark, data_dir, xlsx_dir)
    raw_rows = unpack_workbooks(workbooks)
    unreadable = workbooks.drop("content").join(
        unreadable_workbooks(raw_rows), "workbook_id"
    )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        unreadable_write = txn.overwrite("unreadable_workbooks", unreadable)
    rows = join_lookup(raw_rows, unreadable_write.result(), "workbook_id", "anti")
    return parse_amounts(rows).select(
        "workbook_id", "sheet_name", "row_no", *HEADER_TO_COLUMN.values()
    )


def workbook_structure_check(
    spark: SparkSession, data_dir: str, xlsx_dir: str | None = None
) -> DataFrame:
    """Check workbooks for the required sheets and columns, so invalid ones can be returned to the vendor.

    A missing amount column would otherwise load silently as nulls. Extra sheets are counted but do not
    fail validation. The counts are null for a workbook that cannot be fully read.
    """
    headers = parse_workbook_lines(
        read_delivered_workbooks(spark, data_dir, xlsx_dir), headers_only=True
    )
    is_required = col("sheet_name").isin(*SHEET_NAME_BY_BILL_TYPE.values())
    missing_header_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in HEADER_TO_COLUMN.values())
    )
    counts = {
        "missing_sheets": len(SHEET_NAME_BY_BILL_TYPE)
        - size(collect_set(when(is_required, col("sheet_name")))),
        "extra_sheets": count_if(~is_required),
        "missing_columns": F.sum(when(is_required, missing_header_count).otherwise(0)),
    }
    is_readable = F.count("error") == 0
    check_results = headers.groupBy("workbook_id").agg(
        is_readable.alias("readable"),
        *(
            when(is_readable, count).cast("int").alias(name)
            for name, count in counts.items()
        ),
    )
    return check_results.withColumn(
        "is_valid", expr("readable AND missing_sheets = 0 AND missing_columns = 0")
    )


def audit_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Audit raw workbooks and return the anomalies by sheet and row.

    Writes each workbook's outcome to ``workbook_outcomes``, all rows of accepted workbooks to
    ``workbook_records``, and rejected workbooks with their rejection reason to ``workbook_quarantine``.
    """
    workbooks = read_delivered_workbooks(spark, data_dir, xlsx_dir)
    raw_rows = unpack_workbooks(workbooks)
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        outcomes = txn.overwrite(
            "workbook_outcomes", validate_workbooks(workbooks, raw_rows)
        ).result()
        txn.overwrite("workbook_quarantine", get_rejected_workbooks(outcomes))
        records = txn.overwrite(
            "workbook_records", audit_accepted_workbooks(raw_rows, outcomes)
        ).result()
    return records.filter("is_anomaly").select(
        "workbook_id",
        "sheet_name",
        "row_no",
        "bill_type",
        "billing_code",
        "active_amount",
        "active_vs_avg",
        "z_score",
    )


def extract_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Extract new workbooks into ``cycle_files`` and ``sheet_rows`` for the downstream audit jobs.

    File ids follow arrival order, and row ids follow file, sheet and row order. Returns the ``file_id``
    and row count of every workbook processed so far. Unreadable workbooks have a null ``file_id``, and
    their errors are written to ``extraction_errors`` and the processing log.
    """
    return extract_new_workbooks(
        open_output(spark, data_dir, out_dir),
        read_delivered_workbooks(spark, data_dir, xlsx_dir),
    )


def load_description_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``code_descriptions`` with the SEC and ACR description lists from their xlsx files.

    Reads from ``xlsx_dir``, which defaults to the warehouse's ``descriptions`` folder. A list may span
    several workbooks with the same file name prefix. If a list is missing or unreadable, raises an
    error and leaves the table unchanged.
    """
    folder = xlsx_dir or f"{data_dir}/descriptions"
    description_dfs = []
    for bill_type, prefix in DESCRIPTION_LISTS.items():
        workbooks = read_workbook_folder(spark.read, folder, f"{prefix}*.xlsx")
        if not workbooks.inputFiles():
            raise FileNotFoundError(f"{folder} has no {prefix}.xlsx")
        raw_rows = unpack_workbooks(workbooks)
        if failure := unreadable_workbooks(raw_rows).first():
            raise ValueError(f"a workbook of {prefix} is unreadable: {failure.error}")
        description_dfs.append(
            raw_rows.withColumn("bill_type", lit(bill_type)).select(
                *SCHEMAS["code_descriptions"]
            )
        )
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        descriptions_write = txn.overwrite(
            "code_descriptions", union_by_name(description_dfs)
        )
    return descriptions_write.result()


def read_delivered_workbooks(
    spark: SparkSession, data_dir: str, xlsx_dir: str | None
) -> DataFrame:
    """Read the xlsx files at or under ``xlsx_dir`` if given, otherwise the ``cycle_workbooks`` table."""
    return (
        read_workbook_folder(spark.read, xlsx_dir)
        if xlsx_dir
        else read_table(spark, data_dir, "cycle_workbooks")
    )


def extract_new_workbooks(warehouse: Warehouse, workbooks: DataFrame) -> DataFrame:
    """Incrementally extract unprocessed workbooks and return the ``extracted_workbooks`` table."""
    if warehouse.has("extracted_workbooks"):
        already_extracted = warehouse.read("extracted_workbooks")
        # Anti-join on ids first to avoid shuffling the content of already extracted workbooks.
        new_ids = stage(
            workbooks.select("workbook_id").join(
                already_extracted, "workbook_id", "anti"
            )
        )
        if new_ids.isEmpty():
            return already_extracted
        workbooks = filter_by_key_range(workbooks, new_ids, "workbook_id").join(
            new_ids, "workbook_id", "semi"
        )
    with warehouse.transaction() as txn:
        _extract_workbooks(txn, workbooks)
    return warehouse.read("extracted_workbooks")


def _extract_workbooks(txn: Transaction, workbooks: DataFrame) -> None:
    raw_rows = unpack_workbooks(workbooks)
    counts = raw_rows.groupBy("workbook_id").agg(
        F.count("*").alias("row_count"), F.count("error").alias("errors")
    )
    workbook_stats = stage(
        with_metrics(workbooks.drop("content"), counts, "workbook_id")
    )
    readable = workbook_stats.filter("errors = 0")
    file_count, row_count = readable.selectExpr(
        "count(*)", "coalesce(sum(row_count), 0)"
    ).first()

    files = with_position(readable, ["created_at", "workbook_id"])
    files = files.withColumn(
        "file_id", col("position") + reserve_ids(txn, "file_id", 1, file_count)
    )
    txn.append("cycle_files", files.select(*SCHEMAS["cycle_files"]))
    unreadable = workbook_stats.filter("errors > 0").selectExpr(
        "workbook_id", "0L AS row_count"
    )
    txn.append(
        "extracted_workbooks",
        union_by_name(
            [files.select("workbook_id", "file_id", "row_count"), unreadable]
        ),
    )
    errors_write = txn.append("extraction_errors", unreadable_workbooks(raw_rows))

    rows = join_lookup(
        raw_rows, files.select("workbook_id", "file_id"), "workbook_id", "inner"
    )
    rows = with_position(rows, ["file_id", "sheet_no", "row_no"])
    rows = rows.withColumn(
        "row_id", col("position") + reserve_ids(txn, "row_id", 1, row_count)
    )
    txn.append("sheet_rows", rows.select(*SCHEMAS["sheet_rows"]))

    failures = errors_write.result().join(workbook_stats, "workbook_id")
    log_errors(
        txn,
        failures.selectExpr(
            f"'{RUN_FAILED}: ' || file_path || ' is unreadable: ' || error AS message"
        ),
    )
