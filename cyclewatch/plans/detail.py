"""Dashboard queries for the case feed and the detail table, with filtering and pagination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exists,
    expr,
    lit,
    max_by,
    min_by,
)

from cyclewatch.domain import CODE_KEY
from cyclewatch.functions.display import format_dollars, format_null_as_na, percent
from cyclewatch.functions.periods import cycle_label, month_key
from cyclewatch.operators.cases import (
    deduplicate_cases,
    filter_records_with_cases,
    with_case_flag,
)
from cyclewatch.operators.features import with_decimal_change, with_features
from cyclewatch.operators.frames import join_lookup, filter_by_key_range
from cyclewatch.operators.notes import NOTES_ARRAY_TYPE, with_notes
from cyclewatch.operators.ordering import with_position, with_running_total
from cyclewatch.operators.rules import alarm_band, alarm_weight
from cyclewatch.session import stage
from cyclewatch.sources.warehouse import read_table

PAGE_SIZES = (25, 50, 100, 200)


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cases with their cycle, code, record and notes, numbered newest first.

    Cases with a missing cycle, code or record are retained, with nulls in the corresponding columns.
    """
    cases = read_table(spark, data_dir, "anomaly_cases").select(
        "anomaly_id",
        "record_id",
        "cycle_id",
        "code_id",
        "billing_code",
        "severity",
        "status",
        "created_at",
    )
    records = filter_records_with_cases(
        cases, read_table(spark, data_dir, "billing_data")
    )
    feed = with_position(cases, [desc("created_at"), "anomaly_id"])
    feed = with_notes(feed, read_table(spark, data_dir, "analyst_notes"))
    feed = join_lookup(
        feed,
        read_table(spark, data_dir, "billing_cycles").select(
            "cycle_id", "processed_at"
        ),
        "cycle_id",
    )
    feed = join_lookup(feed, _read_code_descriptions(spark, data_dir), "code_id")
    feed = join_lookup(feed, records.select("record_id", "active_amount"), "record_id")
    return feed.select(
        "anomaly_id",
        "position",
        "billing_code",
        "severity",
        "status",
        "processed_at",
        "code_description",
        "active_amount",
        "notes",
    )


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full detail table by joining each record to its cycle, code, case and notes.

    Rows are sorted by processing time descending, then by bill type and code. Records with an unknown
    cycle or code are excluded; ``dq_orphans`` lists them. A record with multiple cases gets the
    severity of the first case and the notes from all of them.
    """
    records = with_features(read_table(spark, data_dir, "billing_data")).select(
        "record_id",
        "cycle_id",
        "code_id",
        *CODE_KEY,
        "active_amount",
        "rolling_average",
        "mom_change",
    )
    cases = read_table(spark, data_dir, "anomaly_cases").select(
        "record_id", "anomaly_id", "severity"
    )
    notes = join_lookup(
        read_table(spark, data_dir, "analyst_notes"), cases, "anomaly_id", "inner"
    )
    table = join_lookup(
        records, with_notes(deduplicate_cases(cases), notes, "record_id"), "record_id"
    )
    table = join_lookup(
        table,
        _select_cycle_labels(read_table(spark, data_dir, "billing_cycles")),
        "cycle_id",
        "inner",
    )
    table = join_lookup(
        table, _read_code_descriptions(spark, data_dir), "code_id", "inner"
    )
    return table.orderBy(*_detail_order()).selectExpr(
        "record_id",
        "cycle_label",
        *CODE_KEY,
        "code_description",
        "double(active_amount) AS active_amount",
        "rolling_average",
        "mom_change",
        "if(anomaly_id IS NULL, 'Normal', 'Anomaly') AS status_label",
        "severity",
        f"coalesce(notes, CAST(array() AS {NOTES_ARRAY_TYPE})) AS notes",
    )


def detail_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's values for the detail table, and add its status and colour band.

    Amounts have two decimal places and the percent change has one, with ties rounded away from zero.
    Null amounts display as 'N/A', and the percentage is 0 unless last month's amount is positive.
    """

    def format_amount(amount_expr: str) -> Column:
        return format_null_as_na(
            format_dollars(expr(f"round({amount_expr}, 2)"), "#,##0.00")
        )

    change_expr = "(active_amount - amount_1_ago)"
    pct_change = expr(
        f"round(coalesce(if(amount_1_ago > 0, {change_expr} * 100 / amount_1_ago, NULL), 0), 1)"
    )
    records = with_features(
        with_decimal_change(read_table(spark, data_dir, "billing_data")),
        zero_base="zero",
    )
    return with_case_flag(records, read_table(spark, data_dir, "anomaly_cases")).select(
        "record_id",
        format_amount("active_amount").alias("amount_text"),
        format_amount("exact_average").alias("average_text"),
        format_amount(change_expr).alias("change_text"),
        percent(pct_change).alias("percent_text"),
        expr("if(has_case, 'Anomaly', 'Normal') AS status_label"),
        alarm_band(alarm_weight()).alias("band"),
    )


def filtered_page(
    spark: SparkSession,
    data_dir: str,
    cycle_text: str = "12",
    month: str = "",
    bill_type: str = "SEC",
    cycle_number: int | None = None,
    page: int = 2,
    size: int = 50,
) -> DataFrame:
    """Return one page of the detail table with optional filters; empty filters are ignored.

    ``cycle_text`` is a substring match on the MM-CC-YYYY label, so '12' also matches December, while
    ``cycle_number`` is an exact match. ``month`` is YYYY-MM.

    Records are first counted per cycle, and only those in cycles overlapping the page are sorted,
    so a deep page costs no more than the first.
    """
    _validate_page(page, size)
    cycles = read_table(spark, data_dir, "billing_cycles")
    records = read_table(spark, data_dir, "billing_data").select(
        "record_id", "cycle_id", *CODE_KEY, "active_amount"
    )
    if cycle_text:
        cycles = cycles.filter(cycle_label().contains(cycle_text))
    if month:
        cycles = cycles.filter(month_key() == month)
        records = filter_by_key_range(records, cycles, "cycle_id")
    if cycle_number is not None:
        cycles = cycles.filter(col("cycle_number") == cycle_number)
    if bill_type:
        records = records.filter(col("bill_type") == bill_type)

    cycle_counts = stage(
        records.groupBy("cycle_id")
        .count()
        .join(_select_cycle_labels(cycles), "cycle_id")
    )
    start, end = (page - 1) * size + 1, page * size
    page_cycles, offset = find_cycles_in_range(cycle_counts, start, end)
    candidates = join_lookup(
        filter_by_key_range(records, page_cycles, "cycle_id"),
        page_cycles,
        "cycle_id",
        "inner",
    )
    ranked = with_position(candidates, _detail_order()).withColumn(
        "position", col("position") + offset
    )
    page_rows = ranked.filter(col("position").between(start, end))
    # Broadcast the page (at most 200 rows) to avoid shuffling the cases.
    cases = read_table(spark, data_dir, "anomaly_cases").join(
        broadcast(page_rows), "record_id", "semi"
    )
    total_records = cycle_counts.select(F.sum("count")).scalar()
    flagged = with_case_flag(page_rows, cases).withColumn(
        "total_records", total_records
    )
    return (
        flagged.orderBy("position")
        .limit(size)
        .selectExpr(
            "record_id",
            "bigint(position) AS position",
            "cycle_label",
            "billing_code",
            "active_amount",
            "has_case AS is_anomaly",
            "total_records",
            f"(total_records + {size - 1}) div {size} AS total_pages",
        )
    )


def page_summary(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Summarize each page of the unfiltered detail table: first and last record, row and anomaly counts.

    This lets a client jump to pages with anomalies without fetching the others.
    """
    _validate_page(1, size)
    records = read_table(spark, data_dir, "billing_data").select(
        "record_id", "cycle_id", *CODE_KEY
    )
    cycle_timestamps = read_table(spark, data_dir, "billing_cycles").select(
        "cycle_id", "processed_at"
    )
    table = with_case_flag(
        join_lookup(records, cycle_timestamps, "cycle_id", "inner"),
        read_table(spark, data_dir, "anomaly_cases"),
    )
    return (
        with_position(table.drop("cycle_id"), _detail_order())
        .groupBy(expr(f"(position - 1) div {size} + 1").alias("page"))
        .agg(
            min_by("record_id", "position").alias("first_record_id"),
            max_by("record_id", "position").alias("last_record_id"),
            count("*").alias("row_count"),
            count_if("has_case").alias("anomaly_count"),
        )
    )


def find_cycles_in_range(
    cycle_counts: DataFrame, start: int, end: int
) -> tuple[DataFrame, int]:
    """Return the cycles overlapping positions ``start`` through ``end``, and the record count before those cycles.

    Cycles with the same ``processed_at`` are treated as one group because their records interleave.
    At most one timestamp per position is collected to the driver.
    """
    timestamp_counts = cycle_counts.groupBy("processed_at").agg(
        F.sum("count").alias("records")
    )
    timestamp_counts = with_running_total(
        timestamp_counts, [desc_nulls_last("processed_at")], "records"
    )
    overlapping = timestamp_counts.withColumn("before", expr("running_total - records"))
    overlapping = overlapping.filter(
        f"running_total >= {start} AND before < {end}"
    ).collect()
    is_in_range = exists(
        array(
            *(lit(row.processed_at and str(row.processed_at)) for row in overlapping)
        ).cast("array<timestamp_ntz>"),
        lambda ts: ts.eqNullSafe(col("processed_at")),
    )
    return cycle_counts.filter(is_in_range), min(
        (row.before for row in overlapping), default=0
    )


def _detail_order() -> list[Column]:
    return [
        desc_nulls_last("processed_at"),
        asc("bill_type"),
        asc("billing_code"),
        asc("record_id"),
    ]


def _select_cycle_labels(cycles: DataFrame) -> DataFrame:
    return cycles.select("cycle_id", "processed_at", cycle_label().alias("cycle_label"))


def _read_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_codes").selectExpr(
        "code_id", "description AS code_description"
    )


def _validate_page(page: int, size: int) -> None:
    if page < 1 or size not in PAGE_SIZES:
        raise ValueError(f"pages count from 1 and their size is one of {PAGE_SIZES}")
