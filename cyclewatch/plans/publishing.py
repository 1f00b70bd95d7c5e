"""Jobs that rebuild the dashboard warehouse and publish its data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    expr,
    lit,
    struct,
)

from cyclewatch.domain import CODE_KEY, CYCLE_PERIOD
from cyclewatch.functions.amounts import sum_money
from cyclewatch.functions.periods import (
    cycle_label,
    month_start_from_index,
    month_index,
)
from cyclewatch.operators.cases import (
    build_breach_details,
    deduplicate_cases,
    filter_records_with_cases,
    with_dashboard_metrics,
)
from cyclewatch.operators.codes import get_code_ids
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import (
    create_literal_df,
    join_lookup,
    split_by_candidate_keys,
    union_by_name,
)
from cyclewatch.operators.notes import with_notes
from cyclewatch.operators.ordering import first_per_key
from cyclewatch.operators.rules import DEFAULT_BUSINESS_RULE
from cyclewatch.plans.dashboard import monthly_totals, recent_cycles, top_anomaly_codes
from cyclewatch.session import stage
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse, open_output, read_table

_TABLES_CHILD_FIRST = (
    "analyst_notes",
    "anomaly_cases",
    "billing_data",
    "billing_cycles",
    "billing_codes",
)


def dashboard_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate and reload the dashboard warehouse: codes, one cycle per label, records and open anomalies.

    Records with no active amount or no match in the code master are dropped. The target is a
    separate warehouse that all dashboard jobs can read. Ids and timestamps are derived from the
    data, so the rebuild is deterministic. Returns the rebuilt cycles.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    if warehouse.root == Warehouse(spark, data_dir).root:
        raise ValueError(
            "the dashboard's store must be separate from the warehouse it is built from"
        )
    code_master = read_table(spark, data_dir, "billing_codes")
    billed_records = (
        read_table(spark, data_dir, "billing_data")
        .filter("active_amount IS NOT NULL")
        .drop("code_id")
    )
    keyed_records = join_lookup(
        billed_records, get_code_ids(code_master), CODE_KEY, "inner"
    ).withColumn("cycle_id", _cycle_id())
    records = with_features(keyed_records, zero_base="zero").withColumn(
        "is_anomaly", DEFAULT_BUSINESS_RULE.breach()
    )

    with warehouse.transaction() as txn:
        for table in _TABLES_CHILD_FIRST:
            txn.clear(table, SCHEMAS[table])
        txn.append("billing_codes", first_per_key(code_master, CODE_KEY, ["code_id"]))
        records = txn.append("billing_data", records).result()
        cycles = records.groupBy("cycle_id", *CYCLE_PERIOD).agg(
            cycle_label().alias("cycle_label"),
            _closing_time().alias("processed_at"),
            lit("completed").alias("status"),
            count("*").alias("total_records"),
            count_if("is_anomaly").alias("anomaly_count"),
            sum_money().alias("total_amount"),
        )
        txn.append("billing_cycles", cycles)
        case_metadata = {
            "anomaly_id": col("record_id"),
            "created_at": _closing_time(),
            "updated_at": _closing_time(),
        }
        txn.append(
            "anomaly_cases",
            build_breach_details(records.filter("is_anomaly"), **case_metadata),
        )
    summary_columns = ("cycle_label", "total_records", "anomaly_count", "total_amount")
    return warehouse.read("billing_cycles").select(*CYCLE_PERIOD, *summary_columns)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's seven result sets as JSON Lines, with a manifest of their row counts.

    Each section is written to the gzip-compressed table ``snapshot_<section>``. Rows are counted during the write.
    Records include their average, changes, percentages, score and reason.
    """
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        pending_writes, row_counts = [], []
        for section, section_df in _build_sections(spark, data_dir):
            observation = Observation()
            observed_df = section_df.observe(observation, count("*").alias("entries"))
            pending_writes.append(
                (
                    section,
                    observation,
                    txn.overwrite(f"snapshot_{section}", observed_df, "json"),
                )
            )
        for section, observation, pending_write in pending_writes:
            pending_write.result()
            row_counts.append(
                {
                    "section": section,
                    "row_count": lit(observation.get["entries"]).cast("bigint"),
                }
            )
        manifest = create_literal_df(spark, row_counts)
        txn.overwrite("snapshot_manifest", manifest, "json")
    return manifest


def publish_dashboard_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every record and case as JSON Lines, with average, changes, percentages, score and reason.

    Writes ``published_records`` and ``published_cases`` as gzip files. Also updates each case in ``anomaly_cases``
    with its record's metrics, preserving all analyst input. Returns the published record metrics.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    cases = warehouse.read("anomaly_cases")
    first_case_ids = cases.groupBy("record_id").agg(
        F.min("anomaly_id").alias("anomaly_id")
    )
    records = stage(
        with_dashboard_metrics(
            join_lookup(
                warehouse.read_declared("billing_data"), first_case_ids, "record_id"
            )
        )
    )
    metrics = records.filter("anomaly_id IS NOT NULL").selectExpr(
        "record_id",
        "anomaly_score",
        "threshold",
        "active_amount AS current_value",
        "rolling_average AS expected_value",
        "avg_percent AS percent_change",
        "anomaly_reason AS description",
    )
    metrics = metrics.withColumns(
        {name: col(name).cast("double") for name in ("anomaly_score", "percent_change")}
    )
    with warehouse.transaction() as txn:
        txn.overwrite("published_records", records, "json")
        cases_write = txn.overwrite(
            "anomaly_cases",
            join_lookup(cases.drop(*metrics.columns[1:]), metrics, "record_id"),
        )
        txn.overwrite("published_cases", cases_write.result(), "json")
    metric_columns = (
        "rolling_average",
        "active_vs_avg",
        "avg_percent",
        "mom_change",
        "mom_percent",
    )
    return records.select(
        "record_id", *metric_columns, "anomaly_score", "anomaly_reason", "anomaly_id"
    )


def _build_sections(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    notes, cases, records, cycles, codes = (
        read_table(spark, data_dir, name) for name in _TABLES_CHILD_FIRST
    )
    candidate_records, unmatched_records = split_by_candidate_keys(
        records, cases.select("record_id"), col("record_id")
    )
    case_records = with_dashboard_metrics(
        filter_records_with_cases(cases, candidate_records)
    )

    def with_cycle_and_code(df: DataFrame) -> DataFrame:
        return _join_as_struct(
            _join_as_struct(df, cycles, "cycle_id", "cycle"), codes, "code_id", "code"
        )

    # Shuffle only the records that may have a case for the join, and add the metrics after the sort.
    details = _join_as_struct(
        candidate_records,
        with_notes(deduplicate_cases(cases), notes),
        "record_id",
        "anomaly",
    )
    details = _join_as_struct(
        _join_as_struct(
            union_by_name([details, unmatched_records]), codes, "code_id", "code"
        ),
        cycles,
        "cycle_id",
        "cycle",
    )
    newest_cycle_first = desc_nulls_last("cycle.processed_at")
    details = with_dashboard_metrics(
        details.orderBy(newest_cycle_first, "bill_type", "billing_code", "record_id")
    )
    id_columns = ("record_id", "code_id", "cycle_id")
    struct_columns = ("cycle", "code", "anomaly")
    yield "billing_data", details.select(
        *id_columns,
        *details.drop(*id_columns, *struct_columns).columns,
        *struct_columns,
    )

    anomalies = _join_as_struct(
        with_cycle_and_code(with_notes(cases, notes)),
        case_records,
        "record_id",
        "record",
    )
    yield "anomalies", anomalies.orderBy(desc("created_at"), "anomaly_id")

    recent_cycle_details = cycles.join(
        recent_cycles(spark, data_dir).drop("processed_at"), "cycle_id"
    )
    yield "cycles", recent_cycle_details.orderBy(desc("processed_at"), "cycle_id")
    yield "monthly_totals", monthly_totals(spark, data_dir).orderBy(
        "bill_year", "bill_month", "bill_type"
    )
    yield "top_codes", top_anomaly_codes(spark, data_dir)

    case_count = count("*").alias("case_count")
    yield "anomaly_stats", cases.groupBy("severity", "anomaly_type").agg(case_count)
    yield "by_bill_type", cases.groupBy("bill_type").agg(case_count)


def _join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_key: str, struct_name: str
) -> DataFrame:
    """Left join ``lookup_df`` and add the matching row as a struct column, or null if there is no match."""
    return join_lookup(
        df, lookup_df.select(join_key, struct("*").alias(struct_name)), join_key
    )


def _cycle_id() -> Column:
    """Build the cycle id as YYYYMMCC, falling back to a negative hash if a component is out of range."""
    in_range_sql = "bill_year >= 0 AND bill_month BETWEEN 0 AND 99 AND cycle_number BETWEEN 0 AND 99"
    hash_sql = (
        "-1 - shiftrightunsigned(xxhash64(bill_year, bill_month, cycle_number), 1)"
    )
    return expr(
        f"if({in_range_sql}, bigint(bill_year) * 10000 + bill_month * 100 + cycle_number, {hash_sql})"
    )


def _closing_time() -> Column:
    """Derive a cycle's closing timestamp, using its cycle number as the day of the month."""
    day_offset = expr("greatest(least(cycle_number, 31), 1) - 1")
    return date_add(month_start_from_index(month_index()), day_offset).cast(
        "timestamp_ntz"
    )
