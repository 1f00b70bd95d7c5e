"""Summary and history queries over the warehouse's cycles and billing codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    struct,
    when,
)

from cyclewatch.domain import CODE_KEY, CYCLE_PERIOD, SHEET_NAME_BY_BILL_TYPE
from cyclewatch.functions.display import format_dollars, format_null_as_na, percent
from cyclewatch.operators.cycles import count_records_by_cycle, summarize_months
from cyclewatch.operators.features import (
    cycle_moments,
    is_new_code,
    with_decimal_change,
    with_features,
)
from cyclewatch.operators.frames import (
    join_lookup,
    cross_join_totals,
    with_metrics,
    filter_by_key_range,
)
from cyclewatch.operators.ordering import sample_rows, take_top_n, with_position
from cyclewatch.operators.rules import audit, apply_anomaly_rule
from cyclewatch.session import materialize, stage
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse, read_table

# Initial lookback (in cycle ids) for the recent anomaly search, and its growth factor per iteration.
_WIDENING_FACTOR = 64


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the warehouse's cycle, record, code and bill type counts.

    ``master_codes`` counts registered codes; ``unique_codes`` counts distinct codes in the records.
    """
    cycles = read_table(spark, data_dir, "billing_cycles")
    code_counts = (
        read_table(spark, data_dir, "billing_data")
        .groupBy(*CODE_KEY)
        .agg(F.count("*").alias("records"))
    )
    return cross_join_totals(
        cycles.selectExpr(
            "count(*) AS total_cycles", "max(processed_at) AS last_processed_at"
        ),
        read_table(spark, data_dir, "billing_codes").selectExpr(
            "count(*) AS master_codes"
        ),
        code_counts.selectExpr(
            "coalesce(sum(records), 0) AS total_records",
            "count(DISTINCT billing_code) AS unique_codes",
            "count(DISTINCT bill_type) AS bill_types",
        ),
    ).select(
        "total_cycles",
        "total_records",
        "master_codes",
        "unique_codes",
        "bill_types",
        "last_processed_at",
    )


def run_sql(
    spark: SparkSession, data_dir: str, query: str = "SELECT * FROM billing_cycles"
) -> DataFrame:
    """Run an ad hoc Spark SQL query, exposing warehouse tables as temp views of the same name."""
    warehouse = Warehouse(spark, data_dir)
    for name in {*SCHEMAS, *warehouse.written_tables()}:
        # Reading a table triggers a file listing, so skip tables not named in the query.
        if name in query.lower() and warehouse.has(name):
            warehouse.read(name).createOrReplaceTempView(name)
    return spark.sql(query)


def cycle_summary(
    spark: SparkSession, data_dir: str, cycle_id: int | None = None
) -> DataFrame:
    """Summarize one or all cycles, with a row for each bill type that has anomalies.

    A cycle without anomalies has one row with a null bill type.
    """
    cycle_filter = lit(True) if cycle_id is None else col("cycle_id") == cycle_id
    audited = audit(
        read_table(spark, data_dir, "billing_data").filter(cycle_filter), "cycle_id"
    )
    stats_by_type = materialize(
        audited.groupBy("cycle_id", "bill_type").agg(
            F.count("*").alias("records"),
            count_if("is_anomaly").alias("anomaly_count"),
            expr("avg(if(is_anomaly, active_vs_avg, NULL)) AS avg_deviation"),
            expr(
                "avg(if(is_anomaly AND rolling_average != 0, pct_vs_avg, NULL)) AS avg_percent_change"
            ),
        )
    )
    totals = stats_by_type.groupBy("cycle_id").agg(
        F.sum("records").alias("total_records"),
        F.sum("anomaly_count").alias("cycle_anomalies"),
    )
    cycles = with_metrics(
        read_table(spark, data_dir, "billing_cycles").filter(cycle_filter),
        totals,
        "cycle_id",
    )
    return cycles.join(
        stats_by_type.filter("anomaly_count > 0"), "cycle_id", "left"
    ).selectExpr(
        "cycle_id",
        "bill_type",
        "status",
        "total_records",
        "cycle_anomalies",
        "coalesce(anomaly_count, 0) AS anomaly_count",
        "avg_deviation",
        "avg_percent_change",
    )


def monthly_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored cycles, records and anomalies per billing month.

    Anomalies are recomputed with the statistical rule, so the results do not depend on stored
    counts.
    """
    counts = count_records_by_cycle(
        audit(read_table(spark, data_dir, "billing_data"), "cycle_id")
    )
    return summarize_months(
        with_metrics(read_table(spark, data_dir, "billing_cycles"), counts, "cycle_id")
    )


def code_history(
    spark: SparkSession, data_dir: str, billing_code: str = "EV-MISC"
) -> DataFrame:
    """Return a billing code's records across all cycles, numbered newest first.

    A record's anomaly flag depends on its whole cycle, so moments are computed over all records in
    the cycles that contain the code. Other cycles are skipped.
    """
    records = read_table(spark, data_dir, "billing_data")
    code_records = stage(records.filter(col("billing_code") == billing_code))
    cycle_records = join_lookup(
        filter_by_key_range(records, code_records, "cycle_id"),
        code_records.select("cycle_id").distinct(),
        "cycle_id",
        "semi",
    )
    audited = apply_anomaly_rule(
        join_lookup(
            with_features(code_records),
            cycle_moments(with_features(cycle_records), "cycle_id"),
            "cycle_id",
        )
    )
    cycle_timestamps = read_table(spark, data_dir, "billing_cycles").select(
        "cycle_id", "processed_at"
    )
    output_cols = (
        "cycle_id",
        "bill_type",
        "active_amount",
        "rolling_average",
        "active_vs_avg",
        "is_anomaly",
        "processed_at",
    )
    history = join_lookup(audited, cycle_timestamps, "cycle_id", "inner")
    ranked = with_position(
        history.select("record_id", *output_cols),
        [desc_nulls_last("processed_at"), "record_id"],
    )
    return ranked.select("record_id", "position", *output_cols)


def code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered code with its bill type label and a summary of its description lookup entries.

    A SEC or ACR code with no entry has a blank description in reports, and its description is ambiguous
    if ``distinct_texts`` exceeds 1. ``listed_description`` is the text that reports use.
    """
    description_stats = (
        read_table(spark, data_dir, "code_descriptions")
        .groupBy(*CODE_KEY)
        .agg(
            F.count("*").alias("list_entries"),
            count_distinct("description").alias("distinct_texts"),
            F.max("description").alias("listed_description"),
        )
    )
    type_label = coalesce(
        *(
            when(col("bill_type") == bill_type, sheet)
            for bill_type, sheet in SHEET_NAME_BY_BILL_TYPE.items()
        )
    )
    master_codes = read_table(spark, data_dir, "billing_codes").withColumn(
        "type_label", type_label
    )
    return join_lookup(master_codes, description_stats, CODE_KEY).selectExpr(
        "code_id",
        "type_label",
        "type_label || ' - ' || billing_code AS default_description",
        "coalesce(list_entries, 0) AS list_entries",
        "coalesce(distinct_texts, 0) AS distinct_texts",
        "listed_description",
    )


def first_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest cycle in which each code appears.

    Cycles are ordered by billing period, not processing time. If ``marked_new`` is false, the first
    record has prior history that was never loaded, and the new-code condition did not flag it for review.
    """
    records = read_table(spark, data_dir, "billing_data").withColumn(
        "unmarked", ~is_new_code()
    )
    cycles = read_table(spark, data_dir, "billing_cycles").select(
        "cycle_id", *CYCLE_PERIOD
    )
    return (
        join_lookup(
            records.select("cycle_id", *CODE_KEY, "unmarked"),
            cycles,
            "cycle_id",
            "inner",
        )
        .groupBy(*CODE_KEY)
        .agg(F.min(struct(*CYCLE_PERIOD, "cycle_id", "unmarked")).alias("earliest"))
        .select(*CODE_KEY, "earliest.*")
        .selectExpr(
            *CODE_KEY,
            "cycle_id",
            "bill_year",
            "bill_month",
            "NOT unmarked AS marked_new",
        )
    )


def recent_anomalies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first anomalies from the latest cycles, formatted for display with half-even rounding.

    Audits the highest cycle ids first and expands the lookback until it contains ``count`` anomalies or
    covers the whole table. Only ids are read from older cycles.
    """
    records = read_table(spark, data_dir, "billing_data")
    min_id, max_id = records.selectExpr(
        "coalesce(min(cycle_id), 0)", "coalesce(max(cycle_id), 0)"
    ).first()
    lookback = _WIDENING_FACTOR
    while True:
        start_id = max(max_id - lookback, min_id)
        flagged = audit(records.filter(col("cycle_id") >= start_id), "cycle_id").filter(
            "is_anomaly"
        )
        latest_anomalies = materialize(
            take_top_n(flagged, [desc("cycle_id"), "record_id"], count)
        )
        if start_id == min_id or latest_anomalies.count() == count:
            break
        lookback *= _WIDENING_FACTOR
    return with_decimal_change(latest_anomalies).select(
        "record_id",
        "position",
        *CODE_KEY,
        format_null_as_na(format_dollars(bround("active_amount"))).alias("active_text"),
        format_null_as_na(format_dollars(bround("exact_average"))).alias(
            "average_text"
        ),
        format_null_as_na(percent(bround("exact_percent", 1))).alias("change_text"),
    )


def sample_cycles(
    spark: SparkSession, data_dir: str, size: int = 2, seed: int = 0
) -> DataFrame:
    """Randomly sample stored cycles for a spot audit; the result is deterministic for a given seed."""
    cycles = read_table(spark, data_dir, "billing_cycles").select(
        "cycle_id", *CYCLE_PERIOD, "file_path"
    )
    return sample_rows(cycles, "cycle_id", size, seed)
