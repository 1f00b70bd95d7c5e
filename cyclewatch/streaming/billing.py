"""Streaming jobs for incoming workbooks, sheet rows and billing records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_if, expr, min_by

from cyclewatch.domain import CODE_KEY, RUN_COMPLETED, RUN_FAILED
from cyclewatch.functions.amounts import sum_money
from cyclewatch.operators.codes import filter_coded_rows
from cyclewatch.operators.cycles import count_records_by_cycle
from cyclewatch.operators.features import (
    cycle_moments,
    parse_amounts,
    with_features,
    z_score,
)
from cyclewatch.operators.files import is_incomplete
from cyclewatch.operators.fine_amounts import FINE, parse_fine_amounts
from cyclewatch.operators.frames import (
    filter_without_pushdown,
    join_lookup,
    with_metrics,
)
from cyclewatch.operators.rules import (
    DEFAULT_BUSINESS_RULE,
    DEFAULT_STATISTICAL_RULE,
    BusinessRule,
)
from cyclewatch.operators.workbooks import (
    audit_accepted_workbooks,
    validate_workbooks,
    get_rejected_workbooks,
)
from cyclewatch.sources.warehouse import Transaction, open_output
from cyclewatch.sources.workbook_reader import unpack_workbooks
from cyclewatch.streaming.runner import Stream, read_workbook_stream


def stream_workbook_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Audit each incoming workbook exactly once, logging and quarantining invalid workbooks.

    Reads from the ``cycle_workbooks`` table, or from the files under ``xlsx_dir`` if set. A workbook
    never spans micro-batches, so its z-scores are final within its batch and no state is needed.
    """

    def write_batch(txn: Transaction, workbooks: DataFrame) -> None:
        workbook_rows = unpack_workbooks(workbooks)
        outcomes = txn.append(
            "streamed_workbook_outcomes", validate_workbooks(workbooks, workbook_rows)
        ).result()
        records_future = txn.append(
            "streamed_workbook_records",
            audit_accepted_workbooks(workbook_rows, outcomes),
        )
        txn.append("streamed_workbook_quarantine", get_rejected_workbooks(outcomes))
        log_events = outcomes.selectExpr(
            "workbook_id",
            "if(reason IS NULL, 'INFO', 'ERROR') AS log_level",
            f"coalesce('{RUN_FAILED}: ' || reason, '{RUN_COMPLETED}') AS message",
            "localtimestamp() AS logged_at",
        )
        txn.append("streamed_workbook_log", log_events)
        counts = count_records_by_cycle(records_future.result(), key="workbook_id")
        txn.append(
            "streamed_workbook_cycles",
            with_metrics(outcomes.drop("reason"), counts, "workbook_id"),
        )

    output_tables = [
        f"streamed_workbook_{name}"
        for name in ("outcomes", "records", "quarantine", "log", "cycles")
    ]
    stream = Stream("workbook_audit", ["cycle_workbooks"], output_tables, write_batch)
    if xlsx_dir:
        stream = replace(
            stream, reads=[], prepare=lambda: read_workbook_stream(spark, xlsx_dir)
        )
    warehouse = open_output(spark, data_dir, out_dir)
    stream.run(warehouse, poll_seconds)
    return warehouse.read("streamed_workbook_cycles").select(
        "workbook_id", "outcome", "total_records", "anomaly_count"
    )


def stream_business_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise business-rule alerts as sheet rows arrive; incomplete rows are quarantined.

    The rule is evaluated per row, so alerts are emitted without waiting for the full file. Appends to
    ``business_alerts`` and ``row_quarantine``.
    """
    rule = BusinessRule(on_cells=True)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("row_quarantine", batch_df.filter(is_incomplete()))
        features = with_features(
            parse_fine_amounts(batch_df.filter(~is_incomplete() & rule.covers()))
        )
        evaluated_rows = features.withColumn("reason", rule.reason()).drop(FINE)
        txn.append(
            "business_alerts",
            filter_without_pushdown(evaluated_rows, col("reason").isNotNull()),
        )

    warehouse = open_output(spark, data_dir, out_dir)
    Stream(
        "business_alerts",
        ["sheet_rows"],
        ["business_alerts", "row_quarantine"],
        write_batch,
    ).run(warehouse, poll_seconds)
    return warehouse.read("business_alerts").select(
        "row_id", "file_id", "bill_type", "billing_code", "active_vs_avg"
    )


def stream_cycle_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain statistics and anomaly counts for files whose rows span multiple micro-batches.

    A late row shifts the mean, which can reclassify any earlier row in the same file. Row-level
    deltas are therefore persisted in a table, from which statistics are recomputed for the files in
    each batch. Unlike per-key state, a table lets a very large file be distributed across many tasks.
    """
    rule = DEFAULT_STATISTICAL_RULE

    def compute_row_deltas(sheet_rows: DataFrame) -> DataFrame:
        features = with_features(parse_amounts(sheet_rows))
        return features.select(
            "file_id",
            "row_id",
            "active_vs_avg",
            rule.flags_alone().alias("flagged_alone"),
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deltas = txn.upsert("row_changes", batch_df, ["file_id", "row_id"])
        if warehouse.has("row_changes"):
            deltas = deltas.unionByName(
                warehouse.read_matching(
                    "row_changes", deltas.select("file_id").distinct()
                )
            )
        file_stats = (
            join_lookup(deltas, cycle_moments(deltas, "file_id"), "file_id")
            .withColumn("z_score", z_score())
            .groupBy("file_id")
            .agg(
                count("*").alias("total_records"),
                any_value("mean_diff").alias("mean_diff"),
                any_value("stddev_diff").alias("stddev_diff"),
                count_if(rule.z_hit()).alias("z_outliers"),
                count_if(rule.z_hit() | col("flagged_alone")).alias("anomaly_count"),
            )
        )
        txn.upsert("file_statistics", file_stats, ["file_id"])

    warehouse = open_output(spark, data_dir, out_dir)
    output_tables = ["row_changes", "file_statistics"]
    Stream(
        "cycle_statistics",
        ["sheet_rows"],
        output_tables,
        write_batch,
        compute_row_deltas,
    ).run(warehouse, poll_seconds)
    return warehouse.read("file_statistics")


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a running count, breach count and billed total for each month and bill type.

    State is only one row per month and bill type, so no watermark is set and records can be arbitrarily late.
    """
    group_keys = ["bill_year", "bill_month", "bill_type"]

    def aggregate_totals(records: DataFrame) -> DataFrame:
        breach_count = count_if(DEFAULT_BUSINESS_RULE.breach()).alias("breach_count")
        agg_exprs = (
            count("*").alias("record_count"),
            breach_count,
            sum_money().alias("total_amount"),
        )
        return with_features(records).groupBy(*group_keys).agg(*agg_exprs)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert("live_monthly_totals", batch_df, group_keys)

    warehouse = open_output(spark, data_dir, out_dir)
    Stream(
        "monthly_totals",
        ["billing_data"],
        ["live_monthly_totals"],
        write_batch,
        aggregate_totals,
    ).run(warehouse, poll_seconds)
    return warehouse.read("live_monthly_totals")


def stream_new_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of unknown billing codes with their first occurrence and occurrence count.

    Rows are aggregated by code before the anti join with the master table, so hot keys do not skew the join.
    """

    def aggregate_occurrences(sheet_rows: DataFrame) -> DataFrame:
        by_code = filter_coded_rows(sheet_rows).groupBy(*CODE_KEY)
        return by_code.agg(
            count("*").alias("occurrences"),
            F.min("row_id").alias("first_row_id"),
            min_by("file_id", "row_id").alias("first_file_id"),
            expr(
                "max_by(description, if(description != '', row_id, NULL)) AS description"
            ),
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        master_codes = warehouse.read("billing_codes")
        txn.upsert(
            "new_codes", batch_df.join(master_codes, list(CODE_KEY), "anti"), CODE_KEY
        )

    warehouse = open_output(spark, data_dir, out_dir)
    Stream(
        "new_codes", ["sheet_rows"], ["new_codes"], write_batch, aggregate_occurrences
    ).run(warehouse, poll_seconds)
    return warehouse.read("new_codes")
