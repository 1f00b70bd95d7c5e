"""Streaming jobs for the audit workflow: analyst notes, first response times and the processing log.

Arbitrarily late events must be processed, so state cannot be evicted with a watermark.
State is stored in tables instead, and each micro-batch reads and overwrites only the affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from cyclewatch.domain import RUN_COMPLETED, RUN_FAILED, RUN_STARTED
from cyclewatch.operators.frames import join_lookup, union_by_name
from cyclewatch.operators.notes import (
    get_accepted_notes,
    validate_requests,
    get_rejected_requests,
)
from cyclewatch.sources.warehouse import Transaction, open_output
from cyclewatch.streaming.runner import Stream


def stream_note_threads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and validate incoming note requests, and track the latest note for each case.

    Accepted notes are appended to ``streamed_notes`` and rejected requests to
    ``streamed_note_quarantine``.
    """

    def write_batch(txn: Transaction, requests: DataFrame) -> None:
        if warehouse.has("streamed_requests"):
            processed_requests = warehouse.read_matching(
                "streamed_requests", requests.select("request_id").distinct()
            )
            requests = join_lookup(
                requests, processed_requests.select("request_id"), "request_id", "anti"
            )
        cases = warehouse.read("anomaly_cases")
        validated_requests = txn.upsert(
            "streamed_requests", validate_requests(requests, cases), ["request_id"]
        )
        txn.append("streamed_notes", get_accepted_notes(validated_requests))
        txn.append(
            "streamed_note_quarantine", get_rejected_requests(validated_requests)
        )
        notes = get_accepted_notes(validated_requests).selectExpr(
            "anomaly_id",
            "1L AS note_count",
            "struct(noted_at, request_id, analyst_name, note) AS newest",
        )
        _upsert_aggregates(
            txn,
            "note_threads",
            notes,
            "anomaly_id",
            note_count=F.sum("note_count"),
            newest=F.max("newest"),
        )

    warehouse = open_output(spark, data_dir, out_dir)
    output_tables = [
        "streamed_requests",
        "streamed_notes",
        "streamed_note_quarantine",
        "note_threads",
    ]
    Stream("note_threads", ["note_requests"], output_tables, write_batch).run(
        warehouse, poll_seconds
    )
    return warehouse.read("note_threads").selectExpr(
        "anomaly_id",
        "note_count",
        "newest.noted_at AS last_received_at",
        "newest.analyst_name AS last_analyst",
        "newest.note AS last_note",
    )


def stream_first_response(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    hours: int = 168,
) -> DataFrame:
    """Measure the time from case creation to first note, counting only notes within ``hours`` of creation.

    Each case-note pair is emitted exactly once, in the micro-batch where the later of the two arrives.
    """

    def union_events(cases: DataFrame, notes: DataFrame) -> DataFrame:
        linked_notes = notes.filter("anomaly_id IS NOT NULL")
        return union_by_name(
            [
                cases.select("anomaly_id", "created_at"),
                linked_notes.select("anomaly_id", "note_id", "noted_at"),
            ]
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        keyed_events = batch_df.withColumn("event", struct("note_id"))
        new_events = txn.upsert(
            "response_events", keyed_events, ["anomaly_id", "event"]
        )
        events = new_events.withColumn("is_new", lit(True))
        if warehouse.has("response_events"):
            existing_events = warehouse.read_matching(
                "response_events", new_events.select("anomaly_id").distinct()
            )
            events = events.unionByName(
                existing_events.withColumn("is_new", lit(False))
            )
        case_events = events.filter("note_id IS NULL").selectExpr(
            "anomaly_id", "created_at", "is_new AS is_new_case"
        )
        note_events = events.filter("note_id IS NOT NULL").drop("created_at")
        matches = (
            join_lookup(note_events, case_events, "anomaly_id", "inner")
            .filter("is_new OR is_new_case")
            .filter(
                f"noted_at BETWEEN created_at AND created_at + INTERVAL {hours:d} HOURS"
            )
        )
        txn.append(
            "case_answers",
            matches.select("anomaly_id", "created_at", "note_id", "noted_at"),
        )

    warehouse = open_output(spark, data_dir, out_dir)
    input_tables = ["anomaly_cases", "analyst_notes"]
    output_tables = ["response_events", "case_answers"]
    Stream(
        "first_response", input_tables, output_tables, write_batch, union_events
    ).run(warehouse, poll_seconds)
    return (
        warehouse.read("case_answers")
        .groupBy("anomaly_id")
        .agg(
            count("*").alias("answers"),
            F.expr("min(struct(noted_at, note_id)).note_id AS first_note_id"),
            F.expr(
                "min(noted_at - created_at) div INTERVAL 1 SECOND AS response_seconds"
            ),
        )
    )


def stream_run_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track each cycle's run state from the processing log, using event-time ordering.

    The latest run message sets the state to 'running', 'completed' or 'failed'; the default is
    'unknown'. Appends all events to ``streamed_log`` and upserts into ``run_states``.
    """
    message = col("message")
    state = (
        when(message == RUN_STARTED, "running")
        .when(message == RUN_COMPLETED, "completed")
        .when(message.startswith(RUN_FAILED), "failed")
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("streamed_log", batch_df)
        events = batch_df.filter(
            "cycle_id IS NOT NULL AND logged_at IS NOT NULL"
        ).select(
            "cycle_id",
            when(
                state.isNotNull(), struct("logged_at", "log_id", state.alias("state"))
            ).alias("last_run_event"),
            (message == RUN_STARTED).cast("bigint").alias("starts"),
            F.expr("bigint(log_level = 'WARNING') AS warnings"),
            F.expr("bigint(log_level = 'ERROR') AS errors"),
            col("logged_at").alias("first_logged_at"),
            col("logged_at").alias("last_logged_at"),
        )
        _upsert_aggregates(
            txn,
            "run_states",
            events,
            "cycle_id",
            last_run_event=F.max("last_run_event"),
            starts=F.sum("starts"),
            warnings=F.sum("warnings"),
            errors=F.sum("errors"),
            first_logged_at=F.min("first_logged_at"),
            last_logged_at=F.max("last_logged_at"),
        )

    warehouse = open_output(spark, data_dir, out_dir)
    Stream(
        "run_monitor", ["processing_log"], ["streamed_log", "run_states"], write_batch
    ).run(warehouse, poll_seconds)
    return warehouse.read("run_states").selectExpr(
        "cycle_id",
        "coalesce(last_run_event.state, 'unknown') AS state",
        "starts",
        "warnings",
        "errors",
        "first_logged_at",
        "last_logged_at",
    )


def _upsert_aggregates(
    txn: Transaction, table: str, df: DataFrame, key: str, **agg_exprs: Column
) -> None:
    """Aggregate ``df`` with the existing rows for its keys and upsert. Aggregations must be order-independent."""
    warehouse = txn.warehouse
    if warehouse.has(table):
        df = df.unionByName(warehouse.read_matching(table, df.select(key).distinct()))
    txn.upsert(
        table,
        df.groupBy(key).agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
        [key],
    )
