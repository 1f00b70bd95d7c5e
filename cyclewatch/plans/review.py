"""Analyst review workflow: case creation, research preparation, note ingestion and backlog reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    localtimestamp,
    trunc,
)

from cyclewatch.domain import CODE_KEY, UNRESOLVED_STATUSES, CLOSED_STATUSES
from cyclewatch.operators.cases import (
    build_breach_details,
    find_breaches,
    deduplicate_cases,
    filter_records_with_cases,
)
from cyclewatch.operators.features import with_features
from cyclewatch.operators.frames import join_lookup, with_exists_flag, union_by_name
from cyclewatch.operators.notes import (
    get_accepted_notes,
    validate_requests,
    get_rejected_requests,
)
from cyclewatch.session import materialize
from cyclewatch.sources.ids import reserve_ids
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Transaction, open_output, read_table


def anomaly_case_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rerun breach detection over the full history and open a case for each breach without one.

    Existing cases retain all analyst input and are reported as 'confirmed' if their record breaches,
    or 'unconfirmed' otherwise. Cases are deduplicated per record, keeping the lowest id. Duplicates
    are archived in ``duplicate_cases`` and their notes are reassigned to the retained case. New cases
    are stored with their score, expected value and reason.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    cases = warehouse.read("anomaly_cases")
    deduped_cases = deduplicate_cases(cases)
    now = localtimestamp()
    breaches = find_breaches(warehouse.read_declared("billing_data"))
    breach_details = materialize(
        build_breach_details(breaches, created_at=now, updated_at=now)
    )
    with warehouse.transaction() as txn:
        duplicates = materialize(cases.join(deduped_cases, "anomaly_id", "anti"))
        if not duplicates.isEmpty():
            _archive_duplicate_cases(txn, duplicates, deduped_cases)
        elif not warehouse.has("duplicate_cases"):
            txn.clear("duplicate_cases", SCHEMAS["anomaly_cases"])
        id_offset = reserve_ids(
            txn,
            "anomaly_id",
            *breach_details.selectExpr("min(record_id)", "max(record_id)").first(),
        )
        new_cases = breach_details.join(deduped_cases, "record_id", "anti").withColumn(
            "anomaly_id", col("record_id") + id_offset
        )
        txn.overwrite("anomaly_cases", union_by_name([deduped_cases, new_cases]))
    existing_cases = with_exists_flag(
        deduped_cases, breach_details, "record_id", "breaches"
    )
    merged = union_by_name(
        [
            existing_cases.withColumn(
                "action", expr("if(breaches, 'confirmed', 'unconfirmed')")
            ),
            new_cases.withColumn("action", lit("opened")),
        ]
    )
    return merged.select(
        "record_id", "anomaly_id", "action", "status", "is_researched", "assigned_to"
    )


def notes_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate note requests, append the valid ones to ``analyst_notes`` and quarantine the rest.

    Processed requests are tracked in ``note_outcomes``, so reruns are idempotent.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    requests = read_table(spark, data_dir, "note_requests")
    is_first_run = not warehouse.has("note_outcomes")
    if not is_first_run:
        requests = requests.distinct().join(
            warehouse.read("note_outcomes"), "request_id", "anti"
        )
    min_id, max_id = requests.selectExpr("min(request_id)", "max(request_id)").first()
    if is_first_run or min_id is not None:
        validated = materialize(
            validate_requests(requests, warehouse.read("anomaly_cases"))
        )
        with warehouse.transaction() as txn:
            txn.append("note_outcomes", validated.drop("received_at", "body"))
            txn.append("note_quarantine", get_rejected_requests(validated))
            note_id = col("request_id") + reserve_ids(txn, "note_id", min_id, max_id)
            notes = get_accepted_notes(validated).withColumns(
                {"note_id": note_id, "cycle_id": lit(None).cast("bigint")}
            )
            txn.append("analyst_notes", notes.select(*SCHEMAS["analyst_notes"]))
    return warehouse.read("note_outcomes")


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and age of unresolved cases by assignee and severity.

    Ages are relative to the newest case's creation date, so the report does not depend on when it runs.
    """
    cases = read_table(spark, data_dir, "anomaly_cases")
    unresolved_cases = cases.filter(col("status").isin(*UNRESOLVED_STATUSES))
    cases_with_note_flag = with_exists_flag(
        unresolved_cases,
        read_table(spark, data_dir, "analyst_notes"),
        "anomaly_id",
        "has_notes",
    )
    assignee = expr("coalesce(nullif(lower(trim(assigned_to)), ''), 'unassigned')")
    backlog = cases_with_note_flag.groupBy(assignee.alias("assignee"), "severity").agg(
        count("*").alias("case_count"),
        expr("count_if(NOT is_researched) AS unresearched"),
        expr("count_if(NOT has_notes) AS without_notes"),
        F.min("created_at").alias("oldest"),
    )
    max_created_at = cases.select(F.max("created_at")).scalar()
    return backlog.withColumn("oldest_days", datediff(max_created_at, "oldest")).drop(
        "oldest"
    )


def review_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cases opened and closed, mean time to close and running backlog by severity and month.

    A closed case's close time is the later of ``created_at`` and ``updated_at``. Months in which no
    case was opened or closed are omitted.
    """
    cases = read_table(spark, data_dir, "anomaly_cases")
    open_events = cases.selectExpr("severity", "created_at AS at")
    close_events = cases.filter(col("status").isin(*CLOSED_STATUSES)).selectExpr(
        "severity",
        "greatest(created_at, updated_at) AS at",
        "(at - created_at) div INTERVAL 1 SECOND AS seconds",
    )
    monthly_stats = (
        union_by_name([open_events, close_events])
        .groupBy("severity", trunc("at", "month").alias("month_start"))
        .agg(
            count_if(isnull("seconds")).alias("opened"),
            count("seconds").alias("decided"),
            (avg("seconds") / 3600).alias("mean_hours_to_verdict"),
        )
    )
    cumulative_window = Window.partitionBy("severity").orderBy("month_start")
    return monthly_stats.withColumn(
        "undecided_at_end",
        F.sum(col("opened") - col("decided")).over(cumulative_window),
    )


def research_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each unresolved case with its billing amounts and past case outcomes for the same code.

    The precedent is the code's most recently closed case, along with its latest note. Writes the CSV
    table ``research_file``.
    """
    cases = read_table(spark, data_dir, "anomaly_cases")
    past_outcomes = (
        cases.filter(col("status").isin(*CLOSED_STATUSES))
        .groupBy(*CODE_KEY)
        .agg(
            expr("count_if(status = 'resolved') AS resolved_before"),
            expr("count_if(status = 'false_positive') AS dismissed_before"),
            expr(
                "max(struct(updated_at, anomaly_id AS precedent_id, status AS precedent_status)) AS latest"
            ),
        )
        .select(
            *CODE_KEY,
            "resolved_before",
            "dismissed_before",
            "latest.precedent_id",
            "latest.precedent_status",
        )
    )
    latest_notes = (
        read_table(spark, data_dir, "analyst_notes")
        .groupBy(col("anomaly_id").alias("precedent_id"))
        .agg(expr("max_by(note, struct(noted_at, note_id)) AS precedent_note"))
    )
    unresolved_cases = cases.filter(col("status").isin(*UNRESOLVED_STATUSES))
    features = with_features(
        filter_records_with_cases(
            unresolved_cases, read_table(spark, data_dir, "billing_data")
        )
    )
    enriched_cases = join_lookup(
        unresolved_cases,
        features.select("record_id", "active_amount", "rolling_average"),
        "record_id",
    )
    research = join_lookup(
        enriched_cases,
        past_outcomes.join(latest_notes, "precedent_id", "left"),
        CODE_KEY,
    ).selectExpr(
        "anomaly_id",
        *CODE_KEY,
        "severity",
        "assigned_to",
        "active_amount",
        "rolling_average",
        "coalesce(resolved_before, 0) AS resolved_before",
        "coalesce(dismissed_before, 0) AS dismissed_before",
        "precedent_id",
        "precedent_status",
        "precedent_note",
    )
    research = materialize(research)
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        txn.overwrite("research_file", research, "csv")
    return research


def _archive_duplicate_cases(
    txn: Transaction, duplicates: DataFrame, deduped_cases: DataFrame
) -> None:
    txn.append("duplicate_cases", duplicates)
    id_mapping = join_lookup(
        duplicates,
        deduped_cases.selectExpr("record_id", "anomaly_id AS heir"),
        "record_id",
    )
    notes = join_lookup(
        txn.warehouse.read("analyst_notes"),
        id_mapping.select("anomaly_id", "heir"),
        "anomaly_id",
        "inner",
    )
    txn.upsert(
        "analyst_notes",
        notes.drop("anomaly_id").withColumnRenamed("heir", "anomaly_id"),
        ["note_id"],
    )
