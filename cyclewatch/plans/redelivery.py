"""Jobs that diff redelivered files, replace their earlier loads, and migrate analyst cases and notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    struct,
    when,
)

from cyclewatch.domain import CODE_KEY
from cyclewatch.functions.amounts import sum_money, parse_money
from cyclewatch.operators.codes import filter_coded_rows
from cyclewatch.operators.files import judge_files, newest_first, with_named_cycle
from cyclewatch.operators.frames import (
    join_lookup,
    with_exists_flag,
    create_empty_df,
    union_by_name,
    with_metrics,
    filter_by_key_range,
)
from cyclewatch.operators.ordering import first_per_key, with_position
from cyclewatch.plans.loader import PLACEMENT, Superseded, store_files
from cyclewatch.session import stage
from cyclewatch.sources.warehouse import Transaction, Warehouse, open_output, read_table


class _Redelivery:
    """Upsert plan: the latest valid file per path (``winners``) and the cycles they supersede (``replaced``)."""

    def __init__(self, warehouse: Warehouse):
        self.rows = warehouse.read_declared("sheet_rows")
        files = with_named_cycle(warehouse.read_declared("cycle_files"))
        self._file_columns = files.columns
        valid_files = stage(
            judge_files(files, self.rows).filter("outcome = 'stored' AND row_count > 0")
        )
        self.winners = stage(first_per_key(valid_files, ["file_path"], newest_first()))
        self._losers = valid_files.join(self.winners, "file_id", "anti")
        self.loaded_before = create_empty_df(warehouse.spark, PLACEMENT)
        if warehouse.has("file_outcomes"):
            file_outcomes = warehouse.read("file_outcomes")
            self.loaded_before = file_outcomes.join(
                self.winners, ["file_id", "row_count"], "semi"
            ).select(*PLACEMENT)
            self._losers = self._losers.join(
                file_outcomes.filter("outcome = 'superseded'"), "file_id", "anti"
            )
        other_loads = warehouse.read("billing_cycles").join(
            self.loaded_before, "cycle_id", "anti"
        )
        paths = self.winners.select("file_path", "file_id")
        self.replaced = stage(
            join_lookup(
                other_loads.select("cycle_id", "file_path"), paths, "file_path", "inner"
            )
        )
        if warehouse.has("file_outcomes"):
            self._losers = union_by_name(
                [self._losers, file_outcomes.join(self.replaced, "cycle_id", "semi")]
            )

    def store(self, txn: Transaction) -> DataFrame:
        """Replace the superseded cycles with the latest files, and return the ``PLACEMENT`` of all ``winners``."""
        superseded = Superseded(
            self.replaced.select("cycle_id"), self._losers.select("file_id").distinct()
        )
        new_placements = store_files(
            txn,
            self.winners.select(self._file_columns),
            self.rows,
            superseded=superseded,
        )
        return union_by_name([new_placements, self.loaded_before])


def cycle_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files by path, so that each path retains only its latest valid load.

    A file is valid if it has a well-formed name, at least one row and no incomplete rows.
    Returns the action taken and the current totals for each path. Cases and notes on replaced records
    are not updated; ``relink_redelivered_cases`` runs the same load and migrates them.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    redelivery = _Redelivery(warehouse)
    with warehouse.transaction() as txn:
        redelivery.store(txn)
    latest_files = with_exists_flag(
        redelivery.winners, redelivery.replaced, "file_id", "replaces"
    )
    latest_files = with_exists_flag(
        latest_files, redelivery.loaded_before, "file_id", "is_old"
    )
    actions = latest_files.filter("replaces OR NOT is_old").selectExpr(
        "file_path", "if(replaces, 'replaced', 'inserted') AS action", "file_id"
    )
    return (
        _totals_by_path(warehouse)
        .join(actions, "file_path", "left")
        .selectExpr(
            "file_path",
            "coalesce(action, 'kept') AS action",
            "file_id",
            "total_records",
            "total_amount",
        )
    )


def relink_redelivered_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace redelivered cycles as ``cycle_upsert`` does, and migrate cases and notes to the new records.

    A case is 'relinked' only if its code and type match exactly one old record, one new row and one
    case. Otherwise it is 'ambiguous' or 'unmatched' and moves to ``cases_to_review`` with its old
    record, and its notes move to ``notes_to_review``. Other references to a replaced cycle are remapped
    to the new one. All changes commit atomically. Returns the outcome of each case on a replaced record.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    redelivery = _Redelivery(warehouse)
    replaced_cycles = redelivery.replaced.select("cycle_id", "file_id")
    cases = warehouse.read("anomaly_cases")
    notes = warehouse.read("analyst_notes")
    records = filter_by_key_range(
        warehouse.read_declared("billing_data"), replaced_cycles, "cycle_id"
    )
    matches = stage(_match_cases(cases, records, replaced_cycles, redelivery.rows))
    with warehouse.transaction() as txn:
        placements = redelivery.store(txn).withColumnRenamed("cycle_id", "new_cycle_id")
        if not replaced_cycles.isEmpty():
            cycle_id_mapping = stage(
                join_lookup(replaced_cycles, placements, "file_id").select(
                    "cycle_id", "new_cycle_id"
                )
            )
            _migrate_cases(
                txn,
                cases,
                join_lookup(matches, placements, "file_id"),
                cycle_id_mapping,
            )
            _migrate_notes(
                txn, notes, matches.filter("outcome != 'relinked'"), cycle_id_mapping
            )
            _migrate_cycle_references(txn, cycle_id_mapping)
    note_counts = notes.groupBy("anomaly_id").agg(count("*").alias("note_count"))
    return with_metrics(matches, note_counts, "anomaly_id").select(
        "anomaly_id",
        "file_id",
        "candidates",
        "outcome",
        "row_id",
        "status",
        "note_count",
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that each file adds, removes or changes relative to the previous delivery of its path.

    A path's stored cycles are ordered before its files, and empty deliveries are skipped. Deliveries
    are compared by row count and total amount per code and type, so row order does not matter.
    """
    records, sheet_rows = (
        read_table(spark, data_dir, name) for name in ("billing_data", "sheet_rows")
    )
    cycles, files = (
        read_table(spark, data_dir, name) for name in ("billing_cycles", "cycle_files")
    )
    cycles = cycles.join(records.select("cycle_id").distinct(), "cycle_id", "semi")
    files = files.join(sheet_rows.select("file_id").distinct(), "file_id", "semi")
    delivery_pairs = stage(_with_previous_delivery(files, cycles))

    def select_diff_side(
        df: DataFrame, join_key: str, pair_column: str, side: str
    ) -> DataFrame:
        delivery_lookup = delivery_pairs.selectExpr(
            f"{pair_column} AS {join_key}", "file_id AS compared_file"
        ).dropna()
        matched_rows = join_lookup(
            filter_coded_rows(df), delivery_lookup, join_key, "inner"
        )
        return matched_rows.selectExpr(
            "compared_file",
            *CODE_KEY,
            f"1 AS {side}",
            f"active_amount AS {side}_amount",
        )

    sheet_rows = sheet_rows.withColumn("active_amount", parse_money("active_amount"))
    diff_sides = [
        select_diff_side(records, "cycle_id", "previous_cycle_id", "old"),
        select_diff_side(sheet_rows, "file_id", "previous_file_id", "old"),
        select_diff_side(sheet_rows, "file_id", "file_id", "new"),
    ]
    code_totals = (
        union_by_name(diff_sides)
        .groupBy(col("compared_file").alias("file_id"), *CODE_KEY)
        .agg(
            count("old").alias("old_rows"),
            count("new").alias("new_rows"),
            sum_money("old_amount").alias("old_amount"),
            sum_money("new_amount").alias("new_amount"),
        )
    )
    return join_lookup(
        code_totals.filter("old_rows != new_rows OR old_amount != new_amount"),
        delivery_pairs,
        "file_id",
    ).selectExpr(
        "file_id",
        *CODE_KEY,
        "previous_cycle_id",
        "previous_file_id",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type",
        "old_rows",
        "new_rows",
        "old_amount",
        "new_amount",
    )


def _with_previous_delivery(files: DataFrame, cycles: DataFrame) -> DataFrame:
    """Pair each file with the previous file of its path, falling back to the path's latest stored cycle."""
    ranked_files = with_position(files, ["file_path", "created_at", "file_id"])
    previous_files = ranked_files.selectExpr(
        "file_path", "position + 1 AS position", "file_id AS previous_file_id"
    )
    stored_cycles = cycles.filter("file_path IS NOT NULL")
    latest_cycles = first_per_key(
        stored_cycles,
        ["file_path"],
        [desc_nulls_last("processed_at"), desc("cycle_id")],
    )
    delivery_pairs = join_lookup(
        ranked_files.join(previous_files, ["file_path", "position"], "left"),
        latest_cycles,
        "file_path",
    )
    return delivery_pairs.filter(
        "coalesce(previous_file_id, cycle_id) IS NOT NULL"
    ).selectExpr(
        "file_id",
        "if(previous_file_id IS NULL, cycle_id, NULL) AS previous_cycle_id",
        "previous_file_id",
    )


def _match_cases(
    cases: DataFrame,
    records: DataFrame,
    replaced_cycles: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Classify each case on a replaced record using three per-code counts, which avoids a many-to-many join."""
    match_key = ["file_id", *CODE_KEY]
    old_records = join_lookup(
        records.withColumn("old_record", struct("*")),
        replaced_cycles,
        "cycle_id",
        "inner",
    )
    affected_cases = join_lookup(
        cases.select("anomaly_id", "record_id", "status"),
        old_records,
        "record_id",
        "inner",
    )
    affected_cases = stage(
        affected_cases.select(
            "anomaly_id", "status", "cycle_id", *match_key, "old_record"
        )
    )
    new_rows = join_lookup(
        sheet_rows, replaced_cycles.select("file_id").distinct(), "file_id", "semi"
    )
    candidates = new_rows.groupBy(match_key).agg(
        count("*").alias("candidates"), F.min("row_id").alias("row_id")
    )
    old_record_counts = old_records.groupBy("cycle_id", *CODE_KEY).agg(
        count("*").alias("twins")
    )
    case_counts = affected_cases.groupBy(match_key).agg(count("*").alias("rivals"))
    cases_with_counts = join_lookup(
        affected_cases, case_counts.join(candidates, match_key, "left"), match_key
    )
    cases_with_counts = join_lookup(
        cases_with_counts, old_record_counts, ["cycle_id", *CODE_KEY]
    )
    outcome = (
        when(col("candidates").isNull(), "unmatched")
        .when(greatest("candidates", "twins", "rivals") > 1, "ambiguous")
        .otherwise("relinked")
    )
    return cases_with_counts.withColumn("outcome", outcome).selectExpr(
        "anomaly_id",
        "file_id",
        "coalesce(candidates, 0) AS candidates",
        "outcome",
        "if(outcome = 'relinked', row_id, NULL) AS row_id",
        "status",
        "old_record",
    )


def _remap_cycle_ids(df: DataFrame, cycle_id_mapping: DataFrame) -> DataFrame:
    """Map replaced cycle ids to their new ids, and flag the affected rows in ``moved``."""
    column_updates = {
        "moved": col("new_cycle_id").isNotNull(),
        "cycle_id": coalesce("new_cycle_id", "cycle_id"),
    }
    return (
        join_lookup(df, cycle_id_mapping, "cycle_id")
        .withColumns(column_updates)
        .drop("new_cycle_id")
    )


def _migrate_cases(
    txn: Transaction, cases: DataFrame, matches: DataFrame, cycle_id_mapping: DataFrame
) -> None:
    affected_cases = _remap_cycle_ids(cases, cycle_id_mapping).join(
        matches.drop("status"), "anomaly_id", "left"
    )
    foreign_key_updates = {
        "record_id": expr("coalesce(row_id + record_offset, record_id)"),
        "cycle_id": coalesce("new_cycle_id", "cycle_id"),
    }
    affected_cases = stage(
        affected_cases.filter("moved OR outcome IS NOT NULL").withColumns(
            foreign_key_updates
        )
    )
    needs_review = expr("coalesce(outcome != 'relinked', false)")
    cases_to_review = affected_cases.filter(needs_review).selectExpr(
        *cases.columns, "old_record", "outcome AS reason"
    )
    txn.append("cases_to_review", cases_to_review)
    txn.append(
        "anomaly_cases", affected_cases.filter(~needs_review).select(cases.columns)
    )
    txn.delete("anomaly_cases", affected_cases.select("anomaly_id"))


def _migrate_notes(
    txn: Transaction,
    notes: DataFrame,
    cases_to_review: DataFrame,
    cycle_id_mapping: DataFrame,
) -> None:
    remapped_notes = with_exists_flag(
        _remap_cycle_ids(notes, cycle_id_mapping),
        cases_to_review,
        "anomaly_id",
        "aside",
    )
    affected_notes = stage(remapped_notes.filter("moved OR aside"))
    txn.append("notes_to_review", affected_notes.filter("aside").select(notes.columns))
    txn.append(
        "analyst_notes", affected_notes.filter("NOT aside").select(notes.columns)
    )
    txn.delete("analyst_notes", affected_notes.select("note_id"))


def _migrate_cycle_references(txn: Transaction, cycle_id_mapping: DataFrame) -> None:
    """Remap log events to the new cycles, and assign each new cycle the feed of the latest cycle it replaces."""
    warehouse = txn.warehouse
    old_cycle_ids = cycle_id_mapping.select("cycle_id")
    for table in filter(warehouse.has, ("processing_log", "cycle_feeds")):
        affected_rows = join_lookup(
            warehouse.read_matching(table, old_cycle_ids), cycle_id_mapping, "cycle_id"
        )
        if table == "cycle_feeds":
            affected_rows = first_per_key(
                affected_rows, ["new_cycle_id"], [desc("cycle_id")]
            )
        txn.append(
            table,
            affected_rows.drop("cycle_id").withColumnRenamed(
                "new_cycle_id", "cycle_id"
            ),
        )
        txn.delete(table, old_cycle_ids)


def _totals_by_path(warehouse: Warehouse) -> DataFrame:
    records = warehouse.read("billing_data")
    cycle_totals = records.groupBy("cycle_id").agg(
        count("*").alias("records"), sum_money().alias("amount")
    )
    cycles = (
        warehouse.read("billing_cycles")
        .filter("file_path IS NOT NULL")
        .select("cycle_id", "file_path")
    )
    return (
        with_metrics(cycles, cycle_totals, "cycle_id")
        .groupBy("file_path")
        .agg(
            F.sum("records").alias("total_records"),
            sum_money("amount").alias("total_amount"),
        )
    )
