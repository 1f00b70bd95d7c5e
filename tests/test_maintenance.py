"""Tests for the warehouse state after setup, merge, write-back and purge jobs."""

from collections import Counter

import pytest

from cyclewatch.crosscheck import prepend_sql_definitions
from cyclewatch.operators.settings import get_setting_value
from cyclewatch.plans.maintenance import (
    code_master_merge,
    code_usage,
    cycle_stats_refresh,
    purge_cycles,
    warehouse_setup,
)
from cyclewatch.plans.quality import dq_orphans
from cyclewatch.plans.review import anomaly_case_merge, notes_intake
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse, read_table
from tests.awkward import awkward_tables
from tests.builders import (
    SPIKE_AMOUNTS,
    case,
    code,
    cycle,
    cycle_file,
    day,
    note,
    record,
    sheet_row,
)
from tests.helpers import (
    assert_same_rows,
    snapshot_warehouse,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        warehouse_setup,
        code_master_merge,
        anomaly_case_merge,
        notes_intake,
        purge_cycles,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    job(spark, awkward_dir, out_dir)
    first_snapshot = snapshot_warehouse(spark, out_dir)
    job(spark, awkward_dir, out_dir)
    assert snapshot_warehouse(spark, out_dir) == first_snapshot != {}


def test_setup_creates_missing_tables_and_preserves_existing_ones(spark, tmp_path):
    change = {
        "change_id": 1,
        "config_name": "z_score_threshold",
        "config_value": " 3 ",
        "changed_at": day(1),
    }
    root = write_tables(tmp_path, billing_cycles=[cycle(1)], config_changes=[change])
    warehouse_setup(spark, root, root)
    warehouse = Warehouse(spark, root)
    assert warehouse.read("billing_cycles").count() == 1
    for table in ("billing_codes", "billing_data", "processing_log"):
        assert (
            dict(warehouse.read(table).dtypes) == SCHEMAS[table]
            and warehouse.read(table).count() == 0
        )
    names = ("z_score_threshold", "acr_absolute_threshold", "colour")
    assert [get_setting_value(warehouse.read("settings"), name) for name in names] == [
        " 3 ",
        "25000",
        None,
    ]


def test_code_merge_matches_row_by_row_upsert(spark, awkward_dir, out_dir):
    tables = awkward_tables()
    arrival_times = {
        file["file_id"]: file["created_at"] for file in tables["cycle_files"]
    }
    master = {
        (row["billing_code"], row["bill_type"]): row
        for row in reversed(tables["billing_codes"])
    }
    merged = {key: dict(row) for key, row in master.items()}
    source_rows = [
        row for row in tables["sheet_rows"] if row["file_id"] in arrival_times
    ]
    for row in sorted(
        source_rows,
        key=lambda row: (arrival_times[row["file_id"]], row["file_id"], row["row_id"]),
    ):
        if None not in (key := (row["billing_code"], row["bill_type"])):
            entry = merged.setdefault(
                key,
                {
                    "description": None,
                    "first_seen_date": arrival_times[row["file_id"]].date(),
                },
            )
            entry["description"] = row.get("description") or entry["description"]

    def get_action(key):
        return (
            "inserted"
            if key not in master
            else "unchanged" if master[key] == merged[key] else "updated"
        )

    result = code_master_merge(spark, awkward_dir, out_dir)
    existing_id_expr = "if(action = 'inserted', NULL, code_id)"
    assert_same_rows(
        result.selectExpr(
            "billing_code",
            "bill_type",
            existing_id_expr,
            "description",
            "first_seen_date",
            "action",
        ).collect(),
        [
            (
                *key,
                x.get("code_id"),
                x["description"],
                x["first_seen_date"],
                get_action(key),
            )
            for key, x in merged.items()
        ],
    )
    ids = [row.code_id for row in read_table(spark, out_dir, "billing_codes").collect()]
    assert (
        len(ids)
        == len(set(ids))
        == len(tables["billing_codes"]) + len(merged) - len(master)
    )


def test_case_merge_opens_missing_cases_and_preserves_existing_reviews(
    spark, awkward_dir, out_dir
):
    sql = prepend_sql_definitions("SELECT record_id FROM scored_records WHERE breach")
    breach_ids = {
        record_id
        for (record_id,) in connect_duckdb(awkward_dir).execute(sql).fetchall()
    }
    cases = {
        row["record_id"]: row for row in reversed(awkward_tables()["anomaly_cases"])
    }
    expected = [
        (record_id, None, "opened", "open", False, None)
        for record_id in breach_ids - set(cases)
    ]
    for record_id, row in cases.items():
        action = "confirmed" if record_id in breach_ids else "unconfirmed"
        expected.append(
            (
                record_id,
                row["anomaly_id"],
                action,
                row["status"],
                row["is_researched"],
                row["assigned_to"],
            )
        )

    result = anomaly_case_merge(spark, awkward_dir, out_dir).collect()
    assert_same_rows(
        [
            (row[0], None if row.action == "opened" else row[1], *row[2:])
            for row in result
        ],
        expected,
    )
    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_rows(
        warehouse.read("anomaly_cases"), "record_id", "anomaly_id"
    ) == sorted(row[:2] for row in result)
    all_cases = warehouse.read_declared("anomaly_cases").unionByName(
        warehouse.read("duplicate_cases")
    )
    assert (
        read_table(spark, awkward_dir, "anomaly_cases").subtract(all_cases).count() == 0
    )
    assert all_cases.select("anomaly_id").distinct().count() == all_cases.count()


def test_intake_appends_accepted_notes_and_quarantines_rejected_notes(
    spark, awkward_dir, out_dir
):
    outcomes = notes_intake(spark, awkward_dir, out_dir).collect()
    requests = {row["request_id"]: row for row in awkward_tables()["note_requests"]}
    existing = collect_sorted_rows(read_table(spark, awkward_dir, "analyst_notes"))
    notes = collect_sorted_rows(read_table(spark, out_dir, "analyst_notes"))
    assert notes[: len(existing)] == existing and len({row[0] for row in notes}) == len(
        notes
    )
    assert {row.outcome for row in outcomes} == {
        "accepted",
        "malformed",
        "missing_field",
        "unknown_anomaly",
    }
    assert_same_rows(
        [row[1:] for row in notes[len(existing) :]],
        [
            (
                row.anomaly_id,
                None,
                row.analyst_name,
                row.note,
                requests[row.request_id]["received_at"],
            )
            for row in outcomes
            if row.outcome == "accepted"
        ],
    )
    assert_same_rows(
        Warehouse(spark, out_dir)
        .read("note_quarantine")
        .select("request_id", "body", "reason")
        .collect(),
        [
            (row[0], requests[row[0]]["body"], row.outcome)
            for row in outcomes
            if row.outcome != "accepted"
        ],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(cycle_stats_refresh, "billing_cycles"), (code_usage, "billing_codes")],
)
def test_metrics_write_back_preserves_existing_columns(
    spark, awkward_dir, out_dir, job, table
):
    job(spark, awkward_dir, out_dir)
    metrics = job(spark, awkward_dir, out_dir)
    assert collect_sorted_rows(
        read_table(spark, out_dir, table)
    ) == collect_sorted_rows(read_table(spark, awkward_dir, table))
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read(table), *metrics.columns
    ) == collect_sorted_rows(metrics)


def test_purge_matches_report_and_creates_no_orphans(spark, awkward_dir, out_dir):
    report = purge_cycles(spark, awkward_dir, out_dir).collect()
    assert len(Counter(row.action for row in report)) == 4
    for table in (
        "billing_cycles",
        "billing_data",
        "anomaly_cases",
        "analyst_notes",
        "processing_log",
    ):
        before, after = (
            set(collect_sorted_rows(read_table(spark, root, table)))
            for root in (awkward_dir, out_dir)
        )
        reported_ids = {row.row_id for row in report if row.table_name == table}
        assert {row[0] for row in before - after} == reported_ids
        unlinked_ids = (
            reported_ids if table in ("analyst_notes", "processing_log") else set()
        )
        assert {row[0] for row in after - before} == unlinked_ids
    assert set(collect_sorted_rows(dq_orphans(spark, out_dir))) <= set(
        collect_sorted_rows(dq_orphans(spark, awkward_dir))
    )
    assert purge_cycles(spark, awkward_dir, out_dir).count() == 0


def test_setup_does_not_shadow_source_tables(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data", billing_cycles=[cycle(1)], billing_data=[record(1)]
    )
    warehouse_setup(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        cycle_stats_refresh(spark, data_dir, out_dir), "cycle_id", "total_records"
    ) == [(1, 1)]


def test_code_merge_updates_only_first_row_of_duplicate_key(spark, tmp_path):
    master = [code(1, description="one"), code(2, description="two")]
    rows = [sheet_row(1, description="new")]
    root = write_tables(
        tmp_path, billing_codes=master, cycle_files=[cycle_file(1)], sheet_rows=rows
    )
    assert collect_sorted_rows(
        code_master_merge(spark, root, root), "code_id", "action"
    ) == [(1, "updated")]
    assert collect_sorted_rows(
        read_table(spark, root, "billing_codes"), "code_id", "description"
    ) == [(1, "new"), (2, "two")]


def test_case_merge_stores_new_case_metrics_and_relinks_notes_from_duplicates(
    spark, tmp_path
):
    tables = {
        "billing_data": [record(1), record(2, 1, SPIKE_AMOUNTS)],
        "anomaly_cases": [case(1), case(2)],
    }
    root = write_tables(tmp_path, analyst_notes=[note(1, 2), note(2, None)], **tables)
    anomaly_case_merge(spark, root, root)
    warehouse = Warehouse(spark, root)
    assert collect_sorted_rows(
        warehouse.read("analyst_notes"), "note_id", "anomaly_id"
    ) == [(1, 1), (2, None)]
    assert collect_sorted_rows(
        warehouse.read("anomaly_cases"),
        "record_id",
        "anomaly_score",
        "expected_value",
        "description",
    ) == [
        (1, None, None, None),
        (2, 1, 100_000, "Threshold exceeded: $200,000 change (200.0%)"),
    ]


def test_intake_preserves_json_number_formatting(spark, tmp_path):
    # The request bodies are synthetic.
    nested = [
        "[1.10,true,-0,[2e3]]",
        '{"1.0":"2.50","due":{"usd":12345678901234567.80}}',
    ]
    values = [
        "12345678901234567.89",
        "1.10",
        "-0",
        "1E+5",
        *nested,
        r'"a \" 1.10: 2.50"',
        "01.5",
    ]
    bodies = [
        f'{{"anomalyId": 1, "analystName": 0.50, "note": {value}}}' for value in values
    ]
    requests = [
        {"request_id": n, "received_at": day(n), "body": body}
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, note_requests=requests, anomaly_cases=[case(1)], analyst_notes=[]
    )
    expected = [
        *(("0.50", value) for value in values[:-2]),
        ("0.50", 'a " 1.10: 2.50'),
        (None, None),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            notes_intake(spark, data_dir), "request_id", "analyst_name", "note"
        )
    ] == expected
