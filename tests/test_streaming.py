"""Streams give the result of one batch over everything, however rows arrive and wherever a run stops."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cyclewatch.crosscheck import build_crosscheck_sql
from cyclewatch.plans.maintenance import purge_cycles
from cyclewatch.plans.redelivery import cycle_upsert
from cyclewatch.plans.workbooks import audit_workbooks, extract_workbooks
from cyclewatch.sources.warehouse import Warehouse, read_table
from cyclewatch.streaming import billing, workflow
from tests.awkward import awkward_tables
from tests.builders import (
    HEADERS,
    cycle,
    cycle_file,
    delivery,
    ladder_cells,
    record,
    sheet_row,
    workbook,
)
from tests.helpers import (
    assert_same_rows,
    snapshot_warehouse,
    connect_duckdb,
    collect_sorted_rows,
    stopping_at_commit,
    write_tables,
)

# Each stream with the tables that arrive bit by bit and those that are there from the start.
STREAMS = [
    (billing.stream_workbook_audit, ["cycle_workbooks"], []),
    (billing.stream_business_alerts, ["sheet_rows"], []),
    (billing.stream_cycle_statistics, ["sheet_rows"], []),
    (billing.stream_monthly_totals, ["billing_data"], []),
    (billing.stream_new_codes, ["sheet_rows"], ["billing_codes"]),
    (workflow.stream_note_threads, ["note_requests"], ["anomaly_cases"]),
    (workflow.stream_first_response, ["anomaly_cases", "analyst_notes"], []),
    (workflow.stream_run_monitor, ["processing_log"], []),
]


@pytest.mark.parametrize(
    ("job", "arriving", "static"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_batching_and_restarts_do_not_change_the_result(
    spark, tmp_path, out_dir, job, arriving, static
):
    tables = awkward_tables()
    data_dir = write_tables(
        tmp_path / "data", **{name: tables[name] for name in static}
    )
    shuffled = {
        name: Random(3).sample(tables[name], len(tables[name])) for name in arriving
    }

    def deliver(part):
        write_tables(
            data_dir, **{name: rows[part::3] for name, rows in shuffled.items()}
        )

    deliver(0)
    job(spark, data_dir, out_dir)
    deliver(1)
    for after in (False, True):
        with stopping_at_commit(after), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, data_dir, out_dir)
    deliver(2)
    result = job(spark, data_dir, out_dir).collect()

    assert Warehouse(spark, out_dir).version == 3
    assert_same_rows(result, job(spark, data_dir, str(tmp_path / "at once")).collect())
    roots = out_dir, tmp_path / "at once"
    sizes = [
        {name: len(rows) for name, rows in snapshot_warehouse(spark, root).items()}
        for root in roots
    ]
    assert sizes[0] == sizes[1] and all(sizes[0].values())
    if sql := build_crosscheck_sql(job):
        assert_same_rows(result, connect_duckdb(data_dir).execute(sql).fetchall())


def test_streamed_workbooks_agree_with_the_batch_audit(spark, awkward_dir, out_dir):
    outcomes = collect_sorted_rows(
        billing.stream_workbook_audit(spark, awkward_dir, out_dir)
    )
    assert [row[1:3] for row in outcomes[:4]] == [
        ("stored", 40),
        ("failed", 0),
        ("stored", 0),
        ("unreadable", 0),
    ]
    anomalies = collect_sorted_rows(
        audit_workbooks(spark, awkward_dir).groupBy("workbook_id").count()
    )
    assert [(row[0], row[3]) for row in outcomes if row[3]] == anomalies
    errors = (
        Warehouse(spark, out_dir)
        .read("streamed_workbook_log")
        .filter("log_level = 'ERROR'")
    )
    assert collect_sorted_rows(errors, "workbook_id") == [(1,), (3,)]


def test_a_drop_folder_is_watched_for_new_workbooks(spark, tmp_path, out_dir):
    (tmp_path / "drop").mkdir()
    for count in (1, 2):
        (tmp_path / "drop" / f"{count}.xlsx").write_bytes(
            workbook({"s": [HEADERS] + [ladder_cells()] * count})
        )
        outcomes = billing.stream_workbook_audit(
            spark, out_dir, out_dir, xlsx_dir=str(tmp_path / "drop")
        )
        assert collect_sorted_rows(outcomes, "total_records") == [(1,), (2,)][:count]


def test_the_monitor_stores_every_event(spark, awkward_dir, out_dir):
    workflow.stream_run_monitor(spark, awkward_dir, out_dir)
    stored = Warehouse(spark, out_dir).read("streamed_log")
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        read_table(spark, awkward_dir, "processing_log")
    )


def test_a_stream_may_start_before_its_first_file(spark, tmp_path, out_dir):
    (tmp_path / "billing_data.parquet").mkdir()
    assert billing.stream_monthly_totals(spark, str(tmp_path), out_dir).collect() == []
    write_tables(tmp_path, billing_data=awkward_tables()["billing_data"][:1])
    assert (
        billing.stream_monthly_totals(spark, str(tmp_path), out_dir)
        .first()
        .record_count
        == 1
    )


def test_a_partitioned_table_is_streamed_with_its_partition_values(
    spark, awkward_dir, partitioned_dir
):
    expected = (
        connect_duckdb(awkward_dir)
        .execute(build_crosscheck_sql(billing.stream_monthly_totals))
        .fetchall()
    )
    assert_same_rows(
        billing.stream_monthly_totals(spark, partitioned_dir).collect(), expected
    )


def test_a_mistyped_folder_is_not_taken_for_an_empty_one(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        billing.stream_monthly_totals(spark, str(tmp_path / "mistyped"), out_dir)
