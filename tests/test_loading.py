"""Tests for what the audit jobs write, log and skip, and for their idempotency and recovery after interruption."""

import pytest
from cyclewatch.plans.detection import configured_statistical_flags
from cyclewatch.plans.quality import dq_orphans
from cyclewatch.plans.redelivery import cycle_upsert
from cyclewatch.sources.warehouse import Warehouse, read_table
from tests.builders import SPIKE_AMOUNTS, code, cycle, cycle_file, record, sheet_row
from tests.helpers import (
    Stopped,
    snapshot_warehouse,
    collect_sorted_rows,
    stopping_at_commit,
    write_tables,
)


@pytest.fixture
def drop_dir(tmp_path):
    """File 1 is valid, 2 has an incomplete row, 3 is empty, 4 is the latest valid file and 5 has an invalid name."""
    names = ["01-1-2024", "01-2-2024", "02-3-2024", "01-14-2024", "latest"]
    return write_tables(
        tmp_path / "data",
        cycle_files=[cycle_file(n, name) for n, name in enumerate(names, start=1)],
        sheet_rows=[
            sheet_row(1, 1),
            sheet_row(2, 1, SPIKE_AMOUNTS, billing_code="B", description="first"),
            sheet_row(3, 2, billing_code="only in the failed file"),
            sheet_row(4, 2, bill_month=None),
            sheet_row(5, 4, [1, 1, 1, 1, 1, "1.005"]),
            sheet_row(6, 4, SPIKE_AMOUNTS, billing_code="B", description="second"),
            sheet_row(7, 5),
        ],
        code_descriptions=[
            {"billing_code": "B", "bill_type": "SEC", "description": "listed"}
        ],
    )


@pytest.mark.parametrize("job", [cycle_upsert])
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    job(spark, awkward_dir, out_dir)
    version = Warehouse(spark, out_dir).version
    job(spark, awkward_dir, out_dir)
    assert Warehouse(spark, out_dir).version == version > 0


@pytest.mark.parametrize("job", [cycle_upsert])
def test_interrupted_run_commits_nothing_and_recovers_on_restart(
    spark, awkward_dir, tmp_path, out_dir, job
):
    with stopping_at_commit(), pytest.raises(Stopped):
        job(spark, awkward_dir, out_dir)
    assert snapshot_warehouse(spark, out_dir) == {}
    job(spark, awkward_dir, out_dir)
    job(spark, awkward_dir, str(tmp_path / "uninterrupted"))
    timestamp_columns = ("processed_at", "logged_at")
    assert snapshot_warehouse(spark, out_dir, timestamp_columns) == snapshot_warehouse(
        spark, tmp_path / "uninterrupted", timestamp_columns
    )


def test_upsert_replaces_all_loads_of_redelivered_path_and_preserves_others(
    spark, drop_dir, out_dir
):
    redelivered_path, invalid_file_path = (
        f"drop/Billing_Cycle_01-{n}-2024.xlsx" for n in (1, 2)
    )
    write_tables(
        drop_dir,
        billing_cycles=[
            cycle(1, file_path=redelivered_path),
            cycle(2, file_path=redelivered_path),
            cycle(3, file_path=invalid_file_path),
        ],
        billing_data=[record(1, 1), record(2, 2), record(3, 3), record(4, cycle_id=5)],
        billing_codes=[code(1)],
    )
    assert collect_sorted_rows(
        cycle_upsert(spark, drop_dir, out_dir), "action", "file_id", "total_records"
    ) == [
        ("inserted", 4, 2),
        ("kept", None, 1),
        ("replaced", 1, 2),
    ]
    records = collect_sorted_rows(read_table(spark, out_dir, "billing_data"))
    assert (
        records[:2]
        == collect_sorted_rows(read_table(spark, drop_dir, "billing_data"))[2:]
        and len(records) == 6
    )

    write_tables(drop_dir, cycle_files=[cycle_file(9)], sheet_rows=[sheet_row(20, 9)])
    second_run_rows = collect_sorted_rows(
        cycle_upsert(spark, drop_dir, out_dir), "action", "file_id", "total_records"
    )
    assert second_run_rows == [("kept", None, 1), ("kept", None, 2), ("replaced", 9, 1)]


def test_upsert_restores_previous_file_when_redelivery_becomes_invalid(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path, billing_cycles=[], billing_data=[])
    for file_id in (1, 2):
        write_tables(
            warehouse_dir,
            cycle_files=[cycle_file(file_id)],
            sheet_rows=[sheet_row(file_id, file_id)],
        )
        cycle_upsert(spark, warehouse_dir, warehouse_dir)
    write_tables(warehouse_dir, sheet_rows=[sheet_row(3, 2, bill_type=None)])
    assert collect_sorted_rows(
        cycle_upsert(spark, warehouse_dir, warehouse_dir),
        "action",
        "file_id",
        "total_records",
    ) == [("replaced", 1, 1)]
