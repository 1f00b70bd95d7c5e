"""Tests for detecting changes in redelivered files and relinking their cases and notes."""

from decimal import Decimal

from cyclewatch.plans.quality import dq_orphans
from cyclewatch.plans.redelivery import redelivery_changes, relink_redelivered_cases
from cyclewatch.plans.review import anomaly_case_merge
from cyclewatch.sources.warehouse import Warehouse
from tests.builders import (
    SPIKE_AMOUNTS,
    case,
    code,
    cycle,
    cycle_file,
    note,
    record,
    sheet_row,
)
from tests.helpers import collect_sorted_rows, write_tables

PATH = cycle_file(1)["file_path"]


def test_relinks_matched_cases_and_quarantines_ambiguous_or_unmatched_cases(
    spark, tmp_path
):
    old_codes = ["A", "twice now", "gone", "twice before", "twice before"]
    root = write_tables(
        tmp_path,
        billing_cycles=[cycle(1, file_path=PATH), cycle(2)],
        billing_codes=[code(1)],
        billing_data=[
            *(record(n, billing_code=name) for n, name in enumerate(old_codes, 1)),
            record(6, 2),
        ],
        cycle_files=[cycle_file(1)],
        sheet_rows=[
            sheet_row(
                n, 1, SPIKE_AMOUNTS if name == "A" else [1] * 6, billing_code=name
            )
            for n, name in enumerate(
                ["A", "twice now", "twice now", "twice before"], 11
            )
        ],
        anomaly_cases=[
            case(1, 1, status="resolved", assigned_to="Bo"),
            case(2, 2),
            case(3, 3),
            case(4, 4),
            case(5, 6),
        ],
        analyst_notes=[
            note(1, 1, cycle_id=1),
            note(2, 1),
            note(3, 3),
            note(4, None, cycle_id=2),
        ],
        processing_log=[
            {
                "log_id": 1,
                "cycle_id": 1,
                "log_level": "INFO",
                "message": "run completed",
            }
        ],
        cycle_feeds=[{"cycle_id": 1, "feed_id": 9}],
    )
    assert collect_sorted_rows(relink_redelivered_cases(spark, root, root)) == [
        (1, 1, 1, "relinked", 11, "resolved", 2),
        (2, 1, 2, "ambiguous", None, "open", 0),
        (3, 1, 0, "unmatched", None, "open", 1),
        (4, 1, 1, "ambiguous", None, "open", 0),
    ]
    warehouse = Warehouse(spark, root)
    cases = collect_sorted_rows(
        warehouse.read("anomaly_cases"),
        "anomaly_id",
        "record_id",
        "cycle_id",
        "assigned_to",
    )
    assert cases == [(1, 11, 3, "Bo"), (5, 6, 3, None)]
    cases_to_review = warehouse.read("cases_to_review").select(
        "anomaly_id", "reason", "old_record.billing_code"
    )
    assert collect_sorted_rows(cases_to_review) == [
        (2, "ambiguous", "twice now"),
        (3, "unmatched", "gone"),
        (4, "ambiguous", "twice before"),
    ]
    assert collect_sorted_rows(
        warehouse.read("analyst_notes"), "note_id", "cycle_id"
    ) == [(1, 3), (2, None), (4, 2)]
    assert collect_sorted_rows(
        warehouse.read("notes_to_review"), "note_id", "anomaly_id"
    ) == [(3, 3)]
    assert (
        collect_sorted_rows(warehouse.read("cycle_feeds")) == [(3, 9)]
        and dq_orphans(spark, root).collect() == []
    )

    assert relink_redelivered_cases(spark, root, root).collect() == []
    assert Warehouse(spark, root).version == warehouse.version
    assert collect_sorted_rows(
        anomaly_case_merge(spark, root), "anomaly_id", "action"
    ) == [(1, "confirmed"), (5, "unconfirmed")]


def test_each_file_is_compared_with_previous_delivery(spark, tmp_path):
    def make_row(row_id, file_id, billing_code, amount):
        return sheet_row(
            row_id, file_id, [None] * 5 + [amount], billing_code=billing_code
        )

    data_dir = write_tables(
        tmp_path,
        billing_cycles=[
            cycle(9, file_path=PATH, processed_at=None),
            *(cycle(n, file_path=PATH) for n in (1, 2)),
        ],
        billing_data=[
            record(1, 9, billing_code="older"),
            record(2, 1),
            record(3, 1, billing_code="B"),
        ],
        cycle_files=[
            cycle_file(1),
            cycle_file(2),
            cycle_file(3),
            cycle_file(4, "02-2-2024"),
        ],
        sheet_rows=[
            *[
                make_row(1, 1, "A", "99.995"),
                make_row(2, 1, "C", "n/a"),
                make_row(3, 1, None, 5),
            ],
            *[
                make_row(4, 3, "A", 60),
                make_row(5, 3, "A", 40),
                make_row(6, 3, "C", "0.005"),
            ],
            make_row(7, 4, "first of its path", 1),
        ],
    )
    assert collect_sorted_rows(redelivery_changes(spark, data_dir)) == [
        (1, "B", "SEC", 1, None, "removed", 1, 0, 100, 0),
        (1, "C", "SEC", 1, None, "added", 0, 1, 0, 0),
        (3, "A", "SEC", None, 1, "changed", 1, 2, 100, 100),
        (3, "C", "SEC", None, 1, "changed", 1, 1, 0, Decimal("0.01")),
    ]
