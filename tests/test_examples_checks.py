"""Tests for ingestion and warehouse data quality checks, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from cyclewatch.plans import intake, quality
from tests.builders import (
    monthly_record,
    case,
    code,
    cycle,
    cycle_file,
    day,
    record,
    setting,
    sheet_row,
)


def test_cycle_from_filename(result_of):
    files = [
        cycle_file(1, "04-7-2025 (copy)"),
        cycle_file(2, "04-7-2025 (copy)", created_at=day(1)),
        cycle_file(3, "04-31-2025 Billing_Cycle_04-7-2025"),
        cycle_file(4, "04-7-2025/notes"),
    ]
    parsed_fields = (True, 2025, 4, 7, date(2025, 4, 1), "04-07-2025", "2025-04")
    unparsed_fields = (False, *[None] * 6, True)
    expected = [
        (1, *parsed_fields, False),
        (2, *parsed_fields, True),
        (3, *unparsed_fields),
        (4, *unparsed_fields),
    ]
    assert result_of(intake.cycle_from_filename, cycle_files=files) == expected


def test_clean_amounts(result_of):
    raw_amounts = [
        [" +1.5 ", "-.5e1", "7.", " ", None, "NaN"],
        ["1,204.50", "$7", "12.50D", "１２", "1e999", "(3)"],
    ]
    rows = [sheet_row(n, 1, amounts) for n, amounts in enumerate(raw_amounts)]
    expected = [(0, 1.5, -5, 7, None, None, None, 1), (1, *[None] * 6, 6)]
    assert result_of(intake.clean_amounts, sheet_rows=rows) == expected


def test_unresolved_codes(result_of):
    rows = [sheet_row(n, n // 2, bill_type="sec") for n in range(3)]
    rows += [
        sheet_row(4),
        sheet_row(5, billing_code="A "),
        sheet_row(6, billing_code=None),
    ]
    expected = [("A", "sec", 3, 2, True), ("A ", "SEC", 1, 1, False)]
    assert (
        result_of(
            intake.unresolved_codes, sheet_rows=rows, billing_codes=[code(1), code(2)]
        )
        == expected
    )


def test_dq_required_values(result_of):
    rows = [
        sheet_row(1, 1, [1] * 5 + ["n/a"], bill_year=None),
        sheet_row(2, bill_year=None),
        sheet_row(3),
    ]
    rows.append(sheet_row(4, 2, billing_code=""))
    expected = [(1, "active_amount", 1, 3), (1, "bill_year", 2, 3)]
    assert result_of(quality.dq_required_values, sheet_rows=rows) == expected


def test_dq_duplicate_keys(result_of):
    assert result_of(
        quality.dq_duplicate_keys,
        billing_cycles=[cycle(1), cycle(2), cycle(3, file_path="p")],
        billing_codes=[code(1), code(2, billing_code="a")],
        billing_data=[record(n, n // 2) for n in range(4)],
        anomaly_cases=[case(1), case(2)],
        code_descriptions=[{"bill_type": "SEC"}] * 2,
        config_changes=[setting(1, "x", "1"), setting(2, "X", "1")],
    ) == [
        ("case_record", 1, 1, 2),
        ("code", 0, 0, 1),
        ("config_name", 0, 0, 1),
        ("cycle_code", 2, 2, 2),
        ("cycle_date", 1, 2, 3),
        ("cycle_path", 0, 0, 1),
        ("description", 0, 0, 0),
    ]


def test_dq_domains(result_of):
    assert result_of(
        quality.dq_domains,
        billing_codes=[code(1, bill_type="SEC "), code(2)],
        billing_data=[
            record(1, bill_month=0, cycle_number=30),
            record(2, bill_month=0, cycle_number=31),
        ],
        anomaly_cases=[case(1, severity="", status="Open")],
    ) == [
        ("anomaly_cases", "severity", "", 1),
        ("anomaly_cases", "status", "Open", 1),
        ("billing_codes", "bill_type", "SEC ", 1),
        ("billing_data", "bill_month", "0", 2),
        ("billing_data", "cycle_number", "31", 1),
    ]


def test_history_restatements(result_of):
    december_duplicates = [monthly_record(n, "2023-12", 100) for n in (1, 2)]
    later_records = [
        record(3),
        record(4, bill_month=2),
        record(5, 1, [7] * 6, bill_month=4),
        record(6, bill_month=0),
    ]
    expected = [("SEC", "A", 1, date(2024, 1, 1), 100, 200, -100)]
    assert (
        result_of(
            quality.history_restatements,
            billing_data=december_duplicates + later_records,
        )
        == expected
    )


def test_grand_total_reconciliation(result_of):
    line_items = [
        (1, "A", "0.005"),
        (1, None, 2),
        (1, "B", "n/a"),
        (1, "Grand Total", "2.01"),
        (1, "Grand Total", None),
    ]
    rows = [
        sheet_row(
            n, file_id, [None] * 5 + [amount], billing_code=billing_code, sheet_name="s"
        )
        for n, (file_id, billing_code, amount) in enumerate(
            [*line_items, (2, "Grand Total", 5)]
        )
    ]
    total = Decimal("2.01")
    assert result_of(quality.grand_total_reconciliation, sheet_rows=rows) == [
        (3, 1, "s", total, 3, total, 0, True),
        (4, 1, "s", None, 3, total, None, False),
        (5, 2, "s", 5, 0, 0, 5, False),
    ]


def test_duplicate_loads_prefers_non_void_cycle_as_original(result_of):
    cycles = [cycle(2, status="void"), cycle(3, status=None), cycle(4), cycle(5)]
    records = [*(record(n, n) for n in range(1, 6)), record(6, 5)]
    expected = [(1, 3, 1, 100), (2, 3, 1, 100), (4, 3, 1, 100)]
    assert (
        result_of(quality.duplicate_loads, billing_cycles=cycles, billing_data=records)
        == expected
    )


def test_missing_cycles(result_of):
    loads = [("a/x", 1), ("a/y", 4), ("b/x", 5), (None, 9), ("a/x", 13)]
    cycles = [
        cycle(n, file_path=path, bill_month=month, status=None)
        for n, (path, month) in enumerate(loads)
    ]
    cycles.append(cycle(9, file_path="a/x", bill_month=2, status="void"))
    assert result_of(quality.missing_cycles, billing_cycles=cycles) == [
        ("a", 1, date(2024, 2, 1), date(2024, 3, 1), 2),
        ("a", 1, date(2024, 5, 1), date(2024, 5, 1), 1),
    ]


def test_missed_deliveries(result_of):
    validity_periods = [
        *[(1, date(2020, 1, 1), date(2024, 3, 30))] * 2,
        (2, date(2024, 2, 2), None),
        (3, date(2024, 3, 1), date(2024, 1, 31)),
    ]
    assert result_of(
        quality.missed_deliveries,
        feed_schedules=[
            {
                "feed_id": feed_id,
                "cycle_number": 1,
                "valid_from": start,
                "valid_to": end,
            }
            for feed_id, start, end in validity_periods
        ],
        billing_cycles=[
            cycle(2, bill_month=2, status="void"),
            *(cycle(n, bill_month=n) for n in (1, 3, 4)),
        ],
        cycle_feeds=[
            {"cycle_id": cycle_id, "feed_id": feed_id}
            for cycle_id, feed_id in [(1, 1), (2, 1), (4, 2), (9, 2)]
        ],
    ) == [(1, 1, date(2024, 2, 1)), (2, 1, date(2024, 3, 1))]
