"""Tests for dashboard metrics and trends, with hand-computed expected results."""

from datetime import date, datetime

from pytest import approx

from cyclewatch.models.forecast import next_month_forecast
from cyclewatch.plans import dashboard, detail, review, trends
from tests.builders import (
    SPIKE_AMOUNTS,
    START_TIME,
    monthly_record,
    case,
    code,
    cycle,
    day,
    note,
    record,
)


def test_month_options(result_of):
    cycles = [cycle(1), cycle(2), cycle(3, bill_year=2023, bill_month=12)]
    cycles += [cycle(4, bill_month=0), cycle(5, bill_month=5)]
    records = [record(n, n, bill_month=7) for n in (1, 2, 3, 4, 99)]
    expected = [("2023-12", "December 2023", 1), ("2024-01", "January 2024", 2)]
    assert (
        result_of(dashboard.month_options, billing_cycles=cycles, billing_data=records)
        == expected
    )


def test_recent_cycles(result_of):
    timestamps = [
        datetime(2024, 8, 31, 12),
        datetime(2024, 2, 29, 12),
        datetime(2024, 2, 29, 11),
        None,
    ]
    assert result_of(
        dashboard.recent_cycles,
        billing_cycles=[
            cycle(n, processed_at=timestamp) for n, timestamp in enumerate(timestamps)
        ],
        billing_data=[record(1), record(2, 1, [None] * 6), record(3, 2)],
        anomaly_cases=[case(n, 99) for n in range(3)],
    ) == [(0, timestamps[0], 0, 0, 0), (1, timestamps[1], 2, 3, 100)]


def test_monthly_pivot(result_of):
    records = [
        monthly_record(month, f"2024-{month}", month) for month in (1, 2, 3, 4, 5, 13)
    ]
    records += [
        monthly_record(20, "2024-6", None, bill_type="ADD"),
        monthly_record(21, "2024-8", 9, bill_type="EQP"),
    ]
    records += [
        monthly_record(22, "2024-5", 10),
        monthly_record(23, "2024-9", 1, cycle_id=2),
        monthly_record(24, "2024-10", 1, cycle_id=99),
    ]
    cycles = [cycle(1), cycle(2, processed_at=None)]
    assert result_of(
        dashboard.monthly_pivot, billing_cycles=cycles, billing_data=records
    ) == [
        *(
            (f"2024-0{month}", total, None, None, None)
            for month, total in [(2, 2), (3, 3), (4, 4), (5, 15)]
        ),
        ("2024-06", None, None, None, 0),
        ("2024-08", None, None, None, None),
    ]


def test_anomaly_counts(result_of):
    cases = [case(1), case(2, severity=""), case(3, severity="Low", anomaly_type="")]
    assert result_of(dashboard.anomaly_counts, anomaly_cases=cases) == [
        ("both", "low", "spike", 1),
        ("severity", "Low", "all", 1),
        ("severity", "low", "all", 1),
        ("type", "all", "spike", 2),
    ]


def test_anomalies_by_bill_type(result_of):
    cases = [
        case(1),
        case(2, status="resolved"),
        case(3, bill_type="sec"),
        case(4, bill_type="ADD"),
    ]
    expected = [("ACR", 0), ("ADD", 1), ("SEC", 2), ("SUB", 0)]
    assert result_of(dashboard.anomalies_by_bill_type, anomaly_cases=cases) == expected


def test_top_anomaly_codes(result_of):
    cases = [
        *(
            case(n, billing_code=billing_code)
            for n, billing_code in enumerate("zzABCDEFGHa")
        ),
        case(20, bill_type="ACR"),
    ]
    tied_rows = [
        (billing_code, "SEC", 1, position)
        for position, billing_code in enumerate("ABCDEFGH", start=3)
    ]
    expected = [("A", "ACR", 1, 2), *tied_rows, ("z", "SEC", 2, 1)]
    assert result_of(dashboard.top_anomaly_codes, anomaly_cases=cases) == expected


def test_anomaly_feed_and_detail_table_include_notes(result_of):
    tables = {
        "billing_cycles": [cycle(1)],
        "billing_codes": [code(1, description="text")],
        "billing_data": [record(1), record(2, 99)],
        "anomaly_cases": [
            case(1),
            case(2, severity="high"),
            case(3, 99, cycle_id=99, code_id=99, created_at=day(1)),
        ],
        "analyst_notes": [
            note(1, 1, "last", noted_at=day(1)),
            note(2, 1, "a"),
            note(3, 2, "b"),
            note(4, None),
        ],
    }
    first_note = ("Ana", "a", START_TIME)
    second_note = ("Ana", "b", START_TIME)
    last_note = ("Ana", "last", day(1))
    assert result_of(detail.anomaly_feed, **tables) == [
        (1, 2, "A", "low", "open", day(1), "text", 100, [first_note, last_note]),
        (2, 3, "A", "high", "open", day(1), "text", 100, [second_note]),
        (3, 1, "A", "low", "open", None, None, None, []),
    ]
    expected = [
        (
            1,
            "01-01-2024",
            "A",
            "SEC",
            "text",
            100,
            100,
            0,
            "Anomaly",
            "low",
            [first_note, second_note, last_note],
        )
    ]
    assert result_of(detail.detail_table, **tables) == expected


def test_page_summary(result_of):
    assert result_of(
        detail.page_summary,
        billing_cycles=[
            cycle(1, processed_at=None),
            cycle(2),
            cycle(3, processed_at=day(2)),
        ],
        billing_data=[
            record(0),
            *(record(n, 2 + n % 2) for n in range(1, 51)),
            record(60, 2, bill_type="ACR"),
        ],
        anomaly_cases=[case(1, 50), case(2, 50), case(3, 99)],
    ) == [(1, 60, 49, 50, 0), (2, 50, 0, 2, 1)]


def test_review_backlog(result_of):
    cases = [
        case(1, assigned_to=" ÅSA ", is_researched=True),
        case(2, assigned_to="åsa", status="investigating", created_at=day(1)),
        case(3, assigned_to=" ", created_at=day(2.5)),
        case(4, status="Open", created_at=day(2.7)),
    ]
    expected = [("unassigned", "low", 1, 1, 1, 1), ("åsa", "low", 2, 1, 1, 3)]
    assert (
        result_of(
            review.review_backlog, anomaly_cases=cases, analyst_notes=[note(1), note(2)]
        )
        == expected
    )


def test_trend_yoy(result_of):
    amounts = [
        ("2023-1", None),
        ("2023-2", 40),
        ("2024-1", 5),
        ("2024-2", 25),
        ("2024-2", 25),
        ("2024-0", 9),
    ]
    records = [
        *(monthly_record(n, *x) for n, x in enumerate(amounts)),
        record(9, billing_code="Grand Total"),
    ]
    assert result_of(trends.trend_yoy, billing_data=records) == [
        ("SEC", 2023, 1, 0, 0, None, None, None),
        ("SEC", 2023, 2, 40, 40, None, None, None),
        ("SEC", 2024, 1, 5, 5, 0, 0, None),
        ("SEC", 2024, 2, 50, 55, 40, 40, 0.25),
    ]


def test_trend_by_cycle(result_of):
    records = [
        record(1),
        monthly_record(2, "2024-1", 100),
        record(3, bill_month=2),
        record(4, bill_month=4),
    ]
    assert result_of(
        trends.trend_by_cycle, billing_data=[*records, record(5, bill_month=0)]
    ) == [
        (1, date(2024, 1, 1), 2, 200, None, 0.5, None),
        (1, date(2024, 2, 1), 1, 100, -0.5, 0, 0.5),
        (1, date(2024, 4, 1), 1, 100, None, 0, None),
    ]


def test_management_rollup(result_of):
    excluded_records = [
        record(3, bill_month=0),
        record(4, bill_type="EQP"),
        record(5, billing_code="Grand Total"),
    ]
    records = [
        record(1),
        monthly_record(2, "2024-1", None, bill_type="ACR"),
        *excluded_records,
    ]
    metrics_by_type = [
        ("ACR", 1, 1, 0, 0, 0),
        ("SEC", 1, 1, 1, 100, 1),
        ("all", 2, 1, 1, 100, 0.5),
    ]
    expected = [
        (period, *metrics)
        for period in ("2024", "2024-01", "all")
        for metrics in metrics_by_type
    ]
    assert (
        result_of(
            trends.management_rollup,
            billing_data=records,
            anomaly_cases=[case(1), case(2)],
        )
        == expected
    )


def test_recurring_issues(result_of):
    months = [
        (2023, 11),
        (2023, 12),
        (2024, 1),
        (2024, 1),
        (2024, 3),
        (2024, 4),
        (2023, 14),
    ]
    records = [
        record(n, 1, SPIKE_AMOUNTS, bill_year=year, bill_month=month)
        for n, (year, month) in enumerate(months)
    ]
    expected = [("A", "SEC", date(2023, 11, 1), date(2024, 1, 1), 3, 4)]
    assert (
        result_of(
            trends.recurring_issues, billing_data=[*records, record(9, bill_month=2)]
        )
        == expected
    )


def test_emerging_issues(result_of):
    monthly_case_counts = {
        "doubled": [(1, 1), (1, 0), (2, 1), (4, 2)],
        "not quite": [(1, 1), (2, 1), (3, 1)],
        "new": [(4, 1), (4, 1)],
    }
    entries = [
        (billing_code, month, count)
        for billing_code, months in monthly_case_counts.items()
        for month, count in months
    ]
    records = [
        record(n, billing_code=billing_code, bill_month=month)
        for n, (billing_code, month, _) in enumerate(entries)
    ]
    cases = [
        case(10 * n + offset, n)
        for n, (*_, count) in enumerate(entries)
        for offset in range(count)
    ]
    expected = [("doubled", "SEC", 2, 2, 2, 1)]
    assert (
        result_of(trends.emerging_issues, billing_data=records, anomaly_cases=cases)
        == expected
    )


def test_next_month_forecast(result_of):
    amounts = [
        ("2023-12", 40),
        ("2024-1", 10),
        ("2024-1", 20),
        ("2024-2", None),
        ("2024-3", 10),
        ("2024-13", 5),
    ]
    records = [
        *(monthly_record(n, *x) for n, x in enumerate(amounts)),
        monthly_record(9, "2024-4", 1, billing_code="B"),
    ]
    expected = [("A", "SEC", 3, approx(-10), date(2024, 5, 1), approx(-10))]
    assert result_of(next_month_forecast, billing_data=records) == expected
