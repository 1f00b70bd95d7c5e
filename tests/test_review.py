"""Validate analyst review and data quality reports against manually computed results."""

from datetime import date, datetime

from cyclewatch.plans.intake import code_variants
from cyclewatch.plans.quality import dq_link_mismatches
from cyclewatch.plans.review import research_file, review_flow
from cyclewatch.sources.warehouse import Warehouse
from tests.builders import (
    SPIKE_AMOUNTS,
    case,
    code,
    cycle,
    day,
    note,
    record,
    sheet_row,
)
from tests.helpers import collect_sorted_rows, write_tables


def test_cases_remain_in_backlog_until_month_closed(spark, tmp_path):
    cases = [
        case(1, status="resolved", updated_at=day(0.5)),
        case(2, status="false_positive", updated_at=day(70)),
        case(3, status="investigating", updated_at=day(40)),
        case(4, status="resolved", updated_at=datetime(2020, 1, 1)),
    ]
    assert collect_sorted_rows(
        review_flow(spark, write_tables(tmp_path, anomaly_cases=cases))
    ) == [
        ("low", date(2024, 1, 1), 4, 2, 6, 2),
        ("low", date(2024, 3, 1), 0, 1, 70 * 24, 1),
    ]


def test_open_case_is_enriched_with_latest_verdict_for_its_code(
    spark, tmp_path, out_dir
):
    # The notes are synthetic.
    data_dir = write_tables(
        tmp_path / "data",
        billing_data=[record(1, 1, SPIKE_AMOUNTS)],
        anomaly_cases=[
            case(1),
            case(2, 2, status="resolved", updated_at=day(9)),
            case(3, 3, status="false_positive", updated_at=day(5)),
            case(4, 4, bill_type="ACR"),
        ],
        analyst_notes=[
            note(1, 2, "Posted twice.", noted_at=day(8)),
            note(2, 2),
            note(3, 3, noted_at=day(20)),
        ],
    )
    research = research_file(spark, data_dir, out_dir)
    assert collect_sorted_rows(research) == [
        (
            1,
            "A",
            "SEC",
            "low",
            None,
            300_000,
            100_000,
            1,
            1,
            2,
            "resolved",
            "Posted twice.",
        ),
        (4, "A", "ACR", "low", None, None, None, 0, 0, None, None, None),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, out_dir).read("research_file")
    ) == collect_sorted_rows(research)


def test_only_misspelled_codes_are_variants(spark, tmp_path):
    spellings = [
        ("A", "SEC"),
        ("a ", "SEC"),
        ("a ", "SEC"),
        ("A", "sec"),
        ("A", "ACR"),
        ("B", "SEC"),
        (None, "SEC"),
    ]
    rows = [
        sheet_row(n, billing_code=name, bill_type=bill_type)
        for n, (name, bill_type) in enumerate(spellings)
    ]
    variants = code_variants(
        spark, write_tables(tmp_path, sheet_rows=rows, billing_codes=[code(7), code(8)])
    )
    assert collect_sorted_rows(variants) == [
        ("A", "sec", 1, 7, "A", "SEC"),
        ("a ", "SEC", 2, 7, "A", "SEC"),
    ]


def test_reports_denormalized_column_mismatches_and_ignores_orphans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        billing_cycles=[cycle(1)],
        billing_codes=[code(1)],
        billing_data=[
            record(1),
            record(2, bill_month=2, bill_type="sec"),
            record(3, cycle_id=99, bill_month=2),
        ],
        anomaly_cases=[case(1, 1), case(2, 3)],
    )
    assert collect_sorted_rows(dq_link_mismatches(spark, data_dir)) == [
        ("anomaly_cases", 2, "billing_data", "cycle_id", "1", "99"),
        ("billing_data", 2, "billing_codes", "bill_type", "sec", "SEC"),
        ("billing_data", 2, "billing_cycles", "bill_month", "2", "1"),
    ]
