"""Tests for features, anomaly flags and billing history views, with hand-computed expected results."""

from datetime import date
from math import inf

from pytest import approx

from cyclewatch.plans import detection, history, tuning
from tests.builders import (
    SPIKE_AMOUNTS,
    monthly_record,
    case,
    code,
    cycle,
    day,
    record,
    setting,
)

NEW_CODE_AMOUNTS = [None] * 5 + [5]
DROPPED_AMOUNTS = [100] * 5 + [None]


def test_ladder_features(result_of):
    amount_series = [
        [None, 10, None, None, 30, 50],
        [0] * 5 + [-4],
        [0] * 6,
        [-8] * 5 + [0],
        [None] * 5 + [0],
        [None] * 6,
    ]
    assert result_of(
        detection.ladder_features,
        billing_data=[record(n, 1, x) for n, x in enumerate(amount_series)],
    ) == [
        (0, 20, 30, 1.5, 20, 2 / 3, False, False, False),
        (1, 0, -4, -inf, -4, -inf, False, False, False),
        (2, 0, 0, None, 0, None, True, False, False),
        (3, -8, 8, -1, 8, -1, True, True, False),
        (4, *[None] * 5, False, False, True),
        (5, *[None] * 5, False, False, False),
    ]


def test_ladder_from_monthly(result_of):
    amounts = [
        ("2023-12", 4),
        ("2023-12", 6),
        ("2024-02", 7),
        ("2024-03", None),
        ("2024-13", 1),
    ]
    series_key = ("SEC", "A", 1)
    assert result_of(
        detection.ladder_from_monthly,
        billing_data=[monthly_record(n, *x) for n, x in enumerate(amounts)],
    ) == [
        (*series_key, date(2023, 12, 1), None, None, None, None, None, 10, None),
        (*series_key, date(2024, 1, 1), None, None, None, None, 10, None, 10),
        (*series_key, date(2024, 2, 1), None, None, None, 10, None, 7, 10),
    ]


def test_configured_statistical_flags(result_of):
    config_changes = [
        setting(9, "z_score_threshold", "7", changed_at=None),
        setting(1, "z_score_threshold", "5"),
        setting(2, "z_score_threshold", " 9e-1 "),
        setting(3, "percent_change_threshold", "30%"),
    ]
    records = [record(n, 1, [100] * 5 + [140 + 10 * n]) for n in range(3)] + [
        record(3, 1, NEW_CODE_AMOUNTS),
        record(4, 2),
    ]
    assert result_of(
        detection.configured_statistical_flags,
        billing_data=records,
        config_changes=config_changes,
    ) == [
        (0, -1, True, False, True),
        (1, 0, False, False, False),
        (2, 1, True, True, True),
        (3, None, False, False, True),
        (4, None, False, False, False),
    ]


def test_configured_business_flags(result_of):
    config_changes = [
        setting(1, "sec_absolute_threshold", "25"),
        setting(2, "ACR_absolute_threshold", "1"),
    ]
    records = [
        record(1, 1, [100] * 5 + [125], billing_code="Grand Total"),
        record(2, 1, [100] * 5 + [124.99]),
        record(3, billing_code="Grand Total"),
        record(4, 1, DROPPED_AMOUNTS, bill_type="ACR"),
        record(5, 1, NEW_CODE_AMOUNTS, bill_type="sec"),
    ]
    assert result_of(
        detection.configured_business_flags,
        billing_data=records,
        config_changes=config_changes,
    ) == [
        (1, "SEC", 25, 0.25, "threshold"),
        (3, "SEC", 25, 0.25, "grand_total"),
        (4, "ACR", 25_000, 0.25, "drop_to_zero"),
    ]


def test_iterative_zscore_outliers(result_of):
    masked_outlier_records = [
        record(n, 1, [0] * 5 + [change])
        for n, change in enumerate([10**6, 1, *[0] * 8])
    ]
    outliers = result_of(
        detection.iterative_zscore_outliers,
        billing_data=[
            *masked_outlier_records,
            record(20, 1, NEW_CODE_AMOUNTS),
            record(21, 2),
        ],
    )
    assert outliers == [(0, 1, 1, approx(9 / 10**0.5)), (1, 1, 2, approx(8 / 3))]


def test_rule_agreement(result_of):
    amount_series = [
        SPIKE_AMOUNTS,
        NEW_CODE_AMOUNTS,
        [100] * 5 + [151],
        [200_000] * 5 + [250_000],
        [100] * 5 + [150],
    ]
    records = [
        *(record(n, n, x) for n, x in enumerate(amount_series)),
        record(9, 9, SPIKE_AMOUNTS, bill_type="EQP"),
    ]
    assert result_of(tuning.rule_agreement, billing_data=records) == [
        ("EQP", 0, 1, 0, 0),
        ("SEC", 2, 1, 1, 1),
    ]


def test_rule_precision(result_of):
    records = [
        record(1, 1, SPIKE_AMOUNTS),
        record(2, 1, [100] * 5 + [0]),
        record(3, 1, NEW_CODE_AMOUNTS),
    ]
    case_statuses = [
        (1, "resolved"),
        (1, "resolved"),
        (2, "false_positive"),
        (3, "open"),
        (99, "resolved"),
    ]
    cases = [
        case(n, record_id, status=status)
        for n, (record_id, status) in enumerate(case_statuses)
    ]
    assert result_of(
        tuning.rule_precision, billing_data=records, anomaly_cases=cases
    ) == [
        ("drop", 1, 0, 1, 0),
        ("new", 1, 0, 0, None),
        ("percent", 2, 1, 1, 0.5),
        ("threshold", 1, 1, 0, 1),
        ("z", 0, 0, 0, None),
    ]


def test_warehouse_overview(result_of):
    assert result_of(
        history.warehouse_overview,
        billing_cycles=[cycle(1), cycle(2, processed_at=None)],
        billing_codes=[code(1)],
        billing_data=[
            record(1),
            record(2, 99),
            record(3, bill_type="sec"),
            record(4, billing_code="A "),
        ],
    ) == [(2, 4, 1, 2, 2, day(1))]


def test_cycle_summary_and_monthly_rollup(result_of):
    amount_series = [[100] * 5 + [300], [0] * 5 + [100], NEW_CODE_AMOUNTS, [100] * 6]
    tables = {
        "billing_cycles": [cycle(1), cycle(2, status=None), cycle(3, bill_month=2)],
        "billing_data": [
            *(record(n, 1, x) for n, x in enumerate(amount_series)),
            *[
                record(5, 1, NEW_CODE_AMOUNTS, bill_type="ACR"),
                record(6, 2),
                record(7, 99, SPIKE_AMOUNTS),
            ],
        ],
    }
    assert result_of(history.cycle_summary, **tables) == [
        (1, "ACR", "completed", 5, 4, 1, None, None),
        (1, "SEC", "completed", 5, 4, 3, 150, 2),
        (2, None, None, 1, 0, 0, None, None),
        (3, None, "completed", 0, 0, 0, None, None),
    ]
    assert result_of(history.monthly_cycle_summary, **tables) == [
        ("2024-01", 2, 6, 4),
        ("2024-02", 1, 0, 0),
    ]


def test_code_history(result_of):
    target_code_records = [
        record(n, n, [100] * 5 + [101], billing_code="EV-MISC") for n in (1, 2, 3, 99)
    ]
    assert result_of(
        history.code_history,
        billing_cycles=[
            cycle(1, processed_at=None),
            cycle(2),
            cycle(3, processed_at=day(2)),
        ],
        billing_data=target_code_records + [record(n, 3) for n in range(10, 18)],
    ) == [
        (1, 3, 1, "SEC", 101, 100, 1, False, None),
        (2, 1, 2, "SEC", 101, 100, 1, False, day(2)),
        (3, 2, 3, "SEC", 101, 100, 1, True, day(2)),
    ]


def test_code_catalog(result_of):
    descriptions = [
        {"billing_code": "A", "bill_type": "SEC", "description": text}
        for text in ("Z", "a", "a", None)
    ]
    codes = [code(1), code(2, bill_type="EQP")]
    assert result_of(
        history.code_catalog, billing_codes=codes, code_descriptions=descriptions
    ) == [
        (1, "Single Event Charges", "Single Event Charges - A", 4, 2, "a"),
        (2, None, None, 0, 0, None),
    ]


def test_first_appearances(result_of):
    cycles = [cycle(1), cycle(2), cycle(3, bill_year=2023, bill_month=12)]
    records = [
        record(1),
        record(2, 3),
        record(3, 3, NEW_CODE_AMOUNTS),
        record(4, 99, billing_code="C"),
    ]
    records += [
        record(5, 2, NEW_CODE_AMOUNTS, billing_code="B"),
        record(6, 1, billing_code="B"),
    ]
    expected = [("A", "SEC", 3, 2023, 12, True), ("B", "SEC", 1, 2024, 1, False)]
    assert (
        result_of(
            history.first_appearances, billing_cycles=cycles, billing_data=records
        )
        == expected
    )
