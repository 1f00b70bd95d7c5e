"""Tests for thresholds on amounts with sub-cent precision, checked against exact rational arithmetic."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from cyclewatch.plans.reports import business_rule_audit
from cyclewatch.streaming.billing import stream_business_alerts
from tests.builders import cycle_file, sheet_row
from tests.helpers import collect_sorted_rows, write_tables


def generate_boundary_ladders():
    """Yield amount series with 7 to 12 decimals whose change is at a threshold or one last-place unit either side."""
    rng = Random(0)
    for _ in range(200):
        ulp = Decimal(1).scaleb(-rng.randint(7, 12))
        average = rng.choice([1, -1]) * 4 * ulp * rng.randrange(int(100_000 / ulp))
        spread = ulp * rng.randrange(10**10)
        history = [
            average - spread,
            average + spread,
            *rng.choices([average, None], k=3),
        ]
        threshold = rng.choice([1, -1]) * rng.choice(
            [max(abs(average) / 4, 50_000), average / 2]
        )
        yield from (
            [*history, average + threshold + offset * ulp] for offset in (-1, 0, 1)
        )


def expected_ids(predicate):
    def compute_change_and_average(amounts):
        history = [Fraction(amount) for amount in amounts[:5] if amount is not None]
        average = sum(history) / len(history)
        return abs(Fraction(amounts[5]) - average), abs(average)

    return [
        (n,)
        for n, amounts in enumerate(generate_boundary_ladders())
        if predicate(*compute_change_and_average(amounts))
    ]


def breaches(change, average):
    return change >= 50_000 and change >= average / 4


@pytest.fixture(scope="module")
def fine_dir(tmp_path_factory):
    rows = [
        sheet_row(n, n, amounts)
        for n, amounts in enumerate(generate_boundary_ladders())
    ]
    files = [cycle_file(row["file_id"]) for row in rows]
    return write_tables(
        tmp_path_factory.mktemp("fine"),
        sheet_rows=rows,
        cycle_files=files,
        code_descriptions=[],
    )


def test_business_audit_matches_exact_arithmetic(spark, fine_dir):
    assert collect_sorted_rows(
        business_rule_audit(spark, fine_dir).filter("is_anomaly"), "row_id"
    ) == expected_ids(breaches)


def test_streaming_alerts_match_exact_arithmetic(spark, fine_dir):
    assert collect_sorted_rows(
        stream_business_alerts(spark, fine_dir), "row_id"
    ) == expected_ids(breaches)


def test_extreme_amounts_do_not_overflow(spark, tmp_path):
    extreme_amounts = [["1e-999999999"] * 5 + ["50000.000"], ["1e300"] * 5 + ["0.001"]]
    extreme_amounts.append(["-9999999999999.99"] * 5 + ["9999999999999.991"])
    rows = [sheet_row(n, 1, amounts) for n, amounts in enumerate(extreme_amounts)]
    audit_df = business_rule_audit(
        spark, write_tables(tmp_path, sheet_rows=rows, code_descriptions=[])
    )
    assert collect_sorted_rows(audit_df, "reason") == [("threshold",)] * 3
