"""Verify that estimates stay within their error bounds, even when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cyclewatch.crosscheck import prepend_sql_definitions
from cyclewatch.domain import HISTORY_COLUMNS
from cyclewatch.plans.sketches import (
    approx_deviation_quantiles,
    approx_distinct_codes,
    approx_frequent_codes,
    estimate_codes,
)
from cyclewatch.sources.warehouse import Warehouse, read_table
from tests.helpers import connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def many_codes_dir(spark, tmp_path_factory):
    """Write far more codes than a sketch tracks exactly: a hot key, hundreds near the threshold and a long tail."""
    folder = tmp_path_factory.mktemp("many_codes")
    spark.range(200_000, numPartitions=16).selectExpr(
        "id AS record_id",
        "id % 50 AS cycle_id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'near' || int(sqrt(id)) ELSE 'tail' || id END AS billing_code",
        "'SEC' AS bill_type",
        "int(2023 + id % 2) AS bill_year",
        "int(1 + id % 4) AS bill_month",
        *(f"CAST(100 AS decimal(15,2)) AS {name}" for name in HISTORY_COLUMNS),
        "CAST(60000 + pmod(hash(id), 10000000) / 7 AS decimal(15,2)) AS active_amount",
    ).write.parquet(str(folder / "billing_data.parquet"))
    return str(folder)


@pytest.fixture(params=["awkward_dir", "many_codes_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(prepend_sql_definitions(sql)).fetchall()


def test_distinct_codes(spark, data_dir):
    sql = """SELECT period, count(*), count(DISTINCT billing_code) FROM (
                 SELECT *, unnest([printf('%d-%02d', bill_year, bill_month), bill_year::VARCHAR, 'all']) AS period
                 FROM billing_data WHERE bill_month BETWEEN 1 AND 12) GROUP BY period ORDER BY period"""
    expected = [
        (period, row_count, pytest.approx(code_count, rel=0.03))
        for period, row_count, code_count in run_exact_query(data_dir, sql)
    ]
    assert collect_sorted_rows(approx_distinct_codes(spark, data_dir)) == expected


def test_distinct_estimates_ignore_duplicates_and_row_order(
    spark, many_codes_dir, tmp_path, out_dir
):
    records = read_table(spark, many_codes_dir, "billing_data")
    records.union(records).orderBy(F.hash("record_id")).coalesce(1).write.parquet(
        f"{tmp_path}/billing_data.parquet"
    )
    original = dict(
        collect_sorted_rows(
            approx_distinct_codes(spark, many_codes_dir, out_dir),
            "period",
            "distinct_codes",
        )
    )
    assert (
        dict(
            collect_sorted_rows(
                approx_distinct_codes(spark, str(tmp_path)), "period", "distinct_codes"
            )
        )
        == original
    )

    sketches = (
        Warehouse(spark, out_dir).read("code_sketches").filter("bill_year = 2024")
    )
    assert (
        estimate_codes(sketches.withColumn("period", lit("later")))
        .first()
        .distinct_codes
        == original["2024"]
    )


def test_deviation_quantiles(spark, data_dir):
    sql = "SELECT bill_type, list(abs(diff) ORDER BY abs(diff)) FROM scored_records WHERE diff IS NOT NULL GROUP BY ALL"
    deviations = dict(run_exact_query(data_dir, sql))
    result = collect_sorted_rows(approx_deviation_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (name, p) for name in sorted(deviations) for p in (50, 90, 95, 99)
    ]
    for bill_type, percentile, count, deviation in result:
        values = deviations[bill_type]
        min_rank = bisect_left(values, deviation - 1e-7) + 1
        max_rank = bisect_right(values, deviation + 1e-7)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_codes(spark, data_dir):
    sql = "SELECT billing_code, bill_type, count(*) FROM scored_records WHERE breach GROUP BY ALL"
    counts = {
        (code, bill_type): count
        for code, bill_type, count in run_exact_query(data_dir, sql)
    }
    total = sum(counts.values())
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_frequent_codes(spark, data_dir))
    }
    assert {key for key, count in counts.items() if count > 0.002 * total} <= set(
        estimates
    )
    for key, metrics in estimates.items():
        assert counts[key] >= 0.001 * total
        assert metrics == (pytest.approx(counts[key], abs=0.0005 * total), total)
