"""Tests for row numbering, pagination and sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from cyclewatch.operators.frames import union_by_name
from cyclewatch.operators.ordering import sample_rows, with_position
from cyclewatch.plans import detail
from cyclewatch.plans.history import sample_cycles
from tests.awkward import awkward_tables
from tests.helpers import collect_sorted_rows, settings, write_tables


def expected_detail_records(predicate):
    """Return the IDs of the edge-case records matching the predicate, in detail table order."""
    tables = awkward_tables()
    cycles = {row["cycle_id"]: row for row in tables["billing_cycles"]}

    def sort_key(row):
        processed_at = cycles[row["cycle_id"]]["processed_at"]
        return (
            -processed_at.timestamp() if processed_at else 0,
            row["bill_type"],
            row["billing_code"],
            row["record_id"],
        )

    matched_rows = [row for row in tables["billing_data"] if row["cycle_id"] in cycles]
    return [
        row["record_id"]
        for row in sorted(matched_rows, key=sort_key)
        if predicate(row, cycles[row["cycle_id"]])
    ]


@pytest.mark.parametrize("size", [3, 5000])
def test_positions_are_consecutive_across_partitions(spark, size):
    df = spark.range(size, numPartitions=5).withColumn(
        "key", expr("if(id % 3 = 0, 0, hash(id) % 50)")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            with_position(df, ["key", "id"]), "position", "key", "id"
        )
    assert numbered_rows == [
        (n, *row) for n, row in enumerate(collect_sorted_rows(df, "key", "id"), start=1)
    ]


def test_detail_table_is_sorted(spark, awkward_dir):
    code_ids = {row["code_id"] for row in awkward_tables()["billing_codes"]}
    actual_ids = [
        row.record_id for row in detail.detail_table(spark, awkward_dir).collect()
    ]
    assert actual_ids == expected_detail_records(
        lambda row, _: row["code_id"] in code_ids
    )


def test_shallow_and_deep_pages_cover_every_record_once(spark, awkward_dir):
    page_options = {"cycle_text": "", "bill_type": "", "size": 200}
    pages = [
        detail.filtered_page(spark, awkward_dir, page=n, **page_options)
        for n in range(1, 7)
    ]
    rows = [row for page in pages for row in page.collect()]
    assert [row.record_id for row in rows] == expected_detail_records(lambda *_: True)
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert {(row.total_records, row.total_pages) for row in rows} == {(len(rows), 5)}


@pytest.mark.parametrize(
    ("first", "cycle_ids", "skipped"),
    [(1, [98, 99], 0), (921, [6, 7], 920), (975, [0, 1, 2, 3], 960)],
)
def test_pagination_prunes_cycles_outside_page_range(spark, first, cycle_ids, skipped):
    timestamp_expr = (
        "CAST(timestamp_seconds(nullif(id div 2, 0)) AS timestamp_ntz) AS processed_at"
    )
    cycle_counts = spark.range(100).selectExpr(
        "id AS cycle_id", timestamp_expr, "10L AS count"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        page_cycles, offset = detail.find_cycles_in_range(
            cycle_counts, first, first + 9
        )
    assert (
        [cycle_id for (cycle_id,) in collect_sorted_rows(page_cycles, "cycle_id")],
        offset,
    ) == (cycle_ids, skipped)


def test_month_and_exact_cycle_filters(spark, awkward_dir):
    filters = {
        name: awkward_tables()["billing_cycles"][1][name]
        for name in ("bill_year", "bill_month", "cycle_number")
    }
    month = "{bill_year}-{bill_month:02d}".format(**filters)
    page = detail.filtered_page(
        spark, awkward_dir, "", month, "SEC", filters["cycle_number"], page=1, size=200
    )
    expected = expected_detail_records(
        lambda row, cycle: row["bill_type"] == "SEC"
        and filters.items() <= cycle.items()
    )
    assert [row.record_id for row in page.collect()] == expected != []


@pytest.mark.parametrize("paging", [{"page": 0}, {"size": 30}])
def test_rejects_invalid_pagination_parameters(spark, awkward_dir, paging):
    with pytest.raises(ValueError, match="pages count from 1"):
        detail.filtered_page(spark, awkward_dir, **paging)


def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path
):
    cycles = awkward_tables()["billing_cycles"]
    sample = collect_sorted_rows(sample_cycles(spark, awkward_dir, seed=5))
    assert sample == collect_sorted_rows(
        sample_cycles(
            spark, write_tables(tmp_path / "a", billing_cycles=cycles[::-1]), seed=5
        )
    )
    assert len(set(sample)) == 2
    assert (
        sample_cycles(
            spark, write_tables(tmp_path / "b", billing_cycles=cycles[:1])
        ).count()
        == 0
    )


def test_sampling_is_uniform_across_seeds(spark):
    df = spark.range(5, numPartitions=1)
    counts = Counter(
        row.id
        for row in union_by_name(
            sample_rows(df, "id", 2, seed) for seed in range(100)
        ).collect()
    )
    assert sum(counts.values()) == 200 and all(25 <= counts[n] <= 55 for n in range(5))
