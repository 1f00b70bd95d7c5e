"""Tests for report, export and dashboard output files, and for reading CSV extracts."""

import csv
import gzip
import json
import logging
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cyclewatch.domain import AMOUNT_COLUMNS, SHEET_NAME_BY_BILL_TYPE
from cyclewatch.operators.rules import AUDIT_COLUMNS
from cyclewatch.plans.dashboard import dashboard_kpis
from cyclewatch.plans.exports import (
    export_cycle_data,
    export_recent_records,
    processing_history,
)
from cyclewatch.plans.publishing import (
    dashboard_rebuild,
    dashboard_snapshot,
    publish_dashboard_figures,
)
from cyclewatch.plans.reports import anomaly_report, business_rule_audit
from cyclewatch.sources.by_cycle import read_cycle
from cyclewatch.sources.extracts import REQUIRED_HEADERS, read_sheet_extracts
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse, read_table
from tests.builders import SPIKE_AMOUNTS, case, cycle, record, sheet_row
from tests.helpers import (
    snapshot_warehouse,
    list_data_files,
    collect_sorted_rows,
    settings,
    write_tables,
)

# Synthetic strings that are often corrupted in a CSV round trip.
TEXTS = [
    'a, "b"',
    " outer ",
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "back\\slash\\",
    '\\"',
    "#hash",
    "月額 📶",
    '""',
]

MANY_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_csv_rows(warehouse, table_name):
    rows = []
    for path in list_data_files(warehouse, table_name):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_rows(warehouse, table_name):
    contents = (
        gzip.decompress(path.read_bytes())
        for path in list_data_files(warehouse, table_name)
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def compression_ratio(warehouse, table_name):
    """Return the ratio of a table's size on disk to its uncompressed JSON size."""
    return sum(
        path.stat().st_size for path in list_data_files(warehouse, table_name)
    ) / len(json.dumps(read_json_rows(warehouse, table_name)))


def write_extract(path, headers, rows, newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(
            csv_file, headers, extrasaction="ignore", lineterminator=newline
        )
        writer.writeheader()
        writer.writerows(rows)


def test_anomaly_report_is_readable_by_file_id_and_overwritten_on_rerun(
    spark, tmp_path, out_dir
):
    rows = [
        sheet_row(n, file_id, SPIKE_AMOUNTS)
        for n, file_id in enumerate([-1, 7, 7, 8, 2007])
    ]
    data_dir = write_tables(tmp_path / "data", sheet_rows=rows, code_descriptions=[])
    anomaly_report(spark, data_dir, out_dir)
    report_df = read_cycle(Warehouse(spark, out_dir), "anomaly_report", "file_id", 7)
    assert collect_sorted_rows(report_df, "row_id") == [(1,), (2,)]
    assert {*AMOUNT_COLUMNS, *AUDIT_COLUMNS} < set(
        report_df.columns
    ) and report_df.columns[-1] == "description"
    assert (
        read_cycle(Warehouse(spark, out_dir), "anomaly_report", "file_id", -1).count()
        == 1
    )
    anomaly_report(spark, data_dir, out_dir, change_limit=5)
    assert Warehouse(spark, out_dir).read("anomaly_report").count() == 0


def test_business_audit_applies_custom_thresholds_and_writes_report_and_full_table(
    spark, tmp_path, out_dir
):
    rows = [
        sheet_row(1, 1, [100] * 5 + [200], bill_type="SUB"),
        sheet_row(2),
        sheet_row(3, sheet_name="Equipment"),
    ]
    descriptions = [
        {"billing_code": "A", "bill_type": "SEC", "description": text}
        for text in ("one", "two", "two")
    ]
    data_dir = write_tables(
        tmp_path / "data", sheet_rows=rows, code_descriptions=descriptions
    )
    business_rule_audit(spark, data_dir, out_dir, absolute_limits={"SEC": 100})
    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_rows(
        warehouse.read("business_report"), "row_id", "reason", "description"
    ) == [(1, "threshold", "two")]
    full_table_rows = [
        (row["row_id"], row["is_anomaly"], row["description"])
        for row in read_csv_rows(warehouse, "full_cycle_table")
    ]
    assert sorted(full_table_rows) == [("1", "true", "two"), ("2", "false", "two")]


def test_cycle_export_is_sorted_across_files(spark, awkward_dir, out_dir):
    with settings(spark, MANY_FILES_CONF):
        export_df = export_cycle_data(spark, awkward_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    sort_columns = ["bill_type", "billing_code", "record_id"]
    for table_name, expected_df in {
        "cycle_export": export_df,
        "cycle_export_anomalies": export_df.filter("is_anomaly"),
    }.items():
        written_rows = [
            row
            for path in list_data_files(warehouse, table_name)
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        largest_cycle_keys = [
            tuple(row[name] for name in sort_columns)
            for row in written_rows
            if row["cycle_id"] == 1
        ]
        assert largest_cycle_keys == collect_sorted_rows(
            expected_df.filter("cycle_id = 1"), *sort_columns
        )
        assert (
            read_cycle(warehouse, table_name, "cycle_id", 1).count()
            == len(largest_cycle_keys)
            > 100
        )


def test_cycle_export_filters_by_cycle_id_and_rejects_unknown_id(
    spark, awkward_dir, out_dir
):
    with pytest.raises(LookupError, match="21"):
        export_cycle_data(spark, awkward_dir, out_dir, cycle_id=21)
    assert not Path(out_dir).exists()
    assert set(
        collect_sorted_rows(
            export_cycle_data(spark, awkward_dir, out_dir, cycle_id=2), "cycle_id"
        )
    ) == {(2,)}


def test_recent_records_export_writes_single_csv_and_preserves_text(
    spark, tmp_path, out_dir
):
    records = [
        record(n, cycle_id=n % 3, description=TEXTS[n % len(TEXTS)]) for n in range(150)
    ]
    result_df = export_recent_records(
        spark, write_tables(tmp_path / "data", billing_data=records), out_dir
    )
    warehouse = Warehouse(spark, out_dir)
    written_rows = read_csv_rows(warehouse, "recent_records")
    assert len(list_data_files(warehouse, "recent_records")) == 1 and list(
        written_rows[0]
    ) == list(SCHEMAS["billing_data"])
    assert [
        (n, int(row["record_id"]), row["description"])
        for n, row in enumerate(written_rows, start=1)
    ] == collect_sorted_rows(result_df, "position", "record_id", "description")


def test_recent_records_export_writes_nothing_for_empty_input(
    spark, empty_dir, out_dir
):
    export_recent_records(spark, empty_dir, out_dir)
    assert not Path(out_dir).exists()


def test_processing_history_writes_sorted_rows_and_logs_first_ten(
    spark, awkward_dir, out_dir, caplog
):
    with settings(spark, MANY_FILES_CONF), caplog.at_level(
        logging.INFO, "cyclewatch.plans.exports"
    ):
        history = collect_sorted_rows(
            processing_history(spark, awkward_dir, out_dir), "position", "cycle_id"
        )
    written_rows = read_csv_rows(Warehouse(spark, out_dir), "processing_history")
    assert [
        (int(row["position"]), int(row["cycle_id"])) for row in written_rows
    ] == history
    logged_cycle_ids = [
        entry.args["cycle_id"]
        for entry in caplog.records
        if entry.name == "cyclewatch.plans.exports"
    ]
    assert logged_cycle_ids == [cycle_id for _, cycle_id in history[:10]]


def test_dashboard_rebuild_clears_warehouse_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    cycles = dashboard_rebuild(spark, awkward_dir, out_dir).collect()
    first_snapshot = snapshot_warehouse(spark, out_dir)
    with Warehouse(spark, out_dir).transaction() as txn:
        txn.append("analyst_notes", read_table(spark, awkward_dir, "analyst_notes"))
    dashboard_rebuild(spark, awkward_dir, out_dir)
    assert (
        snapshot_warehouse(spark, out_dir) == first_snapshot
        and first_snapshot["analyst_notes"] == []
    )

    warehouse = Warehouse(spark, out_dir)
    joined_df = warehouse.read("billing_data").join(
        warehouse.read("billing_codes"), ["code_id", "billing_code", "bill_type"]
    )
    joined_df = joined_df.join(
        warehouse.read("billing_cycles"),
        ["cycle_id", "bill_year", "bill_month", "cycle_number"],
    )
    assert joined_df.count() == sum(row.total_records for row in cycles)
    kpis = dashboard_kpis(spark, out_dir).first()
    assert kpis.anomalies_detected == sum(row.anomaly_count for row in cycles) > 0
    assert kpis.total_revenue == sum(row.total_amount for row in cycles)


def test_dashboard_kpis_count_recent_cycles_relative_to_as_of(spark, tmp_path):
    timestamps = [
        datetime(2024, 2, 29, 11),
        datetime(2024, 2, 29, 12),
        datetime(2024, 3, 1),
    ]
    cycles = [
        cycle(n, processed_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path, billing_cycles=cycles, billing_data=[], anomaly_cases=[]
    )
    assert dashboard_kpis(spark, data_dir).first().processing_cycles == 3
    assert (
        dashboard_kpis(spark, data_dir, as_of="2024-08-31T12:00:00")
        .first()
        .processing_cycles
        == 2
    )


def test_dashboard_rebuild_rejects_source_as_output_dir(spark, awkward_dir):
    with pytest.raises(ValueError, match="separate"):
        dashboard_rebuild(spark, awkward_dir, awkward_dir + "/")


def test_snapshot_matches_manifest_and_nests_related_rows(spark, awkward_dir, out_dir):
    with settings(spark, MANY_FILES_CONF):
        manifest = dict(dashboard_snapshot(spark, awkward_dir, out_dir).collect())
    warehouse = Warehouse(spark, out_dir)
    sections = {
        name: read_json_rows(warehouse, f"snapshot_{name}") for name in manifest
    }
    assert {name: len(entries) for name, entries in sections.items()} == manifest
    assert {
        row["section"]: row["row_count"]
        for row in read_json_rows(warehouse, "snapshot_manifest")
    } == manifest

    timestamps = [entry["created_at"] for entry in sections["anomalies"]]
    assert timestamps == sorted(timestamps, reverse=True)
    for entry in sections["anomalies"]:
        assert all(
            not entry[x] or entry[x][f"{x}_id"] == entry[f"{x}_id"]
            for x in ("cycle", "code", "record")
        )
    assert any(entry["record"] is None for entry in sections["anomalies"])
    assert any(
        entry["anomaly"] and entry["anomaly"]["notes"]
        for entry in sections["billing_data"]
    )
    assert {type(entry["active_amount"]) for entry in sections["billing_data"]} == {
        float,
        type(None),
    }
    assert any(
        entry["anomaly_score"] == 1 and entry["avg_percent"]
        for entry in sections["billing_data"]
    )


def test_snapshot_is_sorted_and_compressed(spark, tmp_path, out_dir):
    cycles = [cycle(n, processed_at=datetime(2024, 1, n + 1)) for n in range(2)]
    records = [record(n, n % 2, SPIKE_AMOUNTS) for n in range(200)]
    other_tables = {
        "anomaly_cases": [case(1, 0)],
        "analyst_notes": [],
        "billing_codes": [],
    }
    dashboard_snapshot(
        spark,
        write_tables(
            tmp_path, billing_cycles=cycles, billing_data=records, **other_tables
        ),
        out_dir,
    )
    warehouse = Warehouse(spark, out_dir)
    published_ids = [
        entry["record_id"]
        for entry in read_json_rows(warehouse, "snapshot_billing_data")
    ]
    assert published_ids == [*range(1, 200, 2), *range(0, 200, 2)]
    assert compression_ratio(warehouse, "snapshot_billing_data") < 0.2


def test_published_metrics_are_rounded_once_and_stored_with_cases(
    spark, tmp_path, out_dir
):
    amount_series = [
        [None, None, None, "100000.00", "100000.01", 38_795],
        [None] * 4 + [-8, 2],
        [None] * 5 + [5],
    ]
    cases = [case(8, 0, status="resolved"), case(7, 0), case(9, 99)]
    records = [record(n, 1, amounts) for n, amounts in enumerate(amount_series)]
    data_dir = write_tables(
        tmp_path / "data", billing_data=records, anomaly_cases=cases
    )
    reason = "Threshold exceeded: $61,205.005 change (-61.2%)"
    expected_metrics = map(
        Decimal, ("100000.01", "-61205.01", "-0.6121", "-61205.01", "-0.6121", "1")
    )
    assert collect_sorted_rows(publish_dashboard_figures(spark, data_dir, out_dir)) == [
        (0, *expected_metrics, reason, 7),
        (1, -8, 10, 0, 10, 0, None, None, None),
        (2, *[None] * 8),
    ]
    warehouse = Warehouse(spark, out_dir)
    published_averages = {
        row["record_id"]: row["rolling_average"]
        for row in read_json_rows(warehouse, "published_records")
    }
    assert published_averages == {0: 100000.01, 1: -8, 2: None}
    case_columns = ("anomaly_id", "status", "threshold", "description")
    expected = [
        (7, "open", 50_000, reason),
        (8, "resolved", 50_000, reason),
        (9, "open", None, None),
    ]
    assert (
        sorted(
            tuple(row[name] for name in case_columns)
            for row in read_json_rows(warehouse, "published_cases")
        )
        == expected
    )
    assert (
        collect_sorted_rows(warehouse.read("anomaly_cases"), *case_columns) == expected
    )


def test_published_records_and_cases_are_compressed(spark, tmp_path, out_dir):
    records = [record(n, 1, SPIKE_AMOUNTS) for n in range(200)]
    cases = [case(n, n) for n in range(200)]
    data_dir = write_tables(tmp_path, billing_data=records, anomaly_cases=cases)
    metrics_df = publish_dashboard_figures(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert metrics_df.count() == 200 and collect_sorted_rows(
        warehouse.read("published_records"), *metrics_df.columns
    ) == collect_sorted_rows(metrics_df)
    assert (
        compression_ratio(warehouse, "published_records") < 0.2
        and compression_ratio(warehouse, "published_cases") < 0.2
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_read_sheet_extracts_unions_by_name_and_preserves_text(
    spark, tmp_path, newline
):
    expected = []
    for file_id, (bill_type, sheet) in enumerate(SHEET_NAME_BY_BILL_TYPE.items()):
        headers = (
            [*REQUIRED_HEADERS, "remark"]
            if file_id < 2
            else ["description", *reversed(REQUIRED_HEADERS)]
        )
        rows = [
            sheet_row(n, file_id, billing_code=text, description=text)
            for n, text in enumerate([*TEXTS, ""])
        ]
        write_extract(
            tmp_path / sheet / "january" / "a.csv", headers, rows[:3], newline
        )
        write_extract(tmp_path / sheet / "b.csv", headers, rows[3:], newline)
        for n, text in enumerate([*TEXTS, None]):
            expected.append(
                (file_id, n, bill_type, text, None if file_id < 2 else text)
            )
    extracts_df = read_sheet_extracts(spark, str(tmp_path), newline)
    assert dict(extracts_df.dtypes) == SCHEMAS["sheet_rows"]
    assert (
        collect_sorted_rows(
            extracts_df, "file_id", "row_id", "bill_type", "billing_code", "description"
        )
        == expected
    )


def test_read_sheet_extracts_rejects_invalid_headers(spark, tmp_path):
    for sheet in SHEET_NAME_BY_BILL_TYPE.values():
        write_extract(tmp_path / sheet / "a.csv", REQUIRED_HEADERS, [sheet_row(1)])
    write_extract(
        tmp_path / "Line Add-ons" / "b.csv", REQUIRED_HEADERS[::-1], [sheet_row(2)]
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_sheet_extracts(spark, str(tmp_path)).collect()
    write_extract(
        tmp_path / "Account Corrections" / "a.csv",
        REQUIRED_HEADERS[:-1],
        [sheet_row(1)],
    )
    with pytest.raises(
        ValueError, match="Account Corrections lack the columns active_amount"
    ):
        read_sheet_extracts(spark, str(tmp_path))
