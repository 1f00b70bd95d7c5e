"""Tests for reading, validating, auditing and writing xlsx workbooks. The corrupt files are synthetic."""

import io
import os
import zipfile
from functools import partial
from math import inf
from pathlib import Path
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from cyclewatch.crosscheck import prepend_sql_definitions
from cyclewatch.domain import SHEET_NAME_BY_BILL_TYPE
from cyclewatch.plans import reports
from cyclewatch.plans.exports import export_cycle_workbooks
from cyclewatch.plans.reports import anomaly_report, anomaly_report_workbooks
from cyclewatch.plans.workbook_reports import workbooks_to_reports
from cyclewatch.plans.workbooks import (
    DESCRIPTION_LISTS,
    audit_workbooks,
    extract_workbooks,
    load_description_lists,
    read_workbook_rows,
    workbook_structure_check,
)
from cyclewatch.sources import xlsx
from cyclewatch.sources.warehouse import Warehouse, read_table
from cyclewatch.sources.workbook_writer import write_workbooks
from tests.builders import (
    HEADERS,
    SPIKE_AMOUNTS,
    code,
    cycle,
    delivery,
    ladder_cells,
    record,
    row_xml,
    sheet_row,
    workbook,
)
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    local_path,
    collect_sorted_rows,
    write_tables,
)


def write_workbook_deliveries(tmp_path, *contents):
    return write_tables(
        tmp_path / "data",
        cycle_workbooks=[delivery(n, content) for n, content in enumerate(contents)],
    )


def decode(content):
    """Parse workbook bytes into a mapping of sheet name to row dicts keyed by header."""
    sheets = {
        name: [cells for _, cells in rows] for name, rows in xlsx.read_sheets(content)
    }
    return {
        name: [
            {header[column]: text for column, text in cells.items()} for cells in rows
        ]
        for name, (header, *rows) in sheets.items()
    }


def test_reads_all_cell_types(spark, tmp_path):
    shared_strings_xml = (
        "<si><t> a&amp;b </t></si>"
        "<si><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    data_rows_xml = (
        '<row r="4"><c r="A4"><v>2024.0</v></c><c r="B4"><v>1.5</v></c><c r="C4" t="str"><f>X</f><v> 7 </v></c>'
        '<c r="D4" t="s"><v>2</v></c><c r="E4" t="s"><v>0</v></c><c r="F4"><f>1+1</f><v>2</v></c>'
        '<c r="G4" t="e"><v>#REF!</v></c><c r="H4" t="b"><v>1</v></c><c r="I4" s="3"/>'
        '<c r="K4" t="inlineStr"><is><t> 1e2 </t></is></c><c t="s"><v>1</v></c></row>'
        '<row r="5"/><row><c><v>2025</v></c></row>'
    )
    data_dir = write_workbook_deliveries(
        tmp_path,
        workbook({"R&D": row_xml(1, HEADERS) + data_rows_xml}, shared_strings_xml),
    )
    assert collect_sorted_rows(read_workbook_rows(spark, data_dir)) == [
        (
            0,
            "R&D",
            4,
            2024,
            None,
            7,
            None,
            " a&b ",
            2,
            None,
            None,
            None,
            None,
            100,
            "two runs\r",
        ),
        (0, "R&D", 6, 2025, *[None] * 11),
    ]


def test_columns_resolve_to_leftmost_exact_header_match(spark, tmp_path):
    sheets = {
        "reordered": [
            ["Note", "Active Month", "Billing_CODE", "Active Month", "year"],
            ["x", 1, "A", 2, 2024],
            ["y"],
        ],
        "no header": [[], HEADERS],
    }
    rows_df = read_workbook_rows(
        spark, write_workbook_deliveries(tmp_path, workbook(sheets))
    )
    assert collect_sorted_rows(
        rows_df, "sheet_name", "row_no", "billing_code", "active_amount", "bill_year"
    ) == [
        ("no header", 2, None, None, None),
        ("reordered", 2, "A", 1, None),
        ("reordered", 3, None, None, None),
    ]


def test_unreadable_workbooks_are_reported_and_skipped(spark, tmp_path, out_dir):
    valid_sheets = {"first": [HEADERS, ladder_cells()]}
    non_xlsx_zip = io.BytesIO()
    with zipfile.ZipFile(non_xlsx_zip, "w") as archive:
        archive.writestr("readme.txt", "no workbook")
    corrupt_files = [
        b"",
        b"export timed out",
        workbook(valid_sheets)[:-40],
        non_xlsx_zip.getvalue(),
        workbook(valid_sheets | {"cut": "<row"}),
    ]
    rows_df = read_workbook_rows(
        spark,
        write_workbook_deliveries(tmp_path, workbook(valid_sheets), *corrupt_files),
        out_dir,
    )
    assert collect_sorted_rows(rows_df, "workbook_id") == [(0,)]
    unreadable_df = (
        Warehouse(spark, out_dir).read("unreadable_workbooks").filter("error != ''")
    )
    assert collect_sorted_rows(unreadable_df, "workbook_id") == [
        (n,) for n in range(1, 6)
    ]


def test_structure_check(spark, tmp_path):
    complete = {
        name: [[*reversed(HEADERS), "Extra"]]
        for name in SHEET_NAME_BY_BILL_TYPE.values()
    }
    incomplete = {
        "Line Add-ons": [HEADERS[2:]],
        "Account Corrections": [],
        "line add-ons": [HEADERS],
    }
    data_dir = write_workbook_deliveries(
        tmp_path, workbook(complete | {"Remarks": []}), workbook(incomplete), b"junk"
    )
    assert collect_sorted_rows(workbook_structure_check(spark, data_dir)) == [
        (0, True, 0, 1, 0, True),
        (1, True, 2, 1, 14, False),
        (2, False, None, None, None, False),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_workbook_audit_matches_reference_sql_on_extracted_rows(
    spark, request, tmp_path, out_dir, tables
):
    workbooks_df = read_table(spark, request.getfixturevalue(tables), "cycle_workbooks")
    data_dir = write_tables(
        tmp_path / "data",
        cycle_workbooks=[row.asDict() for row in workbooks_df.collect()],
    )
    workbook_id_by_file_id = dict(
        extract_workbooks(spark, data_dir, data_dir)
        .select("file_id", "workbook_id")
        .collect()
    )
    extracted_rows = read_table(spark, data_dir, "sheet_rows").collect()
    sheet_rows = [
        row.asDict() | {"file_id": workbook_id_by_file_id[row.file_id]}
        for row in extracted_rows
    ]
    sql = """SELECT file_id, sheet_name, bill_type, billing_code, active::DOUBLE, diff, z FROM scored_rows
             QUALIFY flagged AND NOT bool_or(incomplete) OVER (PARTITION BY file_id)"""
    expected = (
        connect_duckdb(write_tables(tmp_path / "cells", sheet_rows=sheet_rows))
        .execute(prepend_sql_definitions(sql))
        .fetchall()
    )
    assert_same_rows(
        audit_workbooks(spark, data_dir, out_dir).drop("row_no").collect(), expected
    )
    assert expected


def test_directory_audit_quarantines_invalid_workbooks(spark, tmp_path, out_dir):
    folder = tmp_path / "drop" / "feed 1"
    folder.mkdir(parents=True)
    (folder / "sound.xlsx").write_bytes(
        workbook({"s": [HEADERS, ladder_cells(), ladder_cells("B", SPIKE_AMOUNTS)]})
    )
    (folder / "incomplete.xlsx").write_bytes(
        workbook({"s": [HEADERS, ladder_cells("B", SPIKE_AMOUNTS), ladder_cells(None)]})
    )
    (folder / "cut.xlsx").write_bytes(b"PK")
    (folder / "notes.txt").write_text("not a delivery")
    anomalies_df = audit_workbooks(spark, out_dir, out_dir, xlsx_dir=str(folder.parent))
    assert collect_sorted_rows(anomalies_df, "row_no", "billing_code") == [(3, "B")]
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.read("workbook_records").count() == 2
    failed, unreadable = (
        warehouse.read("workbook_quarantine").orderBy("outcome").collect()
    )
    assert failed.reason.endswith("row 3 of s") and unreadable.file_path.endswith(
        "cut.xlsx"
    )


def test_description_lists_are_loaded_from_their_workbooks(spark, tmp_path, out_dir):
    for bill_type, name in DESCRIPTION_LISTS.items():
        rows = [
            ["Billing_CODE", "Billing Code Description"],
            ["A", f"{bill_type} text"],
            ["B"],
        ]
        (tmp_path / f"{name}.xlsx").write_bytes(workbook({"Sheet1": rows}))
    load_description_lists(spark, out_dir, out_dir, str(tmp_path))
    expected = [
        ("A", "ACR", "ACR text"),
        ("A", "SEC", "SEC text"),
        ("B", "ACR", None),
        ("B", "SEC", None),
    ]
    assert (
        collect_sorted_rows(read_table(spark, out_dir, "code_descriptions")) == expected
    )

    (tmp_path / f"{DESCRIPTION_LISTS['ACR']}.xlsx").write_bytes(b"PK")
    with pytest.raises(ValueError, match="unreadable"):
        load_description_lists(spark, out_dir, out_dir, str(tmp_path))


def test_missing_description_list_raises(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match=DESCRIPTION_LISTS["SEC"]):
        load_description_lists(spark, out_dir, out_dir, str(tmp_path))


@settings(database=None, deadline=None, max_examples=5)
@given(texts=st.lists(st.text(min_size=1), min_size=50))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, texts):
    texts = [*texts, "_x0041_", "_x0041\x00", "a\r\nb", " ", "]]> & 📶", "\uffff"]
    folder = tmp_path_factory.mktemp("texts")
    data_dir = write_tables(
        folder,
        sheet_rows=[sheet_row(n, description=text) for n, text in enumerate(texts)],
    )
    rows_df = read_table(spark, data_dir, "sheet_rows")
    workbooks_df = rows_df.selectExpr("file_id", "'book' AS name").distinct()
    (wb,) = write_workbooks(
        rows_df, workbooks_df, {"a<b": lit(True)}, ["row_id"], f"file:{folder}"
    ).collect()
    assert [row["description"] for row in decode(wb.content)["a<b"]] == texts


def test_report_workbooks_contain_exactly_the_flagged_rows(spark, awkward_dir, out_dir):
    workbooks = anomaly_report_workbooks(spark, awkward_dir, out_dir).collect()
    folder = local_path(
        Warehouse(spark, out_dir).read("anomaly_workbooks").first().folder
    )
    file_ids_df = (
        read_table(spark, awkward_dir, "sheet_rows").select("file_id").distinct()
    )
    assert len(workbooks) == len(list(folder.iterdir())) == file_ids_df.count()
    written_rows = []
    for wb in workbooks:
        assert (folder / f"Anomalies_file_{wb.file_id}.xlsx").read_bytes() == wb.content
        ((sheet_name, rows),) = decode(wb.content).items()
        assert (sheet_name, len(rows)) == ("Anomalies", wb.data_rows)
        for row in rows:
            amount = float(row["active_amount"]) if "active_amount" in row else None
            written_rows.append(
                (int(row["row_id"]), wb.file_id, amount, row.get("description"))
            )
    columns = "row_id", "file_id", "active_amount", "nullif(description, '')"
    assert_same_rows(
        written_rows, anomaly_report(spark, awkward_dir).selectExpr(*columns).collect()
    )


def test_report_cells_are_formatted_numbers(spark, tmp_path):
    rows = [sheet_row(1, 1, [4, 4, 4, 4, 0, 10]), sheet_row(2, 2)]
    workbooks_df = anomaly_report_workbooks(
        spark, write_tables(tmp_path, sheet_rows=rows, code_descriptions=[])
    )
    flagged_report, empty_report = workbooks_df.orderBy("file_id").collect()
    assert decode(empty_report.content) == {"Anomalies": []}
    archive = zipfile.ZipFile(io.BytesIO(flagged_report.content))
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    format_codes = {
        entry.get("numFmtId"): entry.get("formatCode")
        for entry in styles.iterfind(".//{*}numFmt")
    }
    formats = [
        format_codes.get(style.get("numFmtId")) for style in styles.find("{*}cellXfs")
    ]
    header, row = ElementTree.fromstring(
        archive.read("xl/worksheets/sheet1.xml")
    ).iterfind(".//{*}row")
    column_names = {cell.get("r")[:-1]: "".join(cell.itertext()) for cell in header}
    cell_formats = {
        column_names[cell.get("r")[:-1]]: (
            cell.get("t"),
            formats[int(cell.get("s", 0))],
        )
        for cell in row
    }
    assert list(column_names.values())[-1] == "description"
    assert (
        cell_formats["active_amount"]
        == cell_formats["rolling_average"]
        == (None, "[$$-409]#,##0.00")
    )
    assert cell_formats["pct_vs_avg"] == (None, "0.00%")
    assert (
        cell_formats["pct_mom"][0] == "inlineStr"
        and float(decode(flagged_report.content)["Anomalies"][0]["pct_mom"]) == inf
    )


def test_group_exceeding_sheet_capacity_is_split_into_parts(spark, tmp_path):
    rows_df = spark.range(28).selectExpr(
        "bigint(if(id < 25, 1, 2)) AS file_id", "id AS row_id"
    )
    workbooks_df = rows_df.selectExpr("file_id", "'file' || file_id AS name").distinct()
    written_df = write_workbooks(
        rows_df,
        workbooks_df,
        {"rows": lit(True)},
        ["row_id"],
        f"file:{tmp_path}",
        capacity=10,
    )
    parts = written_df.orderBy("file_name").collect()
    expected_counts = {
        "file1.xlsx": 10,
        "file1_part2.xlsx": 10,
        "file1_part3.xlsx": 5,
        "file2.xlsx": 3,
    }
    assert {part.file_name: part.data_rows for part in parts} == expected_counts
    assert [
        int(row["row_id"]) for part in parts for row in decode(part.content)["rows"]
    ] == list(range(28))


def test_parts_are_filled_in_sort_order_with_sparse_ids(spark, tmp_path):
    rows_df = spark.range(24).selectExpr(
        "id % 2 AS file_id", "-id AS rank", "id * 1000000 AS row_id"
    )
    workbooks_df = rows_df.selectExpr("file_id", "'file' || file_id AS name").distinct()
    written_df = write_workbooks(
        rows_df,
        workbooks_df,
        {"rows": lit(True)},
        ["rank", "row_id"],
        f"file:{tmp_path}",
        capacity=10,
    )
    parts = written_df.orderBy("file_name").collect()
    assert [part.data_rows for part in parts] == [10, 2, 10, 2]
    ranks = [int(row["rank"]) for part in parts for row in decode(part.content)["rows"]]
    assert ranks == [*range(-22, 1, 2), *range(-23, 0, 2)]


def test_report_can_be_filtered_by_file_id(spark, awkward_dir):
    flagged_count = anomaly_report(spark, awkward_dir).filter("file_id = 3").count()
    assert collect_sorted_rows(
        anomaly_report_workbooks(spark, awkward_dir, file_id=3), "file_id", "data_rows"
    ) == [(3, flagged_count)]


def test_cycle_export_omits_empty_anomaly_sheet(spark, tmp_path, out_dir):
    records = [
        record(1, 1, SPIKE_AMOUNTS, billing_code="B"),
        record(2, 1),
        record(3, 2),
    ]
    tables = {
        "billing_cycles": [cycle(1), cycle(2)],
        "billing_data": records,
        "billing_codes": [code(1)],
    }
    export_cycle_workbooks(spark, write_tables(tmp_path / "data", **tables), out_dir)
    folder = local_path(
        Warehouse(spark, out_dir).read("cycle_export_workbooks").first().folder
    )
    workbooks = [decode(file.read_bytes()) for file in sorted(folder.iterdir())]
    assert [
        {name: [row["record_id"] for row in rows] for name, rows in wb.items()}
        for wb in workbooks
    ] == [
        {"All_Data": ["2", "1"], "Anomalies": ["1"]},
        {"All_Data": ["3"]},
    ]


def test_large_cycle_is_split_across_workbooks_without_row_loss(spark, awkward_dir):
    expected_counts = collect_sorted_rows(
        export_cycle_workbooks(spark, awkward_dir), "cycle_id", "data_rows"
    )
    parts_df = export_cycle_workbooks(spark, awkward_dir, rows_per_workbook=100)
    assert (
        collect_sorted_rows(parts_df.groupBy("cycle_id").sum("data_rows"))
        == expected_counts
    )
    assert max(collect_sorted_rows(parts_df, "data_rows")) == (
        100,
    ) and parts_df.count() > len(expected_counts)


def test_cycle_within_sheet_capacity_is_exported_as_one_workbook(spark, tmp_path):
    base_record = record(0)
    records = [base_record | {"record_id": n} for n in range(60_000)]
    data_dir = write_tables(
        tmp_path, billing_cycles=[cycle(1)], billing_data=records, billing_codes=[]
    )
    assert collect_sorted_rows(export_cycle_workbooks(spark, data_dir)) == [
        (1, "Full_Cycle_Data_01-01-2024_1.xlsx", 60_000)
    ]


def test_multipart_report_logs_warning_with_report_name(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        reports, "write_workbooks", partial(write_workbooks, capacity=2)
    )
    rows = [*(sheet_row(n, 7, SPIKE_AMOUNTS) for n in range(4)), sheet_row(9, 8)]
    workbooks_df = anomaly_report_workbooks(
        spark, write_tables(tmp_path, sheet_rows=rows, code_descriptions=[])
    )
    assert collect_sorted_rows(workbooks_df, "file_id", "part", "data_rows") == [
        (7, 1, 2),
        (7, 2, 2),
        (8, 1, 0),
    ]
    assert all(
        list(decode(wb.content)) == ["Anomalies"] for wb in workbooks_df.collect()
    )
    assert "Anomalies_file_7 has 4 rows" in caplog.text and "file_8" not in caplog.text


def test_single_file_mode_overflows_into_additional_sheets(spark, tmp_path):
    rows_df = spark.range(5).selectExpr("1L AS file_id", "id AS row_id")
    workbooks_df = rows_df.selectExpr("file_id", "'book' AS name").distinct()
    sheet_filters = {"all": lit(True), "odd": expr("row_id % 2 = 1")}
    (wb,) = write_workbooks(
        rows_df,
        workbooks_df,
        sheet_filters,
        ["row_id"],
        f"file:{tmp_path}",
        capacity=2,
        one_file=True,
    ).collect()
    row_ids_by_sheet = {
        name: "".join(row["row_id"] for row in rows)
        for name, rows in decode(wb.content).items()
    }
    assert row_ids_by_sheet == {"all": "01", "all_2": "23", "all_3": "4", "odd": "13"}


def test_new_cycle_preserves_previous_cycle_reports(spark, tmp_path, out_dir):
    write_tables(out_dir, code_descriptions=[])
    (tmp_path / "drop").mkdir()
    for number in (1, 2, 3):
        file = tmp_path / "drop" / f"Billing_Cycle_01-{number}-2024.xlsx"
        file.write_bytes(workbook({"s": [HEADERS, ladder_cells()]}))
        os.utime(file, (number, number))
    workbooks_to_reports(
        spark,
        out_dir,
        out_dir,
        str(tmp_path / "drop" / "Billing_Cycle_01-1-2024.xlsx"),
        strict=True,
    )
    workbooks_to_reports(
        spark, out_dir, out_dir, str(tmp_path / "drop"), newest=True, strict=True
    )
    cycle_suffixes = ("01-01-2024_1", "01-03-2024_2")
    expected = [
        f"{prefix}_{suffix}"
        for prefix in ("Anomalies", "Full_Cycle_Data")
        for suffix in cycle_suffixes
    ]
    assert sorted(file.stem for file in Path(out_dir).rglob("*.xlsx")) == expected
