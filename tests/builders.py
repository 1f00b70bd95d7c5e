"""Row and workbook builders with sensible defaults, so tests specify only the relevant fields."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.sax.saxutils import escape

from cyclewatch.domain import AMOUNT_COLUMNS

START_TIME = datetime(2024, 1, 1, 9)
STEADY_AMOUNTS = (100, 100, 100, 100, 100, 100)
SPIKE_AMOUNTS = (100_000, 100_000, 100_000, 100_000, 100_000, 300_000)

HEADERS = (
    "Year",
    "Month",
    "Bill Cycle Number",
    "Bill_TYPE",
    "Billing_CODE",
    "5_Months_ago",
    "4_Months_ago",
    "3_Months_ago",
    "2_Months_ago",
    "1_Months_ago",
    "Active Month",
    "Billing Code Description",
)

_PERIOD = {"bill_year": 2024, "bill_month": 1, "cycle_number": 1}
_CODE = {"bill_type": "SEC", "billing_code": "A"}


def day(number: float) -> datetime:
    return START_TIME + timedelta(days=number)


def cycle_file(file_id: int, name: str = "01-1-2024", **overrides) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"drop/Billing_Cycle_{name}.xlsx",
        "created_at": day(file_id),
    } | overrides


def sheet_row(
    row_id: int, file_id: int = 1, amounts: Sequence = STEADY_AMOUNTS, **overrides
) -> dict:
    cells = {
        name: None if amount is None else str(amount)
        for name, amount in zip(AMOUNT_COLUMNS, amounts, strict=True)
    }
    source_fields = {
        "row_id": row_id,
        "file_id": file_id,
        "sheet_name": "Single Event Charges",
    }
    return source_fields | _PERIOD | _CODE | cells | overrides


def cycle(cycle_id: int, **overrides) -> dict:
    return (
        {"cycle_id": cycle_id, "processed_at": day(cycle_id), "status": "completed"}
        | _PERIOD
        | overrides
    )


def code(code_id: int, **overrides) -> dict:
    return {"code_id": code_id} | _CODE | overrides


def record(
    record_id: int, cycle_id: int = 1, amounts: Sequence = STEADY_AMOUNTS, **overrides
) -> dict:
    decimal_amounts = [
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
        for amount in amounts
    ]
    keys = {"record_id": record_id, "cycle_id": cycle_id, "code_id": 1}
    return (
        keys
        | _PERIOD
        | _CODE
        | dict(zip(AMOUNT_COLUMNS, decimal_amounts, strict=True))
        | overrides
    )


def monthly_record(
    record_id: int, year_month: str, amount: float | None, **overrides
) -> dict:
    year, month = map(int, year_month.split("-"))
    return record(
        record_id,
        amounts=[None] * 5 + [amount],
        bill_year=year,
        bill_month=month,
        **overrides,
    )


def setting(change_id: int, name: str, value: str, **overrides) -> dict:
    return {
        "change_id": change_id,
        "config_name": name,
        "config_value": value,
        "changed_at": START_TIME,
    } | overrides


def case(anomaly_id: int, record_id: int = 1, **overrides) -> dict:
    keys = {
        "anomaly_id": anomaly_id,
        "record_id": record_id,
        "cycle_id": 1,
        "code_id": 1,
    }
    review_fields = {
        "anomaly_type": "spike",
        "severity": "low",
        "status": "open",
        "is_researched": False,
    }
    return (
        keys
        | _CODE
        | review_fields
        | {"created_at": START_TIME, "updated_at": START_TIME}
        | overrides
    )


def note(
    note_id: int, anomaly_id: int | None = 1, text: str = "Looked at it.", **overrides
) -> dict:
    keys = {"note_id": note_id, "anomaly_id": anomaly_id}
    return (
        keys | {"analyst_name": "Ana", "note": text, "noted_at": START_TIME} | overrides
    )


def delivery(workbook_id: int, content: bytes, name: str = "01-1-2024") -> dict:
    path = f"drop/Billing_Cycle_{name}.xlsx"
    return {
        "workbook_id": workbook_id,
        "file_path": path,
        "created_at": day(workbook_id),
        "content": content,
    }


def ladder_cells(
    billing_code: str | None = "A",
    amounts: Sequence = STEADY_AMOUNTS,
    description: str | None = None,
) -> list:
    return [2024, 1, 1, "SEC", billing_code, *amounts, description]


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an xlsx archive from sheets given as rows or raw XML, numbering the worksheet files in reverse order."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - n}.xml" for n, name in enumerate(sheets)
    }
    sheet_entries = "".join(
        f'<sheet name="{escape(name)}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="s{n}" Type="{rels_ns}/worksheet" Target="{"/xl/" * (n % 2)}{sheet_path}"/>'
        for n, sheet_path in enumerate(sheet_paths.values())
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="urn:rels">{rels_xml}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{main_ns}">{shared_strings}</sst>'
        )
        for name, rows in sheets.items():
            sheet_data = (
                rows
                if isinstance(rows, str)
                else "".join(map(row_xml, range(1, len(rows) + 1), rows))
            )
            sheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_data}</sheetData></worksheet>'
            archive.writestr(f"xl/{sheet_paths[name]}", sheet_xml)
    return buffer.getvalue()


def row_xml(number: int, values: Sequence) -> str:
    cells = [
        (
            f'<c r="{letter}{number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{letter}{number}"><v>{value}</v></c>'
        )
        for letter, value in zip(ascii_uppercase, values, strict=False)
        if value is not None
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'
