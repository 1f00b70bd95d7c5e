"""Small edge-case tables that guarantee only unique IDs and non-null required columns.

All names, notes, request bodies and malformed cells are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from random import Random

from cyclewatch.domain import (
    ANOMALY_TYPES,
    BILL_TYPES,
    CASE_STATUSES,
    REQUIRED_FIELDS,
    SEVERITIES,
    SHEET_NAME_BY_BILL_TYPE,
)
from cyclewatch.operators.settings import DEFAULT_SETTINGS
from tests import builders

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "月額 📶",
    "￮",
    "<b>&</b>",
]
CODES = ["EV-MISC"] * 6 + [
    "A",
    "B",
    "C",
    "a",
    "A ",
    "",
    "Grand Total",
    "grand total",
    "📶",
    "￮",
    "x:y",
]
TYPES = [*BILL_TYPES, *BILL_TYPES, "SEC", "SEC", "EQP", "sec", " SUB", ""]
BAD_CELLS = [
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "1,204.50",
    "$7.00",
    "12.50D",
    "１２",
    "1e999",
    "0x10",
    "1\n",
    "\t1",
    ".",
]
MONTHS = [
    (2023, 1),
    (2023, 11),
    (2023, 12),
    (2024, 1),
    (2024, 2),
    (2024, 4),
    (2024, 0),
    (2024, 13),
]
TIMES = [
    datetime(2024, 2, 29, 11, 59, 59, 999_999),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 8, 31, 12),
]
MESSAGES = [
    "run started",
    "run completed",
    "run failed: disk full",
    "run failed",
    "Run completed",
    "slow\nwrite",
]


@cache
def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return (
        _generate_input_tables(rng)
        | _generate_stored_tables(rng)
        | _generate_feed_tables(rng)
    )


def _random_ladder(rng: Random) -> list[Decimal | None]:
    """Generate six monthly amounts, with the active amount often exactly at a threshold or one cent away."""
    average = (
        Decimal(
            rng.choice(
                [0, 40, 10_000_020, 20_000_000, 20_000_044, -20_000_044, 77_777_780]
            )
        )
        / 100
    )
    spread = Decimal(rng.choice([0, 1, 10, 333_333])) / 100
    history = [average - spread, average + spread] + [
        rng.choice([average, average, None]) for _ in range(3)
    ]
    rng.shuffle(history)
    delta = rng.choice(
        [
            0,
            average / 4,
            average / 2,
            average * 7 / 20,
            average / 10,
            25_000,
            50_000,
            4_000_000,
        ]
    )
    active = (
        average + rng.choice([1, -1]) * delta + Decimal(rng.choice([0, 0, 1, -1])) / 100
    )
    random_amounts = [Decimal(rng.randrange(-(10**6), 10**8)) / 100 for _ in range(6)]
    edge_cases = [
        [None] * 5 + [active],
        [*history, None],
        [*history, Decimal(0)],
        [None] * 6,
        [None, *random_amounts[1:]],
        random_amounts,
    ]
    return rng.choice(edge_cases) if rng.random() < 0.3 else [*history, active]


def _random_period(rng: Random) -> dict:
    year, month = rng.choice(MONTHS)
    return {
        "bill_year": year,
        "bill_month": month,
        "cycle_number": rng.choice([1, 12, 12, 31, 120]),
    }


def _random_code(rng: Random) -> dict:
    return {"billing_code": rng.choice(CODES), "bill_type": rng.choice(TYPES)}


def _random_file_name(rng: Random) -> str:
    valid_names = [
        "05-1-2024",
        "05-01-2024",
        "05-30-2024 (copy)",
        "06-2-20245",
        "12-12-2023",
        "05-7-2024",
        "05-8-2024",
    ]
    invalid_names = [
        "13-1-2024",
        "05-31-2024",
        "5-1-2024",
        "05-1-2024/notes",
        "00-1-2024 Billing_Cycle_05-1-2024",
        "０５-1-2024",
    ]
    return rng.choice(valid_names * 3 + invalid_names)


def _generate_input_tables(rng: Random) -> dict[str, list[dict]]:
    def format_cell(amount: Decimal | None) -> str | None:
        if amount is None:
            return rng.choice([None] * 9 + BAD_CELLS)
        return rng.choice(
            [f"{amount:f}"] * 20 + [f" {amount:+f} ", f"{amount:E}", f"{amount:.2f}5"]
        )

    rows = [
        builders.sheet_row(
            row_id,
            rng.choice([3] * 12 + [*range(1, 25), 99]),
            [format_cell(amount) for amount in _random_ladder(rng)],
            sheet_name=rng.choice(
                [*SHEET_NAME_BY_BILL_TYPE.values(), "Equipment", "line add-ons"]
            ),
            description=rng.choice(TEXTS),
            **_random_code(rng),
        )
        for row_id in rng.sample(range(-50, 5000), 700)
    ]
    for file_id, column in enumerate(REQUIRED_FIELDS, start=10):
        rows.append(
            builders.sheet_row(
                5000 + file_id, file_id, builders.SPIKE_AMOUNTS, **{column: None}
            )
        )
    equal_delta_amounts = [
        ["0.1"] * 5 + ["0.3"],
        ["100.1"] * 5 + ["100.3"],
        ["7777.7"] * 5 + ["7777.9"],
    ]
    rows += [
        builders.sheet_row(6000 + n, 25, amounts)
        for n, amounts in enumerate(equal_delta_amounts * 4)
    ]
    rows.append(
        builders.sheet_row(
            7000, 26, [1, 1, 1, 1, 1, "1e13"], billing_code="Grand Total"
        )
    )

    requests = [
        {
            "request_id": n,
            "received_at": rng.choice(TIMES),
            "body": _random_request_body(rng),
        }
        for n in range(150)
    ]
    config_values = ["0.35", " 0.1 ", "5e4", "25000.01", "30%", "", "NaN", "0", "2"]
    return {
        "cycle_files": [
            builders.cycle_file(
                n,
                _random_file_name(rng),
                created_at=rng.choice(TIMES[: 6 if n < 25 else 3]),
            )
            for n in range(1, 29)
        ],
        "sheet_rows": rows,
        "cycle_workbooks": [
            builders.delivery(n, _random_workbook(rng, n), _random_file_name(rng))
            for n in range(8)
        ],
        "code_descriptions": [
            _random_code(rng) | {"description": rng.choice(TEXTS)} for _ in range(60)
        ]
        + [{"bill_type": "SEC", "description": "no code"}],
        "note_requests": requests + rng.choices(requests, k=60),
        "config_changes": [
            {
                "change_id": change_id,
                "config_name": rng.choice(
                    [*list(DEFAULT_SETTINGS)[:-1], "Z_SCORE_THRESHOLD", "colour"]
                ),
                "config_value": rng.choice(config_values),
                "changed_at": rng.choice([None, *TIMES[:2]]),
            }
            for change_id in rng.sample(range(-5, 100), 30)
        ],
    }


def _random_workbook(rng: Random, workbook_id: int) -> bytes:
    rows = [
        builders.ladder_cells(
            rng.choice(["A", " b", "Grand Total"]), _random_ladder(rng)
        )
        for _ in range(40)
    ]
    sheets = {
        "Single Event Charges": [builders.HEADERS, *rows[:25]],
        "Equipment": [builders.HEADERS, [], *rows[25:]],
    }
    if workbook_id == 1:
        sheets["Remarks"] = [["Remark"], ["provisional"]]
    content = builders.workbook(
        {"Empty": [builders.HEADERS]} if workbook_id == 2 else sheets
    )
    return content[:200] if workbook_id == 3 else content


def _random_request_body(rng: Random) -> str | None:
    anomaly_id = rng.choice(
        [
            1,
            1,
            "1",
            "2",
            3,
            "4",
            "5",
            -3,
            "01",
            " 1",
            "+1",
            1.0,
            True,
            [1],
            999,
            None,
            "",
            10**30,
        ]
    )
    fields = {
        "anomalyId": anomaly_id,
        "analystName": rng.choice(
            ["Ana", " Åsa ", "Bo", "Ana", 7, " ", " \t\r\n", None]
        ),
        "note": rng.choice([*TEXTS, {"a": [1, "b"]}, False]),
        "client": {"note": "nested", "anomalyId": 2},
    }
    body = json.dumps(fields, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
    valid_json_variants = [
        body[:-1] + ',"note":"the last one"}',
        body[:-1] + ',"note":null}',
        f" \n{body}\n",
    ]
    malformed_bodies = [None, "", "null", "7", "{}", body[:-1], f"[{body}]"]
    tolerated_by_lenient_parsers = [
        body + " x",
        body + "]",
        f"{body},{body}",
        "{'a':1}",
    ]
    return rng.choice(
        [body] * 20
        + valid_json_variants
        + malformed_bodies
        + tolerated_by_lenient_parsers
    )


def _generate_stored_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_foreign_key(parent_count: int) -> int:
        return rng.choice([1] * (parent_count // 2) + [*range(1, parent_count + 3)])

    cycles = [
        builders.cycle(
            cycle_id,
            file_path=rng.choice(
                [None, "old/path"]
                + [f"drop/Billing_Cycle_{_random_file_name(rng)}.xlsx"]
            ),
            processed_at=rng.choice([None, *TIMES]),
            status=rng.choice(["completed"] * 4 + ["void", "Void", None]),
            remarks=rng.choice(TEXTS),
            **_random_period(rng),
        )
        for cycle_id in [*range(1, 21), -4, 1500]
    ]
    records = [
        builders.record(
            n,
            sample_foreign_key(20),
            _random_ladder(rng),
            code_id=sample_foreign_key(50),
            description=rng.choice(TEXTS),
            **_random_code(rng),
        )
        | _random_period(rng)
        for n in range(900)
    ]
    reloaded_records = [row for row in records if row["cycle_id"] == 2]
    shifted_record = reloaded_records[0] | {
        "amount_5_ago": None,
        "amount_4_ago": Decimal(1),
    }
    records_by_cycle = {
        30: reloaded_records[::-1],
        31: [shifted_record],
        32: [shifted_record | {"amount_5_ago": Decimal(1), "amount_4_ago": None}],
    }
    for cycle_id, rows in records_by_cycle.items():
        records += [
            row | {"record_id": 100 * cycle_id + n, "cycle_id": cycle_id}
            for n, row in enumerate(rows)
        ]
    cases = [
        builders.case(
            anomaly_id,
            rng.choice([rng.randrange(920), rng.randrange(20)]),
            cycle_id=sample_foreign_key(20),
            code_id=sample_foreign_key(50),
            anomaly_type=rng.choice([*ANOMALY_TYPES, "", "all"]),
            severity=rng.choice([*SEVERITIES, "", "Critical", "all"]),
            status=rng.choice([*CASE_STATUSES, "Open"]),
            is_researched=rng.random() < 0.5,
            assigned_to=rng.choice(
                [None, "", " ", "Åsa", " åSA ", "Unassigned", "\tBo"]
            ),
            created_at=rng.choice(TIMES),
            **_random_code(rng),
        )
        for anomaly_id in range(-3, 250)
    ]
    delays = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (0, 5, 168)
        for offset in (-1, 0, 1)
    ]
    notes = [
        builders.note(
            note_id,
            rng.choice(
                [
                    None,
                    sample_foreign_key(250),
                    sample_foreign_key(30),
                    sample_foreign_key(30),
                ]
            ),
            rng.choice(TEXTS[1:]),
            cycle_id=rng.choice([None, sample_foreign_key(20)]),
            noted_at=rng.choice(TIMES) + rng.choice(delays),
        )
        for note_id in range(400)
    ]
    log_entries = [
        {
            "log_id": log_id,
            "cycle_id": rng.choice(
                [
                    None,
                    sample_foreign_key(20),
                    sample_foreign_key(20),
                    sample_foreign_key(20),
                ]
            ),
            "log_level": rng.choice(["INFO", "WARNING", "ERROR", "error"]),
            "message": rng.choice(MESSAGES),
            "logged_at": rng.choice([None, *TIMES[:3]]),
        }
        for log_id in range(160)
    ]
    codes = [
        builders.code(
            n,
            description=rng.choice(TEXTS),
            first_seen_date=rng.choice([None, date(2020, 1, 1)]),
        )
        | _random_code(rng)
        for n in [*range(1, 51), 777]
    ]
    return {
        "billing_cycles": cycles,
        "billing_codes": codes,
        "billing_data": records,
        "anomaly_cases": cases,
        "analyst_notes": notes,
        "processing_log": log_entries,
    }


def _generate_feed_tables(rng: Random) -> dict[str, list[dict]]:
    dates = [
        date(1990, 1, 1),
        date(2023, 11, 1),
        date(2023, 11, 2),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date.max,
    ]
    schedules = [
        {"feed_id": rng.randrange(3), "cycle_number": rng.choice([1, 12, 31])}
        | {"valid_from": rng.choice(dates), "valid_to": rng.choice([None, *dates])}
        for _ in range(16)
    ]
    feeds = [
        {"cycle_id": cycle_id, "feed_id": rng.randrange(3)} for cycle_id in range(3, 25)
    ]
    return {"feed_schedules": schedules, "cycle_feeds": feeds}
