"""Schemas, partitioning and file format options for the input and stored tables."""

from collections.abc import Mapping

from cyclewatch.domain import AMOUNT_COLUMNS, CYCLE_PERIOD, MONEY_TYPE

_PERIOD = dict.fromkeys(CYCLE_PERIOD, "int")

SCHEMAS = {
    "cycle_files": {
        "file_id": "bigint",
        "file_path": "string",
        "created_at": "timestamp_ntz",
    },
    "sheet_rows": {
        "row_id": "bigint",
        "file_id": "bigint",
        "sheet_name": "string",
        **_PERIOD,
        "bill_type": "string",
        "billing_code": "string",
        **dict.fromkeys(AMOUNT_COLUMNS, "string"),
        "description": "string",
    },
    "cycle_workbooks": {
        "workbook_id": "bigint",
        "file_path": "string",
        "created_at": "timestamp_ntz",
        "content": "binary",
    },
    "code_descriptions": {
        "billing_code": "string",
        "bill_type": "string",
        "description": "string",
    },
    "note_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "config_changes": {
        "change_id": "bigint",
        "config_name": "string",
        "config_value": "string",
        "description": "string",
        "changed_at": "timestamp_ntz",
    },
    "billing_cycles": {
        "cycle_id": "bigint",
        **_PERIOD,
        "file_path": "string",
        "processed_at": "timestamp_ntz",
        "status": "string",
        "remarks": "string",
    },
    "billing_codes": {
        "code_id": "bigint",
        "billing_code": "string",
        "bill_type": "string",
        "description": "string",
        "first_seen_date": "date",
    },
    "billing_data": {
        "record_id": "bigint",
        "cycle_id": "bigint",
        "code_id": "bigint",
        "billing_code": "string",
        "bill_type": "string",
        **_PERIOD,
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TYPE),
        "description": "string",
    },
    "anomaly_cases": {
        "anomaly_id": "bigint",
        "record_id": "bigint",
        "cycle_id": "bigint",
        "code_id": "bigint",
        "billing_code": "string",
        "bill_type": "string",
        "anomaly_type": "string",
        "severity": "string",
        "status": "string",
        "is_researched": "boolean",
        "assigned_to": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "analyst_notes": {
        "note_id": "bigint",
        "anomaly_id": "bigint",
        "cycle_id": "bigint",
        "analyst_name": "string",
        "note": "string",
        "noted_at": "timestamp_ntz",
    },
    "processing_log": {
        "log_id": "bigint",
        "cycle_id": "bigint",
        "log_level": "string",
        "message": "string",
        "logged_at": "timestamp_ntz",
    },
    "feed_schedules": {
        "feed_id": "bigint",
        "cycle_number": "int",
        "valid_from": "date",
        "valid_to": "date",
    },
    "cycle_feeds": {"cycle_id": "bigint", "feed_id": "bigint"},
}

# For tables upserted or looked up by key: the partition key and the number of its low bits that vary
# within a partition. A full partition is a few gigabytes, so 100 TB takes thousands of partitions.
PARTITIONING = {
    "billing_data": ("cycle_id", 22),
    "flagged_records": ("cycle_id", 24),
    "billing_cycles": ("cycle_id", 27),
    "processing_log": ("cycle_id", 26),
    "file_outcomes": ("file_id", 27),
    "billing_codes": ("code_id", 32),
    "anomaly_cases": ("anomaly_id", 30),
    "analyst_notes": ("note_id", 27),
    "row_changes": ("file_id", 20),
    "file_statistics": ("file_id", 26),
    "streamed_requests": ("request_id", 26),
    "note_threads": ("anomaly_id", 26),
    "response_events": ("anomaly_id", 26),
    "run_states": ("cycle_id", 26),
}

# Spreadsheet-compatible CSV (RFC 4180), preserving line breaks and leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# JSON Lines repeats every field name in every row, so even the fastest gzip level compresses it severalfold.
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": {"ignoreNullFields": "false"} | _TIMESTAMP_OPTIONS | _FAST_GZIP,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
