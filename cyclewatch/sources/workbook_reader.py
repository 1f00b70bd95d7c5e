"""Parse incoming xlsx workbooks into DataFrames.

Python tasks only extract cell text, in Arrow batches of bounded size. Casting, validation and all
downstream steps use column expressions.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from cyclewatch import sources
from cyclewatch.domain import CYCLE_PERIOD
from cyclewatch.functions.amounts import parse_integer
from cyclewatch.session import materialize
from cyclewatch.sources.xlsx import read_sheets

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sources)

# Maps cycle sheet headers to column names.
HEADER_TO_COLUMN = {
    "Year": "bill_year",
    "Month": "bill_month",
    "Bill Cycle Number": "cycle_number",
    "Bill_TYPE": "bill_type",
    "Billing_CODE": "billing_code",
    "5_Months_ago": "amount_5_ago",
    "4_Months_ago": "amount_4_ago",
    "3_Months_ago": "amount_3_ago",
    "2_Months_ago": "amount_2_ago",
    "1_Months_ago": "amount_1_ago",
    "Active Month": "active_amount",
    "Billing Code Description": "description",
}

_LINE_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "error": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        **dict.fromkeys(HEADER_TO_COLUMN.values(), pa.string()),
    }
)
_LINES_PER_BATCH = 10_000
_MAX_ROW_NO = 2**31 - 1


def read_workbook_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str = "*.xlsx"
) -> DataFrame:
    """Recursively read the xlsx files in a folder as ``cycle_workbooks`` rows.

    The id is a hash of the path and modification time, so a redelivered file counts as a new workbook.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.load(
        folder, "binaryFile", schema, pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS workbook_id",
        "path AS file_path",
        "CAST(modificationTime AS timestamp_ntz) AS created_at",
        "content",
    )


def parse_workbook_lines(
    workbooks_df: DataFrame, headers_only: bool = False
) -> DataFrame:
    """Parse workbooks into lines of cell text, matching known columns by header.

    Each sheet produces one line per non-empty data row, plus a line with ``row_no`` 1 containing its
    recognized headers. If parsing fails, the workbook's last line has ``error`` set.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for workbook_id, content in zip(*batch.columns, strict=True)
            for line in _iter_workbook_lines(
                workbook_id.as_py(), content.as_py(), headers_only
            )
        )
        for chunk in batched(lines, _LINES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)],
                schema=_LINE_SCHEMA,
            )

    return _repartition_workbooks(
        workbooks_df.select("workbook_id", "content")
    ).mapInArrow(parse_batches, from_arrow_schema(_LINE_SCHEMA))


def unpack_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse the workbooks once and materialize their data rows and error lines. Amounts remain strings.

    A workbook that fails partway through has both data rows and an error; those rows must not be used.
    """
    lines_df = parse_workbook_lines(workbooks_df).where("row_no IS DISTINCT FROM 1")
    return materialize(
        lines_df.withColumns({name: parse_integer(name) for name in CYCLE_PERIOD})
    )


def unreadable_workbooks(lines_df: DataFrame) -> DataFrame:
    """Return the id and ``error`` of each workbook that could not be fully parsed."""
    return lines_df.where("error IS NOT NULL").select("workbook_id", "error")


def _repartition_workbooks(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, as a compressed split takes far more work than its size suggests."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "workbook_id")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _iter_workbook_lines(
    workbook_id: int, content: bytes, headers_only: bool
) -> Iterator[tuple]:
    nulls = (None,) * len(HEADER_TO_COLUMN)
    sheet_no = 0
    try:
        for sheet_no, (sheet_name, rows) in enumerate(read_sheets(content), start=1):
            sheet_fields, column_letters, headers = (
                (workbook_id, None, sheet_no, sheet_name),
                nulls,
                nulls,
            )
            for row_no, cells in rows:
                if not 1 <= row_no <= _MAX_ROW_NO:
                    raise ValueError(f"impossible row number {row_no}")
                if row_no == 1:
                    first_letter_by_header = {
                        header: letter for letter, header in reversed(cells.items())
                    }
                    column_letters = [
                        first_letter_by_header.get(header)
                        for header in HEADER_TO_COLUMN
                    ]
                    headers = tuple(map(cells.get, column_letters))
                elif not headers_only:
                    yield (*sheet_fields, row_no, *map(cells.get, column_letters))
            yield (*sheet_fields, 1, *headers)
        if sheet_no == 0:
            raise ValueError("the workbook has no sheet")
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise many exception types, and one bad workbook must not fail the others.
        yield (
            workbook_id,
            f"{type(error).__name__}: {error}",
            None,
            None,
            None,
            *nulls,
        )
