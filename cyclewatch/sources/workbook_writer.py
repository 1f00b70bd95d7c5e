"""Write groups of rows as formatted xlsx workbooks in parallel.

Spark sorts the rows and renders their XML. Python only zips it and saves the files.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from cyclewatch import sources
from cyclewatch.domain import AMOUNT_COLUMNS
from cyclewatch.operators.frames import join_lookup, union_by_name
from cyclewatch.operators.ordering import with_position
from cyclewatch.session import stage
from cyclewatch.sources.xlsx import (
    DOLLAR_STYLE,
    PERCENT_STYLE,
    PLAIN_STYLE,
    next_column,
    pack_workbook,
)

logger = logging.getLogger(__name__)

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sources)

# The xlsx row limit per sheet, excluding the header.
MAX_SHEET_DATA_ROWS = 1_048_575

_COLUMN_STYLES = {
    **dict.fromkeys(
        (*AMOUNT_COLUMNS, "rolling_average", "active_vs_avg", "mom_change"),
        DOLLAR_STYLE,
    ),
    **dict.fromkeys(("pct_vs_avg", "pct_mom"), PERCENT_STYLE),
}
_BEFORE_TEXT = 't="inlineStr"><is><t xml:space="preserve">'
_AFTER_TEXT = "</t></is></c>"

# Characters that are invalid in XML; they are escaped as _xHHHH_ in cell text.
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"


def write_workbooks(
    rows: DataFrame,
    books: DataFrame,
    sheets: Mapping[str, Column],
    order: Sequence[str],
    folder: str,
    capacity: int = MAX_SHEET_DATA_ROWS,
    one_file: bool = False,
) -> DataFrame:
    """Write one workbook to ``folder`` for each row of ``books`` when the returned DataFrame is evaluated.

    ``books`` has two columns: the join key to ``rows``, and the file name without extension.
    ``sheets`` maps sheet names to row filters; empty sheets are skipped, except for the first.
    ``order`` lists the sort columns for each sheet and must end with the unique row id.

    A group of more than ``capacity`` rows logs a warning and is split into part files written by
    separate tasks. This limits each task to one sheet's worth of any group, and it only buffers
    the compressed bytes. With ``one_file``, the group overflows into additional sheets instead, all
    in one task. Returns the key, ``part``, ``file_name``, ``data_rows`` and ``content``.
    """
    if not 1 <= capacity <= MAX_SHEET_DATA_ROWS:
        raise ValueError(f"a sheet holds from 1 to {MAX_SHEET_DATA_ROWS} rows")
    key, stem_col = books.columns
    row_order = [asc_nulls_last(name) for name in order]
    file_name = expr(
        f"{stem_col} || if(_part > 1, '_part' || _part, '') || '.xlsx' AS _file"
    )
    sheet_indexes = array(
        *(when(condition, index) for index, condition in enumerate(sheets.values()))
    )
    parts_df = (
        rows.withColumn("_part", lit(1))
        if one_file
        else _with_part_number(rows, books, row_order, capacity)
    )
    sheet_rows_df = (
        join_lookup(parts_df, books, key, "inner")
        .select(
            *rows.columns, "_part", file_name, explode(sheet_indexes).alias("_sheet")
        )
        .filter("_sheet IS NOT NULL")
    )
    # Add a placeholder row that sorts last to each workbook, so that empty workbooks are still written.
    placeholders_df = books.selectExpr(
        key, "1 AS _part", f"{stem_col} || '.xlsx' AS _file", "0 AS _sheet"
    )
    is_placeholder = f"{order[-1]} IS NULL"

    header, row_xml = _row_xml(rows.dtypes)
    sheet_window = Window.partitionBy("_file", "_sheet").orderBy(*row_order)
    sheet_names = list(sheets)
    return (
        union_by_name([sheet_rows_df, placeholders_df])
        .repartition("_file")
        .withColumn(
            "_index",
            greatest(
                row_number().over(sheet_window) - expr(f"if({is_placeholder}, 2, 1)"),
                lit(0),
            ),
        )
        .withColumn("_row", expr(f"string(_index % {capacity} + 2)"))
        .selectExpr(
            key,
            "_part",
            "_file",
            "_sheet",
            f"_index div {capacity}",
            f"if({is_placeholder}, NULL, {row_xml})",
        )
        .toDF(key, "part", "file_name", "sheet", "continuation", "xml")
        .mapInArrow(
            lambda batches: _pack_and_save(batches, key, sheet_names, header, folder),
            f"{key} bigint, part int, file_name string, data_rows bigint, content binary",
        )
    )


def _with_part_number(
    df: DataFrame, workbooks_df: DataFrame, order_by: Sequence[Column], capacity: int
) -> DataFrame:
    """Add a 1-based ``_part`` column. Only groups that need multiple parts are sorted."""
    key, stem_col = workbooks_df.columns
    oversized_df = df.groupBy(key).count().filter(col("count") > capacity)
    if oversized_df.isEmpty():
        return df.withColumn("_part", lit(1))
    oversized_df = stage(oversized_df.join(workbooks_df, key))
    for name, row_count in oversized_df.select(stem_col, "count").toLocalIterator():
        logger.warning(
            "%s has %d rows and is written in %d parts",
            name,
            row_count,
            -(-row_count // capacity),
        )
    numbered_df = with_position(
        join_lookup(df, oversized_df, key, "semi"), [key, *order_by]
    )
    offsets_df = stage(numbered_df.groupBy(key).agg(F.min("position").alias("_start")))
    part = expr(f"int((position - _start) div {capacity:d} + 1) AS _part")
    split_df = join_lookup(numbered_df, offsets_df, key).select(*df.columns, part)
    return union_by_name(
        [
            split_df,
            join_lookup(df, oversized_df, key, "anti").withColumn("_part", lit(1)),
        ]
    )


def _row_xml(columns: Sequence[tuple[str, str]]) -> tuple[str, str]:
    """Return the header row's XML and a SQL expression that renders data row number ``_row`` as XML."""
    letter, header_cells, cell_exprs = "", [], []
    for name, dtype in columns:
        letter = next_column(letter)
        header_cells.append(
            f'<c r="{letter}1" {_BEFORE_TEXT}{escape(name)}{_AFTER_TEXT}'
        )
        cell_exprs.append(
            f"""'<c r="{letter}' || _row || '" ' || {_cell_xml(name, dtype)}"""
        )
    header = f'<row r="1">{"".join(header_cells)}</row>'
    return (
        header,
        f"""concat_ws('', '<row r="', _row, '">', {", ".join(cell_exprs)}, '</row>')""",
    )


def _cell_xml(name: str, dtype: str) -> str:
    """Build a SQL expression for a cell's XML after its ``r`` attribute. It evaluates to null for a null value."""
    value = f"`{name}`"
    number_sql = f"""'s="{_COLUMN_STYLES.get(name, PLAIN_STYLE)}"><v>' || {value} || '</v></c>'"""
    if dtype == "boolean":
        return f"""'t="b"><v>' || int({value}) || '</v></c>'"""
    if dtype == "double":
        return f"if(abs({value}) < double('inf'), {number_sql}, '{_BEFORE_TEXT}' || {value} || '{_AFTER_TEXT}')"
    if dtype.startswith(("int", "bigint", "decimal")):
        return number_sql
    return (
        f"'{_BEFORE_TEXT}' || {_escape_xml_sql(f'string({value})')} || '{_AFTER_TEXT}'"
    )


def _escape_xml_sql(text: str) -> str:
    """Build a SQL expression that escapes cell text. Only text that needs escaping is split into characters."""
    characters = f"regexp_extract_all(regexp_replace({text}, '_(?=x[0-9A-Fa-f]{{4}})', '_x005F_'), '(?s).', 0)"
    escaped = (
        rf"CASE WHEN c IN ('&', '<', '>', '\r') THEN '&#' || ascii(c) || ';'"
        f" WHEN c RLIKE r'{_INVALID_XML_CHARS_PATTERN}' THEN '_x' || lpad(hex(ascii(c)), 4, '0') || '_' ELSE c END"
    )
    return rf"if({text} RLIKE r'[&<>\r{_INVALID_XML_CHARS_PATTERN}]|_x', array_join(transform({characters}, c -> {escaped}), ''), {text})"


def _pack_and_save(
    batches: Iterator[pa.RecordBatch],
    key: str,
    sheet_names: list[str],
    header: str,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
    )
    fs.create_dir(path)
    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    for (key_value, part, file_name), workbook_lines in groupby(
        lines, itemgetter(0, 1, 2)
    ):
        row_counts = [0] * len(sheet_names)
        sheets = (
            (
                sheet_names[sheet_index]
                + (f"_{continuation + 1}" if continuation else ""),
                _iter_and_count_rows(header, rows, row_counts),
            )
            for (sheet_index, continuation), rows in groupby(
                workbook_lines, itemgetter(3, 4)
            )
        )
        content = pack_workbook(sheets)
        # Task retries are idempotent, and renaming a temp file keeps a failed task from leaving a partial workbook.
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, f"{path}/{file_name}")
        id_columns = {
            key: [key_value],
            "part": pa.array([part], pa.int32()),
            "file_name": [file_name],
        }
        yield pa.record_batch(
            id_columns | {"data_rows": row_counts[:1], "content": [content]}
        )


def _iter_and_count_rows(
    header: str, lines: Iterator[tuple], row_counts: list[int]
) -> Iterator[str]:
    yield header
    for *_, sheet_index, _, xml in lines:
        if xml is not None:
            row_counts[sheet_index] += 1
            yield xml
