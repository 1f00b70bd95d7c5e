"""Helpers for writing test tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.sources.folders import Folder
from cyclewatch.sources.schemas import SCHEMAS
from cyclewatch.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
}


def write_tables(folder: str | Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in ``folder``; omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        )
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert _values_match(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def snapshot_warehouse(
    spark: SparkSession, root: str | Path, exclude_columns: Sequence[str] = ()
) -> dict[str, list[str]]:
    """Return a snapshot of all tables that jobs wrote to a warehouse, comparable with ``==``."""
    warehouse = Warehouse(spark, root)
    return {
        name: sorted(map(repr, warehouse.read(name).drop(*exclude_columns).collect()))
        for name in warehouse.written_tables()
    }


def local_path(uri: str) -> Path:
    """Convert a Hadoop-style ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def list_data_files(warehouse: Warehouse, table_name: str) -> list[Path]:
    """List the current data files that jobs wrote for a table, sorted by path."""
    paths = map(local_path, warehouse.table(table_name).folders)
    return sorted(file for path in paths for file in path.rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_commit(after: bool = False) -> Iterator[None]:
    """Simulate a crash once a job's files are written: just before the commit, or just after if ``after`` is set."""
    original_publish = Folder.publish_text

    def simulate_crash(*args) -> None:
        if after:
            original_publish(*args)
        raise Stopped

    with patch.object(Folder, "publish_text", simulate_crash):
        yield


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, tuple | list)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    values = [
        value.normalize() if isinstance(value, Decimal) else value for value in row
    ]
    non_float_values = [value for value in values if not isinstance(value, float)]
    return repr(non_float_values), [
        value for value in values if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
