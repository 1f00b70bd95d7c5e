"""A folder of partitioned Parquet tables with atomic multi-table commits.

A warehouse starts as plain ``<table>.parquet`` files or folders (the base tables). Spark cannot overwrite
a table that it is reading or commit several tables together, so a job writes new folders and then
commits one small manifest that lists the folders of each partition. Files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cyclewatch.operators.frames import join_lookup, create_empty_df, union_by_name
from cyclewatch.session import new_run_folder
from cyclewatch.sources.folders import Folder
from cyclewatch.sources.schemas import FORMAT_OPTIONS, PARTITIONING, SCHEMAS, to_ddl

_PARTITION_COLUMN = "key_range"
_PARALLEL_WRITES = 8


@dataclass(frozen=True)
class Table:
    """Table metadata: ``folders`` maps data folders to partition ids, and ``plain`` is the base table's path.

    Base table rows in the ``replaced`` partitions are superseded. ``rewrites`` counts the deletes
    and overwrites applied to the table.
    """

    name: str
    columns: dict[str, str]
    folders: dict[str, int] = field(default_factory=dict)
    plain: str | None = None
    replaced: Sequence[int] = ()
    rewrites: int = 0
    file_format: str = "parquet"

    def load(
        self, spark: SparkSession, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Columns missing from older files are read as null."""
        schema, scans = to_ddl(self.columns), []
        if folders := [
            folder
            for folder, partition_id in self.folders.items()
            if partitions is None or partition_id in partitions
        ]:
            scans.append(
                spark.read.load(
                    folders,
                    self.file_format,
                    schema,
                    **FORMAT_OPTIONS[self.file_format],
                )
            )
        if self.plain and (
            partitions is None or set(partitions).difference(self.replaced)
        ):
            base_df = self.without_replaced(
                spark.read.load(self.plain, "parquet", schema)
            )
            scans.append(
                base_df
                if partitions is None
                else base_df.filter(_partition_filter(self.name, partitions))
            )
        return union_by_name(scans) if scans else create_empty_df(spark, self.columns)

    def without_replaced(self, base_df: DataFrame) -> DataFrame:
        """Filter out base table rows that belong to replaced partitions."""
        return (
            base_df.filter(~_partition_id(self.name).isin(*self.replaced))
            if self.replaced
            else base_df
        )


class Warehouse:
    """A snapshot of the tables under ``root``, as of when this instance last opened, refreshed or committed.

    Tables not found here are read from ``source``, the warehouse this one was originally derived from.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._given_source = source and Folder(spark, source).uri
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        source = None if self._given_source == self.root else self._given_source
        self.version, self._manifest = 0, {
            "source": source,
            "tables": {},
            "counters": {},
        }
        if name := self._folder.last_name("_versions/*.json"):
            self.version = int(name.removesuffix(".json"))
            self._manifest = json.loads(
                self._folder.read_text(f"_versions/{name}").replace(
                    '"./', self._own_prefix()
                )
            )
        if source and source != self._manifest["source"]:
            raise ValueError(
                f"{self.root} was not written from {source}; choose another folder to write to"
            )
        self._source = self._manifest["source"] and Warehouse(
            self.spark, self._manifest["source"]
        )

    def table(self, name: str) -> Table | None:
        """Return a table's metadata, or None if the table does not exist."""
        if entry := self._manifest["tables"].get(name):
            return Table(**entry)
        if name in SCHEMAS and self._folder.exists(f"{name}.parquet"):
            return Table(name, SCHEMAS[name], plain=f"{self.root}/{name}.parquet")
        return self._source and self._source.table(name)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.table(name) is not None

    def require(self, name: str) -> Table:
        """Return a table's metadata, raising ``FileNotFoundError`` if the table does not exist."""
        if table := self.table(name):
            return table
        raise FileNotFoundError(f"{(self._source or self).root} has no table {name}")

    def read(self, name: str) -> DataFrame:
        """Read a table, including any columns that jobs have added to it."""
        return self.require(name).load(self.spark)

    def read_declared(self, name: str) -> DataFrame:
        """Read only the declared columns of a table."""
        return self.read(name).selectExpr(*SCHEMAS[name])

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the distinct keys in ``keys_df``, scanning only their partitions."""
        return join_lookup(
            self.require(name).load(self.spark, _collect_partition_ids(name, keys_df)),
            keys_df,
            keys_df.columns,
            "semi",
        )

    def written_tables(self) -> list[str]:
        """Return the sorted names of the tables that jobs have written to this warehouse."""
        return sorted(self._manifest["tables"])

    def counter(self, name: str) -> int | None:
        """Return a counter committed with the tables, such as the last id or micro-batch used."""
        return self._manifest["counters"].get(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them atomically, unless a step fails or another job commits first."""
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            txn = Transaction(self, pool)
            yield txn
            tables = {table.name: asdict(table) for table in txn.finish()}
        updates = {"tables": tables, "counters": txn.counters}
        if any(updates.values()):
            manifest = self._manifest | {
                key: self._manifest[key] | entries for key, entries in updates.items()
            }
            manifest_json = json.dumps(manifest, indent=1).replace(
                self._own_prefix(), '"./'
            )
            self._folder.publish_text(
                f"_versions/{self.version + 1:08d}.json", manifest_json
            )
            self.version, self._manifest = self.version + 1, manifest

    def _own_prefix(self) -> str:
        """Return the JSON-encoded root prefix. Paths under it are stored as relative so the warehouse can be moved."""
        return json.dumps(f"{self.root}/").removesuffix('"')


class Transaction:
    """A set of warehouse changes that are committed atomically.

    Writes start immediately and run concurrently. Each returns a future of a DataFrame backed by
    the written files, so later steps can reuse the rows without recomputing them.
    """

    def __init__(self, warehouse: Warehouse, pool: ThreadPoolExecutor):
        self.warehouse = warehouse
        self.counters: dict[str, int] = {}
        self._spark = warehouse.spark
        self._pool = pool
        self._tables: dict[str, Table] = {}
        self._writes: list[tuple[str, str, Future]] = []

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the table's new data files."""
        return f"{self.warehouse.root}/{name}/v{self.warehouse.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def clear(
        self, name: str, columns: dict[str, str], file_format: str = "parquet"
    ) -> None:
        """Create or replace the table as an empty table with the given schema."""
        committed = self.warehouse.table(name)
        rewrites = committed.rewrites + 1 if committed else 0
        self._tables[name] = Table(
            name, columns, rewrites=rewrites, file_format=file_format
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> Future[DataFrame]:
        """Overwrite the table with ``df``."""
        self.clear(name, {}, file_format)
        return self.append(name, df, partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Future[DataFrame]:
        """Append ``df`` to the table, creating the table or adding new columns to its schema as needed."""
        table = self._pending(name)
        columns = dict(df.dtypes)
        folder = self.new_folder(name)
        for column, dtype in columns.items():
            if table.columns.get(column, dtype) != dtype:
                raise TypeError(
                    f"{name}.{column} is {table.columns[column]}, not {dtype}"
                )
        self._tables[name] = replace(table, columns=table.columns | columns)
        if name in PARTITIONING:
            df, partition_by = (
                df.withColumn(_PARTITION_COLUMN, _partition_id(name)),
                _PARTITION_COLUMN,
            )

        @inheritable_thread_target(self._spark)
        def write() -> DataFrame:
            options = FORMAT_OPTIONS[table.file_format]
            df.write.save(
                folder, table.file_format, partitionBy=partition_by, **options
            )
            return self._spark.read.load(
                folder, table.file_format, to_ddl(columns), **options
            ).drop(_PARTITION_COLUMN)

        self._writes.append((name, folder, future := self._pool.submit(write)))
        return future

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the committed rows matching the distinct keys in ``keys_df`` by rewriting their partitions."""
        committed = self.warehouse.table(name)
        table = self._pending(name)
        if committed is None or not (
            affected_partitions := _collect_partition_ids(name, keys_df)
        ):
            return
        if table.rewrites != committed.rewrites:
            raise ValueError(f"this transaction has already taken rows out of {name}")
        retained_folders = {
            folder: partition_id
            for folder, partition_id in committed.folders.items()
            if partition_id not in affected_partitions
        }
        replaced = (
            sorted(affected_partitions.union(committed.replaced))
            if committed.plain
            else ()
        )
        self._tables[name] = replace(
            table,
            folders=retained_folders,
            replaced=replaced,
            rewrites=committed.rewrites + 1,
        )
        self.append(
            name,
            join_lookup(
                committed.load(self._spark, affected_partitions),
                keys_df,
                keys_df.columns,
                "anti",
            ),
        )

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into the table on ``key_cols`` and return the written rows."""
        written_df = self.append(name, df).result()
        self.delete(name, written_df.select(*key_cols).distinct())
        return written_df

    def finish(self) -> Collection[Table]:
        """Wait for all writes and return the changed tables."""
        for name, folder, future in self._writes:
            future.result()
            new_folders = {folder: 0}
            if name in PARTITIONING:
                subfolders = Folder(self._spark, folder).names(f"{_PARTITION_COLUMN}=*")
                new_folders = {
                    f"{folder}/{subfolder}": int(subfolder.partition("=")[2])
                    for subfolder in subfolders
                }
            self._tables[name] = replace(
                self._tables[name], folders=self._tables[name].folders | new_folders
            )
        return self._tables.values()

    def _pending(self, name: str) -> Table:
        return self._tables.get(name) or self.warehouse.table(name) or Table(name, {})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a table from the warehouse in ``data_dir``."""
    return Warehouse(spark, data_dir).read_declared(name)


def open_output(spark: SparkSession, data_dir: str, out_dir: str | None) -> Warehouse:
    """Open the warehouse in ``out_dir`` (default: a new folder in shared storage) with ``data_dir`` as its source."""
    return Warehouse(spark, out_dir or new_run_folder(spark), data_dir)


def _partition_id(name: str) -> Column:
    """Return the partition id expression. Null keys and tables without a partition key use partition 0."""
    if name not in PARTITIONING:
        return lit(0)
    key, bits = PARTITIONING[name]
    return expr(f"coalesce(shiftright({key}, {bits}), 0)")


def _collect_partition_ids(name: str, keys_df: DataFrame) -> set[int]:
    return {
        partition_id
        for (partition_id,) in keys_df.select(_partition_id(name)).distinct().collect()
    }


def _partition_filter(name: str, partitions: Collection[int]) -> Column:
    """Build a filter for the given partitions, including key bounds for Parquet predicate pushdown."""
    if name not in PARTITIONING:
        return lit(True)
    key, bits = PARTITIONING[name]
    in_bounds = (
        col(key).between(min(partitions) << bits, (max(partitions) + 1 << bits) - 1)
        | col(key).isNull()
    )
    return in_bounds & _partition_id(name).isin(*partitions)
