"""Read tables as streams and commit each micro-batch to a warehouse exactly once."""

import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cyclewatch.operators.frames import create_empty_df, union_by_name
from cyclewatch.session import scratch
from cyclewatch.sources.folders import Folder
from cyclewatch.sources.schemas import SCHEMAS, to_ddl
from cyclewatch.sources.warehouse import Table, Transaction, Warehouse
from cyclewatch.sources.workbook_reader import read_workbook_folder

# Approximate input size limit per micro-batch, so a large backlog is committed incrementally.
_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Stream:
    """A streaming job that consumes the tables in ``reads`` and updates the tables in ``writes``.

    ``prepare`` transforms one streaming DataFrame per input table into a single stream; ``store`` writes each batch.
    """

    name: str
    reads: Sequence[str]
    writes: Sequence[str]
    store: Callable[[Transaction, DataFrame], object]
    prepare: Callable[..., DataFrame] = lambda df: df

    def run(self, warehouse: Warehouse, poll_seconds: int | None = None) -> None:
        """Process all available input, then keep polling for more if ``poll_seconds`` is set."""
        self._catch_up(warehouse)
        while poll_seconds is not None:
            time.sleep(poll_seconds)
            warehouse.refresh()
            self._catch_up(warehouse)

    def _catch_up(self, warehouse: Warehouse) -> None:
        """Process and commit all pending micro-batches.

        The batch ID is committed atomically with its rows, which makes writes idempotent. If the job
        stops right after a commit and Spark replays that batch, it is not written again.

        A stream cannot retract rows. If another job has deleted rows from an input table, the stream
        truncates its output tables and reprocesses all input with a new checkpoint.
        """
        input_tables = [warehouse.require(name) for name in self.reads]
        checkpoint_name = f"{self.name}-{sum(table.rewrites for table in input_tables)}"
        counter_key = f"last_batch:{checkpoint_name}"
        if warehouse.counter(counter_key) is None:
            with warehouse.transaction() as txn:
                for stale_table in filter(None, map(warehouse.table, self.writes)):
                    txn.clear(stale_table.name, stale_table.columns)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.refresh()
            last_batch_id = warehouse.counter(counter_key)
            if last_batch_id is None or batch_id > last_batch_id:
                with scratch(warehouse.spark), warehouse.transaction() as txn:
                    self.store(txn, batch_df)
                    txn.counters[counter_key] = batch_id
            elif batch_id == last_batch_id:
                # A replayed batch must still be evaluated so Spark updates the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is older than its tables in {warehouse.root}"
                )

        stream_df = self.prepare(
            *(_read_stream(warehouse, table) for table in input_tables)
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{warehouse.root}/_checkpoints/{checkpoint_name}"
            )
            .trigger(availableNow=True)
            .foreachBatch(commit_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if warehouse.counter(counter_key) is None:
            commit_batch(create_empty_df(warehouse.spark, dict(stream_df.dtypes)), -1)


def read_workbook_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a folder for new xlsx files, and read them as rows of ``cycle_workbooks``."""
    return read_workbook_folder(_file_reader(spark), folder)


def _read_stream(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream a table's committed folders together with the plain Parquet table that external systems append to."""

    def read_parquet_stream(path: str) -> DataFrame:
        return (
            _file_reader(warehouse.spark)
            .schema(to_ddl(SCHEMAS[table.name]))
            .parquet(path)
        )

    # A checkpoint requires a fixed number of sources, so use a placeholder path until a folder is committed.
    sources = [
        read_parquet_stream(
            _paths_to_glob(
                list(table.folders) or [f"{warehouse.root}/{table.name}/none"]
            )
        )
    ]
    if table.plain:
        # The streaming file source treats a path as a directory, so a single file must be passed as a glob.
        is_file = Folder(warehouse.spark, table.plain).is_file("")
        sources.append(
            table.without_replaced(
                read_parquet_stream(
                    _paths_to_glob([table.plain]) if is_file else table.plain
                )
            )
        )
    return union_by_name(sources)


def _file_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that includes old files; by default Spark skips those a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=_BATCH_BYTES, maxFileAge="36500d"
    )


def _paths_to_glob(paths: list[str]) -> str:
    """Build a glob pattern that matches exactly the given paths."""
    common_dir = os.path.commonprefix(paths).rpartition("/")[0]
    return f"{common_dir}/{{{','.join(path[len(common_dir) + 1 :] for path in paths)}}}"
