"""SparkSession setup and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.sources.folders import ManagedFolder

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load or streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders and call site capture for column expressions each add a round trip.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state can hold one row per billing code, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SCRATCH_FOLDER: ContextVar[ManagedFolder | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``DEFAULT_CONF``, overridden by ``conf``."""
    builder = SparkSession.builder.appName("cyclewatch").config(
        map=DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="cyclewatch-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/cyclewatch/{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``stage`` within the block, even if the block fails.

    DataFrames that depend on them must be written or collected inside the block. Job outputs are unaffected.
    """
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/cyclewatch")
    token = _SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCRATCH_FOLDER.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(summary: DataFrame) -> DataFrame:
    """Stage a summary of a large table as Parquet in the shared folder, so joins are planned on its actual size.

    Spark estimates an aggregate, checkpointed or not, to be as large as its input, and only corrects
    this after shuffling the other side of the join. File sizes are known at planning time, so Spark
    broadcasts files up to the broadcast threshold and shuffles both sides above it.
    """
    spark = summary.sparkSession
    scratch_folder = _SCRATCH_FOLDER.get()
    folder = (
        f"{scratch_folder.uri}/{uuid.uuid4().hex}"
        if scratch_folder
        else new_run_folder(spark)
    )
    summary.write.parquet(folder)
    return spark.read.schema(summary.schema).parquet(folder)
