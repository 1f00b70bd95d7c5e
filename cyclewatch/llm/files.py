"""Read and write whole files from Spark tasks, on any file system that PyArrow supports.

Writers return one manifest row per file, and Spark commits those rows as a table. Readers use
that manifest, so they never see orphaned files from failed task attempts.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.sources.folders import Folder

_MANIFEST_PATH = "_manifest/files"


def resolve_new_output_uri(spark: SparkSession, output_dir: str) -> str:
    """Return the full URI of an output directory; raise if it already contains committed output."""
    output = Folder(spark, output_dir)
    if output.exists(f"{_MANIFEST_PATH}/_SUCCESS"):
        raise FileExistsError(f"{output.uri} has been written already")
    return output.uri


def commit_manifest(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Run the tasks that write the files, then commit and return their manifest."""
    manifest.write.parquet(f"{output_dir}/{_MANIFEST_PATH}", mode="append")
    return read_manifest(manifest.sparkSession, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest, one row per output file; ``file`` is the name relative to ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/{_MANIFEST_PATH}")


def repartition_manifest(manifest: DataFrame, files_per_task: int) -> DataFrame:
    """Repartition a manifest by file count; Spark would otherwise size tasks by the manifest's own small size."""
    n_files = manifest.count()
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(
        max(1, min(n_files, parallelism), n_files // files_per_task)
    )


def make_unique_filename(prefix: str, file_index: int, extension: str) -> str:
    """Return a name for a task's n-th file. Names are unique per attempt, so files are never overwritten."""
    return f"{prefix}-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:8]}.{extension}"


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and move it to ``uri`` once the write completes."""
    fs, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def opening(uri: str) -> pa.NativeFile:
    """Open a file for reading, transparently decompressing ``.gz`` files."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_stream(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
