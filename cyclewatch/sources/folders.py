"""File operations not covered by the DataFrame API, for any file system Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._fs.isFile(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, sorted by path."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match without fetching the others, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another job has written {self.uri}/{name}; run this one again"
            )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


class ManagedFolder(Folder):
    """A new, randomly named folder under ``parent``. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._hadoop_path(self.uri), True)
