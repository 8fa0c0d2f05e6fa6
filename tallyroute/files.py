"""Helpers for small metadata files on any Hadoop-compatible file system (HDFS, object stores, local)."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching names in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def discard(self) -> None:
        """Delete the directory recursively. Only use on directories created by this run."""
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits. Only use on directories created by this run."""
        self._system.deleteOnExit(self._path)
