"""Basic file operations for tables, on any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path without URI escaping, as Spark's catalog expects."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def total_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def delete(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def paged_child_names(self) -> Iterator[str]:
        """Yield entry names from a folder of any size, paginating on HDFS and object stores."""
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()

    def move_to(self, path: str) -> None:
        """Rename a staged file or folder to ``path``, which must not already exist."""
        target = self._new_path(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"Could not create {path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging_path = self._path.suffix(".draft")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(staging_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}")
