"""Folder operations on Hadoop-compatible file systems, using Spark's credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Read-only access to a path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._file_system.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small text file under the folder."""
        stream = self._file_system.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every node."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()


class OwnedFolder(Folder):
    """A uniquely named folder that this instance owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def commit_text(self, name: str, text: str) -> None:
        """Write a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._location.suffix(f"/.{name}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._location.suffix(f"/{name}")):
            raise OSError(f"could not commit {self.path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
