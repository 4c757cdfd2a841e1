"""Versioned tables that support atomic full overwrites.

``mode("overwrite")`` deletes existing data before writing, so a failed write loses the table.
Instead, each write goes to a new folder and is committed by Spark's ``_SUCCESS`` marker. Readers
always see a complete version, even on object stores, and earlier versions are never deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from sheafwork.sources.folders import Folder, OwnedFolder

_VERSION_FOLDER = re.compile(r"v(\d{10})-(\w*)-[0-9a-f]{32}")


class Version(NamedTuple):
    """A committed table version. The writer sets ``tag`` to identify it later."""

    number: int
    tag: str
    path: str


class VersionedTable:
    """A Parquet table that resolves to its latest committed version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        folder = Folder(self.spark, self.path)
        for name in reversed(folder.names()):
            match = _VERSION_FOLDER.fullmatch(name)
            if match and folder.has(f"{name}/_SUCCESS"):
                yield Version(int(match[1]), match[2], f"{self.path}/{name}")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if the table has never been written."""
        return next(self.versions(), None)

    def read(self, *versions: Version) -> DataFrame:
        """Read the given versions (the latest by default). Later writes don't affect the result."""
        selected_versions = versions or (self.current(),)
        if None in selected_versions:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return self._reader(reader).load(
            [version.path for version in selected_versions]
        )

    def replace(
        self, df: DataFrame, tag: str = "", version_number: int | None = None
    ) -> Version:
        """Replace the table's data and schema with ``df``. A failed write leaves the table unchanged."""
        if version_number is None:
            previous = self.current()
            version_number = previous.number + 1 if previous else 0
        folder = OwnedFolder(self.spark, self.path, f"v{version_number:010d}-{tag}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        try:
            self._writer(writer).save(
                folder.path, partitionBy=list(self._partition_by) or None
            )
        except Exception:
            folder.remove()
            raise
        return Version(version_number, tag, folder.path)

    def _reader(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("parquet")

    def _writer(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("parquet").option("compression", "zstd")


class CsvTable(VersionedTable):
    """A CSV table with headers that round-trips any string and distinguishes nulls from empty strings."""

    _DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

    # Multiline CSV files are not splittable (one task per file), so cap the rows per file.
    _ROWS_PER_FILE = 500_000

    def _reader(self, reader: DataFrameReader) -> DataFrameReader:
        # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs in the data.
        return reader.format("csv").options(
            **self._DIALECT,
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )

    def _writer(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("csv").options(
            **self._DIALECT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=self._ROWS_PER_FILE,
        )
