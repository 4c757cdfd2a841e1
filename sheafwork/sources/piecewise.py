"""Snapshot-based tables that support atomic partition overwrites.

Each write puts its partitions in a new folder, then commits a small snapshot file that maps every
partition of the table to its folder. Readers always see a consistent snapshot, and committed data
is never modified or deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheafwork.sources.folders import Folder, OwnedFolder

# Published column names never contain a hyphen, so this name cannot collide.
_PARTITION_COLUMN = "piece-id"
_EMPTY_PARTITION = "no-rows"
_SNAPSHOT_FILE = "_contents.json"
_VERSION_FOLDER = re.compile(r"v\d{10}-[0-9a-f]{32}")


@dataclass(frozen=True)
class TableSnapshot:
    """A table version: its ``folder``, schema, partition-to-folder mapping and commit metadata."""

    folder: str
    schema: dict
    pieces: Mapping[str, str]
    notes: Mapping[str, Any]


class PartitionedTable:
    """A Parquet table whose partitions are listed in its latest committed snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> Iterator[TableSnapshot]:
        """Yield the committed snapshots, newest first."""
        folder = Folder(self.spark, self.path)
        for name in reversed(folder.names()):
            if _VERSION_FOLDER.fullmatch(name) and folder.has(
                f"{name}/{_SNAPSHOT_FILE}"
            ):
                yield TableSnapshot(
                    **json.loads(folder.read_text(f"{name}/{_SNAPSHOT_FILE}"))
                )

    def current(self) -> TableSnapshot | None:
        """Return the latest committed snapshot, or None if the table has never been written."""
        return next(self.versions(), None)

    def require(self) -> TableSnapshot:
        """Return the latest committed snapshot, raising ``FileNotFoundError`` if there is none."""
        if snapshot := self.current():
            return snapshot
        raise FileNotFoundError(f"no table has been written to {self.path}")

    def read(
        self,
        snapshot: TableSnapshot | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally pruned to the given partitions."""
        snapshot = snapshot or self.require()
        paths = [
            f"{self.path}/{relative_path}"
            for relative_path in _places(snapshot, partitions)
        ]
        return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            *paths
        )

    def location(self) -> str:
        """Return a glob that matches exactly the current snapshot's data, for SQL-only readers."""
        snapshot = self.require()
        return f"{self.path}/{{{','.join(_places(snapshot)) or f'{snapshot.folder}/{_EMPTY_PARTITION}'}}}"

    def write(
        self,
        df: DataFrame,
        partition_id: Column,
        metadata: Mapping[str, Any],
        retained_partitions: Mapping[str, str] | None = None,
    ) -> TableSnapshot:
        """Commit a snapshot of ``df`` plus ``retained_partitions``. A failed write leaves the table unchanged.

        Args:
            partition_id: Each row's partition ID, made of letters, digits, underscores and hyphens.
            metadata: JSON-serializable metadata to commit with the data.
            retained_partitions: Entries to carry over from an earlier snapshot's ``pieces``.
        """
        previous = self.current()
        folder = OwnedFolder(
            self.spark,
            self.path,
            f"v{int(previous.folder[1:11]) + 1 if previous else 0:010d}",
        )
        folder_name = folder.path.rpartition("/")[2]
        try:
            df.withColumn(_PARTITION_COLUMN, partition_id).write.parquet(
                folder.path, partitionBy=_PARTITION_COLUMN, compression="zstd"
            )
            written_partitions = [
                entry.partition("=")[2]
                for entry in folder.names()
                if entry.startswith(_PARTITION_COLUMN)
            ]
            snapshot = TableSnapshot(
                folder_name,
                df.schema.jsonValue(),
                {
                    **(retained_partitions or {}),
                    **dict.fromkeys(written_partitions, folder_name),
                },
                metadata,
            )
            if not snapshot.pieces:
                df.limit(0).write.parquet(f"{folder.path}/{_EMPTY_PARTITION}")
            folder.commit_text(_SNAPSHOT_FILE, json.dumps(vars(snapshot)))
        except Exception:
            folder.remove()
            raise
        return snapshot

    def superseded(self) -> list[str]:
        """Return the partition paths that are referenced only by older snapshots."""
        snapshot_paths = [set(_places(snapshot)) for snapshot in self.versions()]
        return sorted(
            f"{self.path}/{relative_path}"
            for relative_path in set()
            .union(*snapshot_paths[1:])
            .difference(*snapshot_paths[:1])
        )


def _places(
    snapshot: TableSnapshot, partitions: Iterable[str] | None = None
) -> list[str]:
    selected_partitions = (
        snapshot.pieces
        if partitions is None
        else snapshot.pieces.keys() & set(partitions)
    )
    return [
        f"{snapshot.pieces[partition]}/{_PARTITION_COLUMN}={partition}"
        for partition in sorted(selected_partitions)
    ]
