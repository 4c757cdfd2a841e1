"""Output storage for a refresh: a folder with one table per component, plus supporting tables.

Manifests are hashed into buckets, and rows are partitioned by component and bucket. An
incremental update rewrites only the partitions that changed.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.concurrency import map_concurrently
from sheafwork.functions.text import fingerprint, sql_text
from sheafwork.operators.lanes import get_lane_columns
from sheafwork.sources.folders import Folder
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.piecewise import TableSnapshot, PartitionedTable
from sheafwork.sources.scratch import create_scratch_folder
from sheafwork.sources.tables import VersionedTable

COMBINED_COLUMNS = (
    "component",
    "center",
    "manifest_id",
    "manifest_version",
    "entity_id",
    "id",
    "cell_values",
    "file_size",
    "md5",
    "cloud_storage_path",
    "data_release",
    "cds_release",
    "release_kind",
    "release_id",
    "status",
    "stated_component",
)
_DICTIONARY_SCHEMA = (
    "component string, position int, attribute string, column_name string, data_type string, "
    "description string, description_source string"
)
_REPORT_SCHEMA = "kind string, center string, component string, subject string"
_OUTCOME_SCHEMA = "component string, outcome string, detail string"
_FETCH_SCHEMA = (
    "manifest_id string, center string, manifest_version bigint, status string, component string, "
    "fetched_bytes bigint"
)


@dataclass(frozen=True)
class TableLoad:
    """A pending write to a component table: new ``rows``, existing buckets to ``keep``, and version ``notes``."""

    rows: DataFrame
    notes: Mapping[str, Any]
    buckets: int = 1
    keep: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """The tables stored under one root folder.

    Args:
        database: A Spark database in which each published table is registered as a persistent view.
            Once a view is registered, all later jobs keep it up to date, even if this is not set.

    Attributes:
        combined: The published rows of all components, from which the component tables are derived.
            A rejected manifest has one row with a null component, so this table also records
            which version of each chosen manifest was read, and its ``status``.
        dictionary: The data dictionary: columns, types and descriptions of every current table.
        report: What the last refresh accepted, rejected and found undocumented.
        outcomes: The last job's outcome for each table, with the reason for any rejection or failure.
        fetches: What the last refresh from storage fetched, and the status of each chosen manifest.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self.combined = PartitionedTable(spark, f"{root}/combined")
        self.dictionary = VersionedTable(
            spark, f"{root}/dictionary", _DICTIONARY_SCHEMA
        )
        self.report = VersionedTable(spark, f"{root}/run_report", _REPORT_SCHEMA)
        self.outcomes = VersionedTable(spark, f"{root}/outcomes", _OUTCOME_SCHEMA)
        self.fetches = VersionedTable(spark, f"{root}/fetches", _FETCH_SCHEMA)
        self._names = VersionedTable(
            spark, f"{root}/names", "component string, database string, name string"
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or create an empty one for the lifetime of the application."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"))

    def tables_in_force(self) -> dict[str, TableSnapshot]:
        """Return the current snapshot of each component table."""
        names = sorted(
            map(component_of, Folder(self.spark, f"{self.root}/tables").names())
        )
        return {
            name: snapshot for name in names if (snapshot := self.table(name).current())
        }

    def components(self) -> list[str]:
        """List the components that have a table."""
        return list(self.tables_in_force())

    def table(self, component: str) -> PartitionedTable:
        """Return a component's table, whether or not it has been written yet."""
        return PartitionedTable(
            self.spark, f"{self.root}/tables/{to_storage_name(component)}"
        )

    def read_tables(
        self, components: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the current tables of the given components (default: all), using their stored schemas."""
        names = self.components() if components is None else components
        futures = map_concurrently(
            self.spark, lambda name: self.table(name).read(), names
        )
        return {component: future.result() for component, future in futures.items()}

    def read_provenance(self) -> DataFrame:
        """Read ``component``, ``Center``, ``Manifest_Id`` and ``Manifest_Version`` for the rows of all tables."""
        provenance_dfs = [
            table.selectExpr(
                "Center",
                "Manifest_Id",
                "Manifest_Version",
                f"{sql_text(component)} AS component",
            )
            for component, table in self.read_tables().items()
        ]
        schema = "Center string, Manifest_Id string, Manifest_Version bigint, component string"
        return union_all(self.spark, provenance_dfs, schema)

    def store_combined(
        self, df: DataFrame, rules: str = "", num_buckets: int = 1
    ) -> TableSnapshot:
        """Overwrite the combined table, recording the ``rules`` that determined its cell layout."""
        return self.combined.write(
            repartition_by_bucket(df, num_buckets),
            partition_name(num_buckets),
            {"rules": rules, "buckets": num_buckets},
        )

    def rewrite_combined(
        self,
        df: DataFrame,
        partitions: Collection[str],
        bucketed_dfs: Sequence[DataFrame] = (),
    ) -> TableSnapshot:
        """Overwrite the given partitions of the combined table with ``df``, leaving all other files in place.

        Args:
            bucketed_dfs: Additional rows read from single-bucket files. They are written without a shuffle.
        """
        snapshot = self.combined.require()
        retained = {
            partition: folder
            for partition, folder in snapshot.pieces.items()
            if partition not in partitions
        }
        num_buckets = snapshot.notes["buckets"]
        df = reduce(
            DataFrame.union,
            (part.select(*COMBINED_COLUMNS) for part in bucketed_dfs),
            repartition_by_bucket(df, num_buckets),
        )
        return self.combined.write(
            df, partition_name(num_buckets), snapshot.notes, retained
        )

    def store_tables(
        self, loads: Mapping[str, TableLoad], max_workers: int
    ) -> dict[str, BaseException]:
        """Write tables concurrently, updating each one's views as it completes. Return any errors by component."""
        registered_views = self._recorded_names()

        def write_table(component: str) -> None:
            load = loads[component]
            self.table(component).write(
                load.rows, _bucket("Manifest_Id", load.buckets), load.notes, load.keep
            )
            for view in registered_views:
                if view[0] == component:
                    self._point(*view)

        futures = map_concurrently(self.spark, write_table, loads, max_workers)
        if self.database:
            self.register_views(self.database)
        return {
            component: future.exception()
            for component, future in futures.items()
            if future.exception()
        }

    def view_names(self, database: str) -> dict[str, str]:
        """Return the view names registered in a database, keyed by component."""
        return {
            component: name
            for component, view_db, name in self._recorded_names()
            if view_db == database
        }

    def register_views(self, database: str) -> dict[str, str]:
        """Register every table as a persistent view in a database, and return the view names by component.

        Views use the sanitized component name. On a collision, the component with the most rows gets
        that name and the others fall back to their storage names. A view name is never reassigned.
        """
        views = self.view_names(database)
        unregistered = [
            component for component in self.components() if component not in views
        ]
        if unregistered:
            row_counts = dict(
                self.read_provenance().groupBy("component").count().collect()
            )
            for component in sorted(
                unregistered, key=lambda name: -row_counts.get(name, 0)
            ):
                name = re.sub("[^A-Za-z0-9]+", "_", component).lower()
                views[component] = (
                    to_storage_name(component).lower()
                    if name in views.values()
                    else name
                )
            registry = self._recorded_names() + [
                (component, database, views[component]) for component in unregistered
            ]
            self._names.replace(
                create_literal_table(self.spark, registry, self._names.schema)
            )
        for future in map_concurrently(
            self.spark, lambda name: self._point(name, database, views[name]), views
        ).values():
            future.result()
        return views

    def superseded_versions(self) -> list[str]:
        """List folders that new readers no longer use, so a storage retention policy can expire them."""
        metadata_tables = (
            self.dictionary,
            self.report,
            self.outcomes,
            self.fetches,
            self._names,
        )
        folders = [
            version.path
            for table in metadata_tables
            for version in list(table.versions())[1:]
        ]
        return sum(
            (
                table.superseded()
                for table in (self.combined, *map(self.table, self.components()))
            ),
            folders,
        )

    def _recorded_names(self) -> list[tuple[str, str, str]]:
        return (
            list(map(tuple, self._names.read().collect()))
            if self._names.current()
            else []
        )

    def _point(self, component: str, database: str, name: str) -> None:
        location = self.table(component).location().replace("`", "``")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{location}`"
        )


def buckets_for(num_manifests: int) -> int:
    """Scale the bucket count with the square root of the manifest count, to balance bucket count and size."""
    return math.isqrt(num_manifests) // 64 + 1


def partition_name(num_buckets: int) -> Column:
    """Build a combined row's partition name (``piece``), encoded to be safe on any file system."""
    return F.concat_ws(
        "-", F.expr("hex(coalesce(component, ''))"), _bucket("manifest_id", num_buckets)
    ).alias("piece")


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition combined rows so each task writes to few buckets. Input with lane columns needs no shuffle."""
    if get_lane_columns(df):
        return df.select(*COMBINED_COLUMNS)
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return (
        df.select(*COMBINED_COLUMNS, partition_name(num_buckets))
        .hint("rebalance", "piece")
        .drop("piece")
    )


def get_partitions_by_component(combined: TableSnapshot) -> dict[str, dict[str, str]]:
    """Map each component in the combined table to its partition names, keyed by bucket."""
    partitions: dict[str, dict[str, str]] = {}
    for partition in combined.pieces:
        component, _, bucket = partition.partition("-")
        if component:
            partitions.setdefault(bytes.fromhex(component).decode(), {})[
                bucket
            ] = partition
    return partitions


def combined_row_digest() -> Column:
    """Compute a fingerprint over all columns of a combined row."""
    return fingerprint(
        *COMBINED_COLUMNS, F.expr("transform(cell_values, value -> value IS NULL)")
    )


def to_storage_name(component: str) -> str:
    """Encode a component as a name of letters, digits and underscores that is unique even ignoring case."""
    escaped = re.sub("[^A-Za-z0-9]", lambda match: f"_{ord(match[0]):x}_", component)
    return f"{escaped}_{zlib.crc32(component.encode()):08x}"


def component_of(name: str) -> str:
    """Decode a name produced by :func:`to_storage_name` back to its component."""
    return re.sub(
        "_([0-9a-f]{1,5})_",
        lambda match: chr(int(match[1], 16)),
        name.rpartition("_")[0],
    )


def union_all(spark: SparkSession, dfs: list[DataFrame], schema: str) -> DataFrame:
    """Union DataFrames that share ``schema``, or return an empty DataFrame if there are none."""
    return (
        reduce(DataFrame.union, dfs) if dfs else create_literal_table(spark, [], schema)
    )


def _bucket(manifest_id_col: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(manifest_id_col), num_buckets).cast("string")
