"""Streaming jobs that incrementally maintain catalog views from a snapshot and the change feed."""

from __future__ import annotations

import math
from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sheafwork.operators.catalog import filter_catalog
from sheafwork.operators.discovery import find_manifests, select_manifests
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.streaming.job import StreamJob, batch_id_to_step
from sheafwork.streaming.keyed_table import KeyedTable

# Fields of the entity state struct. Structs compare field by field, so the max is the current state:
# the latest timestamp wins, with ties going to the snapshot and then to the highest change id.
_STATE_FIELD_TYPES = {
    "modified_on": "timestamp",
    "in_snapshot": "boolean",
    "change_id": "bigint",
    "entity_type": "string",
    "entity_name": "string",
    "project_id": "string",
    "parent_id": "string",
    "file_size": "bigint",
    "file_bucket": "string",
}


class CatalogView(StreamJob):
    """Base class for jobs that incrementally update a view from each batch's entity state transitions.

    The snapshot is loaded once into the bucketed ``transitions`` table, and each batch reads only the
    buckets that contain its entities. A deleted entity is kept as a tombstone with a null type, so an
    older change cannot restore it.
    """

    feed = "catalog_changes"

    view: KeyedTable

    @cached_property
    def transitions(self) -> KeyedTable:
        """The latest state transition of each entity, from ``before`` to ``after``."""
        state_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _STATE_FIELD_TYPES.items())}>"
        schema = f"entity_id string, before {state_type}, after {state_type}"
        return KeyedTable(
            self.spark, f"{self.target}/transitions", schema, ["entity_id"]
        )

    @abstractmethod
    def start_view(self) -> None:
        """Initialize the view from the snapshot and store it as step 0."""

    @abstractmethod
    def update_view(self, step: int, changelog_df: DataFrame) -> None:
        """Update the view from the catalog rows that a batch retracted (``sign`` -1) or added (+1)."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self.view.has_step(0):
            snapshot_df = _select_entity_states(
                self.run.inputs["file_catalog"],
                in_snapshot="true",
                change_id="bigint(NULL)",
            )
            initial_df = snapshot_df.selectExpr(
                "entity_id", "state AS before", "state AS after"
            )
            self.transitions.replace(0, initial_df, self.buckets_for(initial_df))
            self.start_view()
        return stream_df.writeStream.foreachBatch(self._apply)

    def buckets_for(self, df: DataFrame) -> int:
        """Return the configured bucket count, or scale it with sqrt(row count) to balance bucket count and size."""
        return self.settings.buckets or math.isqrt(df.count()) // 32 + 1

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        step = batch_id_to_step(batch_id)
        self.transitions.upsert(step, self._moves(batch_df, step))
        changelog_df = self.transitions.written_in(step).selectExpr(
            "entity_id", "stack(2, -1L, before, 1L, after) AS (sign, state)"
        )
        self.update_view(step, changelog_df.select("entity_id", "sign", "state.*"))

    def _moves(self, batch_df: DataFrame, step: int) -> DataFrame:
        incoming_df = _select_entity_states(
            batch_df,
            modified_on="changed_at",
            in_snapshot="false",
            entity_type="IF(change_type = 'delete', NULL, entity_type)",
        )
        existing_df = self.transitions.look_up(batch_df, step - 1).selectExpr(
            "entity_id", "after AS state"
        )
        return (
            existing_df.withColumn("is_known", F.lit(True))
            .union(incoming_df.withColumn("is_known", F.lit(False)))
            .groupBy("entity_id")
            .agg(
                F.expr("max(state) FILTER (WHERE is_known) AS before"),
                F.expr("max(state) AS after"),
            )
            .filter("before IS DISTINCT FROM after")
        )


class FolderManifests(CatalogView):
    """Maintain each folder's selected manifest, recomputing the selection only for changed folders."""

    @cached_property
    def view(self) -> KeyedTable:
        """The selected manifest of every folder that has one."""
        schema = (
            "parent_id string, manifest_id string, project_id string, modified_on timestamp, "
            "candidate_count bigint"
        )
        return KeyedTable(self.spark, f"{self.target}/selected", schema, ["parent_id"])

    @cached_property
    def candidates(self) -> KeyedTable:
        """Candidate manifests, bucketed by folder."""
        schema = "parent_id string, manifest_id string, project_id string, modified_on timestamp"
        return KeyedTable(
            self.spark,
            f"{self.target}/candidates",
            schema,
            ["parent_id", "manifest_id"],
        )

    def start_view(self) -> None:
        self.candidates.replace(
            0, self.run.candidates, self.buckets_for(self.run.candidates)
        )
        self.view.replace(0, self.run.selected)

    def update_view(self, step: int, changelog_df: DataFrame) -> None:
        before_df, after_df = (
            find_manifests(changelog_df.filter(f"sign = {sign}"), self.settings)
            for sign in (-1, 1)
        )
        deleted_df = before_df.join(
            after_df, ["parent_id", "manifest_id"], "left_anti"
        ).withColumn("gone", F.lit(True))
        self.candidates.upsert(
            step,
            after_df.unionByName(deleted_df, allowMissingColumns=True),
            F.isnotnull("gone"),
        )

        folders_df = (
            find_manifests(changelog_df, self.settings).select("parent_id").distinct()
        )
        selected_df = select_manifests(
            self.candidates.look_up(folders_df, step), self.settings.selection_policy
        )
        self.view.upsert(
            step,
            folders_df.join(selected_df, "parent_id", "left"),
            F.isnull("manifest_id"),
        )

    def result(self) -> DataFrame:
        snapshot_df = self.run.selected.selectExpr(
            "parent_id", "manifest_id AS snapshot_manifest_id"
        )
        return self.view.read().join(snapshot_df, "parent_id", "left")


class StorageTotals(CatalogView):
    """Maintain file and byte totals per project and storage bucket, retracting superseded values."""

    _KEY = ("project_id", "file_bucket")
    _TOTALS = ("file_count", "total_bytes", "unsized_files")

    @cached_property
    def view(self) -> KeyedTable:
        """Totals for each project and storage bucket with at least one live file."""
        schema = (
            "project_id string, file_bucket string, file_count bigint, total_bytes bigint, "
            "unsized_files bigint"
        )
        return KeyedTable(self.spark, f"{self.target}/totals", schema, self._KEY)

    def start_view(self) -> None:
        self.view.replace(
            0,
            self._add_up(
                self._shares(
                    self.run.inputs["file_catalog"].selectExpr("*", "1L AS sign")
                )
            ),
        )

    def update_view(self, step: int, changelog_df: DataFrame) -> None:
        self.view.replace(
            step,
            self._add_up(self.view.read(step - 1).union(self._shares(changelog_df))),
        )

    def result(self) -> DataFrame:
        return self.view.read()

    def _shares(self, changelog_df: DataFrame) -> DataFrame:
        return filter_catalog(changelog_df, self.settings).selectExpr(
            *self._KEY,
            "sign AS file_count",
            "sign * coalesce(file_size, 0) AS total_bytes",
            "IF(file_size IS NULL, sign, 0) AS unsized_files",
        )

    def _add_up(self, partial_totals_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._TOTALS]
        return (
            partial_totals_df.groupBy(*self._KEY)
            .agg(*sum_exprs)
            .filter("file_count > 0")
        )


def stream_folder_manifests(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the change feed as a stream that maintains each folder's selected manifest."""
    return FolderManifests(spark, source, settings, target).replay()


def stream_storage_totals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the change feed as a stream that maintains file and byte totals per project and storage bucket."""
    return StorageTotals(spark, source, settings, target).replay()


def _select_entity_states(df: DataFrame, **field_exprs: str) -> DataFrame:
    fields = ", ".join(
        f"{field_exprs.get(name, name)} AS {name}" for name in _STATE_FIELD_TYPES
    )
    return df.selectExpr("entity_id", f"struct({fields}) AS state")
