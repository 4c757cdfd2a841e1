"""Streaming jobs that track submitter activity from the catalog's change feed."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sheafwork.functions.files import has_manifest_name, total_bytes
from sheafwork.functions.times import to_microseconds, next_run_date, time_bucket
from sheafwork.operators.skew import lookup_join
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.streaming.job import StreamJob, batch_id_to_step
from sheafwork.streaming.keyed_table import KeyedTable

# Schedule of the nightly refresh.
REFRESH_ZONE = "America/New_York"
REFRESH_TIME = timedelta(hours=2)

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

# Grace period between a file's creation and a manifest upload to its folder.
MANIFEST_GRACE = timedelta(hours=24)


class NightlyActivity(StreamJob):
    """Count the changes due for each nightly refresh, and those that arrived too late for it."""

    feed = "catalog_changes"

    _KEY = ("refresh_date", "project_id")
    _COUNTS = {
        "change_count": "count(change_id)",
        "create_count": "count_if(change_type = 'create')",
        "update_count": "count_if(change_type = 'update')",
        "delete_count": "count_if(change_type = 'delete')",
        "entity_count": "count(entity_id)",
        "late_count": "count_if(late)",
    }

    @cached_property
    def counts(self) -> KeyedTable:
        """Change counts per refresh date and project."""
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"refresh_date date, project_id string, {count_fields}"
        return KeyedTable(self.spark, f"{self.target}/counts", schema, self._KEY)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        due_date, pickup_date = (
            next_run_date(ts_col, REFRESH_ZONE, REFRESH_TIME)
            for ts_col in ("changed_at", "received_at")
        )
        # Streaming aggregations don't support distinct counts. Emit one marker row for the change and
        # one for its entity, so that a single dropDuplicates deduplicates both.
        markers_df = stream_df.withColumns(
            {"refresh_date": due_date, "late": pickup_date > due_date}
        ).selectExpr(
            *self._KEY,
            "stack(2, change_id, NULL, change_type, late, NULL, entity_id, NULL, NULL)"
            " AS (change_id, entity_id, change_type, late)",
        )
        counts_df = (
            markers_df.dropDuplicates([*self._KEY, "change_id", "entity_id"])
            .groupBy(*self._KEY)
            .agg(*(F.expr(f"{sql} AS {name}") for name, sql in self._COUNTS.items()))
        )
        return _upsert_updates(counts_df, self.counts)

    def result(self) -> DataFrame:
        return self.counts.read()


class UploadSessions(StreamJob):
    """Sessionize each submitter's changes.

    The stream aggregates changes per user into tumbling windows (slots) as long as the session gap,
    so a window never spans two sessions. Sessions are built from these windows at read time, so a
    late change can merge two sessions, and each user has at most 48 rows per day.
    """

    feed = "catalog_changes"

    @cached_property
    def slots(self) -> KeyedTable:
        """Activity aggregates per user and time window."""
        schema = (
            "changed_by bigint, slot bigint, first_at timestamp, last_at timestamp, changes bigint, "
            "created bigint, bytes bigint, touched_manifest boolean"
        )
        return KeyedTable(
            self.spark, f"{self.target}/slots", schema, ["changed_by", "slot"]
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        is_create = F.col("change_type") == "create"
        slots_df = (
            stream_df.filter("changed_by IS NOT NULL")
            .dropDuplicates(["change_id"])
            .groupBy("changed_by", time_bucket("changed_at", SESSION_GAP).alias("slot"))
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("changes"),
                F.count_if(is_create).alias("created"),
                total_bytes(F.when(is_create, F.col("file_size"))).alias("bytes"),
                F.bool_or(has_manifest_name(self.settings)).alias("touched_manifest"),
            )
        )
        return _upsert_updates(slots_df, self.slots)

    def result(self) -> DataFrame:
        user_window = Window.partitionBy("changed_by").orderBy("slot")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(user_window)
        )
        return (
            self.slots.read()
            .withColumn("opens", gap_micros > to_microseconds(SESSION_GAP))
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("changed_by", "session")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                F.sum("changes").alias("change_count"),
                F.sum("created").alias("created_count"),
                F.sum("bytes").alias("created_bytes"),
                F.bool_or("touched_manifest").alias("touched_manifest"),
            )
            .drop("session")
        )


class FilesAwaitingManifest(StreamJob):
    """Track new files whose folder has had no manifest upload within the grace period.

    An alert is added when a file arrives and deleted as soon as a manifest within the grace period
    is seen, regardless of the order in which the two events are delivered.
    """

    feed = "catalog_changes"

    @cached_property
    def alerts(self) -> KeyedTable:
        """Files that are still awaiting a manifest."""
        schema = (
            "change_id bigint, entity_id string, parent_id string, changed_at timestamp"
        )
        return KeyedTable(
            self.spark, f"{self.target}/alerts", schema, ["change_id", "parent_id"]
        )

    @cached_property
    def manifest_times(self) -> KeyedTable:
        """Manifest upload timestamps per folder."""
        schema = "parent_id string, changed_at timestamp"
        key = ["parent_id", "changed_at"]
        return KeyedTable(self.spark, f"{self.target}/manifest_times", schema, key)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        files_df = stream_df.filter(
            "entity_type = 'file' AND change_type IN ('create', 'update')"
        ).select(
            "change_id",
            "entity_id",
            "parent_id",
            "changed_at",
            "change_type",
            has_manifest_name(self.settings).alias("is_manifest"),
        )
        return files_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        step = batch_id_to_step(batch_id)
        manifests_df = batch_df.filter("is_manifest AND parent_id IS NOT NULL").select(
            "parent_id", "changed_at"
        )
        self.manifest_times.upsert(step, manifests_df.distinct())

        folders_df = (
            batch_df.filter("parent_id IS NOT NULL").select("parent_id").distinct()
        )
        pending_df = lookup_join(
            self.alerts.read(step - 1), folders_df, "parent_id", "left_semi"
        )
        manifest_times_df = lookup_join(
            self.manifest_times.read(step), folders_df, "parent_id", "left_semi"
        )
        new_files_df = batch_df.filter(
            "NOT is_manifest AND change_type = 'create'"
        ).select(*pending_df.columns)
        flagged_df = flag_arrivals_with_manifest(
            pending_df.union(new_files_df).distinct(), manifest_times_df
        )
        self.alerts.upsert(step, flagged_df, F.col("answered"))


def flag_arrivals_with_manifest(
    files_df: DataFrame, manifests_df: DataFrame
) -> DataFrame:
    """Add ``answered``: whether a manifest follows the file in the same folder within the grace period.

    Timestamps are bucketed into windows of that length. Only the last manifest in a file's window and
    the first in the next matter, so each file joins to one row instead of every manifest in its folder.
    """
    slot = time_bucket("changed_at", MANIFEST_GRACE)
    manifest_bounds_df = (
        manifests_df.withColumn("own", slot)
        .selectExpr(
            "parent_id",
            "stack(2, own, changed_at, NULL, own - 1, NULL, changed_at) AS (slot, within, beyond)",
        )
        .groupBy("parent_id", "slot")
        .agg(
            F.max("within").alias("last_within"), F.min("beyond").alias("first_beyond")
        )
    )
    within_grace_period = f"""last_within >= changed_at
        OR unix_micros(first_beyond) - unix_micros(changed_at) <= {to_microseconds(MANIFEST_GRACE)}"""
    return lookup_join(
        files_df.withColumn("slot", slot), manifest_bounds_df, ["parent_id", "slot"]
    ).selectExpr(*files_df.columns, f"({within_grace_period}) IS TRUE AS answered")


def stream_nightly_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the change feed as a stream that counts changes per project and nightly refresh."""
    return NightlyActivity(spark, source, settings, target).replay()


def stream_upload_sessions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the change feed as a stream that builds sessions and flags whether each touched a manifest."""
    return UploadSessions(spark, source, settings, target).replay()


def stream_files_awaiting_manifest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the change feed as a stream that lists new files with no manifest upload within 24 hours."""
    return FilesAwaitingManifest(spark, source, settings, target).replay()


def _upsert_updates(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_step(batch_id_to_step(batch_id)):
            # This retried batch is already stored, but Spark only commits its state once it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id_to_step(batch_id), batch_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
