"""Streaming jobs that ingest and validate manifest uploads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sheafwork.operators.conform import conform_with_rejections, with_rendered_cells
from sheafwork.operators.discovery import deduplicate_uploads, get_latest_uploads
from sheafwork.operators.validation import unknown_headers, select_validation_results
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize
from sheafwork.streaming.job import StreamJob, batch_id_to_step
from sheafwork.streaming.keyed_table import KeyedTable


class ManifestIngest(StreamJob):
    """Maintain the conformed rows of each chosen manifest at the highest version seen so far.

    A rejected version is stored as a single row with a null ``row_idx``. It supersedes the rows of
    lower versions and prevents a late-arriving lower version from restoring them.
    """

    feed = "manifest_files"

    @cached_property
    def rows(self) -> KeyedTable:
        """The conformed rows, upserted by manifest."""
        schema = (
            "manifest_id string, row_idx bigint, component string, center string, "
            "manifest_version bigint, entity_id string, id string, cell_names array<string>, "
            "cell_values array<string>, status string"
        )
        return KeyedTable(
            self.spark,
            f"{self.target}/rows",
            schema,
            ["manifest_id"],
            "manifest_version",
        )

    @cached_property
    def _chosen(self) -> DataFrame:
        return materialize(self.run.chosen.select("manifest_id", "center"))

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        chosen_manifests_df = self._chosen

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            uploads_df = get_latest_uploads(batch_df).join(
                chosen_manifests_df, "manifest_id"
            )
            self.rows.upsert(
                batch_id_to_step(batch_id),
                conform_with_rejections(self.run.judge(uploads_df)),
            )

        return stream_df.writeStream.foreachBatch(ingest_batch)

    def result(self) -> DataFrame:
        return with_rendered_cells(
            self.rows.read().filter("status = 'ok'").drop("status")
        )


class UploadValidation(StreamJob):
    """Record one validation result per upload on arrival, and quarantine the CSV text of rejected uploads.

    Valid and quarantined records are two partitions of one file sink, so they are committed atomically.
    """

    feed = "manifest_files"

    _SCHEMA = (
        "manifest_id string, version_number bigint, uploaded_at timestamp, uploaded_by bigint, "
        "status string, component string, record_count bigint, unknown_headers bigint, "
        "csv_text string, quarantined boolean"
    )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        results_df = select_validation_results(
            self.run.judge(stream_df).withColumn("unknown", unknown_headers()),
            "manifest_id",
            "version_number",
            "uploaded_at",
            "uploaded_by",
            "IF(status = 'ok', bigint(size(unknown)), NULL) AS unknown_headers",
            "IF(status = 'ok', NULL, csv_text) AS csv_text",
            "status <> 'ok' AS quarantined",
        )
        # Deduplicate after validation so that CSV text is shuffled only for rejected uploads.
        writer = (
            deduplicate_uploads(results_df)
            .writeStream.format("parquet")
            .partitionBy("quarantined")
        )
        return writer.option("path", f"{self.target}/verdicts")

    def result(self) -> DataFrame:
        return self._stored().drop("csv_text", "quarantined")

    def quarantine(self) -> DataFrame:
        """Return the rejected uploads with their CSV text and the rejection reason in ``status``."""
        rejected_df = self._stored().filter("quarantined")
        return rejected_df.select(
            "manifest_id", "version_number", "uploaded_by", "status", "csv_text"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.target}/verdicts")


def stream_manifest_ingest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the uploads as a stream that replaces a manifest's rows whenever a higher version arrives."""
    return ManifestIngest(spark, source, settings, target).replay()


def stream_upload_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Replay the uploads as a stream that validates each on arrival and quarantines invalid ones."""
    return UploadValidation(spark, source, settings, target).replay()
