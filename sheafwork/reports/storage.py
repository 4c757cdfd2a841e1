"""Reports on storage usage and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.files import storage_scheme, total_bytes
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source


def storage_footprint(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate total and released file counts and bytes by center, storage scheme and bucket."""
    run = Consolidation(spark, source, settings)
    return (
        run.located_files.join(run.released_ids, "entity_id", "left")
        .groupBy(
            "center",
            storage_scheme(F.col("handle_type")).alias("scheme"),
            "file_bucket",
        )
        .agg(
            F.count("*").alias("file_count"),
            total_bytes().alias("total_bytes"),
            F.max("file_size").alias("largest_bytes"),
            F.count("released").alias("released_files"),
            total_bytes(F.expr("IF(released, file_size, 0)")).alias("released_bytes"),
        )
    )


def duplicate_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate files by checksum and size, reporting each group's oldest copy and redundant bytes."""
    run = Consolidation(spark, source, settings)
    return (
        run.live_files.filter("file_md5 IS NOT NULL AND file_size > 0")
        .groupBy(F.lower("file_md5").alias("md5"), "file_size")
        .agg(
            F.expr("count(*) AS copy_count"),
            F.expr("count(DISTINCT project_id) AS project_count"),
            F.expr(
                "min(struct(created_on IS NULL, created_on, entity_id)).entity_id AS original_id"
            ),
        )
        .filter("copy_count > 1")
        .withColumn("spare_bytes", F.expr("file_size * (copy_count - 1)"))
    )
