"""Reports on data release inventory, growth and readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafwork.functions.files import total_bytes
from sheafwork.operators.catalog import classify_catalog_entities, select_file_metadata
from sheafwork.operators.enrich import referenced_entity_id
from sheafwork.plans.consolidation import Consolidation
from sheafwork.quality.records import find_conflicts, materialize_file_records
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source

_MD5_PATTERN = r"\A[0-9A-Fa-f]{32}\z"


def release_inventory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up released file counts and bytes by release, center and component, with three subtotal levels.

    Files are deduplicated within each group, so a subtotal can be less than the sum of its subgroups.
    """
    run = Consolidation(spark, source, settings)
    group_cols = ["data_release", "center", "component"]
    file_cols = ["entity_id", "file_size"]
    return (
        run.file_records.select("entity_id", "center", "component")
        .distinct()
        .join(_get_named_releases(run.releases), "entity_id")
        .join(run.live_files.select(*file_cols), "entity_id", "left")
        .groupingSets(
            [file_cols + group_cols[:depth] for depth in range(len(group_cols) + 1)],
            *file_cols,
            *group_cols,
        )
        .agg(F.bit_count(F.grouping_id()).cast("bigint").alias("group_level"))
        .groupBy("group_level", *group_cols)
        .agg(
            F.count("*").alias("file_count"),
            total_bytes().alias("total_bytes"),
            F.count_if(F.isnull("file_size")).alias("unsized_files"),
        )
    )


def release_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the entities and bytes first made public in each release, with running totals."""
    run = Consolidation(spark, source, settings)
    entity_releases = _get_named_releases(run.inputs["released_entities"])
    entity_counts = entity_releases.groupBy("data_release").agg(
        F.count("*").alias("entity_count")
    )
    new_entity_totals = (
        entity_releases.groupBy("entity_id")
        .agg(F.min("data_release").alias("data_release"))
        .join(run.live_files.select("entity_id", "file_size"), "entity_id", "left")
        .groupBy("data_release")
        .agg(F.count("*").alias("new_entities"), total_bytes().alias("new_bytes"))
    )
    # An unpartitioned window is safe here because there is only one row per release.
    cumulative_window = Window.orderBy("data_release")
    return (
        entity_counts.join(new_entity_totals, "data_release", "left")
        .fillna(0)
        .withColumns(
            {
                "total_entities": F.sum("new_entities").over(cumulative_window),
                "total_bytes": F.sum("new_bytes").over(cumulative_window),
            }
        )
    )


def released_without_metadata(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return released entities that have no record in any published table, with the likely reason."""
    run = Consolidation(spark, source, settings)
    annotated_ids = run.conformed.select(
        referenced_entity_id(settings).alias("entity_id")
    ).distinct()
    return (
        run.inputs["released_entities"]
        .filter("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(F.min("data_release").alias("first_release"))
        .join(annotated_ids, "entity_id", "left_anti")
        .join(
            classify_catalog_entities(
                run.inputs["file_catalog"], settings, "project_id"
            ),
            "entity_id",
            "left",
        )
        .join(run.approved_projects, "project_id", "left")
        .selectExpr(
            "entity_id",
            "first_release",
            "IF(standing = 'live', 'no_record', coalesce(standing, 'not_in_catalog')) AS reason",
            "IF(standing = 'live', center, NULL) AS center",
        )
    )


def release_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each annotated but unreleased file with the first release check it fails, if any."""
    run = Consolidation(spark, source, settings)
    records = materialize_file_records(run)
    manifest_counts = records.groupBy("entity_id").agg(
        F.count_distinct("manifest_id").alias("manifest_count")
    )
    conflicting_ids = (
        find_conflicts(records)
        .selectExpr("entity_id", "true AS conflicting")
        .distinct()
    )
    readiness_status = (
        F.when(F.isnull("cloud_storage_path"), "no_location")
        .when(F.expr("coalesce(file_size, 0) <= 0"), "no_size")
        .when(F.isnull("md5") | ~F.col("md5").rlike(_MD5_PATTERN), "bad_checksum")
        .when(F.col("conflicting"), "conflicting")
        .otherwise("ready")
    )
    return (
        select_file_metadata(run.located_files, "center")
        .join(run.released_ids, "entity_id", "left_anti")
        .join(manifest_counts, "entity_id")
        .join(conflicting_ids, "entity_id", "left")
        .select(
            "entity_id",
            "center",
            "file_size",
            "manifest_count",
            readiness_status.alias("verdict"),
        )
    )


def _get_named_releases(releases: DataFrame) -> DataFrame:
    return releases.select("entity_id", "data_release").dropna().distinct()
