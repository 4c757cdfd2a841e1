"""Data quality checks that reconcile file records with the file catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell
from sheafwork.functions.components import is_file_based
from sheafwork.functions.files import total_bytes
from sheafwork.operators.catalog import classify_catalog_entities
from sheafwork.operators.conform import conform_records
from sheafwork.operators.parsing import column_values
from sheafwork.operators.skew import lookup_join
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source


def orphan_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return file records that cannot be enriched with a size, checksum or storage path, with the reason."""
    run = Consolidation(spark, source, settings)
    entity_statuses = classify_catalog_entities(run.inputs["file_catalog"], settings)
    return (
        lookup_join(run.file_records, entity_statuses, "entity_id")
        .filter("standing IS DISTINCT FROM 'live'")
        .selectExpr(
            "manifest_id",
            "row_idx",
            "component",
            "center",
            "entity_id",
            "IF(entity_id IS NULL, 'no_id', coalesce(standing, 'not_in_catalog')) AS reason",
        )
    )


def relink_by_filename(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match orphaned records by filename in their manifest's folder, proposing an ID if the match is unique."""
    run = Consolidation(spark, source, settings)
    records = conform_records(
        run.accepted.filter(is_file_based(settings)), "parent_id"
    ).select(
        "manifest_id",
        "row_idx",
        "parent_id",
        "entity_id",
        F.substring_index(cell("Filename"), "/", -1).alias("base_name"),
    )
    orphans = lookup_join(
        records, run.live_files.select("entity_id"), "entity_id", "left_anti"
    )
    filename_lookup = run.live_files.groupBy(
        F.col("entity_name").alias("base_name"), "parent_id"
    ).agg(F.count("*").alias("matches"), F.min("entity_id").alias("match"))
    return lookup_join(
        orphans.filter("base_name IS NOT NULL"),
        filename_lookup,
        ["base_name", "parent_id"],
    ).selectExpr(
        "manifest_id",
        "row_idx",
        "base_name",
        "coalesce(matches, 0) AS match_count",
        "IF(matches = 1, match, NULL) AS proposed_entity_id",
    )


def unannotated_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize data files that have no published record, by center and folder."""
    run = Consolidation(spark, source, settings)
    annotated_ids = run.file_records.selectExpr(
        "entity_id", "true AS described"
    ).distinct()
    is_unannotated = F.isnull("described")
    return (
        run.data_files.join(annotated_ids, "entity_id", "left")
        .groupBy("center", "parent_id")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_unannotated).alias("unannotated_count"),
            total_bytes(F.when(is_unannotated, F.col("file_size"))).alias(
                "unannotated_bytes"
            ),
        )
        .filter("unannotated_count > 0")
    )


def stale_annotations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return manifests that reference files modified after the manifest's latest upload.

    A refresh joins such a file's new size and checksum to metadata written for its old content.
    """
    run = Consolidation(spark, source, settings)
    file_references = run.accepted.filter(is_file_based(settings)).select(
        "manifest_id",
        "center",
        "uploaded_at",
        F.explode_outer(column_values("entityId")).alias("entity_id"),
    )
    return (
        lookup_join(
            file_references,
            run.live_files.select("entity_id", "modified_on"),
            "entity_id",
            "inner",
        )
        .groupBy("manifest_id", "center", "uploaded_at")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("count_if(modified_on > uploaded_at) AS stale_files"),
            F.expr("max(modified_on) AS last_modified"),
        )
        .filter("stale_files > 0")
    )


def cross_center_annotations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the files each center annotates that are stored outside its own projects.

    Published rows take their center from the manifest, so these files are misattributed.
    ``storing_center`` is null for projects that don't belong to an approved center.
    """
    run = Consolidation(spark, source, settings)
    file_owners = run.located_files.selectExpr(
        "entity_id", "project_id AS storing_project", "center AS storing_center"
    )
    return (
        lookup_join(run.file_records, file_owners, "entity_id", "inner")
        .filter("center IS DISTINCT FROM storing_center")
        .groupBy("center", "storing_project", "storing_center")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("entity_id").alias("file_count"),
        )
    )
