"""Cross-record data quality checks for duplicates, conflicts and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell, render_cells
from sheafwork.functions.text import fingerprint, normalize_label, split_list
from sheafwork.operators import links
from sheafwork.operators.conform import explode_attribute_cells, with_rendered_cells
from sheafwork.operators.parsing import explode_records
from sheafwork.operators.skew import lookup_join
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.scratch import materialize


def mixed_component_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return records whose component differs from their manifest's first record, which sets the target table."""
    run = Consolidation(spark, source, settings)
    records = explode_records(
        run.accepted,
        F.col("attributes"),
        ["manifest_id", "component"],
        {"stated_component": "Component"},
    )
    mismatch_type = (
        F.when(F.isnull("stated_component"), "blank")
        .when(
            normalize_label("stated_component") == normalize_label("component"),
            "spelling",
        )
        .otherwise("different")
    )
    return records.filter("stated_component IS DISTINCT FROM component").select(
        "manifest_id",
        "row_idx",
        "component",
        "stated_component",
        mismatch_type.alias("kind"),
    )


def duplicate_records(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return groups of duplicate records, each identified by its first occurrence.

    Publishing deduplicates within a manifest, but not across manifests.
    """
    run = Consolidation(spark, source, settings)
    content_hash = fingerprint("entity_id", "id", "cells").alias("content")
    return (
        with_rendered_cells(run.conformed)
        .groupBy("manifest_id", "center", "component", content_hash)
        .agg(F.count("*").alias("copies"), F.min("row_idx").alias("row_idx"))
        .groupBy("content", "component")
        .agg(
            F.min(F.struct("manifest_id", "row_idx")).alias("first"),
            F.sum("copies").alias("copy_count"),
            F.count("*").alias("manifest_count"),
            F.count_distinct("center").alias("center_count"),
        )
        .filter("copy_count > 1")
        .select("first.*", "component", "copy_count", "manifest_count", "center_count")
    )


def find_conflicts(file_records: DataFrame) -> DataFrame:
    """Return each entity and attribute with conflicting values in the materialized file records.

    Most files have one record and cannot conflict, so only those with multiple records are exploded.
    """
    records_with_id = file_records.filter("entity_id IS NOT NULL")
    duplicate_ids = records_with_id.groupBy("entity_id").count().filter("count > 1")
    return (
        explode_attribute_cells(
            lookup_join(records_with_id, duplicate_ids, "entity_id", "left_semi")
        )
        .groupBy("entity_id", "attribute")
        .agg(
            F.count_distinct("cell_value").alias("value_count"),
            F.count_distinct("manifest_id").alias("manifest_count"),
            F.min("cell_value").alias("least_value"),
            F.max("cell_value").alias("greatest_value"),
        )
        .filter("value_count > 1")
    )


def materialize_file_records(run: Consolidation) -> DataFrame:
    """Materialize file records that have an entity ID so they can be reused without reparsing."""
    records = run.file_records.filter("entity_id IS NOT NULL")
    return materialize(
        records.select("manifest_id", "entity_id", "id", "cell_names", "cell_values")
    )


def conflicting_annotations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per file and attribute whose records have conflicting values."""
    return find_conflicts(
        materialize_file_records(Consolidation(spark, source, settings))
    )


def reused_identifiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return record, participant, specimen and file IDs shared by records with different content."""
    run = Consolidation(spark, source, settings)
    id_cols = [
        links.introduced_name(kind, settings).alias(name)
        for kind, name in links.NAMING_ATTRIBUTES.items()
    ]
    content_hash = fingerprint("component", "entity_id", "id", "cells").alias("variant")
    records = run.conformed.withColumn("cells", render_cells())
    identifiers = (
        materialize(
            records.select(
                "manifest_id", "center", content_hash, F.col("id").alias("Id"), *id_cols
            )
        )
        .unpivot(["manifest_id", "center", "variant"], None, "attribute", "identifier")
        .filter("identifier IS NOT NULL")
    )
    join_keys = ["identifier", "attribute"]
    duplicate_ids = identifiers.groupBy(*join_keys).count().filter("count > 1")
    return (
        lookup_join(identifiers, duplicate_ids, join_keys, "left_semi")
        .groupBy("attribute", "identifier")
        .agg(
            F.count_distinct("variant").alias("variant_count"),
            F.count_distinct("manifest_id").alias("manifest_count"),
            F.count_distinct("center").alias("center_count"),
        )
        .filter("variant_count > 1")
    )


def broken_references(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return references to parent and participant IDs that no record from any center defines."""
    run = Consolidation(spark, source, settings)
    record_cols = ["manifest_id", "row_idx", "component", "center"]
    reference_cols = [
        cell(attribute).alias(attribute) for attribute in links.LINK_ATTRIBUTES
    ]
    records = materialize(
        run.conformed.select(
            *record_cols, *links.introduced_names(settings), *reference_cols
        )
    )

    references = (
        records.unpivot(record_cols, list(links.LINK_ATTRIBUTES), "attribute", "list")
        .filter("NOT (attribute = 'Participant ID' AND component = 'Participant')")
        .withColumn("name", F.explode(F.array_distinct(split_list("list"))))
    )
    allowed_targets = [
        (name, kind) for name, kinds in links.LINK_ATTRIBUTES.items() for kind in kinds
    ]
    known_ids = (
        links.known_names(records)
        .join(
            create_literal_table(
                spark, allowed_targets, "attribute string, kind string"
            ),
            "kind",
        )
        .select("name", "attribute")
        .distinct()
    )
    return lookup_join(
        references, known_ids, ["name", "attribute"], "left_anti"
    ).selectExpr(
        "manifest_id",
        "row_idx",
        "attribute",
        "name AS missing_id",
        "component",
        "center",
    )
