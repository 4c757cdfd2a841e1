"""Standalone queries for each refresh stage, for previewing and debugging a refresh."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.components import is_accessory, is_file_based
from sheafwork.functions.text import normalize_label
from sheafwork.operators import model
from sheafwork.operators.catalog import select_file_metadata
from sheafwork.operators.conform import with_rendered_cells
from sheafwork.operators.dictionary import DICTIONARY_COLUMNS, build_table_columns
from sheafwork.operators.discovery import attach_versions
from sheafwork.operators.enrich import (
    FILE_METADATA_COLUMNS,
    RELEASE_LABELS,
    with_release_key,
)
from sheafwork.operators.parsing import explode_cells, explode_records, header_names
from sheafwork.operators.validation import select_validation_results
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize


def file_locations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every file outside the test projects, with its center, size, checksum and storage path."""
    return select_file_metadata(
        Consolidation(spark, source, settings).located_files, "project_id", "center"
    )


def find_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every manifest file with its selection status, which explains why it was or wasn't read.

    The ``fate`` column is ``chosen``, ``shadowed`` (by another file in its folder) or ``unapproved_project``.
    """
    run = Consolidation(spark, source, settings)
    selected = run.selected.join(
        run.approved_projects, "project_id", "left"
    ).selectExpr(
        "manifest_id", "IF(center IS NULL, 'unapproved_project', 'chosen') AS fate"
    )
    return run.candidates.join(selected, "manifest_id", "left").fillna(
        {"fate": "shadowed"}
    )


def select_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the selected manifest and the number of candidates for each folder."""
    return Consolidation(spark, source, settings).selected.drop("max_id_manifest")


def discover_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the manifests and versions that a refresh would fetch, without reading their contents."""
    run = Consolidation(spark, source, settings)
    return attach_versions(run.chosen, run.uploads).select(
        "manifest_id",
        "parent_id",
        "project_id",
        "center",
        "center_code",
        "manifest_version",
    )


def read_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every non-null cell of the chosen manifests, with its manifest ID, row index and header."""
    run = Consolidation(spark, source, settings)
    well_formed = run.parse(run.fetched).filter("NOT malformed")
    cells = explode_cells(
        explode_records(well_formed, header_names(), ["manifest_id"]), "header_name"
    )
    return cells.select("manifest_id", "row_idx", "header_name", "cell_value")


def validate_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each chosen manifest's component and validation status: ``ok`` or the rejection reason."""
    run = Consolidation(spark, source, settings)
    return select_validation_results(
        run.validated, "manifest_id", "center", "manifest_version"
    )


def classify_components(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each submitted component's enrichment type, input counts and whether duplicate columns block a refresh."""
    run = Consolidation(spark, source, settings)
    components = materialize(
        run.accepted.groupBy(
            "component",
            is_file_based(settings).alias("file_based"),
            is_accessory(settings).alias("accessory"),
        ).agg(
            F.count("*").alias("manifest_count"),
            F.sum(F.size("records")).alias("record_count"),
        )
    )
    collision_flags = (
        build_table_columns(run.with_attributes(components), settings)
        .groupBy("component")
        .agg(F.expr("count(DISTINCT lower(column_name)) < count(*) AS refused"))
    )
    return components.join(collision_flags, "component")


def model_edges(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the data model as an edge list: each dependency or valid value, and the term it references, if any."""
    run = Consolidation(spark, source, settings)
    lists = run.terms.unpivot(
        "attribute_name", ["depends_on", "valid_values"], "list_name", "items"
    )
    items = lists.selectExpr(
        "attribute_name", "list_name", "posexplode(items) AS (item_index, item)"
    )
    targets = run.terms.selectExpr("label", "attribute_name AS target_name")
    return items.join(
        targets, normalize_label("item") == F.col("label"), "left"
    ).selectExpr(
        "attribute_name",
        "list_name",
        "bigint(item_index) AS item_index",
        "item",
        "target_name",
    )


def resolve_attributes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attributes of each submitted component, with the rule that includes each one."""
    run = Consolidation(spark, source, settings)
    return model.resolve_attributes(run.components, run.templates, settings)


def conditional_attributes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each submitted component's conditional attributes, with the allowed values that require them."""
    run = Consolidation(spark, source, settings)
    return run.components.join(
        run.conditional_rules, F.expr("lower(component) = label")
    ).selectExpr(
        "component", "attribute", "allowed_value", "required AS required_attribute"
    )


def conform_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all accepted records, projected to their component's attributes, with provenance columns."""
    return with_rendered_cells(Consolidation(spark, source, settings).conformed)


def combine_manifests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows that a refresh would publish, for all components in one DataFrame."""
    run = Consolidation(spark, source, settings)
    keyed_records = with_rendered_cells(with_release_key(run.conformed, settings))
    return run.enrich(keyed_records).select(
        "component",
        "center",
        "manifest_id",
        "manifest_version",
        "entity_id",
        "id",
        "cells",
        *FILE_METADATA_COLUMNS,
        *RELEASE_LABELS,
    )


def combine_with_type_guessing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the published rows with numbers and booleans formatted as a type-inferring reader would.

    This is for consumers who depend on ``007`` becoming ``7``, and on ``5`` becoming ``5.0``
    when its column contains a null. Records that differ only in such formatting are deduplicated.
    """
    return combine_manifests(spark, source, replace(settings, guess_types=True))


def data_dictionary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored name, type and description of every column of every table."""
    run = Consolidation(spark, source, settings)
    return run.dictionary(run.components).select(*DICTIONARY_COLUMNS)
