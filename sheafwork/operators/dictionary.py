"""Build the data dictionary: column names, types and descriptions for each published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.components import is_accessory, is_file_based
from sheafwork.functions.text import (
    sanitize_name,
    string_array_literal,
    truncate_description,
)
from sheafwork.operators.conform import PROVENANCE_ATTRIBUTES, cell_attributes
from sheafwork.settings import Settings

# Columns that enrichment adds to file-based tables and to the accessory table.
FILE_ATTRIBUTES = (
    "File_Size",
    "md5",
    "Cloud_Storage_Path",
    "Data_Release",
    "CDS_Release",
)
ACCESSORY_ATTRIBUTES = ("Data_Release",)

# All other columns are strings, so a single mistyped cell can never fail a load.
INTEGER_ATTRIBUTES = ("File_Size", "Manifest_Version")

DICTIONARY_COLUMNS = (
    "component",
    "attribute",
    "column_name",
    "data_type",
    "description",
    "description_source",
)


def build_table_columns(components: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per table column of each ``component``, based on its ``attributes``.

    ``position`` orders the columns: ids, submitted attributes, provenance, enrichment.
    ``cell_index`` is the column's index in ``cell_values``, or null if the refresh generates the column.
    ``hides_cell`` is true if a generated column shadows a model attribute of the same name.
    """
    enrichment_attributes = (
        F.when(is_file_based(settings), string_array_literal(FILE_ATTRIBUTES))
        .when(is_accessory(settings), string_array_literal(ACCESSORY_ATTRIBUTES))
        .otherwise(string_array_literal([]))
    )
    attribute_groups = {
        "cells": cell_attributes(),
        "filled": F.concat(
            string_array_literal(PROVENANCE_ATTRIBUTES), enrichment_attributes
        ),
        "integers": string_array_literal(INTEGER_ATTRIBUTES),
    }
    ordered_attributes_sql = (
        "array('entityId', 'Id') || array_except(cells, filled) || filled"
    )
    return (
        components.withColumns(attribute_groups)
        .selectExpr(
            "*", f"posexplode({ordered_attributes_sql}) AS (position, attribute)"
        )
        .select(
            "component",
            "position",
            "attribute",
            F.expr(
                "IF(array_contains(filled, attribute), NULL, nullif(array_position(cells, attribute), 0) - 1)"
            ).alias("cell_index"),
            F.expr(
                "array_contains(filled, attribute) AND array_contains(cells, attribute) AS hides_cell"
            ),
            sanitize_name("attribute").alias("column_name"),
            F.expr(
                "IF(array_contains(integers, attribute), 'integer', 'string') AS data_type"
            ),
        )
    )


def get_attribute_descriptions(
    model: DataFrame, extra_descriptions: DataFrame
) -> DataFrame:
    """Return the ``model_text`` and ``settings_text`` of each ``attribute``, matched by exact name."""
    model_descriptions = model.selectExpr(
        "attribute_name", "model_row", "description AS model_text"
    )
    settings_descriptions = extra_descriptions.selectExpr(
        "attribute_name", "description AS settings_text"
    )
    return (
        model_descriptions.unionByName(settings_descriptions, allowMissingColumns=True)
        .groupBy(F.expr("attribute_name AS attribute"))
        .agg(
            F.expr("min_by(model_text, model_row) AS model_text"),
            F.expr("max(settings_text) AS settings_text"),
        )
    )


def describe_columns(
    columns: DataFrame, descriptions: DataFrame, settings: Settings
) -> DataFrame:
    """Add each column's ``description`` from the model, falling back to the settings and then the default."""
    description = F.coalesce(
        "model_text", "settings_text", F.lit(settings.default_description)
    )
    source_sql = """CASE WHEN model_text IS NOT NULL THEN 'model'
                     WHEN settings_text IS NOT NULL THEN 'settings' ELSE 'default' END"""
    return (
        columns.join(descriptions, "attribute", "left")
        .withColumns(
            {
                "description": truncate_description(
                    description, settings.description_limit
                ),
                "description_source": F.expr(source_sql),
            }
        )
        .drop("model_text", "settings_text")
    )
