"""Conform submitted records to the schema that the data model defines for their component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.cells import render_cells
from sheafwork.functions.text import string_array_literal
from sheafwork.operators.lanes import get_lane_columns
from sheafwork.operators.model import SEED_ATTRIBUTES
from sheafwork.operators.parsing import explode_cells, explode_records

# Published columns that identify a record's source. They override submitted columns with the same names.
PROVENANCE_ATTRIBUTES = ("Center", "Manifest_Id", "Manifest_Version")

_PROVENANCE_COLUMNS = ("component", "center", "manifest_version")
_ID_COLUMN_TO_ATTRIBUTE = {"entity_id": "entityId", "id": "Id", "uuid": "Uuid"}


def cell_attributes() -> Column:
    """Return a component's ``attributes`` in order, excluding id and provenance attributes."""
    return F.array_except(
        "attributes", string_array_literal(SEED_ATTRIBUTES + PROVENANCE_ATTRIBUTES)
    )


def conform_records(
    manifests: DataFrame, *passthrough_cols: str, outer: bool = False
) -> DataFrame:
    """Explode validated manifests into one conformed row per record, across all components.

    Each row includes its manifest's id, version, center and component. Only cells for the
    component's attributes are kept, with nulls for missing headers, and ``id`` falls back to the
    legacy ``Uuid``.
    """
    records = explode_records(
        manifests,
        cell_attributes(),
        ["manifest_id", *_PROVENANCE_COLUMNS, *passthrough_cols],
        _ID_COLUMN_TO_ATTRIBUTE,
        outer,
    )
    return records.selectExpr(
        "manifest_id",
        "row_idx",
        *_PROVENANCE_COLUMNS,
        "entity_id",
        "coalesce(id, uuid) AS id",
        "cell_names",
        "cell_values",
        *passthrough_cols,
    )


def conform_with_rejections(validated: DataFrame) -> DataFrame:
    """Return the conformed rows of accepted manifests, plus one row with a null component per rejected manifest."""
    manifests = validated.withColumns(
        {
            "stated_component": F.expr("IF(malformed, NULL, component)"),
            "component": F.expr("IF(status = 'ok', component, NULL)"),
            "records": F.expr("IF(status = 'ok', records, NULL)"),
        }
    )
    return conform_records(
        manifests,
        "status",
        "stated_component",
        *get_lane_columns(validated),
        outer=True,
    )


def with_rendered_cells(df: DataFrame) -> DataFrame:
    """Replace ``cell_names`` and ``cell_values`` with a single human-readable string column, ``cells``."""
    return df.withColumn("cells", render_cells()).drop("cell_names", "cell_values")


def with_id_cells(df: DataFrame) -> DataFrame:
    """Prepend ``entityId`` and ``Id`` to the cell arrays so that all attributes can be handled uniformly."""
    return df.withColumns(
        {
            "cell_names": F.expr("array('entityId', 'Id') || cell_names"),
            "cell_values": F.expr("array(entity_id, id) || cell_values"),
        }
    )


def explode_attribute_cells(df: DataFrame) -> DataFrame:
    """Explode conformed rows into one row per populated ``attribute``, including ids, with its ``cell_value``."""
    return explode_cells(with_id_cells(df))
