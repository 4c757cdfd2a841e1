"""Resolve the attributes of each component from the data model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.text import (
    normalize_label,
    split_list,
    sql_text,
    string_array_literal,
)
from sheafwork.settings import Settings

# Attributes that every component has: the entity described, and the record's old and new id.
SEED_ATTRIBUTES = ("entityId", "Uuid", "Id")


def parse_model_terms(model: DataFrame) -> DataFrame:
    """Return the first model row per ``label``, with its list columns split into arrays; nulls are preserved."""
    first_term = F.expr(
        "min_by(struct(attribute_name, depends_on, valid_values), model_row) AS term"
    )
    return (
        model.groupBy(normalize_label("attribute_name").alias("label"))
        .agg(first_term)
        .select(
            "label",
            "term.attribute_name",
            split_list("term.depends_on").alias("depends_on"),
            split_list("term.valid_values").alias("valid_values"),
        )
    )


def get_base_attributes(terms: DataFrame) -> DataFrame:
    """Return one row per ``label`` and base ``attribute`` for every term that can be a component."""
    base_attributes = F.array_union(string_array_literal(SEED_ATTRIBUTES), "depends_on")
    return terms.filter("depends_on IS NOT NULL").select(
        "label", F.explode(base_attributes).alias("attribute")
    )


def get_value_requirements(terms: DataFrame) -> DataFrame:
    """Return one row per ``attribute_label``, ``allowed_value`` and attribute ``required`` by that value."""
    allowed_values = terms.selectExpr(
        "label AS attribute_label",
        "explode(array_distinct(valid_values)) AS allowed_value",
    )
    dependencies = terms.selectExpr(
        "label AS value_label", "explode(array_distinct(depends_on)) AS required"
    )
    return allowed_values.join(
        dependencies, normalize_label("allowed_value") == F.col("value_label")
    )


def conditional_attributes(
    attributes: DataFrame,
    requirements: DataFrame,
    unexpanded_attributes: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each ``attribute`` to its allowed values and their required attributes, one level deep."""
    is_expandable = ~F.array_contains(
        string_array_literal(unexpanded_attributes), F.col("attribute")
    )
    return attributes.join(
        requirements,
        (normalize_label("attribute") == F.col("attribute_label")) & is_expandable,
        how,
    )


def build_component_templates(
    terms: DataFrame, requirements: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per possible component, with its ``label`` and ``base`` and ``conditional`` attribute arrays."""
    expanded = conditional_attributes(
        get_base_attributes(terms), requirements, settings.unexpanded_attributes, "left"
    )
    return expanded.groupBy("label").agg(
        F.expr("collect_set(attribute) AS base"),
        F.expr("collect_set(required) AS conditional"),
    )


def attach_attributes(
    df: DataFrame, templates: DataFrame, settings: Settings
) -> DataFrame:
    """Add the sorted ``attributes`` of each row's ``component``, or null if it is not in the model.

    Templates are matched on the lowercased component name with spaces preserved, so a name with
    spaces never matches. Extra attributes are matched by exact name. Labels are never null; the comparison
    is null-safe so that the join can be split, as :func:`sheafwork.operators.skew.lookup_join` explains.
    """
    map_entries_sql = ", ".join(
        f"{sql_text(component)}, array({', '.join(map(sql_text, names))})"
        for component, names in settings.extra_attributes.items()
    )
    extra_attributes_sql = (
        f"coalesce(map({map_entries_sql})[component], array())"
        if map_entries_sql
        else "array()"
    )
    return (
        df.join(templates, F.expr("lower(component) <=> label"), "left")
        .withColumn(
            "attributes",
            F.expr(
                f"sort_array(array_union(base || conditional, {extra_attributes_sql}))"
            ),
        )
        .drop("label")
    )


def resolve_attributes(
    components: DataFrame, templates: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per ``component`` and ``attribute``, with its highest-precedence ``origin``."""
    return (
        attach_attributes(components, templates, settings)
        .withColumn("attribute", F.explode("attributes"))
        .selectExpr(
            "component",
            "attribute",
            """CASE WHEN array_contains(base, attribute) THEN 'base'
                    WHEN array_contains(conditional, attribute) THEN 'conditional'
                    ELSE 'extra' END AS origin""",
        )
    )


def attach_allowed_values(
    df: DataFrame, controlled_terms: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``valid_values`` of each row's ``attribute``, if the model lists any."""
    return df.join(
        controlled_terms, normalize_label("attribute").eqNullSafe(F.col("label")), how
    ).drop("label")
