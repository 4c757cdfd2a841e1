"""Data quality checks for submitted cell values, which a refresh publishes without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import normalize_cells
from sheafwork.functions.text import normalize_label, string_array_literal
from sheafwork.operators import model
from sheafwork.operators.conform import (
    PROVENANCE_ATTRIBUTES,
    explode_attribute_cells,
    conform_records,
    with_id_cells,
)
from sheafwork.operators.parsing import explode_cells, explode_records, parse_manifests
from sheafwork.operators.validation import validate_manifests
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source

# Minimum percentage of a column's non-null cells that must match a type for it to be suggested.
TYPE_COVERAGE_PERCENT = 95

_CELL_TYPE_PATTERNS = {
    "integer": r"\A[+-]?[0-9]{1,18}\z",
    "decimal": r"\A[+-]?[0-9]{1,18}\.[0-9]+\z",
    "boolean": r"\A(?i:true|false)\z",
}


def column_completeness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fill rate of each attribute by component and center."""
    run = Consolidation(spark, source, settings)
    overridden = F.array_intersect(
        "attributes", string_array_literal(PROVENANCE_ATTRIBUTES)
    )
    records = with_id_cells(
        conform_records(run.accepted.withColumn("overridden", overridden), "overridden")
    )
    return (
        records.selectExpr(
            "*", "posexplode(cell_names || overridden) AS (position, attribute)"
        )
        .groupBy("component", "center", "attribute")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(get(cell_values, position)) AS filled_rows"),
        )
        .withColumn("fill_rate", F.expr("filled_rows / row_count"))
    )


def invalid_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return values not allowed for their attribute, suggesting a fix if only case or spacing differs."""
    run = Consolidation(spark, source, settings)
    invalid_cells = model.attach_allowed_values(
        explode_attribute_cells(run.conformed), run.controlled_terms
    ).filter("NOT array_contains(valid_values, cell_value)")
    suggestions = F.filter(
        "valid_values",
        lambda value: normalize_label(value) == normalize_label("cell_value"),
    )
    group_cols = ("component", "center", "attribute", "cell_value")
    return (
        invalid_cells.withColumn("suggestion", F.get(suggestions, 0))
        .groupBy(*group_cols, "suggestion")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("manifest_id").alias("manifest_count"),
        )
        .select(*group_cols, "cell_count", "manifest_count", "suggestion")
    )


def conditional_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return records missing an attribute that is conditionally required by one of their values."""
    run = Consolidation(spark, source, settings)
    rules = run.conditional_rules.withColumnsRenamed(
        {"allowed_value": "cell_value", "required": "missing_attribute"}
    )
    return (
        explode_attribute_cells(run.conformed.withColumn("label", F.lower("component")))
        .join(rules, ["label", "attribute", "cell_value"])
        .filter(
            "get(cell_values, array_position(cell_names, missing_attribute) - 1) IS NULL"
        )
        .select(
            "manifest_id",
            "row_idx",
            "attribute",
            "missing_attribute",
            "cell_value",
            "center",
        )
    )


def column_type_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each string column's cells by inferred type and suggest a data type for the column."""
    run = Consolidation(spark, source, settings)

    def meets_threshold(count_sql: str) -> str:
        return f"({count_sql}) * 100 >= filled_cells * {TYPE_COVERAGE_PERCENT}"

    type_counts = [
        F.count_if(F.col("cell_value").rlike(pattern)).alias(f"{name}_cells")
        for name, pattern in _CELL_TYPE_PATTERNS.items()
    ]
    return (
        explode_attribute_cells(run.conformed)
        .groupBy("component", "attribute")
        .agg(F.count("*").alias("filled_cells"), *type_counts)
        .selectExpr(
            "*",
            "filled_cells - integer_cells - decimal_cells - boolean_cells AS other_cells",
            f"""CASE WHEN {meets_threshold("integer_cells")} THEN 'integer'
                     WHEN {meets_threshold("integer_cells + decimal_cells")} THEN 'decimal'
                     WHEN {meets_threshold("boolean_cells")} THEN 'boolean'
                     ELSE 'string' END AS suggested_type""",
        )
    )


def null_token_losses(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count submitted strings that are parsed as null and flag those that are allowed values."""
    run = Consolidation(spark, source, settings)
    # Preserve null tokens in the cells, but normalize first_record so validation matches a refresh.
    raw_manifests = parse_manifests(run.fetched, null_tokens=()).withColumn(
        "first_record", normalize_cells(F.col("first_record"), settings.null_tokens)
    )
    valid_manifests = validate_manifests(raw_manifests, run.templates, settings).filter(
        "status = 'ok'"
    )
    null_token_counts = (
        explode_cells(
            explode_records(
                valid_manifests, F.col("attributes"), ["manifest_id", "component"]
            )
        )
        .filter(F.col("cell_value").isin(*settings.null_tokens))
        .groupBy("component", "attribute", F.col("cell_value").alias("null_token"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("manifest_id").alias("manifest_count"),
        )
    )
    return (
        model.attach_allowed_values(null_token_counts, run.controlled_terms, "left")
        .withColumn(
            "is_allowed_value",
            F.expr("array_contains(valid_values, null_token) IS TRUE"),
        )
        .drop("valid_values")
    )
