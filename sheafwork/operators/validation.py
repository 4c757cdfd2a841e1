"""File-level validation: each manifest is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafwork.operators.model import attach_attributes
from sheafwork.operators.parsing import header_names
from sheafwork.settings import Settings

_STATUS_EXPR = """
    CASE WHEN records IS NULL THEN 'no_content'
         WHEN malformed THEN 'malformed'
         WHEN first_record IS NULL OR NOT array_contains(header, 'Component')
             THEN 'missing_component'
         WHEN component IS NULL THEN 'null_component'
         WHEN base IS NULL THEN 'unknown_component'
         ELSE 'ok' END
"""


def detect_component(parsed: DataFrame) -> DataFrame:
    """Add each manifest's ``component``, taken from the Component cell of its first record."""
    return parsed.withColumn(
        "component",
        F.expr("get(first_record, array_position(header, 'Component') - 1)"),
    )


def validate_manifests(
    parsed: DataFrame, templates: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``component``, its ``attributes`` and ``status``, which is ``ok`` or the first failed check."""
    with_attributes = attach_attributes(detect_component(parsed), templates, settings)
    return with_attributes.withColumn("status", F.expr(_STATUS_EXPR))


def select_validation_results(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, ``status``, ``component`` and ``record_count``; the last two are null if malformed."""
    return validated.selectExpr(
        *extra_cols,
        "status",
        "IF(malformed, NULL, component) AS component",
        "IF(malformed, NULL, bigint(array_size(records))) AS record_count",
    )


def unknown_headers() -> Column:
    """Return the header names of a validated manifest that are not attributes of its component."""
    return F.array_except(header_names(), "attributes")
