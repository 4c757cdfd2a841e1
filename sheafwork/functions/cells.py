"""Column expressions for accessing a record's cells.

Records of all components share one DataFrame, so their cells are stored in two parallel arrays:
``cell_names`` (sorted) and ``cell_values``. Unlike maps, arrays can be compared and
deduplicated, and the names can be dropped before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafwork.functions.text import sql_text


def cell(name: str) -> Column:
    """Look up a cell value by exact name, returning null if the record has no such cell."""
    return F.expr(f"get(cell_values, array_position(cell_names, {sql_text(name)}) - 1)")


def render_cells() -> Column:
    """Serialize a record's non-null cells as ``name=value|name=value``."""
    return F.expr(
        "concat_ws('|', zip_with(cell_names, cell_values, (n, v) -> n || '=' || v))"
    )


def normalize_cells(fields: Column, null_tokens: Sequence[str]) -> Column:
    """Replace empty strings and null tokens in an array of fields with null."""
    return F.transform(
        fields, lambda field: F.when(~field.isin("", *null_tokens), field)
    )
