"""Parse CSV text into records and cells, using each file's own header.

Each file is parsed within the row that holds its text, so record numbering, file-level validation
and per-column counts need no shuffle, and the header is matched once per file instead of per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafwork.functions import csv
from sheafwork.functions.text import sql_text
from sheafwork.functions.type_guessing import infer_column_type, format_as_type


def parse_manifests(files: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """Parse ``csv_text`` into ``header``, ``first_record``, ``records`` and ``malformed``.

    A file is malformed if it has invalid UTF-8, an unclosed quote or a record with more fields than
    the header. The header and first record are parsed before the rest, so that filtering on them
    avoids fully parsing excluded files.
    """
    data_lines_sql = "slice(lines, 2, array_size(lines))"
    files = _compute_once(
        files,
        lines=csv.split_records("csv_text"),
        garbled="is_valid_utf8(csv_text) IS FALSE",
    )
    files = _compute_once(
        files,
        header=f"coalesce({csv.split_header('get(lines, 0)')}, array())",
        first_record=csv.split_cells("get(lines, 1)", null_tokens),
    )
    files = _compute_once(
        files,
        records=f"transform({data_lines_sql}, line -> {csv.split_cells('line', null_tokens)})",
        unclosed=f"{csv.has_unclosed_quote('try_element_at(lines, -1)')} IS TRUE",
    )
    is_malformed = F.expr(
        "garbled OR unclosed OR exists(records, record -> size(record) > size(header))"
    )
    return files.withColumn("malformed", is_malformed).drop(
        "lines", "garbled", "unclosed"
    )


def guess_types(parsed_df: DataFrame) -> DataFrame:
    """Infer each parsed file's column types and reformat its numeric and boolean values to match."""
    inferred_types = F.transform(
        "header", lambda _, i: infer_column_type(F.col("records"), i)
    )
    formatted_records = F.transform(
        "records",
        lambda record: F.transform(
            record, lambda value, i: format_as_type(value, F.get("types", i))
        ),
    )
    return (
        parsed_df.withColumn("types", F.explode(F.array(inferred_types)))
        .withColumn("records", F.explode(F.array(formatted_records)))
        .drop("types")
    )


def header_names() -> Column:
    """Return a parsed file's distinct, non-empty header names in sorted order."""
    return F.expr("sort_array(array_except(header, array('')))")


def column_values(name: str) -> Column:
    """Return the distinct non-null values in the named column of a parsed file."""
    index_sql = f"array_position(header, {sql_text(name)}) - 1"
    return F.expr(
        f"array_distinct(array_compact(transform(records, r -> get(r, {index_sql}))))"
    )


def explode_records(
    parsed_df: DataFrame,
    names: Column,
    passthrough_cols: Sequence[str],
    scalar_cols: Mapping[str, str] | None = None,
    outer: bool = False,
) -> DataFrame:
    """Return one row per record, with ``passthrough_cols``, ``row_idx``, ``cell_names`` and ``cell_values``.

    Args:
        parsed_df: The result of :func:`parse_manifests`.
        names: The header names to select from each file. A missing header yields null cells, and
            a duplicate header resolves to its first occurrence.
        passthrough_cols: File-level columns to copy onto each record.
        scalar_cols: Additional output columns, each mapped to the header name it is read from.
        outer: Whether to emit one row of nulls for a file with no records.
    """
    scalar_cols = scalar_cols or {}
    indexed_df = parsed_df.withColumn("cell_names", names).selectExpr(
        "*",
        "transform(cell_names, name -> int(array_position(header, name)) - 1) AS positions",
        *(
            f"array_position(header, {sql_text(h)}) - 1 AS {c}_at"
            for c, h in scalar_cols.items()
        ),
    )
    explode_fn = "posexplode_outer" if outer else "posexplode"
    return indexed_df.selectExpr(
        "*", f"{explode_fn}(records) AS (position, record)"
    ).selectExpr(
        *passthrough_cols,
        "bigint(position) AS row_idx",
        *(f"get(record, {column}_at) AS {column}" for column in scalar_cols),
        "cell_names",
        "transform(positions, at -> get(record, at)) AS cell_values",
    )


def explode_cells(records: DataFrame, name_col: str = "attribute") -> DataFrame:
    """Return one row per non-null cell, adding its name as ``name_col`` and its ``cell_value``."""
    # posexplode_outer stops Spark from evaluating the array two more times for an inferred non-empty filter.
    return (
        records.selectExpr(
            "*", "posexplode_outer(cell_values) AS (cell_position, cell_value)"
        )
        .filter("cell_value IS NOT NULL")
        .withColumn(name_col, F.expr("cell_names[cell_position]"))
    )


def explode_columns(
    parsed_df: DataFrame, names: Column, *passthrough_cols: str | Column
) -> DataFrame:
    """Return one row per file and name, with ``header_name``, ``has_header`` and its non-null cells as ``filled``."""
    columns_sql = """
        inline(zip_with(names, transform(names, name -> int(array_position(header, name)) - 1),
            (name, at) -> struct(
                name AS header_name,
                at >= 0 AS has_header,
                array_compact(transform(records, record -> get(record, at))) AS filled)))
    """
    return parsed_df.withColumn("names", names).select(
        *passthrough_cols, F.expr(columns_sql)
    )


def _compute_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Spark would inline a projected expression into every downstream filter that references it, and so
    parse a file once per predicate. It does not push down filters on a generator's output.
    """
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")
