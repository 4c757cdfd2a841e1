"""Reformat cells as if they were read with CSV type inference and then cast back to string.

One type is inferred per column per file. If all cells are integers, ``007`` becomes ``7``; if a
cell is null or has a fractional part, the column is floating point and ``5`` becomes ``5.0``; if
all non-null cells are booleans, ``TRUE`` becomes ``True``. Any other column is left as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_NUMBER = r"(?i)\A(\s*[+-]?(\d++\.?\d*|\.\d+)(e[+-]?\d{1,3})?\s*|[+-]?inf(inity)?)\z"
_BOOLEAN = r"(?i)\A(true|false)\z"


def infer_column_type(records: Column, position: Column) -> Column:
    """Infer the type of one column in a file: ``integer``, ``float``, ``boolean``, or null for strings.

    Integer columns containing nulls are ``widened`` to floating point. Each check short-circuits on
    the first failing cell, so string columns are cheap to detect.
    """

    def all_non_null_match(pattern: str) -> Column:
        return F.forall(
            records,
            lambda r: F.coalesce(F.get(r, position).rlike(pattern), F.lit(True)),
        )

    def all_non_null_between(low: int, high: int) -> Column:
        bounds = F.expr(f"{low}BD"), F.expr(f"{high}BD")
        return F.forall(
            records,
            lambda r: F.coalesce(
                _try_cast_integer(F.get(r, position)).between(*bounds),
                F.get(r, position).isNull(),
            ),
        )

    has_nulls = F.exists(records, lambda r: F.get(r, position).isNull())
    numeric_type = (
        F.when(~all_non_null_match(_INTEGER), "float")
        .when(
            all_non_null_between(-(2**63), 2**63 - 1),
            F.when(has_nulls, "widened").otherwise("integer"),
        )
        .when(~has_nulls & all_non_null_between(0, 2**64 - 1), "integer")
    )
    return F.when(all_non_null_match(_NUMBER), numeric_type).when(
        all_non_null_match(_BOOLEAN), "boolean"
    )


def format_as_type(value: Column, column_type: Column) -> Column:
    """Format a cell value according to its column's inferred type."""
    number = F.when(
        column_type == "widened", _try_cast_integer(value).cast("double")
    ).otherwise(value.try_cast("double"))
    return (
        F.when(column_type.isNull() | value.isNull(), value)
        .when(column_type == "integer", _try_cast_integer(value).cast("string"))
        .when(column_type != "boolean", _format_float(number))
        .when(F.lower(value) == "true", "True")
        .otherwise("False")
    )


def _try_cast_integer(value: Column) -> Column:
    return value.try_cast("decimal(38,0)")


def _format_float(number: Column) -> Column:
    """Format a float like Python, which avoids scientific notation over a wider range than the JVM."""
    jvm_string = number.cast("string")
    fixed_point = F.regexp_replace(
        number.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+\z", ""
    )
    mantissa = F.regexp_replace(jvm_string, r"(\.0)?E.*", "")
    exponent = F.format_string(
        "e%+03d", F.substring_index(jvm_string, "E", -1).cast("int")
    )
    return (
        F.when(
            ~jvm_string.contains("E"),
            F.replace(jvm_string, F.lit("Infinity"), F.lit("inf")),
        )
        .when((F.abs(number) >= 1e-4) & (F.abs(number) < 1e16), fixed_point)
        .otherwise(F.concat(mantissa, exponent))
    )
