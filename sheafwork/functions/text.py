"""String expressions for names, labels and comma-separated lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALPHANUMERIC = "[^A-Za-z0-9]+"
_LIST_ITEM = "[^, ](?:[^,]*[^, ])?"


def sql_text(value: str) -> str:
    """Render a string as a Spark SQL literal. Hex encoding avoids escaping under any parser setting."""
    return f"string(X'{value.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)")


def normalize_label(name: Column | str) -> Column:
    """Convert a name to its data model lookup key by removing spaces and lowercasing."""
    return F.lower(F.replace(name, F.lit(" ")))


def normalize_alphanumeric(name: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, and lowercase the result."""
    return F.lower(F.regexp_replace(name, _NOT_ALPHANUMERIC, ""))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty items. Return null for null input."""
    return F.regexp_extract_all(text, F.lit(_LIST_ITEM), 0)


def sanitize_name(name: Column | str) -> Column:
    """Make a name warehouse-safe by replacing each run of non-alphanumeric characters with one underscore."""
    return F.regexp_replace(name, _NOT_ALPHANUMERIC, "_")


def truncate_description(description: Column | str, max_length: int) -> Column:
    """Truncate a description to the warehouse's length limit, measured in code points."""
    return F.substring(description, 1, max_length)


def file_extension(name: Column | str) -> Column:
    """Return the lowercased text after the last dot, or an empty string if the name is null or has no dot."""
    extension = F.when(
        F.contains(name, F.lit(".")), F.lower(F.substring_index(name, ".", -1))
    )
    return extension.otherwise("")


def typo_distance(actual: Column, expected: Column) -> Column:
    """Compute the Levenshtein distance, counting a transposition as one edit instead of two."""
    distance = F.levenshtein(actual, expected)
    is_anagram = F.sort_array(F.split(actual, "")) == F.sort_array(
        F.split(expected, "")
    )
    return F.when((distance == 2) & is_anagram, 1).otherwise(distance)


def fingerprint(*cols: Column | str) -> Column:
    """Compute a 128-bit hash to shuffle in place of wide values.

    Spark's hash functions skip nulls, so each value is prefixed with its position. The positions of
    nulls within an array still don't affect the hash unless they are passed as a separate value.
    """
    hash_inputs = [
        part for position, col in enumerate(cols) for part in (F.lit(position), col)
    ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit("low"), *hash_inputs).alias("low"),
    )
