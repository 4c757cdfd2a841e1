"""Helpers shared by all corpus operators for keying documents and attaching result columns."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["place", "variant"]
_NULL_ID_SORT_KEY = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quoted_col(col_name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return ``place`` and ``variant``, which identify and order documents deterministically across task retries.

    Documents are ordered by integer ID, nulls last. Rows with the same ID but different text are
    distinct documents, ordered by a hash. Duplicate rows share the same key.
    """
    doc_id = quoted_col(id_col).cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SORT_KEY)).alias("place"),
        F.xxhash64(doc_id.isNull(), text_or_empty(text_col)).alias("variant"),
    ]


def to_keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's :func:`document_key`, ``has_id`` and UTF-8 encoded ``text``, all non-null."""
    return docs.select(
        *document_key(id_col, text_col),
        quoted_col(id_col).isNotNull().alias("has_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )


def restore_doc_id() -> Column:
    """Reconstruct ``doc_id`` from the columns produced by :func:`to_keyed_bytes`."""
    return F.when(F.col("has_id"), F.col("place")).alias("doc_id")


def to_keyed_struct(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the :func:`document_key` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(id_col, text_col), F.struct("*").alias("row"))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into columns, evaluating it once and replacing existing columns in ``field_names``."""
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``num_folds`` equals ``fold``; false for a null ID."""
    return (F.crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def total_text_bytes(docs: DataFrame, text_col: str) -> int:
    """Return the total text size in bytes, which jobs use to decide how finely to partition their keys."""
    return docs.agg(F.sum(F.octet_length(text_or_empty(text_col)))).first()[0] or 0
