"""Column expressions for the file catalog and its change feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafwork.functions.text import sql_text
from sheafwork.settings import Settings


def is_active_file(settings: Settings) -> Column:
    """Check whether an entity is a file in a known, non-excluded project. May return null instead of false."""
    excluded_ids = ", ".join(map(sql_text, settings.excluded_projects))
    in_scope = (
        f"project_id NOT IN ({excluded_ids})"
        if excluded_ids
        else "project_id IS NOT NULL"
    )
    return F.expr(f"entity_type = 'file' AND {in_scope}")


def has_manifest_name(settings: Settings) -> Column:
    """Check whether an entity's name contains the manifest marker. Return false for a null name."""
    marker = sql_text(settings.manifest_marker)
    return F.expr(f"entity_name IS NOT NULL AND contains(entity_name, {marker})")


def is_manifest_candidate(settings: Settings) -> Column:
    """Check whether an entity is eligible to be selected as its folder's manifest."""
    return (
        is_active_file(settings)
        & has_manifest_name(settings)
        & F.isnotnull("parent_id")
    )


def storage_scheme(handle_type: Column) -> Column:
    """Return ``s3`` for S3 handles, ``gs`` for all others, or null if the handle type is null."""
    return F.when(handle_type.contains("S3"), "s3").when(handle_type.isNotNull(), "gs")


def storage_uri(handle_type: Column, bucket: Column | str, key: Column | str) -> Column:
    """Build a file's object storage URI, returning null if any part is null."""
    return F.concat(storage_scheme(handle_type), F.lit("://"), bucket, F.lit("/"), key)


def total_bytes(size: Column | str = "file_size") -> Column:
    """Sum file sizes, treating nulls as 0."""
    return F.coalesce(F.sum(size), F.lit(0))
