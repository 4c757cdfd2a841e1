"""Discover the manifests in the catalog that a refresh should read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.files import is_manifest_candidate
from sheafwork.operators.lanes import get_lane_columns
from sheafwork.operators.skew import lookup_join, split_by_bloom_filter
from sheafwork.settings import Settings

_LATEST_MANIFEST_EXPR = "max(struct(modified_on, manifest_id, project_id))"
_SELECTION_EXPRS_BY_POLICY = {
    "max_id": ("max(manifest_id)", "max(project_id)"),
    "modified": (
        f"{_LATEST_MANIFEST_EXPR}.manifest_id",
        f"{_LATEST_MANIFEST_EXPR}.project_id",
    ),
}


def find_manifests(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return candidate manifests: live files in a folder, with the manifest marker in their name."""
    return catalog.filter(is_manifest_candidate(settings)).selectExpr(
        "entity_id AS manifest_id", "parent_id", "project_id", "modified_on"
    )


def select_manifests(candidates: DataFrame, policy: str = "max_id") -> DataFrame:
    """Select one manifest per folder, along with the folder's candidate count and maximum candidate id.

    ``max_id`` takes the lexicographically largest id, and the maximum project and timestamp independently.
    ``modified`` takes the most recently modified file, and breaks ties by id.
    """
    manifest_id_sql, project_id_sql = _SELECTION_EXPRS_BY_POLICY[policy]
    return candidates.groupBy("parent_id").agg(
        F.expr(f"{manifest_id_sql} AS manifest_id"),
        F.expr(f"{project_id_sql} AS project_id"),
        F.expr("max(modified_on) AS modified_on"),
        F.expr("count(*) AS candidate_count"),
        F.expr("max(manifest_id) AS max_id_manifest"),
    )


def resolve_centers(manifests: DataFrame, approved_projects: DataFrame) -> DataFrame:
    """Keep the manifests of approved projects, and add their ``center`` and ``center_code``."""
    return manifests.join(approved_projects, "project_id")


def attach_versions(manifests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each manifest's latest ``manifest_version``, or null, without reading the CSV text."""
    latest_versions = uploads.groupBy("manifest_id").agg(
        F.expr("max(version_number) AS manifest_version")
    )
    return manifests.join(latest_versions, "manifest_id", "left")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest ``manifest_version`` of each manifest, with its ``uploaded_at`` and ``csv_text``.

    Spark plans this as a top-1 on both sides of the shuffle, so each task emits one CSV text per
    manifest regardless of how many versions and duplicates it holds. Lane partitioning is preserved.
    """
    partition_keys = [*get_lane_columns(uploads), "manifest_id"]
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY version_number DESC) AS age"
    return (
        uploads.selectExpr(
            *partition_keys,
            "version_number AS manifest_version",
            "uploaded_at",
            "csv_text",
            rank_sql,
        )
        .filter("age = 1")
        .drop("age")
    )


def prefilter_uploads(
    uploads: DataFrame, required_versions: DataFrame, filter_bits: int = 27
) -> DataFrame:
    """Bloom-filter uploads at the scan by ``manifest_id`` and ``manifest_version``; false positives may remain."""
    keys = required_versions.selectExpr(
        "manifest_id", "manifest_version AS version_number"
    )
    return split_by_bloom_filter(uploads, keys, keys.columns, filter_bits)[0]


def attach_latest_uploads(manifests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each manifest's latest ``manifest_version`` and its ``csv_text``, or nulls if it has no upload.

    The CSV text is shuffled only once: a sort-merge join reuses the partitioning and sort order from
    selecting the latest upload. The hint also prevents Spark from broadcasting the text.
    """
    return manifests.join(
        get_latest_uploads(uploads).hint("merge"),
        [*get_lane_columns(uploads), "manifest_id"],
        "left",
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per manifest version."""
    return uploads.dropDuplicates(["manifest_id", "version_number"])


def get_multi_version_uploads(uploads: DataFrame) -> DataFrame:
    """Return the deduplicated uploads of manifests with multiple versions, as only these need comparing."""
    join_keys = ["manifest_id", "version_number"]
    revision_flags = uploads.groupBy("manifest_id").agg(
        F.expr("min(version_number) < max(version_number) AS revised")
    )
    versions = lookup_join(
        uploads.select(*join_keys),
        revision_flags.filter("revised"),
        "manifest_id",
        "left_semi",
    ).distinct()
    # Joining on the full key reuses the deduplication shuffle.
    return deduplicate_uploads(uploads).join(versions, join_keys, "left_semi")
