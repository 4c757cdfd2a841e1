"""Filter the file catalog, map projects to centers, and apply the catalog's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.files import is_active_file, storage_uri
from sheafwork.settings import Settings

_LOCATION_COLUMNS = ("entity_name", "entity_type", "project_id", "parent_id")
_CONTENT_COLUMNS = (
    "version_number",
    "file_size",
    "file_md5",
    "handle_type",
    "file_bucket",
    "file_key",
)


def filter_catalog(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return the active files: entities of type ``file`` that are not in an excluded project."""
    return catalog.filter(is_active_file(settings))


def approved_projects(projects: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the projects whose name exactly matches an approved center, with the center's name and code."""
    return projects.join(centers, F.expr("project_name = center_name")).selectExpr(
        "project_id", "center_name AS center", "center_code"
    )


def select_file_metadata(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select each file's id and ``passthrough_cols``, followed by its size, checksum and storage URI."""
    uri = storage_uri(F.col("handle_type"), "file_bucket", "file_key")
    return files.select(
        "entity_id",
        *passthrough_cols,
        "file_size",
        F.expr("file_md5 AS md5"),
        uri.alias("cloud_storage_path"),
    )


def classify_catalog_entities(
    catalog: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Classify each entity as ``live``, ``not_a_file`` or ``excluded_project`` in the ``standing`` column."""
    status = (
        F.when(is_active_file(settings), "live")
        .when(F.expr("entity_type = 'file'"), "excluded_project")
        .otherwise("not_a_file")
    )
    return catalog.select("entity_id", *passthrough_cols, status.alias("standing"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each entity's latest change, regardless of arrival order, along with its ``first_changed_at``."""
    change_struct = F.struct(
        *(col_name for col_name in changes.columns if col_name != "entity_id")
    )
    return (
        changes.groupBy("entity_id")
        .agg(
            F.max_by(change_struct, F.struct("changed_at", "change_id")).alias("last"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .select("entity_id", "last.*", "first_changed_at")
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed's upserts and deletes into the catalog, ignoring changes no newer than the snapshot row."""
    latest_changes = get_latest_changes(changes.drop("received_at")).select(
        "entity_id", F.struct("*").alias("change")
    )
    should_apply = "coalesce(change.changed_at > modified_on, change IS NOT NULL)"

    def build_merge_expr(target_col: str, source_col: str | None = None) -> str:
        return f"IF({should_apply}, change.{source_col or target_col}, {target_col}) AS {target_col}"

    return (
        catalog.withColumn("known", F.lit(True))
        .join(latest_changes, "entity_id", "full")
        .filter(f"NOT ({should_apply} AND change.change_type = 'delete')")
        .selectExpr(
            "entity_id",
            *map(build_merge_expr, _LOCATION_COLUMNS),
            "IF(known, created_on, change.first_changed_at) AS created_on",
            build_merge_expr("modified_on", "changed_at"),
            build_merge_expr("modified_by", "changed_by"),
            *map(build_merge_expr, _CONTENT_COLUMNS),
        )
    )
