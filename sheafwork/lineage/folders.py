"""Paths and rollups over the catalog's folder hierarchy.

Only entities with children are traversed. Files, which make up most of the catalog, are either
joined once to their folder's result or pre-aggregated per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.files import has_manifest_name, total_bytes
from sheafwork.operators.graph import roll_up, trace_ancestry
from sheafwork.operators.skew import lookup_join
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Inputs, Source
from sheafwork.sources.scratch import materialize


def folder_paths(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's full path and depth, and whether its root is still its own project.

    Root, depth and path are null if the entity's ancestry contains a cycle.
    """
    catalog = Inputs(spark, source, settings)["file_catalog"]
    return (
        lookup_join(catalog, _parent_ancestry(catalog), "parent_id")
        .withColumn(
            "root_id",
            F.expr(
                "CASE WHEN cyclic IS NULL THEN parent_id WHEN NOT cyclic THEN root END"
            ),
        )
        .selectExpr(
            "entity_id",
            "root_id",
            "IF(cyclic, NULL, coalesce(array_size(chain), 0L)) AS depth",
            "IF(cyclic, NULL, concat_ws('/', path, coalesce(entity_name, ''))) AS entity_path",
            "(root_id = project_id) IS TRUE AS in_own_project",
        )
    )


def folder_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate file count, bytes, manifest count and last modified time over each folder's subtree."""
    catalog = Inputs(spark, source, settings)["file_catalog"]
    is_file = F.col("entity_type") == "file"
    direct_totals = catalog.groupBy(F.col("parent_id").alias("node")).agg(
        F.count_if(is_file).alias("total_files"),
        total_bytes(F.when(is_file, F.col("file_size"))).alias("total_bytes"),
        F.count_if(is_file & has_manifest_name(settings)).alias("manifest_count"),
        F.max(F.when(is_file, F.col("modified_on"))).alias("last_modified"),
    )
    parents = materialize(
        direct_totals.join(catalog.selectExpr("entity_id AS node", "parent_id"), "node")
    )
    nodes = lookup_join(
        parents, parents.selectExpr("node AS parent_id", "node AS parent"), "parent_id"
    )
    subtree_totals = (
        parents.selectExpr("node", "total_files AS direct_files")
        .join(
            roll_up(
                nodes,
                ["total_files", "total_bytes", "manifest_count"],
                ["last_modified"],
            ).drop("top"),
            "node",
        )
        .withColumnRenamed("node", "folder_id")
    )
    folders = catalog.filter("entity_type = 'folder'").selectExpr(
        "entity_id AS folder_id"
    )
    return folders.join(subtree_totals, "folder_id", "left").fillna(0)


def _parent_ancestry(catalog: DataFrame) -> DataFrame:
    """Return the ancestry of every entity referenced as a ``parent_id``."""
    parents = catalog.selectExpr("parent_id AS node").distinct()
    nodes = catalog.selectExpr(
        "entity_id AS node", "parent_id AS parent", "coalesce(entity_name, '') AS name"
    )
    return trace_ancestry(nodes.join(parents, "node", "left_semi")).withColumnRenamed(
        "node", "parent_id"
    )
