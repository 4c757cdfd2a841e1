"""Transitive closure of the data model's conditional attributes, beyond the single published level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.operators import model
from sheafwork.operators.graph import compute_shortest_paths
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source


def attribute_closure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every attribute a submitted component can require, with its depth and whether it is published."""
    run = Consolidation(spark, source, settings)
    base_attributes = model.get_base_attributes(run.terms)
    edges = run.conditional_rules.selectExpr(
        "attribute AS node",
        "required AS target",
        "explode(array(false, true)) AS is_goal",
        "1 AS hops",
    )
    transitive_attributes = base_attributes.join(
        compute_shortest_paths(edges), F.expr("attribute = node")
    ).select("label", "target", "hops")
    depths = (
        base_attributes.withColumn("depth", F.lit(0))
        .union(transitive_attributes)
        .groupBy("label", "attribute")
        .agg(F.min("depth").alias("depth"))
    )
    return (
        run.with_attributes(run.components)
        .join(depths, F.expr("lower(component) = label"))
        .selectExpr(
            "component",
            "attribute",
            "depth",
            "array_contains(attributes, attribute) AS published",
        )
    )
