"""Spark session builder with recommended tuning. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution (AQE) split skewed join and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so partition size understates the actual skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Reuse generated code, since the same stages repeat across tables, passes and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # There is one sketch per column; above this threshold Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The warehouse has a folder per component and bucket; listing this many is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Loading the ICU case mappings delays each new executor by several seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of each expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``config``."""
    options = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName("sheafwork").config(map=options).getOrCreate()
