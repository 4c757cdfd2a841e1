"""Approximate aggregations using mergeable sketches, so shuffle size doesn't grow with the number of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.text import file_extension
from sheafwork.operators.conform import explode_attribute_cells
from sheafwork.operators.discovery import deduplicate_uploads
from sheafwork.operators.parsing import explode_columns, header_names
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source

# 2^14 HyperLogLog registers give a standard error of 0.8%, a sixth of the documented 5% tolerance.
_CARDINALITY_BITS = 14

# Rank error is at most 1/2000 of the group size, a tenth of the documented 0.5% tolerance.
_QUANTILE_ACCURACY = 2_000

# This many counters keep the count error below 0.2% of a header's cells, so a 4.5% threshold keeps
# every value above 5% and none below 4%. Fewer than 25 values can meet the threshold.
_FREQUENT_COUNTERS = 1_500
_FREQUENT_SHARE = 0.045
_FREQUENT_CANDIDATES = 25


def approx_column_cardinality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each column's cardinality to within 5% to distinguish identifiers from categorical columns."""
    run = Consolidation(spark, source, settings)
    distinct_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("cell_value", _CARDINALITY_BITS)
    )
    return (
        explode_attribute_cells(run.conformed)
        .groupBy("component", "attribute")
        .agg(
            F.count("*").alias("filled_cells"),
            distinct_estimate.alias("distinct_estimate"),
        )
    )


def approx_file_size_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p50, p90 and p99 file sizes per center and extension, with at most 0.5% rank error."""
    run = Consolidation(spark, source, settings)
    quantiles = F.percentile_approx("file_size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        run.center_files.filter("file_size IS NOT NULL")
        .groupBy("center", file_extension("entity_name").alias("extension"))
        .agg(F.count("*").alias("file_count"), quantiles.alias("sizes"))
        .selectExpr(
            "center",
            "extension",
            "file_count",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find candidate allowed values: those in at least 5% of a header's non-null cells across all uploads."""
    run = Consolidation(spark, source, settings)
    parsed_uploads = run.parse(deduplicate_uploads(run.uploads)).filter("NOT malformed")
    top_k_sql = (
        f"approx_top_k(cell_value, {_FREQUENT_CANDIDATES}, {_FREQUENT_COUNTERS}) AS top"
    )
    # With many headers Spark falls back to sort-based aggregation; sorting before exploding cells is much faster.
    return (
        explode_columns(parsed_uploads, header_names())
        .sortWithinPartitions("header_name")
        .selectExpr("header_name", "explode(filled) AS cell_value")
        .groupBy("header_name")
        .agg(F.count("*").alias("header_cells"), F.expr(top_k_sql))
        .selectExpr(
            "header_name", "header_cells", "inline(top) AS (cell_value, count_estimate)"
        )
        .filter(f"count_estimate >= header_cells * {_FREQUENT_SHARE}")
        .select("header_name", "cell_value", "header_cells", "count_estimate")
    )
