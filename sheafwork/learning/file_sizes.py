"""Predict file sizes from metadata to detect truncated uploads."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell
from sheafwork.functions.text import normalize_alphanumeric
from sheafwork.learning import TRAINING_END
from sheafwork.operators.skew import lookup_join
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize

# Attributes that measure a file's data volume; used as features only when they are positive numbers.
AMOUNT_ATTRIBUTES = ("Total Reads", "Channel Count", "Feature Count")

# Flag a file as truncated if it is smaller than expected by more than this factor.
TRUNCATION_FACTOR = 10

# Ridge penalty that shrinks a group's weights toward its parent group's, as an equivalent sample size.
_PRIOR_WEIGHT = 0.1

# Clamp the log size to +/- this bound so that exp() stays positive and finite.
_MAX_LOG_SIZE = 700

_NUMBER = r"\A *[0-9]{1,18}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})? *\z"


def predict_file_size(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    until: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the size of each file listed in a manifest, and flag files below a tenth of the prediction.

    Size is modelled as a log-log regression on the amount attributes, per assay and file format.
    Files created before ``until`` are the ``train`` rows; the others are ``test`` rows.
    """
    consolidation = Consolidation(spark, source, settings)
    log_amounts = [_log_amount(attribute) for attribute in AMOUNT_ATTRIBUTES]
    features = [
        col
        for amount in log_amounts
        for col in (amount.isNotNull().cast("double"), F.nvl(amount, F.lit(0.0)))
    ]
    records = consolidation.file_records.select(
        "manifest_id",
        "row_idx",
        "entity_id",
        F.lower("component").alias("assay"),
        normalize_alphanumeric(cell("File Format")).alias("format"),
        F.array(F.lit(1.0), *features).alias("features"),
    )
    files = consolidation.live_files.filter("file_size > 0").select(
        "entity_id",
        "file_size",
        F.when(F.col("created_on") < until, "train")
        .otherwise("test")
        .alias("row_role"),
    )
    return predict_sizes(lookup_join(records, files, "entity_id", "inner")).selectExpr(
        "manifest_id",
        "row_idx",
        "entity_id",
        "file_size",
        "row_role",
        "expected_size",
        f"file_size < expected_size / {TRUNCATION_FACTOR} AS looks_truncated",
    )


def predict_sizes(df: DataFrame) -> DataFrame:
    """Regress log size on the ``features`` of the training rows, and add ``expected_size`` to all rows.

    Ridge regressions are fitted at three levels: global, per assay, and per assay and format. Each
    is regularized toward its parent level, so groups with little data stay close to the parent's
    weights. A single rollup computes the sufficient statistics for all levels.
    """
    df = materialize(df)
    n_features = 1 + 2 * len(AMOUNT_ATTRIBUTES)
    variables = [*(f"features[{i}]" for i in range(n_features)), "ln(file_size)"]
    moments_sql = ", ".join(
        f"sum({left} * {right})" for left in variables[:-1] for right in variables
    )
    group_stats = materialize(
        df.filter("row_role = 'train'")
        .rollup("assay", "format")
        .agg(
            F.expr("2 - bit_count(grouping_id()) AS level"),
            F.expr(f"array({moments_sql}) AS moments"),
        )
    )

    @F.arrow_udf("array<double>")
    def solve_ridge(moments: pa.Array, priors: pa.Array) -> pa.Array:
        normal_equations = (
            moments.flatten().to_numpy().reshape(-1, n_features, n_features + 1)
        )
        rhs = normal_equations[
            :, :, -1:
        ] + _PRIOR_WEIGHT * priors.flatten().to_numpy().reshape(-1, n_features, 1)
        solution = np.linalg.solve(
            normal_equations[:, :, :-1] + _PRIOR_WEIGHT * np.eye(n_features), rhs
        )
        return pa.array(solution[:, :, 0].tolist(), pa.list_(pa.float64()))

    global_fit = (
        group_stats.filter("level = 0")
        .select(solve_ridge("moments", F.lit([0.0] * n_features)))
        .first()
    )
    if global_fit is None:
        return df.withColumn("expected_size", F.lit(None).cast("double"))
    assay_fits = group_stats.filter("level = 1").select(
        "assay", solve_ridge("moments", F.lit(global_fit[0])).alias("of_assay")
    )
    format_fits = group_stats.filter("level = 2").join(assay_fits, "assay")
    format_fits = format_fits.select(
        "assay", "format", solve_ridge("moments", "of_assay").alias("of_format")
    )
    weights = F.coalesce("of_format", "of_assay", F.lit(global_fit[0]))
    log_size = sum(F.col("features")[i] * weights[i] for i in range(n_features))
    expected_size = F.exp(
        F.least(F.greatest(log_size, F.lit(-_MAX_LOG_SIZE)), F.lit(_MAX_LOG_SIZE))
    )
    joined_df = lookup_join(
        lookup_join(df, assay_fits, "assay"), format_fits, ["assay", "format"]
    )
    return joined_df.select(*df.columns, expected_size.alias("expected_size"))


def _log_amount(attribute: str) -> Column:
    raw_value = cell(attribute)
    return F.ln(F.when(raw_value.rlike(_NUMBER), raw_value).cast("double"))
