"""Map out-of-vocabulary values to allowed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafwork.functions.text import typo_distance
from sheafwork.operators.conform import explode_attribute_cells, cell_attributes
from sheafwork.operators.discovery import get_multi_version_uploads
from sheafwork.operators.model import attach_allowed_values
from sheafwork.operators.parsing import explode_cells, explode_records
from sheafwork.operators.skew import lookup_join
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize

# Minimum confidence required to suggest a value.
MIN_CONFIDENCE = 0.6

# Probability of a specific typo, and of a specific letter in unrelated text.
_TYPO_PROBABILITY = 0.02
_LETTER_PROBABILITY = 0.05

# Weight of the spelling model, as a pseudocount of past corrections.
_SPELLING_WEIGHT = 2


def harmonize_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest an allowed value for each published value outside the controlled vocabulary.

    Returns one row per ``attribute`` and ``cell_value``, with its ``cell_count``. ``suggested_value``
    is null if no candidate reaches ``MIN_CONFIDENCE``, e.g. for "TBD". ``confidence`` is the top
    candidate's score, and ``corrections`` counts how often centers made that exact change, either
    between uploads or, if the source has a ``cell_corrections`` table, in the submission form.
    """
    run = Consolidation(spark, source, settings)
    value_counts = materialize(
        attach_allowed_values(
            explode_attribute_cells(run.conformed), run.controlled_terms
        )
        .groupBy(
            "attribute",
            "cell_value",
            F.expr("array_contains(valid_values, cell_value) AS allowed"),
        )
        .agg(F.count("*").alias("cell_count"))
    )
    return suggest_values(
        value_counts, count_past_corrections(run), run.controlled_terms
    )


def count_past_corrections(run: Consolidation) -> DataFrame:
    """Count how often each ``cell_value`` was corrected to each ``candidate``, per attribute."""
    records = explode_records(
        run.judge(get_multi_version_uploads(run.uploads)).filter("status = 'ok'"),
        cell_attributes(),
        ["manifest_id", "version_number"],
        {"id": "Id", "uuid": "Uuid", "entity_id": "entityId"},
    ).withColumn("record_key", F.coalesce("id", "uuid", "entity_id"))
    cell_keys = ["record_key", "manifest_id", "attribute"]
    cells = materialize(
        attach_allowed_values(
            explode_cells(records.filter("record_key IS NOT NULL")),
            run.controlled_terms,
        ).selectExpr(
            *cell_keys,
            "version_number",
            "cell_value",
            "array_contains(valid_values, cell_value) AS allowed",
        )
    )
    invalid_cells = (
        cells.filter("NOT allowed")
        .groupBy(*cell_keys, "cell_value")
        .agg(F.max("version_number").alias("last_seen"))
    )
    latest_valid_cells = (
        lookup_join(cells.filter("allowed"), invalid_cells, cell_keys, "left_semi")
        .groupBy(*cell_keys)
        .agg(F.expr("max(struct(version_number, cell_value)) AS final"))
    )
    changes = (
        lookup_join(invalid_cells, latest_valid_cells, cell_keys, "inner")
        .filter("final.version_number > last_seen")
        .selectExpr("attribute", "cell_value", "final.cell_value AS candidate")
    )
    if "cell_corrections" in run.inputs:
        logged_corrections = run.inputs["cell_corrections"].select(
            "correction_id", "attribute_name", "old_value", "new_value"
        )
        changes = changes.union(logged_corrections.distinct().drop("correction_id"))
    return changes.groupBy(*changes.columns).agg(F.count("*").alias("corrections"))


def suggest_values(
    value_counts: DataFrame, corrections: DataFrame, controlled_terms: DataFrame
) -> DataFrame:
    """Score each invalid value against its attribute's allowed values and pick the best match.

    A noisy-channel model gives the initial estimate: each candidate is weighted by how often centers
    use it, penalized for each edit to the invalid value, and normalized against the probability that
    the cell is unrelated text. Past corrections then update that estimate as observed counts.
    """
    value_keys = ["attribute", "cell_value"]
    candidate_counts = value_counts.filter("allowed").selectExpr(
        "attribute", "cell_value AS candidate", "cell_count AS uses"
    )
    candidates = attach_allowed_values(
        value_counts.filter("NOT allowed"), controlled_terms
    ).selectExpr(
        *value_keys, "cell_count", "explode(array_distinct(valid_values)) AS candidate"
    )
    value_window = Window.partitionBy(*value_keys)
    normalized_value = _normalize_text("cell_value")
    normalized_candidate = _normalize_text("candidate")
    distance = typo_distance(normalized_value, normalized_candidate)
    is_similar = distance * 3 <= F.greatest(
        F.length(normalized_value), F.length(normalized_candidate)
    )
    prior = (F.col("uses") + 1) / F.sum(F.col("uses") + 1).over(value_window)
    unrelated_prob = F.pow(F.lit(_LETTER_PROBABILITY), F.length(normalized_value))
    spelling_prob = F.coalesce(
        F.try_divide("weight", F.sum("weight").over(value_window) + unrelated_prob),
        F.lit(0.0),
    )
    confidence = (F.col("corrections") + _SPELLING_WEIGHT * spelling_prob) / (
        F.sum("corrections").over(value_window) + _SPELLING_WEIGHT
    )
    return (
        lookup_join(candidates, candidate_counts, ["attribute", "candidate"])
        .join(corrections, [*value_keys, "candidate"], "left")
        .fillna(0)
        .withColumn(
            "weight",
            F.when(is_similar, prior * F.pow(F.lit(_TYPO_PROBABILITY), distance)),
        )
        .withColumn("confidence", F.round(confidence, 6))
        .groupBy(*value_keys, "cell_count")
        .agg(F.expr("max(struct(confidence, candidate, corrections)) AS best"))
        .selectExpr(
            *value_keys,
            "cell_count",
            f"IF(best.confidence >= {MIN_CONFIDENCE}, best.candidate, NULL) AS suggested_value",
            "best.confidence",
            "best.corrections",
        )
    )


def _normalize_text(col_name: str) -> Column:
    return F.lower(F.regexp_replace(col_name, r"[^\p{L}\p{N}]+", ""))
