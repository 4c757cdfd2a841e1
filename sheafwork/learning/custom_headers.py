"""Identify attributes missing from the data model by clustering the custom columns that centers add."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.text import typo_distance
from sheafwork.operators.graph import connected_components
from sheafwork.operators.model import get_base_attributes
from sheafwork.operators.parsing import explode_records
from sheafwork.operators.similarity import find_similar_large_sets, find_similar_sets
from sheafwork.operators.skew import lookup_join
from sheafwork.operators.validation import unknown_headers
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize

# Minimum similarity of name trigrams or of values for two columns to match.
SIMILARITY_PERCENT = 50

# Sharing fewer distinct values (e.g. yes/no) is not evidence that two columns mean the same thing.
MIN_SHARED_VALUES = 4

# Shorter names produce too many false matches at edit distance 1.
MIN_FUZZY_MATCH_LENGTH = 4

# Patterns are checked in order; values that match none are classified as text.
_CONTENT_KIND_PATTERNS = {
    "number": r"\A\s*[+-]?\d+([.,]\d+)?\s*\z",
    "date": r"\A\d{4}-\d\d-\d\d",
    "term": r"\A\s*\S+( \S+)?\s*\z",
}


def group_custom_headers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the custom columns that centers add into proposals for new attributes.

    Headers that differ only in case, punctuation or numbering are always grouped together. Headers
    within one edit of an existing attribute are grouped under that ``model_attribute`` and are not
    new proposals. The rest are grouped transitively if their names are one edit apart, if their names
    are similar and their content kinds match, or if their text values largely overlap. An empty
    column matches any content kind. Returns one row per dropped ``header_name``, with its group's
    size and most frequent spelling.
    """
    consolidation = Consolidation(spark, source, settings)
    value_counts = materialize(_count_custom_values(consolidation))
    headers = value_counts.groupBy("header_name", "stem", "kind").agg(
        *(F.sum(c).alias(c) for c in ("cells", "manifests"))
    )
    attributes = (
        get_base_attributes(consolidation.terms)
        .groupBy(_stem("attribute"))
        .agg(F.min("attribute").alias("attribute"))
    )
    stems = _with_most_common_kind(headers, "stem")
    attribute_matches = (
        _fuzzy_join_stems(stems, attributes)
        .groupBy("stem")
        .agg(F.expr("min(struct(slips, attribute)).attribute AS model_attribute"))
    )
    stems = materialize(stems.join(attribute_matches, "stem", "left"))

    edges = _find_similar_stems(
        stems.filter("model_attribute IS NULL").select("stem", "content_kind"),
        value_counts,
    )
    members = (
        _with_most_common_kind(headers, "header_name", "stem")
        .join(stems.select("stem", "model_attribute"), "stem")
        .join(connected_components(edges).toDF("stem", "least"), "stem", "left")
        .withColumn("group_id", F.coalesce(_stem("model_attribute"), "least", "stem"))
    )
    groups = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr(
            "min(struct(-manifest_count, header_name)).header_name AS proposed_attribute"
        ),
    )
    return lookup_join(members, groups, "group_id").select(
        "header_name",
        "content_kind",
        "manifest_count",
        "filled_cells",
        "group_id",
        "group_size",
        "proposed_attribute",
        "model_attribute",
    )


def _count_custom_values(consolidation: Consolidation) -> DataFrame:
    """Count cells and manifests per dropped header, content ``kind`` and hashed ``value``.

    ``value`` is null for cells without letters. Each manifest is counted only on its first row.
    """
    value = F.col("cell_value")
    kind = F.when(value.isNull(), "empty")
    for name, pattern in _CONTENT_KIND_PATTERNS.items():
        kind = kind.when(value.rlike(pattern), name)
    value_hash = F.when(value.rlike(r"\p{L}"), F.xxhash64(F.lower(F.trim(value))))
    return (
        explode_records(
            consolidation.accepted.filter(F.size(unknown_headers()) > 0),
            unknown_headers(),
            [],
        )
        .selectExpr(
            "row_idx",
            "inline(arrays_zip(cell_names, cell_values)) AS (header_name, cell_value)",
        )
        .groupBy(
            "header_name",
            kind.otherwise("text").alias("kind"),
            value_hash.alias("value"),
        )
        .agg(F.expr("count(*) AS cells"), F.expr("count_if(row_idx = 0) AS manifests"))
        .select("*", _stem("header_name"))
    )


def _with_most_common_kind(headers: DataFrame, *keys: str) -> DataFrame:
    return (
        headers.groupBy(*keys, "kind")
        .agg(F.sum("cells").alias("cells"), F.sum("manifests").alias("manifests"))
        .groupBy(*keys)
        .agg(
            F.expr("max(struct(kind <> 'empty', cells, kind)).kind AS content_kind"),
            F.expr("sum(manifests) AS manifest_count"),
            F.expr("sum(IF(kind = 'empty', 0, cells)) AS filled_cells"),
        )
    )


def _find_similar_stems(stems: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Return (``node``, ``target``) edges between stems with similar names or values."""
    typo_pairs = _fuzzy_join_stems(stems, stems.select("stem")).select("stem", "other")

    trigrams = "array_distinct(transform(sequence(1, length(stem)), at -> substr('^' || stem || '$', at, 3)))"
    name_pairs = (
        find_similar_sets(
            stems.selectExpr("struct(*) AS owner", f"{trigrams} AS members"),
            SIMILARITY_PERCENT,
        )
        .filter(
            "owner_a.content_kind IN (owner_b.content_kind, 'empty') OR owner_b.content_kind = 'empty'"
        )
        .select("owner_a.stem", "owner_b.stem")
    )

    text_values = lookup_join(
        value_counts.filter("value IS NOT NULL"),
        stems.select("stem"),
        "stem",
        "left_semi",
    )
    candidates = find_similar_large_sets(
        text_values.selectExpr("stem AS owner", "value AS member"), SIMILARITY_PERCENT
    )
    content_pairs = candidates.filter(F.col("shared_count") >= MIN_SHARED_VALUES)
    return (
        typo_pairs.union(name_pairs)
        .union(content_pairs.select("owner_a", "owner_b"))
        .toDF("node", "target")
    )


def _fuzzy_join_stems(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each left ``stem`` to every right stem (renamed ``other``) within edit distance 1.

    Matching stems are equal after deleting at most one letter from each, so these deletion variants
    serve as the join key and avoid an all-pairs comparison.
    """
    deletion_variants = "transform(sequence(0, length(stem)), at -> left(stem, at) || substr(stem, at + 2))"
    join_key = F.explode(F.array_distinct(F.expr(deletion_variants))).alias("key")
    return (
        left.select("stem", join_key)
        .join(right.select("*", join_key).withColumnRenamed("stem", "other"), "key")
        .withColumn("slips", typo_distance(F.col("stem"), F.col("other")))
        .filter(
            f"slips <= IF(greatest(length(stem), length(other)) >= {MIN_FUZZY_MATCH_LENGTH}, 1, 0)"
        )
    )


def _stem(col_name: str) -> Column:
    """Strip non-letters and lowercase, falling back to the original value if it has no letters."""
    return F.coalesce(
        F.nullif(F.lower(F.regexp_replace(col_name, r"\P{L}+", "")), F.lit("")),
        col_name,
    ).alias("stem")
