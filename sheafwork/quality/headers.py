"""Data quality checks that validate submitted headers against the data model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafwork.functions.text import normalize_alphanumeric, sanitize_name
from sheafwork.operators.conform import conform_records, with_rendered_cells
from sheafwork.operators.dictionary import build_table_columns
from sheafwork.operators.parsing import explode_columns, header_names
from sheafwork.operators.validation import unknown_headers
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source, locate_tables
from sheafwork.sources.scratch import create_scratch_folder
from sheafwork.sources.tables import VersionedTable

# Fuzzy match thresholds: maximum edit distance and minimum header length (shorter names match almost anything).
MAX_HEADER_EDITS = 2
MIN_HEADER_LENGTH = 4


def dropped_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return submitted columns that are not in the data model, with the number of cells dropped."""
    run = Consolidation(spark, source, settings)
    return (
        explode_columns(run.accepted, unknown_headers(), "component", "center")
        .groupBy("component", "header_name")
        .agg(
            F.count("*").alias("manifest_count"),
            F.count_distinct("center").alias("center_count"),
            F.sum(F.size("filled")).alias("lost_cells"),
        )
    )


def header_near_misses(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dropped headers that are likely misspellings of an attribute missing from their manifest."""
    run = Consolidation(spark, source, settings)
    manifests = _with_misspelled_headers(run.accepted)
    return (
        explode_columns(
            manifests, F.col("misses.header_name"), "manifest_id", "component", "misses"
        )
        .withColumn(
            "miss", F.expr("filter(misses, miss -> miss.header_name = header_name)[0]")
        )
        .selectExpr(
            "manifest_id",
            "header_name",
            "component",
            "miss.attribute",
            "miss.edit_distance",
            "bigint(size(filled)) AS lost_cells",
        )
    )


def recover_misspelled_columns(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write conformed rows with misspelled headers corrected and a count of recovered cells per row.

    If several headers match one attribute, the lowest edit distance is used, with ties broken in code
    point order. Headers are renamed within each manifest's row, so the correction adds no shuffle.
    """
    run = Consolidation(spark, source, settings)
    best_matches_sql = "filter(misses, (miss, at) -> array_position(misses.attribute, miss.attribute) = at + 1)"
    positions_sql = (
        "transform(repairs.header_name, name -> int(array_position(header, name)) - 1)"
    )
    rename_sql = "transform(header, (name, at) -> nvl(get(repairs, array_position(places, at) - 1).attribute, name))"
    repaired_manifests = (
        _with_misspelled_headers(run.accepted)
        .withColumn("repairs", F.expr(best_matches_sql))
        .withColumn("places", F.explode(F.array(F.expr(positions_sql))))
        .withColumn("header", F.expr(rename_sql))
    )
    recovered_count = F.expr(
        "bigint(size(filter(places, at -> get(record, at) IS NOT NULL)))"
    )
    records = with_rendered_cells(
        conform_records(repaired_manifests, "places", "record")
    )
    result = records.withColumn("recovered_cells", recovered_count).drop(
        "places", "record"
    )
    table = VersionedTable(
        spark, target or create_scratch_folder(spark, "repaired"), result.schema
    )
    return table.read(table.replace(result))


def header_layouts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report schema drift: each component's header sets, with upload counts and first and last seen times.

    Uploads are validated in their input partitions to avoid shuffling the raw text.
    """
    run = Consolidation(spark, source, settings)
    return (
        run.judge(run.uploads)
        .filter("status = 'ok'")
        .select(
            "component",
            F.concat_ws("|", header_names()).alias("layout"),
            "manifest_id",
            "version_number",
            "uploaded_at",
        )
        .groupBy("component", "layout")
        .agg(
            F.count_distinct("manifest_id", "version_number").alias("upload_count"),
            F.count_distinct("manifest_id").alias("manifest_count"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )


def model_change_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the columns the draft model adds to or drops from each table, with affected cell counts."""
    run = Consolidation(spark, source, settings)
    tables = locate_tables(source)
    draft_run = Consolidation(
        spark, tables | {"data_model": tables["data_model_draft"]}, settings
    )
    manifests = draft_run.with_attributes(
        run.accepted.selectExpr(
            "component", "header", "records", "attributes AS present"
        )
    ).withColumn("drafted", F.expr("coalesce(attributes, array())"))
    changed_attributes = F.expr(
        "array_except(present, drafted) || array_except(drafted, present)"
    )
    return (
        explode_columns(manifests, changed_attributes, "component", "present")
        .groupBy(
            "component",
            F.expr("header_name AS attribute"),
            F.expr(
                "IF(array_contains(present, header_name), 'dropped', 'added') AS change_kind"
            ),
        )
        .agg(
            F.count_if("has_header").alias("manifest_count"),
            F.sum(F.size("filled")).alias("cell_count"),
        )
    )


def name_collisions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return table and column names that collide in a warehouse that ignores case and punctuation.

    Columns are checked for every template in the model, so collisions are detected before a
    component's first manifest is submitted.
    """
    run = Consolidation(spark, source, settings)
    tables = run.components.selectExpr(
        "'table' AS kind", "'' AS scope_name", "component AS original_name"
    )
    templates = run.terms.filter("depends_on IS NOT NULL").selectExpr(
        "replace(attribute_name, ' ') AS component"
    )
    columns = build_table_columns(run.with_attributes(templates), settings).selectExpr(
        "'column' AS kind", "component AS scope_name", "attribute AS original_name"
    )
    return (
        tables.union(columns)
        .withColumn("stored_name", F.lower(sanitize_name("original_name")))
        .withColumn(
            "name_count",
            F.count("*").over(Window.partitionBy("kind", "scope_name", "stored_name")),
        )
        .filter("name_count > 1")
    )


def _with_misspelled_headers(manifests: DataFrame) -> DataFrame:
    """Add ``misses``: each misspelled header and its closest missing attribute, sorted by edit distance."""

    def find_best_match(header: Column) -> Column:
        def score_candidate(attribute: Column) -> Column:
            distance = F.levenshtein(
                normalize_alphanumeric(header), normalize_alphanumeric(attribute)
            ).cast("bigint")
            return F.struct(
                distance.alias("edit_distance"),
                header.alias("header_name"),
                attribute.alias("attribute"),
            )

        return F.array_min(
            F.transform(F.array_except("attributes", "header"), score_candidate)
        )

    eligible_headers = F.filter(
        unknown_headers(),
        lambda header: F.length(normalize_alphanumeric(header)) >= MIN_HEADER_LENGTH,
    )
    matches = F.filter(
        F.transform(eligible_headers, find_best_match),
        lambda match: match["edit_distance"] <= MAX_HEADER_EDITS,
    )
    return manifests.withColumn("misses", F.explode(F.array(F.sort_array(matches))))
