"""Participant summaries and search facets over the published tables, for researchers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell
from sheafwork.functions.components import is_component
from sheafwork.operators import enrich, model
from sheafwork.operators.conform import with_id_cells
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize

_DAY_PATTERN = r"\A-?[0-9]{1,9}\z"


def participant_overview(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per participant with their first diagnosis and latest visit.

    The three clinical components are combined in a single aggregation rather than joined,
    which avoids fan-out between a participant's diagnoses and visits.
    """
    run = Consolidation(spark, source, settings)
    clinical_components = ("Participant", "Diagnosis", "ClinicVisit")
    is_enrolment, is_diagnosis, is_visit = map(is_component, clinical_components)
    diagnosis_day = _parse_days("Days to Diagnosis")
    visit_day = _parse_days("Days to Visit")

    def build_sortable_struct(
        condition: Column, sort_keys: list[Column], **fields: Column
    ) -> Column:
        aliased_fields = [value.alias(name) for name, value in fields.items()]
        return F.when(
            condition, F.struct(*sort_keys, "manifest_id", "row_idx", *aliased_fields)
        )

    return (
        run.conformed.filter(F.col("component").isin(*clinical_components))
        .select(
            cell("Participant ID").alias("participant_id"),
            build_sortable_struct(
                is_enrolment,
                [],
                center=F.col("center"),
                sex=cell("Sex"),
                vital_status=cell("Vital Status"),
            ).alias("enrolment"),
            build_sortable_struct(
                is_diagnosis,
                [diagnosis_day.isNull(), diagnosis_day],
                primary_diagnosis=cell("Primary Diagnosis"),
                organ_site=cell("Organ Site"),
            ).alias("diagnosis"),
            build_sortable_struct(
                is_visit,
                [visit_day.isNull(), -visit_day],
                last_visit_day=visit_day,
                disease_status=cell("Disease Status"),
            ).alias("visit"),
        )
        .groupBy("participant_id")
        .agg(
            *(F.min(name).alias(name) for name in ("enrolment", "diagnosis", "visit")),
            F.count("diagnosis").alias("diagnosis_rows"),
            F.count("visit").alias("visit_rows"),
        )
        .filter("participant_id IS NOT NULL AND enrolment IS NOT NULL")
        .select(
            "participant_id",
            "enrolment.center",
            "enrolment.sex",
            "enrolment.vital_status",
            "diagnosis.primary_diagnosis",
            "diagnosis.organ_site",
            "visit.last_visit_day",
            "visit.disease_status",
            "diagnosis_rows",
            "visit_rows",
        )
    )


def value_facets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all allowed values, including unused ones, with counts of published rows, centers and released rows."""
    run = Consolidation(spark, source, settings)
    records = enrich.drop_duplicate_rows(
        enrich.with_release_key(run.conformed, settings)
    )
    published_records = enrich.attach_releases(records, run.releases, settings)
    cells = with_id_cells(published_records).selectExpr(
        "*", "posexplode(cell_names) AS (position, attribute)"
    )
    # Group cells without an allowed value under null so that every component appears in the counts.
    allowed_value_sql = "IF(array_contains(valid_values, cell_values[position]), cell_values[position], NULL)"
    facet_keys = ["component", "attribute", "allowed_value"]
    counts = materialize(
        model.attach_allowed_values(cells, run.controlled_terms, "left")
        .withColumn("allowed_value", F.expr(allowed_value_sql))
        .filter("allowed_value IS NOT NULL OR position = 0")
        .groupBy(*facet_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("center").alias("center_count"),
            F.count("data_release").alias("released_rows"),
        )
    )
    attributes = model.resolve_attributes(
        counts.select("component").distinct(), run.templates, settings
    )
    rank_window = Window.partitionBy("component", "attribute").orderBy(
        F.desc("row_count"), "allowed_value"
    )
    return (
        model.attach_allowed_values(attributes, run.controlled_terms)
        .selectExpr(
            "component",
            "attribute",
            "explode(array_distinct(valid_values)) AS allowed_value",
        )
        .join(counts, facet_keys, "left")
        .fillna(0)
        .withColumn("facet_rank", F.row_number().over(rank_window).cast("bigint"))
    )


def _parse_days(attribute: str) -> Column:
    raw_value = cell(attribute)
    return F.when(raw_value.rlike(_DAY_PATTERN), raw_value).cast("bigint")
