"""Trace data files and specimens to their upstream files, specimens and participants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell
from sheafwork.functions.components import is_file_based
from sheafwork.functions.text import split_list
from sheafwork.operators.graph import (
    connected_components,
    count_sources,
    compute_shortest_paths,
)
from sheafwork.operators.links import (
    DATA_FILE,
    PARTICIPANT,
    SPECIMEN,
    has_withdrawn,
    introduced_names,
)
from sheafwork.operators.skew import lookup_join
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import materialize

# Files and specimens share one graph and their IDs can collide, so node IDs are prefixed by type.
_FILE_NODE, _SPECIMEN_NODE = "'f'", "'s'"


def specimen_lineage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each specimen to its participants through any chain of parent specimens."""
    run = Consolidation(spark, source, settings)
    records = _parse_lineage_records(
        run.conformed.filter("component IN ('Participant', 'Biospecimen')"), settings
    )
    specimen_participants = _select_participants(
        compute_shortest_paths(_build_specimen_edges(records)), _SPECIMEN_NODE, SPECIMEN
    )
    return (
        _names(records, SPECIMEN)
        .join(specimen_participants, SPECIMEN, "left")
        .toDF("biospecimen_id", "participant_id", "hops")
    )


def file_provenance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each file to the participants whose data it holds, through parent files and their specimens."""
    records = _parse_lineage_records(
        Consolidation(spark, source, settings).conformed, settings
    )
    return (
        _names(records, DATA_FILE)
        .join(_resolve_file_participants(records), DATA_FILE, "left")
        .toDF("data_file_id", "participant_id", "hops")
    )


def cohort_file_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct participants and files by diagnosis, organ and assay."""
    cohort_columns = {
        "primary_diagnosis": "Primary Diagnosis",
        "organ_site": "Organ Site",
    }
    records = _parse_lineage_records(
        Consolidation(spark, source, settings).conformed,
        settings,
        F.col("component"),
        cell("Participant ID").alias("diagnosed"),
        *(cell(attribute).alias(name) for name, attribute in cohort_columns.items()),
    )
    diagnoses = records.filter("component = 'Diagnosis'").selectExpr(
        f"diagnosed AS {PARTICIPANT}", *cohort_columns
    )
    assays = records.select(DATA_FILE, "component")
    return (
        _resolve_file_participants(records)
        .join(assays.distinct(), DATA_FILE)
        .join(diagnoses.distinct(), PARTICIPANT)
        .groupBy(*cohort_columns, "component")
        .agg(
            F.count_distinct(PARTICIPANT).alias("participant_count"),
            F.count_distinct(DATA_FILE).alias("file_count"),
        )
    )


def withdrawn_consent_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every stored entity that holds data from a withdrawn participant, with its release status.

    A participant is withdrawn if any of their records says so, ignoring case and whitespace. A
    record without a Data File ID is traced through its own parents and has a null ``data_file_id``.
    """
    run = Consolidation(spark, source, settings)
    file_entity_id = F.when(is_file_based(settings), F.col("entity_id")).alias(
        "entity_id"
    )
    records = _parse_lineage_records(
        run.conformed, settings, file_entity_id, has_withdrawn().alias("withdrawn")
    )
    # Parent lists can't reference IDs with commas. Double the commas in real IDs so synthetic IDs can't collide.
    node_id_expr = (
        f"coalesce(replace({DATA_FILE}, ',', ',,'), ',unnamed ' || entity_id)"
    )
    records = records.withColumns(
        {
            "data_file_id": F.col(DATA_FILE),
            DATA_FILE: F.expr(node_id_expr),
            PARTICIPANT: F.expr(f"IF(withdrawn, {PARTICIPANT}, NULL)"),
        }
    )
    entities = (
        records.filter("entity_id IS NOT NULL")
        .select(DATA_FILE, "data_file_id", "entity_id")
        .distinct()
    )
    affected_files = _resolve_file_participants(records).join(entities, DATA_FILE)
    return lookup_join(affected_files, run.released_ids, "entity_id").selectExpr(
        f"{PARTICIPANT} AS participant_id",
        "data_file_id",
        "entity_id",
        "released IS TRUE AS released",
    )


def unreleased_ancestors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find files that are upstream of released files but missing from the release."""
    run = Consolidation(spark, source, settings)
    records = _parse_lineage_records(run.file_records, settings, F.col("entity_id"))
    files = (
        lookup_join(records, run.released_ids, "entity_id")
        .groupBy(F.col(DATA_FILE).alias("node"))
        .agg(F.expr("count(released) > 0 AS is_source"))
    )
    descendant_counts = count_sources(
        _explode_parent_edges(records, DATA_FILE, "parent_files"), files
    )
    return descendant_counts.toDF(
        "data_file_id", "released_descendants", "nearest_hops"
    )


def derivation_families(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the derivation graph's connected components: files to release, move or withdraw together."""
    records = _parse_lineage_records(
        Consolidation(spark, source, settings).file_records, settings
    )
    files = _names(records, DATA_FILE)
    edges = lookup_join(
        _explode_parent_edges(records, DATA_FILE, "parent_files"),
        files.toDF("target"),
        "target",
        "left_semi",
    )
    non_root_members = connected_components(edges).toDF(DATA_FILE, "family_id")
    members = files.join(non_root_members, DATA_FILE, "left").withColumn(
        "family_id", F.coalesce("family_id", DATA_FILE)
    )
    return lookup_join(
        members, non_root_members.groupBy("family_id").count(), "family_id"
    ).selectExpr(
        f"{DATA_FILE} AS data_file_id",
        "family_id",
        "coalesce(count, 0) + 1 AS family_size",
    )


def _parse_lineage_records(
    conformed: DataFrame, settings: Settings, *extra_cols: Column
) -> DataFrame:
    """Extract the IDs each record defines and its parent references, materialized to avoid reparsing."""
    return materialize(
        conformed.select(
            *introduced_names(settings),
            cell("Parent Data File ID").alias("parent_files"),
            cell("Parent Biospecimen ID").alias("parent_specimens"),
            cell("Parent ID").alias("parents"),
            *extra_cols,
        )
    )


def _names(records: DataFrame, id_col: str) -> DataFrame:
    return records.select(id_col).filter(f"{id_col} IS NOT NULL").distinct()


def _explode_parent_edges(
    records: DataFrame, id_col: str, parents_col: str
) -> DataFrame:
    """Return an edge from each ``node`` in ``id_col`` to each ``target`` listed in ``parents_col``."""
    return records.filter(f"{id_col} IS NOT NULL").select(
        F.col(id_col).alias("node"), F.explode(split_list(parents_col)).alias("target")
    )


def _build_specimen_edges(records: DataFrame) -> DataFrame:
    """Build specimen-to-specimen edges and specimen-to-participant goal edges.

    An ID that is not a specimen has no outgoing edges, so only goal targets need validation.
    """
    parent_edges = _explode_parent_edges(records, SPECIMEN, "parents")
    participant_edges = lookup_join(
        parent_edges, _names(records, PARTICIPANT).toDF("target"), "target", "left_semi"
    )
    return _to_intermediate_edges(parent_edges, _SPECIMEN_NODE, _SPECIMEN_NODE).union(
        participant_edges.selectExpr(f"{_SPECIMEN_NODE} || node", "target", "true", "1")
    )


def _to_intermediate_edges(
    edges: DataFrame, node_prefix: str, target_prefix: str
) -> DataFrame:
    return edges.selectExpr(
        f"{node_prefix} || node AS node",
        f"{target_prefix} || target AS target",
        "false AS is_goal",
        "1 AS hops",
    )


def _resolve_file_participants(records: DataFrame) -> DataFrame:
    edges = (
        _to_intermediate_edges(
            _explode_parent_edges(records, DATA_FILE, "parent_files"),
            _FILE_NODE,
            _FILE_NODE,
        )
        .union(
            _to_intermediate_edges(
                _explode_parent_edges(records, DATA_FILE, "parent_specimens"),
                _FILE_NODE,
                _SPECIMEN_NODE,
            )
        )
        .union(_build_specimen_edges(records))
    )
    return _select_participants(compute_shortest_paths(edges), _FILE_NODE, DATA_FILE)


def _select_participants(paths: DataFrame, node_prefix: str, id_col: str) -> DataFrame:
    return paths.filter(f"startswith(node, {node_prefix})").selectExpr(
        f"substr(node, 2) AS {id_col}", f"target AS {PARTICIPANT}", "hops"
    )
