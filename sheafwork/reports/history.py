"""Change history across manifest versions, which the nightly overwrite doesn't retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.cells import render_cells
from sheafwork.functions.text import string_array_literal
from sheafwork.operators.discovery import deduplicate_uploads, get_multi_version_uploads
from sheafwork.operators.parsing import explode_records, header_names
from sheafwork.operators.skew import split_by_bloom_filter, with_successor
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import WIDE_CODEC, materialize, create_scratch_folder
from sheafwork.sources.tables import VersionedTable

_UPLOAD_COLUMNS = ["manifest_id", "version_number", "uploaded_at"]


def manifest_version_diff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count added, removed, changed and unchanged records between consecutive manifest versions."""
    run = Consolidation(spark, source, settings)
    records = materialize(
        _extract_keyed_records(run, get_multi_version_uploads(run.uploads)).drop(
            "cells"
        )
    )
    return (
        _compute_transitions(records)
        .groupBy("manifest_id", "version_number")
        .agg(
            F.expr("max(previous_version) AS previous_version"),
            F.expr("count_if(old IS NULL AND new IS NOT NULL) AS added_records"),
            F.expr("count_if(old IS NOT NULL AND new IS NULL) AS removed_records"),
            F.expr("count_if(old <> new) AS changed_records"),
            F.expr("count_if(old = new) AS same_records"),
        )
        .filter("previous_version IS NOT NULL")
    )


def record_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write an SCD Type 2 table of record states with the version and time ranges in which each was valid."""
    run = Consolidation(spark, source, settings)
    revision_flags = run.uploads.groupBy("manifest_id").agg(
        F.expr("min(version_number) < max(version_number) AS revised")
    )
    # Records in single-version manifests have only one state, so they skip change detection and its shuffle.
    revised, unrevised = split_by_bloom_filter(
        run.uploads, revision_flags.filter("revised"), "manifest_id"
    )
    records = materialize(
        _extract_keyed_records(run, deduplicate_uploads(revised)), WIDE_CODEC
    )
    changes = materialize(
        _compute_transitions(records, "cells").filter("old IS DISTINCT FROM new"),
        WIDE_CODEC,
    )
    unrevised_records = _extract_keyed_records(
        run, deduplicate_uploads(unrevised)
    ).withColumnRenamed("content", "new")
    history = (
        with_successor(
            changes, ["manifest_id", "record_key"], "version_number", "uploaded_at"
        )
        .unionByName(unrevised_records, allowMissingColumns=True)
        .filter("new IS NOT NULL")
        .selectExpr(
            "manifest_id",
            "record_key",
            "version_number AS from_version",
            "successor.version_number AS to_version",
            "uploaded_at AS valid_from",
            "successor.uploaded_at AS valid_to",
            "cells",
        )
    )
    table = VersionedTable(
        spark, target or create_scratch_folder(spark, "history"), history.schema
    )
    return table.read(table.replace(history))


def _extract_keyed_records(run: Consolidation, uploads: DataFrame) -> DataFrame:
    """Return the first record per ``record_key`` in each well-formed upload, with its ``content`` hash.

    Each such upload yields at least one row; ``content`` is null when the key is null.
    """
    parsed_uploads = run.parse(uploads).filter("NOT malformed")
    content_headers = F.array_except(
        header_names(), string_array_literal(["Id", "Uuid"])
    )
    id_headers = {"id": "Id", "uuid": "Uuid", "entity_id": "entityId"}
    # A 64-bit hash is sufficient because it is only compared with the record's previous hash.
    content_hash_sql = "xxhash64(zip_with(cell_names, cell_values, (n, v) -> IF(v IS NULL, NULL, xxhash64(n, v))))"
    return (
        explode_records(
            parsed_uploads, content_headers, _UPLOAD_COLUMNS, id_headers, outer=True
        )
        .withColumn("record_key", F.coalesce("id", "uuid", "entity_id"))
        .select(
            *_UPLOAD_COLUMNS,
            "record_key",
            F.expr(f"IF(record_key IS NULL, NULL, {content_hash_sql}) AS content"),
            render_cells().alias("cells"),
            F.expr(
                "row_number() OVER (PARTITION BY record_key, manifest_id, version_number"
                " ORDER BY row_idx) AS occurrence"
            ),
        )
        .filter("occurrence = 1")
        .drop("occurrence")
    )


def _compute_transitions(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the current (``new``) and previous version's (``old``) content hash per upload and record key."""
    versions = with_successor(
        records.select(*_UPLOAD_COLUMNS).distinct(),
        ["manifest_id"],
        "version_number",
        "uploaded_at",
    )
    previous_records = records.join(
        versions.filter("successor IS NOT NULL"), _UPLOAD_COLUMNS
    ).selectExpr(
        "manifest_id",
        "successor.*",
        "record_key",
        "content AS old",
        "version_number AS previous_version",
    )
    current_records = records.selectExpr(
        *_UPLOAD_COLUMNS, "record_key", "content AS new", *passthrough_cols
    )
    return current_records.join(
        previous_records, ["record_key", *_UPLOAD_COLUMNS], "full"
    )
