"""CSV ingestion and export jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.text import sanitize_name, sql_text
from sheafwork.operators.catalog import select_file_metadata
from sheafwork.operators.enrich import FILE_METADATA_COLUMNS
from sheafwork.operators.layout import SPARK_TYPES, TableLayout
from sheafwork.operators.parsing import explode_records, header_names, parse_manifests
from sheafwork.plans.consolidation import Consolidation
from sheafwork.plans.publishing import publish_standalone
from sheafwork.plans.refresh import REFRESH_INPUTS, get_submitted_layouts
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.manifest_files import read_manifest_folder, write_manifest_folder
from sheafwork.sources.scratch import create_scratch_folder
from sheafwork.sources.tables import CsvTable, VersionedTable
from sheafwork.sources.warehouse import (
    Warehouse,
    get_partitions_by_component,
    to_storage_name,
    union_all,
)

_TRANSFER_LIST_SCHEMA = (
    "cds_release string, entity_id string, file_name string, file_size bigint, md5 string, "
    "cloud_storage_path string, list string"
)
_HELD_BACK = "held_back"


def ingest_folder(
    spark: SparkSession,
    root: str,
    target: str,
    settings: Settings = DEFAULTS,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Parse a directory tree of manifest files into ``target`` and return statistics for every file.

    The ``records`` table holds each record with its source file and ``row_idx``; a file without records
    has one row with a null index. The ``malformed`` table lists the rejected files. For a large
    tree, pass ``listing``, a table with the ``path`` of each file under the root.
    """
    parsed = parse_manifests(
        read_manifest_folder(spark, root, listing), settings.null_tokens
    )
    validated = parsed.withColumn(
        "malformed", F.expr("malformed IS NOT FALSE")
    ).withColumn("records", F.expr("IF(malformed, NULL, records)"))
    file_cols = ["manifest_id", "center_code", "malformed"]
    exploded = explode_records(validated, header_names(), file_cols, outer=True)
    table = VersionedTable(spark, f"{target}/records", exploded.schema)
    records = table.read(table.replace(exploded))
    VersionedTable(spark, f"{target}/malformed").replace(
        records.filter("malformed").select("center_code", "manifest_id")
    )

    metric_exprs = {
        "header_count": "max(size(cell_names))",
        "record_count": "count(row_idx)",
        "filled_cells": "sum(size(array_compact(cell_values)))",
        "cell_chars": "sum(length(concat_ws('', cell_values)))",
    }
    return records.groupBy(*file_cols).agg(
        *(
            F.expr(f"IF(malformed, NULL, bigint({sql})) AS {name}")
            for name, sql in metric_exprs.items()
        )
    )


def ingest_manifest_folder(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Download the chosen manifests to a new scratch directory and ingest them from there."""
    download_dir = create_scratch_folder(spark, "manifests")
    manifests = Consolidation(spark, source, settings).fetched.select(
        "center_code", "manifest_id", "csv_text"
    )
    listing = write_manifest_folder(manifests, download_dir)
    return ingest_folder(
        spark,
        download_dir,
        target or create_scratch_folder(spark, "ingest"),
        settings,
        listing,
    )


def load_csv_tables(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Export every table as CSV, load it with its declared schema, and profile the loaded data.

    The CSV folders are written under ``csv`` in the target. Types and descriptions come from the
    data dictionary, never from schema inference.
    """
    run = Consolidation(spark, source, settings)
    run.inputs.verify(*REFRESH_INPUTS)
    warehouse = Warehouse.at(spark, target)
    staging = Warehouse.at(spark)
    snapshot = staging.store_combined(run.combine(run.accepted))
    partitions = get_partitions_by_component(snapshot)

    def round_trip_csv(layout: TableLayout) -> DataFrame:
        csv_table = CsvTable(
            spark,
            f"{warehouse.root}/csv/{to_storage_name(layout.component)}",
            layout.schema,
        )
        component_df = staging.combined.read(
            snapshot, partitions[layout.component].values()
        )
        return csv_table.read(csv_table.replace(layout.project(component_df)))

    result = publish_standalone(
        warehouse, get_submitted_layouts(run, staging), round_trip_csv, settings
    )
    return profile_columns(warehouse, result.written)


def profile_columns(warehouse: Warehouse, components: Sequence[str]) -> DataFrame:
    """Count rows, non-null cells, distinct values and characters per column of the given component tables."""
    spark = warehouse.spark
    tables = warehouse.read_tables(components)
    type_names = {data_type: name for name, data_type in SPARK_TYPES.items()}
    columns = [
        (component, position, column.name, type_names[column.dataType])
        for component, table in tables.items()
        for position, column in enumerate(table.schema)
    ]
    cell_dfs = [
        table.selectExpr(
            f"{sql_text(component)} AS component",
            f"posexplode(array({', '.join(f'string(`{name}`)' for name in table.columns)}))",
        )
        for component, table in tables.items()
    ]
    metrics = (
        union_all(spark, cell_dfs, "component string, pos int, col string")
        .groupBy("component", "pos", "col")
        .count()
        .groupBy("component", "pos")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(col IS NULL, 0, count)) AS filled_cells"),
            F.expr("count(col) AS distinct_values"),
            F.expr("coalesce(sum(length(col) * count), 0) AS cell_chars"),
        )
    )
    columns_df = create_literal_table(
        spark,
        columns,
        "component string, pos int, column_name string, data_type string",
    )
    return columns_df.join(metrics, ["component", "pos"]).drop("pos")


def export_transfer_packages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write one CSV file list per transfer package, overwriting any earlier export, and read it back.

    An archive needs each file's name, size, checksum and storage path. Files missing any of these go
    to a shared ``held_back`` list instead.
    """
    run = Consolidation(spark, source, settings)
    package_entities = (
        run.inputs["released_entities"]
        .select("cds_release", "entity_id")
        .dropna()
        .distinct()
    )
    file_metadata = select_file_metadata(
        run.live_files.withColumnRenamed("entity_name", "file_name"), "file_name"
    )

    is_complete = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in ("file_name", *FILE_METADATA_COLUMNS)
        )
    )
    package_folder = F.concat_ws(
        "_", F.substring(sanitize_name("cds_release"), 1, 64), F.md5("cds_release")
    )
    entries = package_entities.join(file_metadata, "entity_id", "left").select(
        "cds_release",
        "entity_id",
        "file_name",
        *FILE_METADATA_COLUMNS,
        F.when(is_complete, package_folder).otherwise(_HELD_BACK).alias("list"),
    )
    csv_table = CsvTable(
        spark,
        target or create_scratch_folder(spark, "packages"),
        _TRANSFER_LIST_SCHEMA,
        ["list"],
    )
    exported = csv_table.read(csv_table.replace(entries.hint("rebalance", "list")))
    outcome = F.when(F.col("list") == _HELD_BACK, "held").otherwise("listed")
    return exported.withColumn("outcome", outcome).drop("list")
