"""Publish individual component tables without running a full refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.concurrency import run_concurrently
from sheafwork.functions.components import is_component
from sheafwork.operators.dictionary import INTEGER_ATTRIBUTES
from sheafwork.operators.enrich import without_enrichment
from sheafwork.operators.layout import table_layouts
from sheafwork.plans.consolidation import Consolidation
from sheafwork.plans.publishing import PublishResult, publish_standalone
from sheafwork.plans.refresh import REFRESH_INPUTS
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.scratch import materialize_with_metrics
from sheafwork.sources.warehouse import Warehouse

# Downstream consumers depend on these columns, regardless of changes to the data model.
_PROVENANCE_COLUMNS = ("Center", "Manifest_Id", "Manifest_Version")
_FILE_COLUMNS = (
    "File_Size",
    "md5",
    "Cloud_Storage_Path",
    "Data_Release",
    "CDS_Release",
)
IMAGING_LEVEL2_COLUMNS = (
    "entityId",
    "Id",
    "Component",
    "Filename",
    "File_Format",
    "Data_File_ID",
    "Parent_Biospecimen_ID",
    "Parent_Data_File_ID",
    "Assay_Type",
    "Channel_Count",
    "Passed_QC",
    "Comments",
    "Genome_Build",
    "Pixel_Size_m_",
    *_PROVENANCE_COLUMNS,
    *_FILE_COLUMNS,
)
SEQUENCING_LEVEL2_COLUMNS = (
    "entityId",
    "Id",
    "Component",
    "Filename",
    "File_Format",
    "Data_File_ID",
    "Parent_Data_File_ID",
    "Parent_Biospecimen_ID",
    "Aligner",
    "Total_Reads",
    "Passed_QC",
    "Genome_Build",
    "Pixel_Size_m_",
    *_PROVENANCE_COLUMNS,
    *_FILE_COLUMNS,
)
BIOSPECIMEN_COLUMNS = (
    "entityId",
    "Id",
    "Component",
    "Biospecimen_ID",
    "Parent_ID",
    "Specimen_Type",
    "Storage_Method",
    "Tumor_Cells_",
    "Comments",
    "Temperature_C_",
    "Fixative",
    *_PROVENANCE_COLUMNS,
)
ACCESSORY_COLUMNS = (
    "entityId",
    "Id",
    "Component",
    "Dataset_Name",
    "Accessory_Entity_ID",
    "Data_Type",
    "Comments",
    *_PROVENANCE_COLUMNS,
    "Data_Release",
)


def refresh_tables(
    source: Source,
    warehouse: Warehouse,
    components: Sequence[str],
    settings: Settings = DEFAULTS,
) -> PublishResult:
    """Rebuild the tables of the given components, leaving the rest of the warehouse unchanged.

    Manifests of other components are filtered out after their first record has been parsed.
    """
    run = Consolidation(warehouse.spark, source, settings)
    needs_enrichment = any(map(settings.is_enriched, components))
    run.inputs.verify(
        *(
            table
            for table in REFRESH_INPUTS
            if needs_enrichment or table != "released_entities"
        )
    )
    records = run.keyed_records(
        run.accepted.filter(F.col("component").isin(*components))
    )
    output_df = run.enrich(records) if needs_enrichment else without_enrichment(records)
    dictionary = run.dictionary(
        create_literal_table(warehouse.spark, zip(set(components)), "component string")
    )
    (combined, metrics), layouts = run_concurrently(
        warehouse.spark,
        lambda: materialize_with_metrics(
            output_df, components=F.collect_set("component")
        ),
        lambda: table_layouts(dictionary),
    )
    submitted = [
        layout for layout in layouts if layout.component in metrics["components"]
    ]
    return publish_standalone(
        warehouse,
        submitted,
        lambda layout: layout.project(combined.filter(is_component(layout.component))),
        settings,
    )


def read_columns(
    warehouse: Warehouse, component: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a table. Missing columns are null, and a missing table reads as empty."""
    column_types = {
        name: "bigint" if name in INTEGER_ATTRIBUTES else "string" for name in columns
    }
    table = warehouse.table(component)
    if not table.current():
        return create_literal_table(
            warehouse.spark, [], ", ".join(map(" ".join, column_types.items()))
        )
    df = table.read()
    return df.selectExpr(
        *(
            name if name in df.columns else f"{column_types[name]}(NULL) AS {name}"
            for name in columns
        )
    )


def publish_imaging_level2(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Publish the level-2 imaging table with file sizes, checksums, locations and releases, and read it back."""
    warehouse = Warehouse.at(spark, target)
    refresh_tables(source, warehouse, ["ImagingLevel2"], settings)
    return read_columns(warehouse, "ImagingLevel2", IMAGING_LEVEL2_COLUMNS)


def publish_sequencing_level2(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Publish the level-2 RNA and exome tables, each with its own schema, and return their union."""
    warehouse = Warehouse.at(spark, target)
    components = ("BulkRNA-seqLevel2", "BulkWESLevel2")
    refresh_tables(source, warehouse, components, settings)
    rna, exome = (
        read_columns(warehouse, component, SEQUENCING_LEVEL2_COLUMNS).select(
            F.lit(component).alias("source_table"), "*"
        )
        for component in components
    )
    return rna.union(exome)


def publish_biospecimen(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Publish the biospecimen records, which have no file metadata or release labels, and read them back."""
    warehouse = Warehouse.at(spark, target)
    refresh_tables(source, warehouse, ["Biospecimen"], settings)
    return read_columns(warehouse, "Biospecimen", BIOSPECIMEN_COLUMNS)


def publish_accessory(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Publish the accessory records, with IDs and labels from the release list, and read them back."""
    warehouse = Warehouse.at(spark, target)
    refresh_tables(source, warehouse, [settings.accessory_component], settings)
    return read_columns(warehouse, settings.accessory_component, ACCESSORY_COLUMNS)
