"""The nightly refresh, which builds the published tables from the catalog and the submitted manifests."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.concurrency import run_concurrently
from sheafwork.functions.files import is_manifest_candidate
from sheafwork.functions.text import sql_text
from sheafwork.operators.layout import TableLayout, table_layouts
from sheafwork.operators.validation import select_validation_results
from sheafwork.plans.consolidation import ADDRESSES, Consolidation
from sheafwork.plans.publishing import (
    PublishResult,
    dictionary_rows,
    publish_components,
)
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Inputs, Source, locate_tables
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.manifest_files import resolve_storage_addresses
from sheafwork.sources.piecewise import TableSnapshot
from sheafwork.sources.scratch import materialize
from sheafwork.sources.warehouse import (
    Warehouse,
    get_partitions_by_component,
    union_all,
)

REFRESH_INPUTS = (
    "file_catalog",
    "projects",
    "centers",
    "data_model",
    "released_entities",
    "extra_descriptions",
)


def refresh(
    source: Source, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> PublishResult:
    """Rebuild the table of every component that has an accepted manifest.

    The manifests are read once into the combined table, and each component table is then built from
    its own partitions. A rejected manifest is skipped and listed in ``warehouse.report``, and a
    table whose component has no accepted manifest is left unchanged. ``warehouse.outcomes`` records
    the result for each table. The job is safe to rerun after any failure.

    Raises:
        MissingInput: If an input lacks a required column. Raised before anything is written.
        PublishError: If some tables could not be written.
    """
    run = Consolidation(warehouse.spark, source, settings, in_lanes=True)
    run.inputs.verify(*REFRESH_INPUTS)
    write_combined_rows(run, warehouse, run.combine(run.validated))
    return publish(run, warehouse, run.fetched)


def with_stored_manifests(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: Column | None = None,
) -> Source:
    """Return a source whose manifests are fetched from the catalog's storage paths instead of ``manifest_files``."""
    candidates = Inputs(spark, source, settings)["file_catalog"].filter(
        is_manifest_candidate(settings)
    )
    return locate_tables(source) | {
        ADDRESSES: resolve_storage_addresses(candidates, store)
    }


def write_combined_rows(
    run: Consolidation, warehouse: Warehouse, df: DataFrame
) -> TableSnapshot:
    """Overwrite the warehouse's combined table with ``df``, using a bucket count sized for its manifests."""
    digest, buckets = run_concurrently(
        warehouse.spark, lambda: compute_rules_digest(run), lambda: run.lanes.buckets
    )
    return warehouse.store_combined(df, digest, buckets)


def get_submitted_layouts(
    run: Consolidation, warehouse: Warehouse
) -> list[TableLayout]:
    """Return the table layout of every component that has combined rows."""
    components = zip(get_partitions_by_component(warehouse.combined.require()))
    return table_layouts(
        run.dictionary(
            create_literal_table(warehouse.spark, components, "component string")
        )
    )


def publish(
    run: Consolidation,
    warehouse: Warehouse,
    fetched: DataFrame,
    empty_others: bool = False,
) -> PublishResult:
    """Write the component tables and the report from the combined rows, and log what was ``fetched`` from storage."""
    layouts = get_submitted_layouts(run, warehouse)

    def write_report() -> None:
        status_cols = (
            "manifest_id",
            "center",
            "manifest_version",
            "status",
            "stated_component AS component",
        )
        validation_results = (
            warehouse.combined.read().selectExpr(*status_cols).distinct()
        )
        dictionary = dictionary_rows(
            warehouse, {layout.component: layout.as_json() for layout in layouts}
        )
        warehouse.report.replace(build_report_rows(validation_results, dictionary))
        if run.addresses is not None:
            sizes = fetched.selectExpr(
                "manifest_id", "bigint(octet_length(csv_text)) AS fetched_bytes"
            )
            warehouse.fetches.replace(
                validation_results.join(sizes, "manifest_id", "left")
            )

    return run_concurrently(
        warehouse.spark,
        lambda: publish_components(warehouse, layouts, run.settings, empty_others),
        write_report,
    )[0]


def compute_rules_digest(run: Consolidation) -> str:
    """Hash the data model and settings that determine how a manifest's text is converted to keyed records."""
    rule_expr = "to_json(struct(model_row, attribute_name, depends_on, valid_values))"
    model_hash = (
        run.inputs["data_model"]
        .selectExpr(f"bit_xor(xxhash64({rule_expr}))")
        .first()[0]
    )
    settings = run.settings
    rules = (
        model_hash,
        sorted(settings.null_tokens),
        sorted(settings.unexpanded_attributes),
        sorted(
            (name, sorted(extras)) for name, extras in settings.extra_attributes.items()
        ),
        sorted(settings.assay_tokens),
        settings.accessory_component,
        settings.accessory_link,
        settings.guess_types,
    )
    return hashlib.sha256(repr(rules).encode()).hexdigest()


def build_report_rows(
    validation_results: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build one report row per validated manifest and one per column that has only the default description."""
    manifests = validation_results.selectExpr(
        "status AS kind", "center", "component", "manifest_id AS subject"
    )
    undocumented = dictionary.filter("description_source = 'default'").selectExpr(
        "'undocumented_column' AS kind",
        "string(NULL) AS center",
        "component",
        "attribute AS subject",
    )
    return manifests.union(undocumented)


def summarize_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns, centers, manifests and non-null cells of each given component table."""

    def compute_row_metrics(component: str, table: DataFrame) -> DataFrame:
        null_checks = ", ".join(f"isnull(`{name}`)" for name in table.columns)
        return table.selectExpr(
            f"{sql_text(component)} AS component",
            f"{len(table.columns)}L AS column_count",
            "Center",
            "Manifest_Id",
            f"size(array_remove(array({null_checks}), true)) AS filled",
        )

    metric_dfs = [compute_row_metrics(name, table) for name, table in tables.items()]
    schema = "component string, column_count bigint, Center string, Manifest_Id string, filled int"
    return (
        union_all(spark, metric_dfs, schema)
        .groupBy("component", "column_count", "Center", "Manifest_Id")
        .agg(F.count("*").alias("rows"), F.sum("filled").alias("filled"))
        .groupBy("component")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("column_count").alias("column_count"),
            F.count_distinct("Center").alias("center_count"),
            F.count_distinct("Manifest_Id").alias("manifest_count"),
            F.sum("filled").alias("filled_cells"),
        )
    )


def nightly_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Run :func:`refresh` into ``target``, or a scratch folder, and summarize the written tables."""
    warehouse = Warehouse.at(spark, target)
    return summarize_tables(
        spark, warehouse.read_tables(refresh(source, warehouse, settings).written)
    )


def run_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write only the curators' report: accepted and rejected manifests, and undocumented columns."""
    run = Consolidation(spark, source, settings)
    validation_results = materialize(
        select_validation_results(run.validated, "manifest_id", "center")
    )
    components = (
        validation_results.filter("status = 'ok'").select("component").distinct()
    )
    report = Warehouse.at(spark, target).report
    return report.read(
        report.replace(
            build_report_rows(validation_results, run.dictionary(components))
        )
    )
