"""All queries by name. Each takes a session and a source, and optionally settings."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheafwork.learning import components, custom_headers, file_sizes, vocabulary
from sheafwork.lineage import attributes, folders, provenance
from sheafwork.plans import handover, refresh, single_tables, stages
from sheafwork.quality import files, headers, records, values
from sheafwork.reports import clinical, history, releases, sketches, storage
from sheafwork.streaming import activity, catalog, uploads

_ALL_QUERIES = (
    stages.file_locations,
    stages.find_manifests,
    stages.select_manifests,
    stages.discover_manifests,
    stages.read_manifests,
    stages.validate_manifests,
    stages.classify_components,
    stages.model_edges,
    stages.resolve_attributes,
    stages.conditional_attributes,
    stages.conform_rows,
    stages.combine_manifests,
    stages.combine_with_type_guessing,
    stages.data_dictionary,
    refresh.nightly_refresh,
    refresh.run_report,
    single_tables.publish_imaging_level2,
    single_tables.publish_sequencing_level2,
    single_tables.publish_biospecimen,
    single_tables.publish_accessory,
    handover.ingest_manifest_folder,
    handover.load_csv_tables,
    handover.export_transfer_packages,
    headers.dropped_columns,
    headers.header_near_misses,
    headers.recover_misspelled_columns,
    headers.header_layouts,
    headers.model_change_impact,
    headers.name_collisions,
    values.column_completeness,
    values.invalid_values,
    values.conditional_gaps,
    values.column_type_profile,
    values.null_token_losses,
    records.mixed_component_rows,
    records.duplicate_records,
    records.conflicting_annotations,
    records.reused_identifiers,
    records.broken_references,
    files.orphan_rows,
    files.relink_by_filename,
    files.unannotated_files,
    files.stale_annotations,
    files.cross_center_annotations,
    clinical.participant_overview,
    clinical.value_facets,
    releases.release_inventory,
    releases.release_growth,
    releases.released_without_metadata,
    releases.release_candidates,
    storage.storage_footprint,
    storage.duplicate_files,
    history.manifest_version_diff,
    history.record_history,
    sketches.approx_column_cardinality,
    sketches.approx_file_size_quantiles,
    sketches.approx_frequent_values,
    attributes.attribute_closure,
    folders.folder_paths,
    folders.folder_rollup,
    provenance.specimen_lineage,
    provenance.file_provenance,
    provenance.cohort_file_counts,
    provenance.withdrawn_consent_files,
    provenance.unreleased_ancestors,
    provenance.derivation_families,
    uploads.stream_manifest_ingest,
    uploads.stream_upload_validation,
    catalog.stream_folder_manifests,
    catalog.stream_storage_totals,
    activity.stream_nightly_activity,
    activity.stream_upload_sessions,
    activity.stream_files_awaiting_manifest,
    components.predict_manifest_component,
    components.predict_file_component,
    file_sizes.predict_file_size,
    vocabulary.harmonize_values,
    custom_headers.group_custom_headers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _ALL_QUERIES
}


def writes_tables(name: str) -> bool:
    """Whether a query takes a ``target`` folder for tables of its own."""
    return "target" in inspect.signature(QUERIES[name]).parameters
