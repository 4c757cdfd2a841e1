"""Test every exact query against hand-computed expected rows on the small consortium dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from sheafwork import parsed_once
from sheafwork.queries import QUERIES
from tests.helpers import assert_same_rows, utc, write_tables
from tests.small_consortium import CHECKSUM, FEBRUARY, FIXED_AT, MAY, small_consortium

IMAGING = "ImagingLevel2"
EXOME = "BulkWESLevel2"
SPECIMEN = "Biospecimen"
ACCESSORY = "AccessoryManifest"
JUNE = utc("2023-06-01")
JULY = utc("2023-07-01")
DAY = 86_400
EXAMPLES = {}


def example(name, *expected_rows, columns="*", where="true"):
    EXAMPLES[name] = (columns.split(", "), where, list(expected_rows))


example(
    "file_locations",
    ("f1", "North", "s3://b/k1"),
    ("f2", "North", "s3://b/k2"),
    ("f3", "North", None),
    ("f4", "South", None),
    ("f5", "North", None),
    ("m9", None, None),
    columns="entity_id, center, cloud_storage_path",
    where="entity_id < 'm' OR entity_id = 'm9'",
)
example(
    "find_manifests",
    ("m8", "chosen"),
    ("m10", "shadowed"),
    ("m9", "unapproved_project"),
    columns="manifest_id, fate",
    where="parent_id >= 'd8'",
)
example(
    "select_manifests",
    ("d8", "m8", "p2", JULY, 2),
    ("d9", "m9", "p3", MAY, 1),
    where="parent_id >= 'd8'",
)
example(
    "discover_manifests",
    ("m3", "d3", "p1", "North", "c1", 4),
    where="manifest_id IN ('m3', 'm9', 'm10')",
)
example(
    "read_manifests",
    ("Component", "Participant"),
    ("Participant ID", "P2"),
    ("Consent Group", " With drawn"),
    columns="header_name, cell_value",
    where="manifest_id = 'm1' AND row_idx = 1",
)
example(
    "classify_components",
    ("Participant", False, False, 1, 3, False),
    ("Diagnosis", False, False, 1, 3, False),
    (SPECIMEN, False, False, 1, 3, False),
    (IMAGING, True, False, 1, 5, False),
    (EXOME, True, False, 1, 3, False),
    (ACCESSORY, False, True, 1, 2, False),
    ("Dose", False, False, 1, 1, True),
)
example(
    "model_edges",
    (0, "Frozen", None),
    (1, "Fixed", "Fixed"),
    (2, "None", None),
    columns="item_index, item, target_name",
    where="attribute_name = 'Storage Method'",
)
example("conditional_attributes", (SPECIMEN, "Storage Method", "Fixed", "Fixative"))
example(
    "attribute_closure",
    (SPECIMEN, "Fixative", 1, True),
    (SPECIMEN, "Buffer", 2, False),
    where="depth > 0",
)
example(
    "data_dictionary",
    ("Id", "string", "The record's id", "settings"),
    ("Fixative", "string", "About Fixative", "model"),
    ("Manifest_Version", "integer", "Description unavailable.", "default"),
    columns="column_name, data_type, description, description_source",
    where="component = 'Biospecimen' AND attribute IN ('Id', 'Uuid', 'Fixative', 'Manifest_Version', 'md5')",
)
example(
    "name_collisions",
    ("column", "Dose", "A B", "a_b", 2),
    ("column", "Dose", "A-B", "a_b", 2),
)
example(
    "run_report",
    ("ok", "South", "Dose", "m7"),
    ("unknown_component", "South", "Nope", "m8"),
    ("undocumented_column", None, "Participant", "Sex"),
    where="subject IN ('m7', 'm8', 'm9', 'm10', 'Sex', 'Id')",
)
example(
    "nightly_refresh",
    ("Participant", 3, 8, 1, 1, 17),
    ("Diagnosis", 3, 8, 1, 1, 18),
    (SPECIMEN, 3, 9, 1, 1, 20),
    (IMAGING, 5, 14, 1, 1, 47),
    (EXOME, 4, 12, 1, 1, 32),
    (ACCESSORY, 2, 7, 1, 1, 11),
)
example(
    "publish_imaging_level2",
    ("f1", None, 10, None, None),
    ("f2", "F1", 10, "R1", None),
    ("f2", "F1", 10, "R2", "pkg"),
    ("f3", None, None, "R2", "pkg"),
    (None, "F0", None, None, None),
    columns="entityId, Parent_Data_File_ID, File_Size, Data_Release, CDS_Release",
)
example(
    "publish_sequencing_level2",
    (EXOME, "W1", None, "s3://b/k1", None),
    (EXOME, "F2", None, "s3://b/k2", "R1"),
    (EXOME, "F2", None, "s3://b/k2", "R2"),
    (EXOME, "W3", None, None, None),
    columns="source_table, Data_File_ID, Aligner, Cloud_Storage_Path, Data_Release",
)
example(
    "publish_biospecimen",
    ("b1", "P1", "Fixed", None, 4),
    ("b2", "P2", "frozen", None, 4),
    ("b3", "S2, S3", None, None, 4),
    columns="Id, Parent_ID, Storage_Method, Fixative, Manifest_Version",
)
example(
    "publish_accessory",
    ("f3", "f3", "South", "R2"),
    ("f1", "f1", "South", None),
    columns="entityId, Accessory_Entity_ID, Center, Data_Release",
)
example(
    "load_csv_tables",
    ("File_Size", "integer", 5, 3, 1, 6),
    ("md5", "string", 5, 3, 2, 96),
    ("Id", "string", 5, 0, 0, 0),
    columns="* EXCEPT (component)",
    where="component = 'ImagingLevel2' AND column_name IN ('File_Size', 'md5', 'Id')",
)
example(
    "ingest_manifest_folder",
    ("m6", "c2", False, 2, 2, 4, 38),
    ("m7", "c2", False, 1, 1, 1, 4),
    ("m8", "c2", False, 1, 1, 1, 4),
    where="manifest_id > 'm5'",
)
example(
    "recover_misspelled_columns",
    (
        "m3",
        0,
        "Biospecimen ID=S1|Fixative=Formalin|Parent ID=P1|Storage Method=Fixed",
        1,
    ),
    columns="manifest_id, row_idx, cells, recovered_cells",
    where="recovered_cells > 0",
)
example(
    "export_transfer_packages",
    ("pkg", "f2", "b.tif", 10, CHECKSUM.upper(), "s3://b/k2", "listed"),
    ("pkg", "f3", "c.tif", None, None, None, "held"),
)
example(
    "model_change_impact",
    (SPECIMEN, "Storage Method", "dropped", 1, 2),
    (SPECIMEN, "Fixative", "dropped", 0, 0),
    (SPECIMEN, "Freezer", "added", 1, 1),
    *(("Diagnosis", name, "dropped", 0, 0) for name in ("entityId", "Uuid", "Id")),
    *(
        ("Diagnosis", name, "dropped", 1, 3)
        for name in ("Participant ID", "Primary Diagnosis", "Days to Diagnosis")
    ),
)
example(
    "dropped_columns",
    (SPECIMEN, "Component", 1, 1, 3),
    (SPECIMEN, "Fixatve", 1, 1, 1),
    (SPECIMEN, "Freezer", 1, 1, 1),
    (EXOME, "Component", 1, 1, 2),
    where="startswith(component, 'B')",
)
example("header_near_misses", ("m3", "Fixatve", SPECIMEN, "Fixative", 1, 1))
example(
    "header_layouts",
    (SPECIMEN, "Biospecimen ID|Component|Id", 1, 1, MAY, MAY),
    (
        SPECIMEN,
        "Biospecimen ID|Component|Fixatve|Freezer|Id|Parent ID|Storage Method",
        1,
        1,
        FIXED_AT,
        FIXED_AT,
    ),
    (EXOME, "Component|Data File ID|entityId", 1, 1, FEBRUARY, FEBRUARY),
    where="startswith(component, 'B')",
)
example(
    "column_completeness",
    ("entityId", 3, 0),
    ("Id", 3, 0),
    ("Participant ID", 3, 3),
    ("Sex", 3, 2),
    ("Consent Group", 3, 3),
    columns="attribute, row_count, filled_rows",
    where="component = 'Participant' AND fill_rate = filled_rows / 3",
)
example(
    "invalid_values", (SPECIMEN, "North", "Storage Method", "frozen", 1, 1, "Frozen")
)
example("conditional_gaps", ("m3", 0, "Storage Method", "Fixative", "Fixed", "North"))
example(
    "column_type_profile",
    ("Diagnosis", "Days to Diagnosis", 3, 2, 0, 0, 1, "string"),
    where="other_cells < filled_cells",
)
example(
    "null_token_losses",
    ("Participant", "Sex", "NA", 1, 1, False),
    (SPECIMEN, "Storage Method", "None", 1, 1, True),
)
example(
    "mixed_component_rows",
    ("m1", 2, "Participant", "participant", "spelling"),
    ("m2", 2, "Diagnosis", None, "blank"),
    ("m5", 1, EXOME, None, "blank"),
    ("m5", 2, EXOME, "Other", "different"),
)
example("duplicate_records", ("m4", 1, IMAGING, 2, 1, 1))
example("conflicting_annotations", ("f1", "Data File ID", 2, 2, "F1", "W1"))
example(
    "reused_identifiers",
    ("Participant ID", "P1", 2, 1, 1),
    ("Data File ID", "F2", 2, 2, 2),
)
example(
    "broken_references",
    ("m2", 2, "Participant ID", "P9", "Diagnosis", "North"),
    ("m4", 4, "Parent Data File ID", "F0", IMAGING, "North"),
)
example(
    "orphan_rows",
    ("m4", 4, IMAGING, "North", None, "no_id"),
    ("m5", 2, EXOME, "South", "gone", "not_in_catalog"),
)
example("relink_by_filename", ("m4", 4, "e.tif", 1, "f5"))
example("unannotated_files", ("North", "d4", 3, 1, 7), ("South", "d8", 1, 1, 5))
example("stale_annotations", ("m4", "North", MAY, 3, 1, JUNE))
example("cross_center_annotations", ("South", "p1", "North", 2, 2))
example(
    "participant_overview",
    ("P1", "North", "female", None, "Glioma", None, None, None, 2, 0),
    ("P2", "North", *[None] * 6, 0, 0),
)
example(
    "value_facets",
    (SPECIMEN, "Storage Method", "Fixed", 1, 1, 0, 1),
    (SPECIMEN, "Storage Method", "Frozen", 0, 0, 0, 2),
    (SPECIMEN, "Storage Method", "None", 0, 0, 0, 3),
    (SPECIMEN, "Fixative", "Formalin", 0, 0, 0, 1),
)
example(
    "release_inventory",
    (0, "R1", "North", IMAGING, 1, 10, 0),
    (0, "R1", "South", EXOME, 1, 10, 0),
    (0, "R2", "North", IMAGING, 2, 10, 1),
    (0, "R2", "South", EXOME, 1, 10, 0),
    (1, "R1", "North", None, 1, 10, 0),
    (1, "R1", "South", None, 1, 10, 0),
    (1, "R2", "North", None, 2, 10, 1),
    (1, "R2", "South", None, 1, 10, 0),
    (2, "R1", None, None, 1, 10, 0),
    (2, "R2", None, None, 2, 10, 1),
    (3, None, None, None, 2, 10, 1),
)
example("release_growth", ("R1", 2, 2, 15, 2, 15), ("R2", 3, 2, 0, 4, 15))
example(
    "released_without_metadata",
    ("f4", "R1", "no_record", "South"),
    ("f6", "R2", "excluded_project", None),
    ("lost", None, "not_in_catalog", None),
)
example("release_candidates", ("f1", "North", 10, 2, "conflicting"))
example(
    "storage_footprint",
    ("North", "s3", "b", 2, 20, 10, 1, 10),
    ("North", None, None, 6, 7, 7, 1, 0),
    ("South", "gs", None, 1, 5, 5, 1, 5),
    ("South", None, None, 5, 0, None, 0, 0),
    (None, None, None, 1, 0, None, 0, 0),
)
example("duplicate_files", (CHECKSUM, 10, 2, 1, "f1", 10))
example("manifest_version_diff", ("m3", 4, 1, 2, 1, 1, 0))
example(
    "record_history",
    ("b1", 1, 4, MAY, FIXED_AT),
    ("b9", 1, 4, MAY, FIXED_AT),
    *((f"b{n}", 4, None, FIXED_AT, None) for n in (1, 2, 3)),
    columns="record_key, from_version, to_version, valid_from, valid_to",
    where="manifest_id = 'm3'",
)

example(
    "folder_paths",
    ("f3", "p1", 2, "images/raw/c.tif", True),
    ("f4", "d8", 0, "d.tif", False),
    ("f6", None, None, None, False),
    ("empty", "p1", 1, "images/", False),
    where="entity_id IN ('f3', 'f4', 'f6', 'empty')",
)
example(
    "folder_rollup",
    ("d4", 4, 5, 27, 1, JUNE),
    ("sub", 1, 1, 0, 0, None),
    ("empty", 0, 0, 0, 0, None),
    ("ring1", 1, 1, 100, 0, None),
    ("ring2", 0, 1, 100, 0, None),
)
example("specimen_lineage", ("S1", "P1", 1), ("S2", "P2", 1), ("S3", "P2", 2))
example(
    "file_provenance",
    ("F1", "P1", 2),
    ("F2", "P1", 3),
    *((name, None, None) for name in ("F5", "W1", "W3")),
)
example(
    "cohort_file_counts",
    *(
        (name, None, *counts)
        for name in ("Melanoma", "Glioma")
        for counts in ((IMAGING, 1, 2), (EXOME, 1, 1))
    ),
)
example("withdrawn_consent_files", ("P2", None, "f3", True))
example("unreleased_ancestors", ("F1", 1, 1))
example(
    "derivation_families",
    ("F1", "F1", 2),
    ("F2", "F1", 2),
    *((name, name, 1) for name in ("F5", "W1", "W3")),
)

example(
    "stream_manifest_ingest",
    (0, 4, "b1"),
    (1, 4, "b2"),
    (2, 4, "b3"),
    columns="row_idx, manifest_version, id",
    where="manifest_id IN ('m3', 'm8', 'm10')",
)
example(
    "stream_upload_validation",
    (1, "ok", SPECIMEN, 2, 1),
    (2, "malformed", None, None, None),
    (4, "ok", SPECIMEN, 3, 3),
    columns="version_number, status, component, record_count, unknown_headers",
    where="manifest_id = 'm3'",
)
example(
    "stream_folder_manifests",
    ("d8", "m10", "p2", JULY, 1, "m8"),
    where="manifest_id <> snapshot_manifest_id",
)
example(
    "stream_storage_totals",
    ("p1", "b", 3, 33, 0),
    ("p1", None, 6, 7, 5),
    ("p2", None, 5, 5, 4),
    ("p3", None, 1, 0, 1),
)
example(
    "stream_nightly_activity",
    (date(2025, 1, 2), "p1", 1, 1, 0, 0, 1, 1),
    (date(2025, 1, 3), "p1", 1, 0, 1, 0, 1, 0),
    (date(2025, 1, 3), "p2", 1, 0, 0, 1, 1, 0),
    (date(2023, 6, 1), "p1", 1, 0, 1, 0, 1, 0),
)
example(
    "stream_upload_sessions",
    (1, utc("2025-01-02T06:59"), utc("2025-01-02T07:29"), 2, 1, 3, False),
    (1, utc("2025-01-02T08:00"), utc("2025-01-02T08:00"), 1, 0, 0, True),
)
example("stream_files_awaiting_manifest", (1, "f7", "d4", utc("2025-01-02T06:59")))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected example queries concurrently to save time, yielding futures keyed by query name."""
    source = parsed_once(
        spark, write_tables(tmp_path_factory.mktemp("consortium"), **small_consortium())
    )

    def run_query(name):
        columns, where, _ = EXAMPLES[name]
        return QUERIES[name](spark, source).filter(where).selectExpr(*columns).toArrow()

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
