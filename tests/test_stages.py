"""Test each refresh rule with a minimal example."""

from dataclasses import replace

import pytest

from sheafwork.plans import stages
from sheafwork.reports.storage import storage_footprint
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import MissingInput, locate_tables
from tests.helpers import (
    assert_same_rows,
    to_row_multiset,
    make_submission_tables,
    utc,
    write_tables,
)


def test_selects_lexicographic_max_id_unless_policy_is_modified(spark, tmp_path):
    manifest = {"entity_name": "storage_manifest.csv", "parent_id": "folder"}
    files = [
        manifest | {"entity_id": "ent999", "modified_on": utc("2021-01-01")},
        manifest | {"entity_id": "ent1000", "modified_on": utc("2022-01-01")},
        manifest | {"entity_id": "ent9999", "parent_id": None},
        manifest | {"entity_id": "ent9998", "project_id": "ent91"},
    ]
    source = write_tables(tmp_path, **make_submission_tables(files=files))
    assert_same_rows(
        stages.select_manifests(spark, source),
        [("folder", "ent999", "p1", utc("2022-01-01"), 2)],
    )
    latest_df = stages.select_manifests(
        spark, source, Settings(selection_policy="modified")
    )
    assert_same_rows(latest_df.select("manifest_id"), [("ent1000",)])


def test_validation_uses_component_of_first_record(spark, tmp_path):
    expected_by_csv = {
        "Component\nSample\nOther\nNA": ("ok", "Sample", 3),
        "Component\nSAMPLE": ("ok", "SAMPLE", 1),
        "Component\nImaging Level 2": ("unknown_component", "Imaging Level 2", 1),
        "Component\nNA\nSample": ("null_component", None, 2),
        "component\nSample": ("missing_component", None, 1),
        "Component,Id": ("missing_component", None, 0),
        "": ("missing_component", None, 0),
        "Component\nSample\nSample,1": ("malformed", None, None),
        None: ("no_content", None, None),
    }
    result_df = stages.validate_manifests(
        spark, write_tables(tmp_path, **make_submission_tables(*expected_by_csv))
    )
    assert_same_rows(
        result_df.select("manifest_id", "status", "component", "record_count"),
        [(f"m{n}", *expected) for n, expected in enumerate(expected_by_csv.values())],
    )


def test_conditional_attributes_expand_one_level_and_skip_assay_types(spark, awkward):
    result_df = stages.resolve_attributes(spark, awkward).filter(
        "component = 'ImagingLevel2' AND origin <> 'base'"
    )
    assert_same_rows(
        result_df.drop("component"),
        [
            ("Genome Build", "conditional"),
            ("Pixel Size (µm)", "conditional"),
            ("Parent Data File ID", "extra"),
        ],
    )


def test_cells_match_by_exact_header_and_id_falls_back_to_uuid(spark, tmp_path):
    tables = make_submission_tables(
        "Component,Weight (g),Id,Uuid,Center\nSample,007,a,b,Forged\nSample,,,b\n,",
        "weight (g),Weight (g),Weight (g),Component\n1,2,3,Sample",
    )
    assert_same_rows(
        stages.conform_rows(spark, write_tables(tmp_path, **tables)).drop(
            "component", "manifest_version"
        ),
        [
            ("m0", 0, "North Lab", None, "a", "Component=Sample|Weight (g)=007"),
            ("m0", 1, "North Lab", None, "b", "Component=Sample"),
            ("m0", 2, "North Lab", None, None, ""),
            ("m1", 0, "North Lab", None, None, "Component=Sample|Weight (g)=2"),
        ],
    )


def test_release_join_fans_out_and_is_null_safe_unless_disabled(spark, tmp_path):
    tables = make_submission_tables(
        "Component,entityId\nImagingLevel2,f1\nImagingLevel2,f1\nImagingLevel2,\nImagingLevel2,f2",
        "Component,entityId\nSample,f1",
        files=[
            {
                "entity_id": "f1",
                "handle_type": "S3",
                "file_bucket": "b",
                "file_key": "k",
            }
        ],
        releases=[
            ("f1", "R1", None),
            ("f1", "R1", None),
            ("f1", "R2", "pkg"),
            (None, "R0", None),
            ("m1", "R9", None),
        ],
    )
    source = write_tables(tmp_path, **tables)
    columns = ("manifest_id", "entity_id", "cloud_storage_path", "data_release")
    common_rows = [
        ("m0", "f1", "s3://b/k", "R1"),
        ("m0", "f1", "s3://b/k", "R2"),
        ("m0", "f2", None, None),
    ]
    common_rows.append(("m1", "f1", None, None))
    assert_same_rows(
        stages.combine_manifests(spark, source).select(*columns),
        [*common_rows, ("m0", None, None, "R0")],
    )
    strict_df = stages.combine_manifests(spark, source, Settings(match_null_ids=False))
    assert_same_rows(
        strict_df.select(*columns), [*common_rows, ("m0", None, None, None)]
    )


def test_accessory_entity_id_is_null_until_released(spark, tmp_path):
    tables = make_submission_tables(
        "Component,entityId,Accessory Entity ID\nAccessoryManifest,own1,f1\nAccessoryManifest,own2,f1\n,own3,f2",
        model={"Accessory Manifest": "Accessory Entity ID"},
        releases=[("f1", "R1", "pkg1"), ("f1", "R1", "pkg2"), ("own3", "R1", None)],
    )
    result_df = stages.combine_manifests(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select("entity_id", "data_release", "cds_release"),
        [("f1", "R1", None), (None,) * 3],
    )


def test_type_inference_is_per_file_and_deduplicates_normalized_values(spark, tmp_path):
    tables = make_submission_tables(
        "Component,Weight (g)\nSample,007\nSample,7",
        "Component,Weight (g)\nSample,007\nSample",
        "Component,Weight (g)\nSample,007\nSample,<5",
        model={"Sample": "Weight (g)"},
    )
    assert_same_rows(
        stages.combine_with_type_guessing(
            spark, write_tables(tmp_path, **tables)
        ).select("manifest_id", "cells"),
        [
            ("m0", "Weight (g)=7"),
            ("m1", "Weight (g)=7.0"),
            ("m1", ""),
            ("m2", "Weight (g)=007"),
        ]
        + [("m2", "Weight (g)=<5")],
    )


def test_settings_accept_empty_values_and_override_lookup_tables(spark, tmp_path):
    tables = make_submission_tables(
        "Component,entityId,Filename\nImagingLevel2,f1,NA",
        releases=[("f1", "R1", None)],
    )
    source = write_tables(tmp_path, **tables | {"centers": []})
    settings = Settings(
        centers={"North Lab": "n"},
        extra_descriptions={"Id": "It's ${unique}"},
        excluded_projects=(),
        null_tokens=(),
        assay_tokens=(),
        unexpanded_attributes=(),
        extra_attributes={},
        description_limit=9,
    )
    result_df = stages.combine_manifests(spark, source, settings)
    assert_same_rows(
        result_df.select("cells", "data_release"),
        [("Component=ImagingLevel2|Filename=NA", None)],
    )
    assert ("Id", "It's ${un") in to_row_multiset(
        stages.data_dictionary(spark, source, settings), "attribute", "description"
    )
    assert stages.discover_manifests(
        spark, source, replace(settings, centers={})
    ).isEmpty()


def test_rejects_catalog_missing_required_columns(spark, awkward, tmp_path):
    incomplete_df = spark.read.parquet(f"{awkward}/file_catalog.parquet").drop(
        "file_key", "file_md5"
    )
    incomplete_df.write.parquet(str(tmp_path / "narrow"))
    for catalog in (incomplete_df, str(tmp_path / "narrow")):
        with pytest.raises(
            MissingInput,
            match="file_catalog lacks the required columns: file_md5, file_key",
        ):
            stages.file_locations(
                spark, locate_tables(awkward) | {"file_catalog": catalog}
            )


def test_queries_detect_missing_columns_and_accept_catalog_tables(spark, awkward):
    tables = locate_tables(awkward)
    with pytest.raises(MissingInput, match="data_release"):
        storage_footprint(spark, tables | {"released_entities": tables["file_catalog"]})
    spark.read.parquet(tables["file_catalog"]).createOrReplaceGlobalTempView(
        "file_catalog"
    )
    assert_same_rows(
        stages.select_manifests(spark, "catalog:global_temp"),
        stages.select_manifests(spark, awkward),
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (tmp_path, {}):
        with pytest.raises(MissingInput, match="file_catalog"):
            stages.select_manifests(spark, source)


def test_settings_from_json():
    assert Settings.from_json("{}") == DEFAULTS
    assert Settings.from_json('{"as_of": "2024-01-01T00:00:00Z"}').as_of == utc(
        "2024-01-01"
    )
    for text in (
        '{"centres": {}}',
        '{"as_of": "2024-01-01"}',
        '{"assay_tokens": "Level"}',
        '{"selection_policy": 1}',
    ):
        with pytest.raises(ValueError):
            Settings.from_json(text)
