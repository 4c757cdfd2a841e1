"""Test the tables written by a warehouse refresh and how reruns, failures and merges affect them."""

import json
from urllib.parse import unquote, urlparse

import pytest

from sheafwork import MissingInput, Settings, Warehouse, refresh, refresh_tables
from sheafwork.cli import main
from sheafwork.plans.handover import load_csv_tables
from sheafwork.sources.inputs import Inputs, locate_tables
from tests.helpers import (
    assert_same_rows,
    to_row_multiset,
    make_submission_tables,
    write_tables,
)

MODEL = {
    "Sample": "Component, Weight (g)",
    "Imaging Level 2": "Filename",
    "Dose": "A B, A-B",
    "Weight (g)": None,
}
SAMPLES = "Component,Weight (g)\nSample,1\nSample,2"
IMAGES = "Component,entityId,Filename\nImagingLevel2,f1,a.tif\nImagingLevel2,f2,b.tif"


@pytest.fixture
def night(tmp_path_factory):
    """Return a function that writes the input tables for one nightly run, using the given manifest versions."""

    def write_inputs(*csv_texts, versions=(), model=MODEL, size=10, releases=()):
        tables = make_submission_tables(
            *csv_texts,
            model=model,
            files=[{"entity_id": "f1", "file_size": size}],
            releases=releases,
        )
        for upload, version in zip(tables["manifest_files"], versions):
            upload["version_number"] = version
        return write_tables(tmp_path_factory.mktemp("night"), **tables)

    return write_inputs


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def content(warehouse):
    snapshots = {
        name: (df.schema, to_row_multiset(df))
        for name, df in warehouse.read_tables().items()
    }
    return {name: snapshot for name, snapshot in snapshots.items() if snapshot[1]}


def get_active_partition_paths(warehouse):
    dfs = [warehouse.combined.read(), *warehouse.read_tables().values()]
    return {
        unquote(urlparse(file_uri).path).rpartition("/")[0]
        for df in dfs
        for file_uri in df.inputFiles()
    }


def rebuild_from_scratch(spark, source):
    new_warehouse = Warehouse.at(spark)
    refresh(source, new_warehouse)
    return content(new_warehouse)


def test_refresh_writes_column_types_comments_and_report(spark, night, warehouse):
    source = night(
        SAMPLES, "Component\nsample", IMAGES, "Component\nDose", "Component\nNope"
    )
    result = refresh(
        source, warehouse, Settings(extra_descriptions={"Id": "The record's id"})
    )
    assert (result.written, result.refused) == (
        ["ImagingLevel2", "Sample", "sample"],
        {"Dose": ["A B", "A-B"]},
    )
    assert warehouse.components() == result.written

    default_description = "Description unavailable."
    expected = [
        ("entityId", "string", default_description),
        ("Id", "string", "The record's id"),
        ("Component", "string", default_description),
        ("Weight_g_", "string", "About Weight (g)"),
        ("Center", "string", default_description),
        ("Manifest_Id", "string", default_description),
        ("Manifest_Version", "bigint", default_description),
    ]
    schema = warehouse.table("Sample").read().schema
    assert [
        (c.name, c.dataType.simpleString(), c.metadata["comment"]) for c in schema
    ] == expected
    report = to_row_multiset(warehouse.report.read())
    assert ("unknown_component", "North Lab", "Nope", "m4") in report
    assert ("undocumented_column", None, "Sample", "entityId") in report

    views = warehouse.register_views("published")
    assert (
        views["Sample"] == "sample"
        and spark.table(f"published.{views['sample']}").count() == 1
    )
    assert_same_rows(spark.sql("DESCRIBE published.sample"), expected)


def test_refresh_writes_nothing_when_input_column_is_missing(spark, night, warehouse):
    tables = locate_tables(night(SAMPLES))
    with pytest.raises(MissingInput, match="released_entities"):
        refresh(tables | {"released_entities": tables["projects"]}, warehouse)
    assert warehouse.combined.current() is None


def test_attribute_colliding_with_file_metadata_column_does_not_duplicate_rows(
    night, warehouse
):
    csv_text = (
        "Component,entityId,md5\nImagingLevel2,f1,typed\nImagingLevel2,f1,retyped"
    )
    refresh_tables(
        night(csv_text, model={"Imaging Level 2": "md5"}), warehouse, ["ImagingLevel2"]
    )
    assert_same_rows(
        warehouse.table("ImagingLevel2").read().select("entityId", "md5"),
        [("f1", None)],
    )


def test_refresh_tables_writes_only_requested_tables(night, warehouse):
    assert refresh_tables(
        night(SAMPLES, IMAGES), warehouse, ["Sample", "Absent"]
    ).written == ["Sample"]
    assert warehouse.components() == ["Sample"]


def test_tables_loaded_from_csv_match_published_tables(spark, night, warehouse):
    source = night(
        'Component,Weight (g)\nSample," a,""b""\\\r\n"', IMAGES, "Component\nDose"
    )
    for _ in range(2):
        load_csv_tables(spark, source, target=warehouse.root)
    assert content(warehouse) == rebuild_from_scratch(spark, source)


def test_command_line(spark, night, warehouse, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"assay_tokens": ["Sample"]}')
    common_args = [
        "--source",
        night(SAMPLES, "Component\nDose"),
        "--settings",
        str(settings_path),
    ]

    assert main(["refresh", "--target", warehouse.root, *common_args]) == 0
    assert json.loads(capsys.readouterr().out)["written"] == ["Sample"]
    assert "File_Size" in warehouse.table("Sample").read().columns

    assert (
        main(
            [
                "query",
                "conform_rows",
                "run_report",
                "--parse-once",
                "--output",
                str(tmp_path),
                *common_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "conform_rows")).count() == 3

    assert (
        main(
            [
                "add-release",
                "R1",
                "--target",
                str(tmp_path / "never_written"),
                *common_args,
            ]
        )
        == 1
    )
    assert main(["list"]) == 0 and "nightly_refresh: " in capsys.readouterr().out
