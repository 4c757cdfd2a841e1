"""Test table and file storage: atomic writes, upserts, and lossless round trips."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sheafwork.plans.handover import export_transfer_packages, ingest_folder
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.manifest_files import read_manifest_folder, write_manifest_folder
from sheafwork.sources.scratch import materialize
from sheafwork.sources.tables import CsvTable, VersionedTable
from sheafwork.sources.warehouse import component_of, to_storage_name
from sheafwork.streaming.keyed_table import KeyedTable
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, to_row_multiset


def test_failed_write_preserves_table_and_leaves_no_extra_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 1


def test_uncommitted_write_is_invisible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    uncommitted_version = table.replace(spark.range(5))
    Path(uncommitted_version.path, "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,)])
    table.replace(spark.range(2).selectExpr("string(id) AS name"))
    assert_same_rows(table.read(), [("0",), ("1",)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    snapshot_df = table.read(table.replace(spark.range(1)))
    table.replace(snapshot_df.selectExpr("id + 1 AS id"))
    assert (snapshot_df.first().id, table.read().first().id) == (0, 1)


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        None,
        "NA",
        "null",
        '""',
        "\n",
        "\r",
        "\r\n",
        "x\0y",
        ",",
        "x" * 100_000,
    ]
    rows = [
        (first, len(first) if first else None, second)
        for first in texts
        for second in texts
    ]
    rows.remove((None, None, None))
    table = CsvTable(spark, str(tmp_path), "a string, n bigint, b string")
    assert_same_rows(
        table.read(table.replace(create_literal_table(spark, rows, table.schema))), rows
    )


def test_short_csv_rows_are_padded_with_trailing_nulls(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), "a string, n bigint, b string")
    version = table.replace(create_literal_table(spark, [], table.schema))
    Path(version.path, "by_hand.csv").write_text('a,n,b\n007,007\n"two\nlines"\n')
    assert_same_rows(table.read(), [("007", 7, None), ("two\nlines", None, None)])


@pytest.mark.parametrize(
    "component",
    ["Biospecimen", "BulkRNA-seqLevel2", "a_2d_b", "../x", "Échantillon", "🧪"],
)
def test_storage_names_are_safe_reversible_and_unique_ignoring_case(component):
    name = to_storage_name(component)
    assert name.isascii() and name.replace("_", "").isalnum()
    assert component_of(name) == component
    assert (
        to_storage_name(f"{component}a").lower()
        != to_storage_name(f"{component}A").lower()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_manifest_files_round_trip_without_path_traversal(spark, tmp_path):
    rows = [
        ("c1", "m1", "a\r\n1"),
        ("c1", "_m 2+%", ""),
        ("..", "../é", "\N{BYTE ORDER MARK}🧪"),
    ]
    schema = "center_code string, manifest_id string, csv_text string"
    manifests_df = create_literal_table(spark, [*rows, ("c1", "m3", None)], schema)
    root = tmp_path / "the root"
    for _ in range(2):
        write_manifest_folder(manifests_df, str(root))
    assert (root / "c1" / "m1" / "storage_manifest.csv").read_bytes() == b"a\r\n1"
    assert [
        path.is_relative_to(root) for path in tmp_path.rglob("*") if path.is_file()
    ] == [True] * 3
    assert_same_rows(read_manifest_folder(spark, str(root)), rows)


def test_ingest_records_ids_of_malformed_files(spark, tmp_path):
    # The second and third files are corrupted on purpose.
    contents = {
        "good": b"b,a\n1,NA\n",
        "long": b"a\n1,2\n",
        "latin": b"a\n\xe9\n",
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / "in" / "c1" / name).mkdir(parents=True)
        (tmp_path / "in" / "c1" / name / "storage_manifest.csv").write_bytes(content)
    (tmp_path / "in" / "README").write_text("not a manifest")

    counts_df = ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).drop(
        "center_code"
    )
    malformed_rows = [
        (name, True, None, None, None, None) for name in ("long", "latin")
    ]
    assert_same_rows(
        counts_df,
        [("good", False, 2, 1, 1, 1), ("empty", False, 0, 0, 0, 0), *malformed_rows],
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/out/malformed").read(),
        [("c1", "long"), ("c1", "latin")],
    )
    record = (
        VersionedTable(spark, f"{tmp_path}/out/records")
        .read()
        .filter("row_idx = 0")
        .first()
    )
    assert (record.manifest_id, record.cell_names, record.cell_values) == (
        "good",
        ["a", "b"],
        [None, "1"],
    )


def test_export_partitions_by_package_and_replaces_previous_export(
    spark, awkward, tmp_path
):
    first_df, second_df = (
        export_transfer_packages(spark, awkward, target=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    packages = to_row_multiset(second_df.filter("outcome = 'listed'"), "cds_release")
    folders = list(
        Path(VersionedTable(spark, str(tmp_path)).current().path).glob("list=*")
    )
    assert len(folders) == len(packages) + 1
    assert {
        file.read_text().split(",")[0]
        for folder in folders
        for file in folder.glob("*.csv")
    } == {"cds_release"}


def test_keyed_table_upserts_deletes_ignores_replays_and_compacts(spark, tmp_path):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = [
        ([("a", 1), ("a", 2), (None, 3)], [("a", 1), ("a", 2), (None, 3)]),
        ([("a", 4), ("b", 5)], [("a", 4), ("b", 5), (None, 3)]),
        ([(None, None), ("c", None)], [("a", 4), ("b", 5)]),
        ([("b", 6)], [("a", 4), ("b", 6)]),
        ([(None, 7), ("a", None)], [("b", 6), (None, 7)]),
    ]
    assert table.read().isEmpty()
    for batch_id, (updates, _) in enumerate(batches):
        table.upsert(
            batch_id, create_literal_table(spark, updates, schema), F.isnull("value")
        )
        table.upsert(batch_id, create_literal_table(spark, [("repeated", 0)], schema))
    for batch_id, (_, expected) in enumerate(batches):
        assert_same_rows(table.read(batch_id), expected)
    assert_same_rows(table.written_in(3), [("b", 6)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert len(table.superseded_versions()) == 3


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.replace(
        0, spark.range(1000).selectExpr("id AS key", "id AS value"), buckets=16
    )
    table.upsert(1, spark.range(100).selectExpr("id AS key", "-id AS value"))
    result_df = table.look_up(
        create_literal_table(spark, [(7,), (700,)], "key bigint"), 1
    )
    assert_same_rows(result_df, [(7, -7), (700, 700)])
    assert len({Path(path).parent.name for path in result_df.inputFiles()}) == 2
