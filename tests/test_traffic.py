"""Test the shuffle and storage volume of write jobs relative to the size of the submitted cells."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from sheafwork import Settings, Warehouse, refresh
from sheafwork.operators.catalog import select_file_metadata
from sheafwork.operators.enrich import attach_file_metadata
from sheafwork.operators.graph import find_nodes_reaching_marked
from sheafwork.operators.lanes import LanePartitioning
from sheafwork.operators.skew import bloom_semi_join, split_by_bloom_filter
from sheafwork.plans import consolidation
from sheafwork.reports.history import record_history
from sheafwork.sources.inputs import CATALOG_PREFIX, SCHEMAS, Inputs, locate_tables
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    to_row_multiset,
    make_submission_tables,
    write_tables,
)

MANIFESTS, RECORDS, CELL_BYTES = 12, 10, 20_000
MODEL = {
    "Imaging Level 2": "Component, Filename",
    "Participant": "Participant ID, Consent Group, Filename",
}


def make_wide_tables(component="ImagingLevel2", size=10):
    """Build input tables of released records, each with one synthetic cell large enough to dominate its size."""
    rng = random.Random(0)
    header = "Component,entityId,Participant ID,Consent Group,Filename"

    def make_record(entity_id):
        text = base64.b16encode(rng.randbytes(CELL_BYTES // 2)).decode()
        return f"{component},{entity_id},{entity_id},{'withdrawn' if entity_id == 'f0_0' else 'open'},{text}"

    ids_by_manifest = [[f"f{m}_{n}" for n in range(RECORDS)] for m in range(MANIFESTS)]
    csv_texts = [
        "\n".join([header, *map(make_record, entity_ids)])
        for entity_ids in ids_by_manifest
    ]
    releases = [
        (entity_id, "R1", None)
        for entity_ids in ids_by_manifest
        for entity_id in entity_ids
    ]
    return make_submission_tables(
        *csv_texts,
        model=MODEL,
        files=[{"entity_id": "f0_0", "file_size": size}],
        releases=releases,
    )


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "inputs", **make_wide_tables())


@pytest.fixture
def traffic(spark, configure, monkeypatch):
    """Return a function that measures a job's shuffle write bytes as a multiple of the total cell size.

    Small-input optimizations are disabled so that the job runs as it would on large tables.
    """
    configure(NO_BROADCAST_CONFIG)
    monkeypatch.setattr(consolidation, "UNFILTERED_TEXT_BYTES", 0)
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_ratio(job):
        bytes_before = get_shuffle_write_bytes()
        job()
        return (get_shuffle_write_bytes() - bytes_before) / (
            MANIFESTS * RECORDS * CELL_BYTES
        )

    return measure_shuffle_ratio


def test_refresh_shuffles_csv_text_once_without_shuffling_records(
    spark, source, traffic
):
    warehouse = Warehouse.at(spark)
    assert 0.5 < traffic(lambda: refresh(source, warehouse, Settings(buckets=3))) < 1.3
    assert warehouse.table("ImagingLevel2").read().count() == MANIFESTS * RECORDS
    assert len(warehouse.combined.read().inputFiles()) == len(
        warehouse.combined.require().pieces
    )


def test_tables_compress_hex_text_to_half_size(spark, source, tmp_path):
    refresh(source, Warehouse(spark, str(tmp_path / "warehouse")))
    stored_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "warehouse" / "tables").rglob("*.parquet")
    )
    assert 0.4 < stored_bytes / (MANIFESTS * RECORDS * CELL_BYTES) < 0.7


def test_refresh_from_catalog_tables_shuffles_csv_text_once(spark, source, traffic):
    for table in SCHEMAS:
        Inputs(spark, source)[table].createOrReplaceTempView(f"wide_{table}")
    catalog_source = {table: f"{CATALOG_PREFIX}wide_{table}" for table in SCHEMAS}
    assert 0.5 < traffic(lambda: refresh(catalog_source, Warehouse.at(spark))) < 1.3


def test_lane_count_scales_with_catalog_table_text_size(spark, source, monkeypatch):
    monkeypatch.setattr(consolidation, "_MOST_LANE_BYTES", RECORDS * CELL_BYTES)
    uploads_df = Inputs(spark, source)["manifest_files"]
    catalog_source = locate_tables(source) | {
        "manifest_files": f"{CATALOG_PREFIX}long_uploads"
    }

    def get_partitioning(repeats):
        uploads_df.withColumn(
            "csv_text", F.repeat("csv_text", repeats)
        ).createOrReplaceTempView("long_uploads")
        return consolidation.Consolidation(spark, catalog_source).lanes

    assert [get_partitioning(repeats) for repeats in (0, 1, 4)] == [
        LanePartitioning(1, 2),
        LanePartitioning(1, 4),
        LanePartitioning(1, 13),
    ]


def enrich_with_checksums(spark, folder, checksums):
    """Build one file record per checksum and join it to its file metadata."""
    catalog_rows = [
        {"entity_id": f"f{n}", "file_md5": md5} for n, md5 in enumerate(checksums)
    ]
    catalog_df = Inputs(spark, write_tables(folder, file_catalog=catalog_rows))[
        "file_catalog"
    ]
    records_df = catalog_df.selectExpr(
        "entity_id", "entity_id AS release_id", "'ImagingLevel2' AS component"
    )
    return attach_file_metadata(
        records_df, select_file_metadata(catalog_df), Settings()
    ).select("entity_id", "md5")


def test_checksums_are_shuffled_at_half_size(spark, traffic, tmp_path):
    # Synthetic checksums, long enough to dominate the shuffle size.
    rng, result_rows = random.Random(0), []
    checksums = [
        rng.randbytes(CELL_BYTES // 2).hex() for _ in range(MANIFESTS * RECORDS)
    ]
    assert (
        0.4
        < traffic(
            lambda: result_rows.extend(
                enrich_with_checksums(spark, tmp_path, checksums).collect()
            )
        )
        < 0.7
    )
    assert dict(result_rows) == {f"f{n}": md5 for n, md5 in enumerate(checksums)}


def test_checksums_are_preserved_verbatim(spark, tmp_path):
    # Synthetic checksums; all but the first are deliberately non-canonical or invalid.
    checksums = [
        "00ff" * 8,
        "00FF" * 8,
        "0aB1",
        "abc",
        "0",
        "",
        " ab",
        "ab\n",
        "0xab",
        "none",
        "éé",
        None,
    ]
    assert_same_rows(
        enrich_with_checksums(spark, tmp_path, checksums),
        [(f"f{n}", md5) for n, md5 in enumerate(checksums)],
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(200).selectExpr("nullif(id, 7) AS key")
    keys_df = df.filter("key IS NULL OR key < 3")
    expected = [(None,), (0,), (1,), (2,)]
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys_df, "key", filter_bits=6
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert set(expected) < set(to_row_multiset(candidates_df))
    assert_same_rows(bloom_semi_join(df, keys_df, "key"), expected)


def test_shallow_traversal_does_not_shuffle_unvisited_edges(spark, traffic):
    edges_df = (
        spark.range(50_000)
        .filter("id % 4 > 0")
        .selectExpr("md5(string(id)) AS node", "md5(string(id - 1)) target")
    )
    marked_df = spark.sql("SELECT md5('0') AS node")
    result_rows = []
    assert (
        traffic(
            lambda: result_rows.extend(
                find_nodes_reaching_marked(edges_df, marked_df).collect()
            )
        )
        < 0.1
    )
    assert len(result_rows) == 4


@pytest.mark.parametrize("single_steps", [0, 2])
def test_traversal_continues_past_single_step_limit(spark, single_steps):
    cyclic_edges_df = spark.range(9).selectExpr(
        "string(id) AS node", "string((id + 1) % 6) AS target"
    )
    edges_df = cyclic_edges_df.union(spark.sql("VALUES ('0', 'out'), ('apart', 'out')"))
    result_df = find_nodes_reaching_marked(
        edges_df, spark.sql("SELECT '0' AS node"), single_steps
    )
    assert_same_rows(result_df, [(str(node),) for node in range(9)])


def test_history_does_not_shuffle_records_of_single_version_manifests(
    spark, source, traffic
):
    history_rows = []
    assert (
        0.5
        < traffic(
            lambda: history_rows.extend(
                record_history(spark, source).drop("cells").collect()
            )
        )
        < 1.3
    )
    assert [(row.from_version, row.to_version) for row in history_rows] == [
        (1, None)
    ] * MANIFESTS * RECORDS
