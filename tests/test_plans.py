"""Test the physical plan properties that affect performance at scale."""

import pytest
from pyspark.sql import functions as F

from sheafwork import parsed_once
from sheafwork.operators.discovery import attach_versions, prefilter_uploads
from sheafwork.operators.skew import lookup_join
from sheafwork.plans import consolidation, stages
from sheafwork.quality.values import invalid_values
from sheafwork.sources import inputs
from tests.helpers import (
    SKEW_JOIN_CONFIG,
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    find_skew_joins,
    make_submission_tables,
    write_tables,
)


def test_csv_text_is_scanned_shuffled_and_parsed_once_without_python_udfs(
    spark, awkward
):
    plan = get_executed_plan(stages.combine_manifests(spark, awkward))
    assert plan.count("csv_text:string") == 1
    assert plan.count("inline(array(struct(lines") == 1
    assert plan.count("inline(array(struct(records") == 1
    assert plan.count("Exchange hashpartitioning(manifest_id") == 2
    assert "Exchange hashpartitioning(cells" not in plan
    assert not any(
        keyword in plan
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_parsed_source_skips_csv_text_scan_unless_settings_differ(spark, awkward):
    parsed_source = parsed_once(spark, awkward)
    result_df = stages.combine_manifests(spark, parsed_source)
    assert "csv_text" not in get_executed_plan(result_df)
    assert_same_rows(result_df, run_sql_definition("combine_manifests", awkward))
    assert "csv_text" in get_executed_plan(
        stages.combine_with_type_guessing(spark, parsed_source)
    )


def test_discovery_prunes_columns_and_pushes_down_filters(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(stages.discover_manifests(spark, awkward))
    assert "csv_text" not in plan and "file_key" not in plan
    assert (
        "EqualTo(entity_type,file)" in plan
        and "StringContains(entity_name,storage_manifest)" in plan
    )


def test_lookups_above_broadcast_threshold_use_shuffle_joins(
    spark, awkward, configure, monkeypatch
):
    configure(NO_BROADCAST_CONFIG)
    monkeypatch.setattr(inputs, "SMALL_TABLE_BYTES", 0)
    result_df = stages.combine_manifests(spark, awkward)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(result_df, run_sql_definition("combine_manifests", awkward))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_two_aggregations(spark, configure, how):
    configure(SKEW_JOIN_CONFIG)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(100).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    )


@pytest.mark.parametrize("small", [True, False])
def test_enrichment_shuffles_once_and_uses_skew_join_for_hot_key(
    spark, configure, monkeypatch, tmp_path, small
):
    configure(SKEW_JOIN_CONFIG)
    monkeypatch.setattr(
        inputs.Inputs,
        "is_small",
        lambda _, table: small or table != "released_entities",
    )
    csv_texts = [
        "Component,entityId,Filename\n"
        + "\n".join(
            f"ImagingLevel2,{f'f{m}_{n}' if n % 3 else 'hot'},{hash((m, n))}"
            for n in range(300)
        )
        for m in range(60)
    ]
    tables = make_submission_tables(
        *csv_texts, files=[{"entity_id": "hot"}], releases=[("hot", "R1", None)]
    )
    plan = get_executed_plan(
        stages.combine_manifests(spark, write_tables(tmp_path, **tables))
    )
    assert "lookup_release_id" in find_skew_joins(plan)
    assert plan[: plan.index("Generate posexplode(records")].count("Exchange") == 1


def test_both_joins_with_large_data_model_handle_skew(
    spark, configure, monkeypatch, tmp_path
):
    configure(SKEW_JOIN_CONFIG)
    monkeypatch.setattr(inputs, "SMALL_TABLE_BYTES", 0)
    csv_texts = [
        "Component,Stain\n" + "\n".join(f"Sample,{hash((m, n))}" for n in range(99))
        for m in range(60)
    ]
    tables = make_submission_tables(*csv_texts, model={"Sample": "Stain"})
    tables["data_model"].append(
        {"model_row": 9, "attribute_name": "Stain", "valid_values": "Red"}
    )
    plan = get_executed_plan(invalid_values(spark, write_tables(tmp_path, **tables)))
    assert "lower(component" in find_skew_joins(
        plan
    ) and "lower(replace(attribute" in find_skew_joins(plan)


def test_unselected_uploads_are_filtered_before_shuffle(spark, awkward, monkeypatch):
    monkeypatch.setattr(consolidation, "UNFILTERED_TEXT_BYTES", 0)
    pipeline = consolidation.Consolidation(spark, awkward)
    selected_df = attach_versions(pipeline.chosen, pipeline.uploads).select(
        "manifest_id", "manifest_version"
    )
    prefiltered_df = prefilter_uploads(pipeline.uploads, selected_df).select(
        "manifest_id", "version_number"
    )
    assert_same_rows(prefiltered_df.distinct(), selected_df.dropna())

    result_df = stages.read_manifests(spark, awkward)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan[plan.index("bit_get") : plan.index("csv_text:string")]
    assert_same_rows(result_df, run_sql_definition("read_manifests", awkward))
