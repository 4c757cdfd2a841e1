"""Test sketch error bounds and the accuracy of ML predictions on held-out rows."""

import statistics
from collections import Counter, defaultdict

import pytest

from sheafwork.learning.components import (
    classify,
    predict_file_component,
    predict_manifest_component,
)
from sheafwork.learning.custom_headers import group_custom_headers
from sheafwork.learning.file_sizes import predict_file_size
from sheafwork.learning.vocabulary import harmonize_values
from sheafwork.reports.sketches import (
    approx_column_cardinality,
    approx_file_size_quantiles,
    approx_frequent_values,
)
from sheafwork.sources.literals import create_literal_table
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    to_row_multiset,
    make_submission_tables,
    utc,
    write_tables,
)


@pytest.fixture(params=["awkward", "sample"])
def source(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / "sf0.01")


def test_cardinality_is_within_five_percent(spark, source):
    column_values = defaultdict(list)
    for row in run_sql_definition("conformed_cells", source).to_pylist():
        column_values[row["component"], row["attribute"]].append(row["cell_value"])
    estimates = {
        (row.component, row.attribute): row
        for row in approx_column_cardinality(spark, source).collect()
    }
    assert estimates.keys() == column_values.keys()
    for key, values in column_values.items():
        assert estimates[key].filled_cells == len(values)
        assert abs(estimates[key].distinct_estimate - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    sizes_by_group = defaultdict(list)
    for file in run_sql_definition("live_files", source).to_pylist():
        _, dot, extension = (file["entity_name"] or "").rpartition(".")
        if file["center"] is not None and file["file_size"] is not None:
            sizes_by_group[file["center"], extension.lower() if dot else ""].append(
                file["file_size"]
            )
    estimates = {
        tuple(row[:2]): row[2:]
        for row in approx_file_size_quantiles(spark, source).collect()
    }
    assert estimates.keys() == sizes_by_group.keys()
    for key, sizes in sizes_by_group.items():
        count, *quantiles = estimates[key]
        assert count == len(sizes) and set(quantiles) <= set(sizes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(size <= estimate for size in sizes) >= (probability - 0.005) * count
            )
            assert (
                sum(size < estimate for size in sizes) <= (probability + 0.005) * count
            )


def assert_frequent_values_found(spark, source):
    counts = to_row_multiset(
        run_sql_definition("upload_cells", source), "header_name", "cell_value"
    )
    totals = Counter(header for header, _ in counts.elements())
    estimates = {
        (row.header_name, row.cell_value): row
        for row in approx_frequent_values(spark, source).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.05 * totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert (
            row.header_cells == totals[key[0]]
            and counts[key] >= 0.04 * row.header_cells
        )
        assert abs(row.count_estimate - counts[key]) <= 0.01 * row.header_cells


def test_finds_all_frequent_values(spark, source):
    assert_frequent_values_found(spark, source)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def make_value(file_idx, n):
        return (
            "often"
            if n % 100 < 5
            else "nearly" if n % 1000 > 960 else f"{file_idx}-{n}"
        )

    csv_texts = [
        "x\n" + "\n".join(make_value(file_idx, n) for n in range(10_000))
        for file_idx in range(6)
    ]
    assert_frequent_values_found(
        spark, write_tables(tmp_path, **make_submission_tables(*csv_texts))
    )


@pytest.mark.parametrize(
    ("query", "least"),
    [(predict_manifest_component, 0.9), (predict_file_component, 0.75)],
)
def test_component_predictions_meet_min_accuracy_on_held_out_rows(
    spark, data_root, query, least
):
    rows = query(spark, str(data_root / "sf0.01")).collect()
    is_correct = [
        row.actual_component == row.predicted_component
        for row in rows
        if row.row_role == "test"
    ]
    assert len(is_correct) >= 300 and statistics.mean(is_correct) >= least
    assert all(row.predicted_component for row in rows) and len(rows) > len(is_correct)


@pytest.mark.parametrize("labels", ["a", "ab"])
def test_classifier_handles_one_or_two_classes(spark, labels):
    rows = [
        (role, [label, "common"], label)
        for label in labels
        for role in ("train", "test")
    ]
    predictions_df = classify(
        create_literal_table(
            spark,
            rows,
            "row_role string, tokens array<string>, actual_component string",
        )
    )
    assert_same_rows(predictions_df, [("test", label, label) for label in labels])


def test_classifier_predicts_minority_class_with_large_vocabulary(spark):
    wide_tokens = [
        [f"{label} {column}" for column in range(240)] for label in range(10)
    ]
    rows = [
        ("train", tokens[offset:], f"wide{label}")
        for label, tokens in enumerate(wide_tokens)
        for offset in range(4)
    ]
    rows += [
        ("train", ["own", "tiny"], "small"),
        ("train", ["own"], "small"),
        ("test", ["own", "tiny"], "small"),
    ]
    predictions_df = classify(
        create_literal_table(
            spark,
            rows,
            "row_role string, tokens array<string>, actual_component string",
        )
    )
    assert_same_rows(predictions_df, [("test", "small", "small")])


def test_one_prediction_per_parseable_upload_outside_training_set(spark, awkward):
    uploads_with_header = to_row_multiset(
        run_sql_definition("upload_headers", awkward), "manifest_id", "version_number"
    )
    expected = [
        (
            row["manifest_id"],
            row["version_number"],
            row["component"].lower() if row["status"] == "ok" else None,
        )
        for row in run_sql_definition("upload_verdicts", awkward).to_pylist()
        if (row["manifest_id"], row["version_number"]) in uploads_with_header
        and (row["status"] != "ok" or row["uploaded_at"] >= utc("2024-01-01"))
    ]
    assert_same_rows(
        predict_manifest_component(spark, awkward).drop(
            "row_role", "predicted_component"
        ),
        expected,
    )


def test_one_prediction_per_unambiguous_file_outside_training_set(spark, awkward):
    labels_by_file = defaultdict(set)
    for row in run_sql_definition("conformed_records", awkward).to_pylist():
        labels_by_file[row["entity_id"]] |= (
            {row["component"]} if row["file_based"] else set()
        )
    expected = [
        (file["entity_id"], "test" if labels else "unlisted", min(labels, default=None))
        for file in run_sql_definition("live_files", awkward).to_pylist()
        if file["center"]
        and not file["is_manifest"]
        and len(labels := labels_by_file[file["entity_id"]]) < 2
        if not (
            labels and file["created_on"] and file["created_on"] < utc("2024-01-01")
        )
    ]
    assert_same_rows(
        predict_file_component(spark, awkward).drop("predicted_component"), expected
    )


def test_predicts_file_sizes_for_held_out_rows(spark, data_root):
    rows = (
        predict_file_size(spark, str(data_root / "sf0.01"))
        .filter("row_role = 'test'")
        .collect()
    )
    ratios = [row.file_size / row.expected_size for row in rows]
    assert (
        len(rows) >= 300
        and statistics.median(max(ratio, 1 / ratio) for ratio in ratios) <= 1.35
    )
    assert [row.looks_truncated for row in rows] == [ratio < 0.1 for ratio in ratios]


def test_file_size_regression_extrapolates_and_stays_finite(spark, tmp_path):
    read_counts = [
        *map(str, range(1, 21)),
        "0.01",
        "10000",
        "0",
        "-4",
        "1e99",
        "9" * 400,
        "NaN",
        "Infinity",
        "12%",
        "",
    ]
    csv_text = "Component,entityId,Total Reads\n" + "\n".join(
        f"Level,f{n},{count}" for n, count in enumerate(read_counts)
    )
    files = [
        {
            "entity_id": f"f{n}",
            "file_size": 1000 * (n + 1),
            "created_on": utc("2022-01-01") if n < 20 else None,
        }
        for n in range(len(read_counts))
    ]
    files[20]["file_size"] = 10
    source = write_tables(
        tmp_path,
        **make_submission_tables(csv_text, model={"Level": "Total Reads"}, files=files),
    )
    rows = predict_file_size(spark, source).orderBy("row_idx").collect()
    assert len(rows) == len(read_counts) and all(
        0 < row.expected_size < float("inf") for row in rows
    )
    assert all(
        row.expected_size == pytest.approx(row.file_size, rel=1e-3) for row in rows[:21]
    )
    assert [row.looks_truncated for row in rows[20:22]] == [False, True]


def test_predictions_are_null_without_training_rows(spark, awkward):
    early_cutoff = utc("2000-01-01")
    assert set(
        to_row_multiset(
            predict_file_component(spark, awkward, until=early_cutoff),
            "predicted_component",
        )
    ) == {(None,)}
    sizes_df = predict_file_size(spark, awkward, until=early_cutoff)
    assert set(to_row_multiset(sizes_df, "expected_size", "looks_truncated")) == {
        (None, None)
    }


def test_harmonizes_values_by_spelling_frequency_and_past_corrections(spark, tmp_path):
    def make_csv(*values):
        return "Component,Id,Method\n" + "\n".join(
            f"Sample,{n},{value}" for n, value in enumerate(values)
        )

    # The misspellings are intentional, synthetic test data.
    expected = {
        "frozen ": "Frozen",
        "Frzoen": "Frozen",
        "Fied": "Fixed",
        "on ice": "Frozen",
        "TBD": None,
        "?": None,
    }
    tables = make_submission_tables(
        make_csv(*expected, *["Fixed"] * 20),
        make_csv(*["Frozen"] * 5, "Fixed", "Fried"),
    )
    tables["data_model"] = [
        {"model_row": 1, "attribute_name": "Sample", "depends_on": "Method"},
        {
            "model_row": 2,
            "attribute_name": "Method",
            "valid_values": "Frozen, Fixed, Fried",
        },
    ]
    corrected = tables["manifest_files"][1]
    tables["manifest_files"].append(
        corrected
        | {"version_number": 0, "csv_text": make_csv(*["on ice"] * 4, *["TBD"] * 3)}
    )
    result_df = harmonize_values(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select("cell_value", "suggested_value"), list(expected.items())
    )


def test_groups_custom_headers_by_name_and_content(spark, tmp_path):
    tables = make_submission_tables(
        "Component,Batch No,marker 1,marker 2,Operator,weight_g,???\nSample,1,0,1,ann,5,",
        "Component,Batch No,Operators,batch\nSample,2,bob,the one from last week",
        "Component,batch_no.,Operator\nSample,3,cy",
    )
    result_df = group_custom_headers(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select(
            "header_name", "proposed_attribute", "group_size", "model_attribute"
        ),
        [
            *((name, "Batch No", 2, None) for name in ("Batch No", "batch_no.")),
            *((name, "marker 1", 2, None) for name in ("marker 1", "marker 2")),
            *((name, "Operator", 2, None) for name in ("Operator", "Operators")),
            ("batch", "batch", 1, None),
            ("???", "???", 1, None),
            ("weight_g", "weight_g", 1, "Weight (g)"),
        ],
    )


def test_header_grouping_handles_typos_empty_columns_and_shared_values(spark, tmp_path):
    # The misspelled headers are intentional, synthetic test data.
    people = ["ann", "bob", "cy", "dee", "eve"]
    tables = make_submission_tables(
        "Component,Wieght (g),My Notes,Technician\n"
        + "\n".join(f"Sample,1,seen to twice,{name}" for name in people),
        "Component,my notes,Done by,Fielname\n"
        + "\n".join(f"Sample,,{name.title()}," for name in people[1:]),
        "Component,My Notes,Technician,My Ntoes\nSample,,,4",
    )
    result_df = group_custom_headers(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.selectExpr(
            "header_name", "coalesce(model_attribute, 'new: ' || proposed_attribute)"
        ),
        [
            ("Wieght (g)", "Weight (g)"),
            ("Fielname", "Filename"),
            *((name, "new: My Notes") for name in ("My Notes", "my notes", "My Ntoes")),
            *((name, "new: Technician") for name in ("Technician", "Done by")),
        ],
    )


def test_header_grouping_compares_all_values_of_high_cardinality_columns(
    spark, tmp_path
):
    # Each column pair has 4,000 distinct synthetic values. The overlap is 55%, exactly 50%, or one value below 50%.
    overlap_counts = {
        ("Barcode", "Tube"): 2200,
        ("Lot", "Reagent"): 2000,
        ("Slide", "Cassette"): 1999,
    }
    tables = make_submission_tables(
        *(
            f"Component,{name}\n"
            + "\n".join(f"Sample,{first}-{n}" for n in [*value_ids, *value_ids[:50]])
            for (first, second), overlap in overlap_counts.items()
            for name, value_ids in (
                (first, range(3000)),
                (second, range(3000 - overlap, 4000)),
            )
        )
    )
    result_df = group_custom_headers(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select("header_name", "group_id"),
        [
            *((name, "barcode") for name in ("Barcode", "Tube")),
            *((name, "lot") for name in ("Lot", "Reagent")),
            ("Slide", "slide"),
            ("Cassette", "cassette"),
        ],
    )


def test_learns_synonyms_from_submission_form_corrections(spark, tmp_path):
    tables = make_submission_tables(
        "Component,Method\nSample,LN2\nSample,ffpe", model={"Sample": "Method"}
    )
    tables["data_model"].append(
        {"model_row": 2, "attribute_name": "Method", "valid_values": "Frozen, Fixed"}
    )
    corrections = (
        [(n, "LN2", "Frozen") for n in range(6)]
        + [(6, "LN2", "Fixed")]
        + [(7, "ffpe", "Fixed")] * 9
    )
    tables["cell_corrections"] = [
        {
            "correction_id": n,
            "attribute_name": "Method",
            "old_value": old,
            "new_value": new,
        }
        for n, old, new in corrections
    ]
    result_df = harmonize_values(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select("suggested_value", "corrections"), [("Frozen", 6), (None, 1)]
    )
