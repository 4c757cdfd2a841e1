import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafwork.llm.suffix_array import build_lcp_array, build_suffix_array
from sheafwork.llm.suffix_dedup import merge_runs, remove_duplicate_substrings
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start + 1 : start + window + 1] = True
            seen.add(data[start : start + window])
        spans = [
            tuple(span)
            for span in np.flatnonzero(np.diff(duplicate_mask)).reshape(-1, 2).tolist()
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            np.frombuffer(data, np.uint8)[~duplicate_mask[1:-1]].tobytes(),
            spans,
        )
    return sorted_rows(results[row] for row in rows)


def run_suffix_dedup(spark, rows, **options):
    result = remove_duplicate_substrings(
        make_documents(spark, rows), **options
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result
    )


@given(small_alphabet_bytes, st.integers(1, 3), st.integers(1, 700))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(fragment, repeats, depth):
    text = fragment * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        next((n for n, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
        for x, y in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(st.integers(0, 9), min_size=1)),
        min_size=1,
        max_size=12,
    )
)
@settings(deadline=None)
def test_merge_detects_windows_duplicated_from_earlier_runs(runs):
    runs = [
        (group_id, sorted(run))
        for group_id, run in sorted(runs, key=lambda run: run[0])
    ]
    entries = [(group_id, value) for group_id, run in runs for value in run]
    windows = np.array([divmod(value, 3) for _, value in entries], np.uint8)
    duplicate_of, last_group_rows = merge_runs(
        windows,
        np.array([len(run) for _, run in runs]),
        np.array([run[0] for run in runs]),
    )
    assert (duplicate_of >= 0).tolist() == [
        entry in entries[:row] for row, entry in enumerate(entries)
    ]
    assert [entries[row] for row in last_group_rows] == sorted(
        {entry for entry in entries if entry[0] == runs[-1][0]}
    )


@pytest.mark.parametrize(
    "options",
    [
        {"window": 100},
        {"window": 100, "shard_bytes": 700, "runs_per_merge": 8},
        {"window": 13},
    ],
)
def test_dedup_matches_brute_force(spark, options):
    rng = random.Random(1)
    originals = [random_text(rng, rng.randint(10, 200)) for _ in range(25)]
    boilerplate = random_text(rng, 16)
    texts = originals + [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(80)
    ]
    texts += [
        f"{random_text(rng, 20)} {boilerplate} {random_text(rng, 20)}"
        for _ in range(60)
    ] + [originals[0]] * 40
    texts += [f"{random_text(rng, num_words)} " * 30 for num_words in range(1, 12)] + [
        "z" * size for size in (99, 100, 101, 5000)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_rows()
    assert run_suffix_dedup(spark, rows, **options) == brute_force_dedup(
        rows, options["window"]
    )


def test_merge_group_can_span_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    original = random_text(rng, 60)
    rows = [(doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(60)]
    assert run_suffix_dedup(spark, rows, shard_bytes=300) == brute_force_dedup(
        rows, 100
    )


def test_duplicates_require_a_full_window_within_one_document(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (1, text[:60]),
        (2, text[60:200]),
        (3, text[:120]),
        (4, text[100:199]),
        (5, f"<{text[100:200]}>"),
    ]
    assert [row[3] for row in run_suffix_dedup(spark, rows)] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []
