"""All addresses and numbers in these tests are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafwork.llm.arrays import find_runs
from sheafwork.llm.pii import MARGIN, STRIDE, find_pii, redact_pii, predict_spans
from sheafwork.llm.pii_patterns import luhn_sum, pattern_spans
from sheafwork.llm.pii_training import (
    VALUE_TEMPLATES,
    PiiModel,
    generate_synthetic_value,
    train_tagger,
    generate_weak_labels,
)
from sheafwork.llm.tagger import PADDING, Tagger, encode_symbols
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind, value):
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    return train_tagger(
        generate_weak_labels(
            make_documents(
                spark,
                [(n, random_text(rng, 200)) for n in range(200)]
                + make_edge_case_rows(),
            )
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( é😀01",
                "255.",
                "256",
                "0007.",
                "4111 1111 1111 1111",
                "x@y.z",
                "+49 30",
            ]
        )
    )
)
@settings(deadline=None, max_examples=1000)
def test_linear_time_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert pattern_spans(text) == [
        (kind, *match.span()) for kind, match in matches if is_valid_pii(kind, match[0])
    ]


def test_patterns_validate_checksums_and_handle_long_runs():
    assert pattern_spans("4111-1111-1111-1111, 4111-1111-1111-1112") == [
        ("card", 0, 19)
    ]
    assert pattern_spans("a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(
            rng.normal(0, 0.5, weight.shape)
            for weight in vars(Tagger.untrained(3, 4, 2, rng)).values()
        )
    )
    batch = rng.integers(5, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = tagger.loss_and_gradients(*batch)
    for name, weight in vars(tagger).items():
        delta = rng.normal(0, 1e-7, weight.shape)
        perturbed_loss = Tagger(
            **vars(tagger) | {name: weight + delta}
        ).loss_and_gradients(*batch)[0]
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-3
        )


def test_decoding_matches_brute_force_best_path():
    rng = np.random.default_rng(1)
    tagger = Tagger.untrained(3, 2, 2, rng)
    emissions = rng.normal(size=(4, 3, 60)) + [[1], [0], [0]]
    tagger.transitions = rng.normal(size=(3, 3))

    def score_path(window, path):
        return (
            emissions[range(4), path, window].sum()
            + tagger.transitions[[0, *path], [*path, 0]].sum()
        )

    expected = [
        max(
            itertools.product(range(3), repeat=4),
            key=lambda path: score_path(window, path),
        )
        for window in range(60)
    ]
    assert list(map(tuple, tagger.best_paths(emissions).T)) == expected
    assert tagger.finds_spans(emissions).tolist() == list(map(any, expected))


def test_detects_held_out_pii_with_few_false_positives(spark, model):
    rng = random.Random(16)
    rows = []
    expected_spans = {}
    for doc_id in range(600):
        kind = rng.choice(list(VALUE_TEMPLATES))
        prefix = random_text(rng, rng.randrange(1, 150)) + " "
        value = generate_synthetic_value(kind, rng.choice(VALUE_TEMPLATES[kind]), rng)
        rows.append((doc_id, f"{prefix}{value} {random_text(rng, 20)}"))
        expected_spans[doc_id] = (
            [(kind, len(prefix), len(prefix + value))] if kind else []
        )
    result = find_pii(make_documents(spark, rows), model).collect()
    regex_misses = [
        row for row in result if expected_spans[row.doc_id] and not row.pattern_spans
    ]
    assert (
        len(regex_misses) > 200
        and np.mean([row.spans == expected_spans[row.doc_id] for row in regex_misses])
        >= 0.85
    )
    assert (
        np.mean([bool(row.spans) for row in result if not expected_spans[row.doc_id]])
        <= 0.02
    )
    assert all(set(row.pattern_spans) <= set(row.spans) for row in result)


def test_spans_are_independent_of_window_boundaries(model):
    filler = random_text(random.Random(17), 200)
    starts = range(STRIDE - 20, STRIDE + 5)
    actual = predict_spans(
        [f"{filler[: start - 1]} (555) 010-4477 {filler}" for start in starts], model
    )
    assert actual == [[("phone", start, start + 14)] for start in starts]


def test_windowed_decoding_matches_full_text_decoding_for_all_templates(model):
    rng, texts = random.Random(18), []
    for kind, templates in VALUE_TEMPLATES.items():
        for value in (
            generate_synthetic_value(kind, template, rng) for template in templates * 3
        ):
            for start in range(STRIDE - len(value), STRIDE + 1):
                texts.append(
                    f"{random_text(rng, 100)[: start - 1]} {value} {random_text(rng, 100)}"[
                        : 2 * STRIDE
                    ]
                )
    padded = np.stack(
        [
            np.pad(encode_symbols(text), MARGIN, constant_values=PADDING)
            for text in texts
        ],
        axis=1,
    )
    scores = [
        model.tagger.emissions(padded[offset : offset + STRIDE + 2 * MARGIN])[
            MARGIN:-MARGIN
        ]
        for offset in (0, STRIDE)
    ]
    expected = [
        [
            (model.kinds[tags[start] - 1], start, start + length)
            for start, length in zip(*find_runs(tags))
            if tags[start]
        ]
        for tags in model.tagger.best_paths(np.concatenate(scores)).T
    ]
    mismatches = sum(
        spans != expected_spans
        for spans, expected_spans in zip(
            predict_spans(texts, model), expected, strict=True
        )
    )
    assert mismatches == 0, f"{mismatches} of {len(texts)} texts"


@pytest.mark.parametrize("windows_at_once", [1, 3, 1000])
def test_span_scores_accumulate_across_windows(monkeypatch, windows_at_once):
    # The transitions into and out of a span cost 8 in total, so a span needs nine "7"s or over 800 "8"s to score above 0.
    tagger = Tagger.untrained(2, 2, 2, np.random.default_rng(0))
    emission_scores = np.full(PADDING + 1, -5, np.float32)
    tagger.transitions, emission_scores[[ord("7"), ord("8")]] = np.float32(
        [[0, -4], [-4, 0]]
    ), (1, 0.01)
    monkeypatch.setattr(
        tagger,
        "emissions",
        lambda windows: np.stack(
            [0 * emission_scores[windows], emission_scores[windows]], axis=1
        ),
    )
    monkeypatch.setattr("sheafwork.llm.pii._WINDOWS_AT_ONCE", windows_at_once)
    start = STRIDE - 5
    expected = {
        "x" * start + "7" * 10 + "x": [("phone", start, start + 10)],
        "x" * start + "8" * 1000: [("phone", start, start + 1000)],
        "x" * start + "8" * 700: [],
        "x" * start + "7" * 5: [],
        "7" * 5: [],
        "7" * 10: [("phone", 0, 10)],
    }
    assert predict_spans(list(expected), PiiModel(tagger, ("phone",))) == list(
        expected.values()
    )


def test_redaction_preserves_columns_and_non_pii_text(spark, model):
    rows = [
        (1, "😀 a@b.co the +1.20.30.40.500 he (555) 010-4477 ing"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "😀 <EMAIL> the <PHONE> he <PHONE> ing"), *make_edge_case_rows()]
    assert sorted_rows(row[:2] for row in redacted_df.collect()) == sorted_rows(
        expected
    )


def test_patterns_still_apply_without_training_data(spark):
    model = train_tagger(generate_weak_labels(make_documents(spark, [])))
    assert find_pii(make_documents(spark, []), model).collect() == []
    assert find_pii(make_documents(spark, [(1, "1.2.3.4")]), model).first().spans == [
        ("ip", 0, 7)
    ]
