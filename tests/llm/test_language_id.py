import random
import re
import statistics
from collections import Counter

import pytest

from sheafwork.llm.language_id import identify_language, keep_languages, learn_profiles
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)


def rank_ngrams(text, size):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    rows = [
        (n, random_text(rng, 80, lang), lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    return rows + [
        (90, random_text(rng, 90_000), "en"),
        (91, None, "fr"),
        (92, "123", "es"),
        (93, random_text(rng, 9, "ru"), None),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return learn_profiles(make_documents(spark, training), size=200)


def test_profiles_rank_ngrams_by_frequency_across_labelled_texts(training, profiles):
    text_by_lang = {
        label: " ".join(text for _, text, lang in training if lang == label)
        for label in ("de", "en")
    }
    assert profiles.grams == {
        lang: rank_ngrams(text, 200) for lang, text in text_by_lang.items()
    }


def test_distances_match_brute_force(spark, profiles):
    rows = make_edge_case_rows() + [(1, "12 + 3 ²")]
    predictions = identify_language(
        make_documents(spark, rows), profiles, document_grams=50
    ).collect()
    assert sorted_rows(row[:2] for row in predictions) == sorted_rows(rows)
    for row in predictions:
        top_ngrams = rank_ngrams((row.text or "").replace("²", ""), 50)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 200
                    for rank, ngram in enumerate(top_ngrams)
                ),
                lang,
            )
            for lang, ngrams in profiles.grams.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / 200 / len(top_ngrams)))
            if top_ngrams
            else ("und", 0)
        )
        assert (row.lang_pred, row.score) == expected


def test_accuracy_on_held_out_texts(spark, profiles):
    rng = random.Random(9)
    rows = [
        (n, random_text(rng, rng.randint(3, 40), lang).upper(), lang)
        for n in range(100)
        for lang in ("en", "de")
    ]
    predictions = identify_language(make_documents(spark, rows), profiles).collect()
    assert statistics.mean(row.lang == row.lang_pred for row in predictions) >= 0.98


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, profiles):
    rng = random.Random(10)
    docs_df = make_documents(
        spark,
        [
            *enumerate(random_text(rng, 30, lang) for lang in ("en", "de", "ru")),
            (3, "4 + 5"),
            (4, None),
        ],
    )
    assert keep_languages(docs_df, profiles).columns == docs_df.columns
    assert {row.doc_id for row in keep_languages(docs_df, profiles).collect()} == {0, 1}
    assert {
        row.doc_id for row in keep_languages(docs_df, profiles, ["de"]).collect()
    } == {1}

    empty_profiles = learn_profiles(make_documents(spark, []))
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_profiles).collect()
    } == {"und"}
    assert {
        row.doc_id for row in keep_languages(docs_df, empty_profiles).collect()
    } == {0, 1, 2}
    assert identify_language(make_documents(spark, []), profiles).collect() == []
