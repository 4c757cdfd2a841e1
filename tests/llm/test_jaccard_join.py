import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafwork.llm import jaccard_join
from sheafwork.llm.jaccard_join import (
    drop_near_duplicates,
    hamming_lower_bound,
    near_duplicate_groups,
    find_similar_pairs,
    sufficient_overlap,
)
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)

token_sets = st.sets(st.integers(0, 40), min_size=1)


def brute_force_jaccard_groups(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{row} for row in range(len(rows))]
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if (
            x
            and groups[a] is not groups[b]
            and len(x & y) >= threshold * (len(x) + len(y) - len(x & y))
        ):
            groups[a] |= groups[b]
            for row in groups[a]:
                groups[row] = groups[a]
    component_ids = [
        min((rows[row][0] for row in group if rows[row][0] is not None), default=None)
        for group in groups
    ]
    return sorted_rows(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, groups),
        )
    )


@given(token_sets, token_sets, st.integers(0, 5), st.integers(1, 20))
@settings(deadline=None)
def test_suffix_filter_has_no_false_negatives(x, y, depth, min_overlap):
    arrays = np.array(sorted(x)), np.array(sorted(y))
    assert hamming_lower_bound(*arrays, depth) <= len(x ^ y)
    assert sufficient_overlap(*arrays, min_overlap) == (
        len(x & y) if len(x & y) >= min_overlap else 0
    )


@pytest.mark.parametrize("width, threshold", [(5, "0.75"), (1, "0.5")])
def test_connected_components_match_brute_force(spark, width, threshold):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(30)]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    texts += [texts[0].upper().replace(" ", "\t\n"), "a b", "A  b", "b a", "é", "É"]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_rows()
    groups_df = near_duplicate_groups(
        make_documents(spark, rows), words=width, threshold=float(threshold)
    )
    assert sorted_rows(groups_df.collect()) == brute_force_jaccard_groups(
        rows, width, Fraction(threshold)
    )


def test_similar_pairs_and_edge_counts_match_brute_force(spark):
    rng = random.Random(6)
    word_sets = [
        frozenset(rng.choices("abcdefghijkl", range(1, 13), k=rng.randrange(12)))
        for _ in range(200)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, list(enumerate(map(" ".join, word_sets)))), words=1
    )
    edges = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(word_sets), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    }
    canonical_ids = [
        word_sets.index(word_set) if word_set else doc_id
        for doc_id, word_set in enumerate(word_sets)
    ]
    assert sorted_rows(pairs_df.collect()) == sorted_rows(
        (*pair, edges[pair]) for pair in edges if set(pair) <= set(canonical_ids)
    )
    expected_members = [
        (doc_id, canonical_ids[doc_id], sum(doc_id in pair for pair in edges))
        for doc_id in range(200)
    ]
    assert sorted_rows(members_df.collect()) == sorted_rows(expected_members)


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (4, "p q r s t u v"),
        (6, "p q r s t u"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        rows[1:5] + rows[7:]
    )


def test_large_near_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    candidate_pairs = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_pairs.extend(args[0].collect())
        or original_verify(*args),
    )
    base_words = random_text(random.Random(5), 150).split()
    rows = [
        (n, " ".join(base_words[: n % 150] + [f"own{n}"] + base_words[n % 150 :]))
        for n in range(900)
    ]
    assert {
        row.component_id
        for row in near_duplicate_groups(make_documents(spark, rows)).collect()
    } == {0}
    assert (
        len({pair[:2] for pair in candidate_pairs})
        == len(candidate_pairs)
        < 6 * len(rows)
    )


def test_empty_table_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
