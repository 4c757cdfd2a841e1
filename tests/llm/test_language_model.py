import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sheafwork.llm.arrays import factorize_hashes, sort_hashes, hash_words
from sheafwork.llm.language_model import (
    SamplerConfig,
    _PartitionLayout,
    _pair_keys,
    fit_language_model,
    score_documents,
)
from sheafwork.llm.seating import (
    MAX_ROOM_CUSTOMERS,
    sample_opening_weights,
    sample_table_counts,
    log_stirling_numbers,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)

SHORT_CHAIN = SamplerConfig(burn_in=1, samples=2)


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), "end"]


def exact_table_count_distribution(num_customers, base_probability, discount, strength):
    """Compute the Chinese restaurant process table count distribution by enumerating all seating arrangements."""
    arrangements = Counter({(): 1.0})
    for _ in range(num_customers):
        previous_arrangements, arrangements = arrangements, Counter()
        for sizes, weight in previous_arrangements.items():
            arrangements[(*sizes, 1)] += (
                weight * (strength + discount * len(sizes)) * base_probability
            )
            for table, size in enumerate(sizes):
                arrangements[
                    (*sizes[:table], size + 1, *sizes[table + 1 :])
                ] += weight * (size - discount)
    weights = np.bincount(
        [len(sizes) for sizes in arrangements], list(arrangements.values())
    )
    return weights / weights.sum()


def test_sampler_converges_to_chinese_restaurant_process_distribution():
    rng = np.random.default_rng(0)
    stirling = log_stirling_numbers(0.6)
    table_counts = np.ones(40_000, int)
    for _ in range(12):
        table_counts = sample_table_counts(
            np.full(len(table_counts), 7),
            0.4 * sample_opening_weights(table_counts, 0.6, 2, rng),
            stirling,
            rng,
        )
    assert np.bincount(table_counts) / len(table_counts) == pytest.approx(
        exact_table_count_distribution(7, 0.4, 0.6, 2), abs=0.01
    )


def test_table_count_sampling_does_not_truncate_large_customer_counts():
    customer_counts = np.array([1, MAX_ROOM_CUSTOMERS, MAX_ROOM_CUSTOMERS + 1, 100_000])
    stirling = log_stirling_numbers(0.5)
    assert np.array_equal(
        sample_table_counts(
            customer_counts, np.full(4, 1e15), stirling, np.random.default_rng(0)
        ),
        customer_counts,
    )


def test_counts_and_base_scores_match_brute_force(spark):
    rng = random.Random(13)
    rows = [
        (n, random_text(rng, rng.randrange(60)).title()) for n in range(150)
    ] + make_edge_case_rows()
    model = fit_language_model(make_documents(spark, rows[::2]), SHORT_CHAIN)
    counts = Counter(token for _, text in rows[::2] for token in tokenize(text))
    assert (model.tokens, model.words) == (counts.total(), len(counts))

    def compute_expected(tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 5),
        )

    scored = score_documents(make_documents(spark, rows), model).collect()
    assert all(-math.inf < row.score < 0 for row in scored)
    assert sorted_rows(
        (*row[:3], round(row.base_score, 5)) for row in scored
    ) == sorted_rows(
        (doc_id, *compute_expected(tokenize(text))) for doc_id, text in rows
    )


def test_probabilities_match_closed_form_when_table_counts_are_deterministic(spark):
    sampler = SamplerConfig(
        discount=0.5,
        strength=2,
        parent_discount=0.25,
        parent_strength=1,
        burn_in=0,
        samples=1,
    )
    model = fit_language_model(make_documents(spark, [(1, "a b")]), sampler, passes=1)
    oov_prob = (1 + 0.25 * 3) / (1 + 3) / 4
    unigram_prob = (1 - 0.25) / (1 + 3) + oov_prob
    backoff_weight = (2 + 0.5) / (2 + 1)
    bigram_prob = (1 - 0.5) / (2 + 1) + backoff_weight * unigram_prob
    scored = score_documents(
        make_documents(spark, [(1, "a b"), (2, "b a"), (3, "new")]), model, passes=1
    )
    assert {row.doc_id: 10**row.score for row in scored.collect()} == pytest.approx(
        {
            1: bigram_prob**3,
            2: (backoff_weight * unigram_prob) ** 3,
            3: backoff_weight * oov_prob * unigram_prob,
        },
        rel=1e-5,
    )


def test_distinguishes_bigrams_whose_keys_collide_in_low_32_bits(spark):
    words = [f"w{n}" for n in range(300_000)]
    hashes, _ = hash_words(pa.array(["a", *words]))
    low_bits = _pair_keys(hashes[:1], hashes[1:]).astype(np.uint32)
    order = np.argsort(low_bits, kind="stable")
    collisions = [
        (words[order[i]], words[order[i + 1]])
        for i in np.flatnonzero(np.diff(low_bits[order]) == 0)
    ]
    (rare, frequent), (seen, unseen) = collisions[:2]

    # This corpus fits in one layout cell. With near-zero smoothing, probabilities approximate relative frequencies.
    sampler = SamplerConfig(discount=1e-4, strength=1e-4, burn_in=0, samples=1)
    training_rows = list(
        enumerate(f"a {word}" for word in [rare, seen, *[frequent] * 4])
    )
    model = fit_language_model(make_documents(spark, training_rows), sampler, passes=1)
    assert model.layout.cells == 1
    eval_rows = list(enumerate(f"a {word}" for word in [rare, frequent, seen, unseen]))
    scored = sorted(
        score_documents(make_documents(spark, eval_rows), model, passes=1).collect()
    )
    assert [10**row.score for row in scored] == pytest.approx(
        [1 / 6, 4 / 6, 1 / 6, 0], abs=1e-3
    )


def test_held_out_perplexity_is_close_to_source_perplexity(spark):
    rng = random.Random(14)

    def generate_random_walk():
        return " ".join(
            f"w{word % 30}" for word in np.cumsum(rng.choices([1, 2, 7], k=300))
        )

    model = fit_language_model(
        make_documents(spark, [(n, generate_random_walk()) for n in range(300)]),
        SHORT_CHAIN,
        passes=2,
    )
    texts = [generate_random_walk() for _ in range(10)]
    texts += [" ".join(rng.sample(text.split(), 300)) for text in texts]
    scored = score_documents(
        make_documents(spark, list(enumerate(texts))), model, passes=2
    ).collect()
    assert all(
        3 <= row.perplexity < 3.2 if row.doc_id < 10 else row.perplexity > 100
        for row in scored
    )


def test_blocks_per_sweep_scale_linearly_with_corpus_size():
    small = _PartitionLayout.grown(256, 64)
    large = _PartitionLayout.grown(16 * 256, 16 * 64)
    assert small == _PartitionLayout(256, 64)
    assert large.cells * large.buckets == 16 * small.cells * small.buckets


@pytest.mark.parametrize(
    "size, bound", [(0, 1), (1, 2**64), (5000, 2**64), (5000, 300)]
)
def test_sorts_and_factorizes_hashes_even_when_only_low_bits_differ(size, bound):
    hashes = np.random.default_rng(0).integers(bound, size=size, dtype=np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert np.array_equal(sorted_hashes, np.sort(hashes)) and np.array_equal(
        order, np.argsort(hashes, kind="stable")
    )
    assert all(
        map(
            np.array_equal,
            factorize_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


def test_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []), SHORT_CHAIN, passes=1)
    assert score_documents(make_documents(spark, []), model, passes=1).collect() == []
    assert sorted_rows(
        score_documents(make_documents(spark, [(1, "a")]), model, passes=1).collect()
    ) == [(1, 2, 0, 0, 0, 1)]
