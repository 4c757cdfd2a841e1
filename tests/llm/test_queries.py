"""Test each query against a reference implementation on the sample tables."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sheafwork.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.test_language_model import tokenize
from tests.llm.test_pii import REFERENCE_PATTERNS, is_valid_pii
from tests.llm.test_suffix_dedup import brute_force_dedup


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def test_suffix_dedup(spark, folder, docs):
    deduplicated = brute_force_dedup(
        [(doc["doc_id"], doc["text"]) for doc in docs], 100
    )
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, retained_bytes, spans in deduplicated
    ]
    assert_same_rows(queries.suffix_dedup(spark, folder), expected)


def test_vector_search(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.vector_search(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_token_store_and_bpe_round_trip(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    expected_store, expected_bpe, start = [], [], 0
    for doc in docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        expected_store.append(
            (doc["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        expected_bpe.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(doc["text"]),
            )
        )
        start += len(ids) + 1
    assert_same_rows(queries.token_store(spark, folder), expected_store)
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected_bpe)


def test_warc_round_trip(spark, folder):
    first_id_by_payload, expected = {}, []
    for page in pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist():
        payload = page["html"].encode()
        type_and_original_id = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page["page_id"], len(payload), digest, *type_and_original_id, None)
        )
    assert_same_rows(queries.warc_round_trip(spark, folder).drop("segments"), expected)


def test_language_id(spark, folder, docs):
    rows = queries.language_id(spark, folder).orderBy("doc_id").collect()
    assert [row.held_out for row in rows] == [
        held_out(doc["doc_id"], 4) for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, docs)
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_personal_data(spark, folder, docs):
    rows = sorted(queries.personal_data(spark, folder).collect())
    exact_match_count = 0
    for row, doc in zip(rows, docs, strict=True):
        matches = (
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, doc["text"])
        )
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, match in matches
            if is_valid_pii(kind, match[0])
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row[:-1] == (doc["doc_id"], *counts, sha256(",".join(spans))) and set(
            spans
        ) <= set(row.spans.split(","))
        exact_match_count += row.spans == ",".join(spans)
    assert exact_match_count >= 0.995 * len(docs)


def test_language_model_scores(spark, folder, docs):
    counts = Counter(
        token
        for doc in docs
        if not held_out(doc["doc_id"], 7)
        for token in tokenize(doc["text"])
    )
    rows = sorted(queries.language_model_scores(spark, folder).collect())
    total = counts.total()
    for row, doc in zip(rows, docs, strict=True):
        frequencies = [counts[token] for token in tokenize(doc["text"])]
        base_score = pytest.approx(
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in frequencies
            ),
            rel=1e-12,
        )
        assert row[:6] == (
            doc["doc_id"],
            held_out(doc["doc_id"], 7),
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
            base_score,
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) >= 0.9


def test_jaccard_join(spark, folder, docs):
    shingles, inverted_index = {}, defaultdict(list)
    for doc in docs:
        words = tokenize(doc["text"])[:-1]
        shingles[doc["doc_id"]] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc["doc_id"]]:
            inverted_index[shingle].append(doc["doc_id"])
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    expected = [
        (doc_id, len(shingles[doc_id]), min(cluster), len(cluster))
        for doc_id, cluster in clusters.items()
    ]
    assert_same_rows(queries.jaccard_join(spark, folder), expected)
