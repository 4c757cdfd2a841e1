import random
from collections import Counter

import numpy as np
import pyarrow as pa

from sheafwork.llm import shared_keys as module
from sheafwork.llm.arrays import segment_ids, concat_ranges, hash_words
from sheafwork.llm.corpus import to_keyed_bytes
from sheafwork.llm.shared_keys import ChunkKeys, map_shared_keys
from tests.llm.corpora import make_documents, random_text, sorted_rows


def test_duplicate_keys_share_an_id_and_count_across_chunks_and_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_CHUNK_BYTES", 1000)
    rng = random.Random(21)
    texts = [f"hot {random_text(rng, rng.randrange(40))} hot" for _ in range(120)] + [
        "",
        "only here",
        "again " * 70_000,
    ]

    def extract_word_keys(chunk):
        hashes, lengths = hash_words(chunk)
        return ChunkKeys(
            hashes, segment_ids(lengths), {"at": concat_ranges(0, lengths)}, {}
        )

    def build_occurrence_batch(docs, shared):
        columns = [docs.place[shared.owner], shared.at, shared.count, shared.number]
        return pa.record_batch(
            [values.astype(np.int64) for values in columns],
            ["doc", "at", "total", "number"],
        )

    docs_df = to_keyed_bytes(
        make_documents(spark, list(enumerate(texts))), "doc_id", "text"
    )
    schema = "doc long, at long, total long, number long"
    actual = map_shared_keys(
        docs_df,
        extract_word_keys,
        build_occurrence_batch,
        schema,
        1000,
        {"at": "u4"},
        {},
    ).collect()

    word_by_position = {
        (doc_id, offset): word
        for doc_id, text in enumerate(texts)
        for offset, word in enumerate(text.split())
    }
    counts = Counter(word_by_position.values())
    expected = [
        (*position, counts[word])
        for position, word in word_by_position.items()
        if counts[word] > 1
    ]
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(expected)
    word_id_pairs = {(word_by_position[row.doc, row.at], row.number) for row in actual}
    assert (
        len(word_id_pairs)
        == len({word for word, _ in word_id_pairs})
        == len({key_id for _, key_id in word_id_pairs})
    )
