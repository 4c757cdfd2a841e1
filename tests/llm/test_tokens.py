"""Test byte-level BPE and the token store against the reference tokenizer libraries."""

import base64
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheafwork.llm import token_store
from sheafwork.llm.bpe import ByteBpe, decode, encode, encode_and_decode
from sheafwork.llm.dac import CodeFileReader, write_codes
from sheafwork.llm.fragments import SPLIT_PATTERN, FragmentCache
from sheafwork.llm.queries import resolve_tokenizer_path
from sheafwork.llm.token_store import read_tokens, lookup_tokens, write_tokens
from tests.llm.corpora import make_documents, make_edge_case_rows, sorted_rows

TEXT_FRAGMENTS = [
    *"a Z's'll't1.,\n\t\r\0é漢😀",
    "  ",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
    " the",
    "́",
]


def make_tokenizer_edge_cases():
    rng = random.Random(6)
    return [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))))
        for doc_id in range(300)
    ] + make_edge_case_rows()


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1),
    st.sampled_from([0, 1 << 20]),
)
@settings(deadline=None, max_examples=500)
def test_fragment_cache_matches_full_text_pre_tokenization(texts, max_bytes):
    def get_pre_token_lengths(fragments):
        return [
            list(map(len, regex.findall(SPLIT_PATTERN, fragment)))
            for fragment in fragments
        ]

    cache = FragmentCache(get_pre_token_lengths, max_bytes)
    for batch in (texts[::2], texts):
        assert cache.encode(
            pa.array(batch), np.zeros(len(batch), bool)
        ).to_pylist() == get_pre_token_lengths(batch)


def test_bpe_matches_tiktoken_and_round_trips(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    rows = make_tokenizer_edge_cases()
    lines = map(bytes.split, path.read_bytes().splitlines())
    reference_encoder = make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    bpe = ByteBpe.from_rank_file(path)
    result = decode(encode(make_documents(spark, rows), bpe), bpe).collect()
    assert sorted_rows(row[:2] for row in result) == sorted_rows(rows)
    for row in result:
        assert (row.ids, row.decoded, row.place) == (
            reference_encoder(row.text or ""),
            (row.text or "").encode(),
            "extra",
        )
    assert sorted_rows(
        encode_and_decode(make_documents(spark, rows), bpe).collect()
    ) == sorted_rows(result)
    assert encode(make_documents(spark, []), bpe).collect() == []


def test_bpe_handles_custom_pattern_and_token_unreachable_by_merges(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"xyz": 257}
    encoded_df = encode(
        make_documents(spark, [(1, "a a ,xyz,xyzz")]),
        ByteBpe.from_ranks(ranks, "[^,]+|,"),
    )
    assert encoded_df.first().ids == make_tiktoken_encoder(ranks, "[^,]+|,")(
        "a a ,xyz,xyzz"
    )
    with pytest.raises(ValueError):
        ByteBpe.from_ranks({b"a": 0})


def test_lists_with_unknown_ids_decode_to_null(spark):
    bpe = ByteBpe.from_ranks({bytes([byte]): byte for byte in range(256)})
    ids_df = spark.createDataFrame(
        pa.table({"ids": [[104, 255], [], None, [256], [-1], [104, None]]})
    )
    assert [row.decoded for row in decode(ids_df, bpe).collect()] == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("widths", [(8, 4, 4, 8, 8), (1, 2, 1, 4, 8, 8, 8)])
@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 70_000])
def test_code_file_supports_random_access(widths, size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(2**32, size=size) >> rng.integers(33, size=size)).astype(
        np.uint32
    )
    sink = pa.BufferOutputStream()
    write_codes(sink, ids, {}, widths)
    reader = CodeFileReader(pa.BufferReader(sink.getvalue()))
    positions = rng.permutation(size)
    assert np.array_equal(reader.all(), ids) and np.array_equal(
        reader.at(positions), ids[positions]
    )
    with pytest.raises(IndexError):
        reader.at(np.array([size]))


@pytest.mark.parametrize(
    "name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_store_contains_all_ids_in_order(spark, tmp_path, name, as_text):
    rows = make_tokenizer_edge_cases()
    store_path = str(tmp_path / "the store")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = as_text
    write_tokens(
        make_documents(spark, rows),
        store_path,
        resolve_tokenizer_path(name),
        2,
        special_tokens_as_text=as_text,
        shard_tokens=9,
    )
    stored_rows = read_tokens(spark, store_path).orderBy("start").collect()

    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == sorted_rows(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows]
    )[:-1].tolist()

    token_ids = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
    valid_positions = [0, 0, len(token_ids) - 1, *range(5, len(token_ids), 97)]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, None, -1, len(token_ids)]})
    )
    assert sorted_rows(
        lookup_tokens(positions_df, store_path).collect()
    ) == sorted_rows((pos, token_ids[pos]) for pos in valid_positions)


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        2,
    )
    write_tokens(*args)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(*args)


def test_tokenizer_is_loaded_once_per_process(monkeypatch):
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    monkeypatch.setattr(
        token_store, "Tokenizer", tokenizer_spy := Mock(wraps=Tokenizer)
    )
    batch = pa.record_batch({"text": ["one text"], "place": [1], "has_id": [True]})
    task_results = [
        next(token_store._tokenize_batches(iter([batch]), tokenizer_json, 2, False))[
            0
        ].tolist()
        for _ in range(3)
    ]
    assert (
        task_results
        == [
            Tokenizer.from_str(tokenizer_json)
            .encode("one text", add_special_tokens=False)
            .ids
            + [2]
        ]
        * 3
    )
    assert tokenizer_spy.from_str.call_count == 1
