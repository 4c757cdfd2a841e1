"""Byte-level BPE using a SentencePiece model built directly from a rank file.

Each byte maps to one character, each token is a piece whose score is its negated rank, and
normalization is the identity. SentencePiece then merges the highest-scoring adjacent pair first,
leftmost on ties, which is equivalent to rank-based encoding. No training is involved.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.llm.arrays import list_array, lengths_to_offsets, slice_by_size
from sheafwork.llm.corpus import quoted_col, text_or_empty, with_struct_fields
from sheafwork.llm.fragments import CHUNK_BYTES, SPLIT_PATTERN, FragmentCache

# Map bytes to code points starting at U+0100, none of which is special to SentencePiece.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values from SentencePiece's model protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5


@dataclass(frozen=True)
class ByteBpe:
    """A serialized SentencePiece ``model`` whose piece IDs equal the ranks, and a pre-tokenization ``pattern``."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build a model from token ranks, which must be consecutive from 0 and cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary needs consecutive ranks from 0 and a token for every byte"
            )
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_characters(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(ranks[token]))
            for token in sorted(ranks, key=ranks.get)
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        disabled_options = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACE,
            _ESCAPE_WHITESPACE,
        )
        normalizer_spec = _encode_protobuf_field(
            _NORMALIZER_NAME, b"identity"
        ) + b"".join(_encode_protobuf_field(option, 0) for option in disabled_options)
        model_specs = _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _BPE)
        ) + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
        return cls(
            b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
            + model_specs,
            pattern,
        )

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one Base64-encoded token and its rank per line. Executors don't need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Tokenize each row's full text into an ``ids`` column, replacing any existing column of that name.

    Null text yields an empty list, and no special tokens are added. Rows are encoded independently,
    so there is no shuffle, and document IDs and duplicate rows need no special handling.
    """

    @F.arrow_udf("ids array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, bpe):
            yield pa.StructArray.from_arrays([ids], ["ids"])

    return with_struct_fields(
        docs, encode_udf(F.make_valid_utf8(text_or_empty(text_col))), ["ids"]
    )


def decode(encoded_docs: DataFrame, bpe: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token IDs into a binary ``decoded`` column, replacing any existing column of that name.

    The result is null if the list is null, or contains a null or an out-of-vocabulary ID.
    """

    @F.arrow_udf("decoded binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _token_bytes(bpe)
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
            ):
                yield pa.StructArray.from_arrays(
                    [_decode_ids(id_lists[row_slice], vocab)], ["decoded"]
                )

    return with_struct_fields(
        encoded_docs, decode_udf(quoted_col(ids_col)), ["decoded"]
    )


def encode_and_decode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _token_bytes(bpe)
        for ids in _encode_batches(batches, bpe):
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, vocab)], ["ids", "decoded"]
            )

    return with_struct_fields(
        docs,
        round_trip_udf(F.make_valid_utf8(text_or_empty(text_col))),
        ["ids", "decoded"],
    )


def _encode_batches(batches: Iterator[pa.Array], bpe: ByteBpe) -> Iterator[pa.Array]:
    cache = FragmentCache(_build_tokenizer(bpe))
    for texts in batches:
        skip_split = np.full(len(texts), bpe.pattern != SPLIT_PATTERN)
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            yield cache.encode(texts[row_slice], skip_split[row_slice])


def _token_bytes(bpe: ByteBpe) -> pa.Array:
    """Return each token's bytes, indexed by ID, by reversing the byte-to-character mapping."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=bpe.model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array(
        [piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces]
    )


def _decode_ids(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(list_array(tokens, lengths_to_offsets(lengths)), b""),
        None,
    )


def _build_tokenizer(bpe: ByteBpe) -> Callable[[list[str]], list[list[int]]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=bpe.model)
    pattern = regex.compile(bpe.pattern)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    # Rank-based encoding emits an in-vocabulary pre-token as one token, even if no merges produce it.
    encoded_pieces = processor.encode(pieces, num_threads=1)
    unreachable_tokens = {
        piece: [rank]
        for rank, piece in enumerate(pieces)
        if encoded_pieces[rank] != [rank]
    }

    def tokenize(texts: list[str]) -> list[list[int]]:
        pre_tokens = [
            [
                _bytes_to_characters(match[0].encode())
                for match in pattern.finditer(text)
            ]
            for text in texts
        ]
        flat_pre_tokens = list(chain.from_iterable(pre_tokens))
        ids = map(
            unreachable_tokens.get,
            flat_pre_tokens,
            processor.encode(flat_pre_tokens, num_threads=1),
        )
        return [
            list(chain.from_iterable(islice(ids, len(text_pre_tokens))))
            for text_pre_tokens in pre_tokens
        ]

    return tokenize


def _bytes_to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
