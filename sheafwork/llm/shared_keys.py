"""Count hashed keys across a corpus and find each document's keys that occur more than once.

Most shingles or anchors in a corpus are unique and cannot produce a match. This module finds the
rest with two shuffles. Each chunk of documents pre-aggregates its keys and sends one count per
distinct key to that key's bucket, so even a key in a third of all documents causes no skew. Each
bucket assigns ids to its shared keys and returns those ids, which are much shorter than the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheafwork.llm.arrays import columns_to_numpy, segment_ids, find_runs
from sheafwork.llm.blocks import (
    RecordCodec,
    bucket_count,
    assign_buckets,
    map_chunks,
    shuffle_and_apply,
)

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ChunkKeys:
    """A chunk's key hashes, their document row indices, and additional per-key and per-document arrays."""

    key: np.ndarray
    owner: np.ndarray
    per_key: Mapping[str, np.ndarray]
    per_document: Mapping[str, np.ndarray]


def map_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], ChunkKeys],
    build_output: Callable[[SimpleNamespace, SimpleNamespace], pa.RecordBatch],
    schema: str,
    expected_keys: float,
    per_key: Mapping[str, str],
    per_document: Mapping[str, str],
) -> DataFrame:
    """Apply ``build_output`` to each chunk's documents and their keys that occur at least twice in the corpus.

    Args:
        docs: Output of :func:`sheafwork.llm.corpus.to_keyed_bytes`.
        extract_keys: Extracts the keys from an array of texts.
        build_output: Receives the documents' ``place``, ``variant``, ``has_id`` and ``per_document``
            arrays, and the shared keys' ``owner``, corpus-wide ``count``, ``per_key`` arrays and
            ``number``, a small positive integer that uniquely identifies the key across the corpus.
        schema: Schema of the rows returned by ``build_output``.
        expected_keys: Estimated number of keys, used only to size the buckets.
        per_key, per_document: NumPy dtypes of the additional arrays in :class:`ChunkKeys`.
    """
    payload_dtypes = {"owner": "u2", **per_key}
    request_codec = RecordCodec(
        "asked", {"low": "V6", "high": "u2", "copies": "u4", **payload_dtypes}
    )
    response_codec = RecordCodec(
        "answered",
        {"low": "V2", "high": "u2", "copies": "u4", "count": "u4", **payload_dtypes},
    )
    duplicate_codec = RecordCodec("repeats", payload_dtypes)
    document_codec = RecordCodec(
        "documents", {"place": "i8", "variant": "i8", "has_id": "?", **per_document}
    )
    num_buckets = bucket_count(docs.sparkSession, expected_keys)

    def scatter(chunk_id: int, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunk_keys = extract_keys(chunk["text"])
        payload = {"owner": chunk_keys.owner, **chunk_keys.per_key}
        order = np.argsort(chunk_keys.key, kind="stable")
        starts, local_counts = find_runs(chunk_keys.key[order])
        keys = chunk_keys.key[order[starts]]
        first_payload = _take_rows(payload, order[starts])
        yield request_codec.pack(
            assign_buckets(keys, num_buckets),
            chunk_id,
            **_split_high_low(keys),
            **first_payload,
            copies=local_counts,
        )
        yield duplicate_codec.pack(
            chunk_id, chunk_id, **_take_rows(payload, np.delete(order, starts))
        )
        place, variant, has_id = columns_to_numpy(chunk, "place", "variant", "has_id")
        yield document_codec.pack(
            chunk_id,
            chunk_id,
            place=place,
            variant=variant,
            has_id=has_id,
            **chunk_keys.per_document,
        )

    def count_keys(target: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        if target >= num_buckets:
            yield from blocks.to_batches()
            return
        requests = request_codec.unpack(blocks)
        key_idx = np.unique(_combine_high_low(requests), return_inverse=True)[1]
        totals = np.minimum(np.bincount(key_idx, requests.copies), 2**32 - 1)
        ranks = np.cumsum(totals > 1, dtype=np.uint32)
        responses = _take_rows(
            vars(requests)
            | _split_high_low(ranks[key_idx])
            | {"count": totals[key_idx]},
            np.flatnonzero(totals[key_idx] > 1),
        )
        yield response_codec.pack(responses.pop("sender"), target, **responses)

    def gather(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        responses = response_codec.unpack(blocks)
        duplicates = duplicate_codec.unpack(blocks)
        # Responses and duplicates are both sorted by key, and every duplicated key has a response.
        response_idx = np.append(
            np.arange(len(responses.copies)), segment_ids(responses.copies - 1)
        )
        key_ids = (
            _combine_high_low(responses).astype(np.int64) * num_buckets
            + responses.sender
        )
        shared = {
            name: np.concatenate([getattr(responses, name), getattr(duplicates, name)])
            for name in payload_dtypes
        }
        shared |= {
            "number": key_ids[response_idx],
            "count": responses.count[response_idx],
        }
        yield build_output(document_codec.unpack(blocks), SimpleNamespace(**shared))

    return shuffle_and_apply(
        shuffle_and_apply(map_chunks(docs, _CHUNK_BYTES, scatter), count_keys),
        gather,
        schema,
    )


def _take_rows(
    columns: Mapping[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: array[rows] for name, array in columns.items()}


def _split_high_low(values: np.ndarray) -> dict[str, np.ndarray]:
    """Split integers into two ``high`` bytes and the remaining ``low`` bytes. Sorted high bytes compress well in shuffles."""
    parts = values.view([("low", f"V{values.itemsize - 2}"), ("high", "u2")])
    return {"low": parts["low"], "high": parts["high"]}


def _combine_high_low(records: SimpleNamespace) -> np.ndarray:
    """Reassemble integers split by :func:`_split_high_low`."""
    parts = np.rec.fromarrays([records.low, records.high])
    return parts.view(f"u{parts.itemsize}", np.ndarray)
