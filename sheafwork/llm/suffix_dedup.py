"""Exact substring deduplication with suffix arrays, keeping the first occurrence (based on Lee et al., 2022).

1. Count anchors. Text with only unique anchors cannot contain duplicates and is not sharded.
2. Partition the remaining passages into shards, co-locating similar ones. Each shard's suffix and
   LCP arrays group identical windows, and all but the earliest in a group are duplicates.
3. Emit windows whose anchor also occurs in another shard as runs in suffix order. Merge each
   anchor's runs by binary search; a window found in an earlier run is a duplicate.
4. Remove the duplicate ranges from their documents.

Hashes are used only for partitioning; equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.llm.anchors import anchor_spans
from sheafwork.llm.arrays import (
    binary_array,
    iter_chunks,
    to_values_and_offsets,
    list_array,
    mix64,
    columns_to_numpy,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from sheafwork.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_keyed_bytes,
    restore_doc_id,
    total_text_bytes,
)
from sheafwork.llm.shared_keys import map_shared_keys
from sheafwork.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    build_suffix_array,
)

_SPAN_DTYPE = np.dtype(
    [("anchor", "u8"), ("count", "u4"), ("start", "u4"), ("size", "u2")]
)
_PASSAGES_SCHEMA = (
    "family long, place long, variant long, start long, text binary, spans binary"
)
# Rows with text are window runs to merge on the "meeting" key; rows with empty text are duplicate ranges [start, stop).
_FINDINGS_SCHEMA = "meeting long, place long, variant long, start long, stop long, text binary, windows binary"
_CLEANED_SCHEMA = "place long, has_id boolean, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>"
_CHUNK_BYTES = 2 << 20
_MERGE_BYTES = 1 << 18
_PASSAGE_BITS = 15


def remove_duplicate_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 100,
    shard_bytes: int = 1 << 18,
    runs_per_merge: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross document boundaries. Null texts are treated as empty, null ids sort last,
    and rows with the same id but different texts are ordered by hash. Duplicate rows count as one
    document and all get the same result. Other columns are ignored.

    Args:
        shard_bytes: Bytes of text per suffix array. Larger groups of duplicates are split across shards.
        runs_per_merge: Span count above which an anchor's windows are partitioned by hash.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the ``kept`` UTF-8 bytes, which may be
        cut mid-character, and the maximal ``removed`` ranges as ``start`` and ``stop``.
    """
    if not 8 <= window <= 1 << _PASSAGE_BITS or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"a window has 8 to {1 << _PASSAGE_BITS} bytes, and a shard {MAX_SHARD_BYTES} at most"
        )
    texts = to_keyed_bytes(docs, id_col, text_col)
    candidate_spans = map_shared_keys(
        texts,
        partial(anchor_spans, window=window),
        _spans_by_document,
        "place long, variant long, spans binary",
        expected_keys=3 * total_text_bytes(docs, text_col) / window,
        per_key={"start": "u4", "size": "u2"},
        per_document={},
    )
    duplicates = (
        texts.join(
            candidate_spans.dropDuplicates(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left"
        )
        .mapInArrow(
            partial(_extract_passages, window=window, shard_bytes=shard_bytes),
            _PASSAGES_SCHEMA,
        )
        .repartition("family")
        .sortWithinPartitions("family", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(
            partial(
                _search_shards,
                window=window,
                size=shard_bytes,
                runs_per_merge=runs_per_merge,
            ),
            _FINDINGS_SCHEMA,
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(
            partial(_merge_shards, window=window),
            "place long, variant long, start long, stop long",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("repeats"))
    )
    # Both joins reuse the same shuffle of the texts.
    cleaned = texts.join(duplicates, DOC_KEY_COLUMNS, "left").mapInArrow(
        _remove_ranges, _CLEANED_SCHEMA
    )
    return cleaned.select(restore_doc_id(), "n_bytes", "kept", "removed")


def _spans_by_document(
    docs: SimpleNamespace, shared: SimpleNamespace
) -> pa.RecordBatch:
    order = np.lexsort((shared.start, shared.owner))
    anchors = mix64(shared.number.view(np.uint64))
    spans = np.rec.fromarrays(
        [anchors, shared.count, shared.start, shared.size], _SPAN_DTYPE
    )[order]
    doc_idx, counts = np.unique(shared.owner, return_counts=True)
    return pa.record_batch(
        {
            "place": docs.place[doc_idx],
            "variant": docs.variant[doc_idx],
            "spans": binary_array(spans, lengths_to_offsets(counts)),
        }
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent candidate spans into passages, using the salted minimum anchor as the ``family`` partition key."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        spans, span_offsets = to_values_and_offsets(
            chunk["spans"].fill_null(b""), _SPAN_DTYPE
        )
        if not len(spans):
            continue
        data, offsets = to_values_and_offsets(chunk["text"])
        doc_idx, starts, sizes = (
            segment_ids(np.diff(span_offsets)),
            spans["start"].astype(np.int64),
            spans["size"],
        )
        first, counts = find_runs(
            doc_idx, starts - lengths_to_offsets(sizes)[:-1], starts >> _PASSAGE_BITS
        )
        lengths = np.add.reduceat(sizes, first, dtype=np.int64) + window - 1
        place, variant = (
            values[doc_idx[first]]
            for values in columns_to_numpy(chunk, *DOC_KEY_COLUMNS)
        )

        min_anchor_idx = np.lexsort((spans["anchor"], segment_ids(counts)))[first]
        num_shards = 1 << np.log2(
            1 + spans["count"][min_anchor_idx] * lengths // shard_bytes
        ).astype(np.uint64)
        partition_keys = (
            spans["anchor"][min_anchor_idx]
            + mix64((place ^ variant ^ starts[first]).view(np.uint64)) % num_shards
        )
        yield pa.record_batch(
            {
                "family": partition_keys.view(np.int64),
                "place": place,
                "variant": variant,
                "start": starts[first],
                "text": binary_array(
                    data[
                        concat_ranges(offsets[doc_idx[first]] + starts[first], lengths)
                    ],
                    lengths_to_offsets(lengths),
                ),
                "spans": binary_array(spans, lengths_to_offsets(counts)),
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, size: int, runs_per_merge: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_chunks(batches, size):
        anchors, local_counts = np.unique(
            to_values_and_offsets(shard["spans"], _SPAN_DTYPE)[0]["anchor"],
            return_counts=True,
        )
        # Sort into corpus order and deduplicate passages from duplicate rows, so a lower position is an earlier window.
        shard = shard.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        shard = shard.take(
            find_runs(*columns_to_numpy(shard, *DOC_KEY_COLUMNS, "start"))[0]
        )
        data, offsets = to_values_and_offsets(shard["text"])
        first_positions, duplicate_positions = _group_windows(data, offsets, window)
        yield _duplicates_to_findings(
            _duplicate_ranges(shard, offsets, duplicate_positions, window)
        )

        spans, span_offsets = to_values_and_offsets(shard["spans"], _SPAN_DTYPE)
        cross_shard_idx = np.flatnonzero(
            local_counts[np.searchsorted(anchors, spans["anchor"])] < spans["count"]
        )
        passage_idx = segment_ids(np.diff(span_offsets))[cross_shard_idx]
        spans = spans[cross_shard_idx]
        span_by_position = np.full(len(data), -1, np.int32)
        span_starts = (
            offsets[passage_idx]
            + spans["start"]
            - columns_to_numpy(shard, "start")[0][passage_idx]
        )
        span_by_position[concat_ranges(span_starts, spans["size"])] = segment_ids(
            spans["size"]
        )
        positions = first_positions[span_by_position[first_positions] >= 0]
        if len(positions):
            span_idx = span_by_position[positions]
            merge_keys = spans["anchor"][span_idx] + _partition_windows(
                data, positions, window, spans["count"][span_idx] // runs_per_merge + 1
            )
            yield _build_sorted_runs(
                shard, positions, span_idx, passage_idx[span_idx], merge_keys, window
            )


def _group_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's first position, in suffix order, and all duplicate positions, in ascending order."""
    suffix_array = build_suffix_array(data, window)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, window) < window)
    is_window = np.ones(len(data), bool)
    is_window[
        concat_ranges(offsets[1:] - window + 1, np.full(len(offsets) - 1, window - 1))
    ] = False
    first_positions = np.minimum.reduceat(
        np.where(is_window[suffix_array], suffix_array, len(data)), group_starts
    )
    first_positions = first_positions[first_positions < len(data)]
    is_window[first_positions] = False
    return first_positions, np.flatnonzero(is_window)


def _partition_windows(
    data: np.ndarray, positions: np.ndarray, window: int, num_partitions: np.ndarray
) -> np.ndarray:
    """Hash-partition the windows of hot anchors, keeping identical windows in the same partition."""
    hot_idx = np.flatnonzero(num_partitions > 1)
    words = sliding_uint64(data)
    hashes = np.zeros(len(positions), np.uint64)
    for shift in (*range(0, window - 8, 8), window - 8):
        hashes[hot_idx] = mix64(hashes[hot_idx] ^ words[positions[hot_idx] + shift])
    return hashes % num_partitions


def _build_sorted_runs(
    shard: pa.RecordBatch,
    positions: np.ndarray,
    span_idx: np.ndarray,
    passage_idx: np.ndarray,
    merge_keys: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build one row per span and merge key, with the bytes its windows cover and their offsets in suffix order."""
    order = np.lexsort((merge_keys, span_idx))
    first, counts = find_runs(span_idx[order], merge_keys[order])
    positions, passage_idx = positions[order], passage_idx[order[first]]
    min_positions = np.minimum.reduceat(positions, first)
    lengths = np.maximum.reduceat(positions, first) + window - min_positions
    data, offsets = to_values_and_offsets(shard["text"])
    place, variant, start = (
        values[passage_idx]
        for values in columns_to_numpy(shard, *DOC_KEY_COLUMNS, "start")
    )
    start = start + min_positions - offsets[passage_idx]
    return pa.record_batch(
        {
            "meeting": merge_keys[order[first]].view(np.int64),
            "place": place,
            "variant": variant,
            "start": start,
            "stop": start + lengths,
            "text": binary_array(
                data[concat_ranges(min_positions, lengths)], lengths_to_offsets(lengths)
            ),
            "windows": binary_array(
                (positions - np.repeat(min_positions, counts)).astype(np.uint16),
                lengths_to_offsets(counts),
            ),
        }
    )


def _duplicate_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    """Convert ascending window positions in the batch's concatenated text to byte ranges within each document."""
    first, counts = find_runs(positions - np.arange(len(positions)))
    row_idx = np.searchsorted(offsets, positions[first], "right") - 1
    place, variant, start = (
        values[row_idx] for values in columns_to_numpy(batch, *DOC_KEY_COLUMNS, "start")
    )
    start = start + positions[first] - offsets[row_idx]
    return pa.record_batch(
        {
            "place": place,
            "variant": variant,
            "start": start,
            "stop": start + counts + window - 1,
        }
    )


def _duplicates_to_findings(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Convert confirmed duplicates to the same schema as the runs, so each shard is searched only once."""
    place, variant = columns_to_numpy(duplicates, *DOC_KEY_COLUMNS)
    empty_column = pa.repeat(pa.scalar(b""), len(duplicates))
    keyed_batch = duplicates.add_column(0, "meeting", pa.array(place ^ variant))
    return keyed_batch.append_column("text", empty_column).append_column(
        "windows", empty_column
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge the runs for each merge key, which arrive in corpus order. Large groups are merged incrementally."""
    current_key = None
    windows = np.zeros((0, window), np.uint8)
    locations = np.zeros((0, 3), np.int64)
    for chunk in iter_chunks(batches, _MERGE_BYTES):
        window_offsets, bounds = to_values_and_offsets(chunk["windows"], np.uint16)
        counts = np.diff(bounds)
        yield chunk.select([*DOC_KEY_COLUMNS, "start", "stop"]).filter(counts == 0)
        if not len(window_offsets):
            continue
        chunk = chunk.filter(counts > 0)
        counts = counts[counts > 0]
        data, offsets = to_values_and_offsets(chunk["text"])
        (merge_keys, place, variant, start), row_idx = columns_to_numpy(
            chunk, "meeting", *DOC_KEY_COLUMNS, "start"
        ), segment_ids(counts)
        positions = offsets[row_idx] + window_offsets
        num_buffered = len(windows) if merge_keys[0] == current_key else 0
        windows = np.concatenate(
            [windows[:num_buffered], sliding_window_view(data, window)[positions]]
        )
        locations = np.concatenate(
            [
                locations[:num_buffered],
                np.stack(
                    [place[row_idx], variant[row_idx], start[row_idx] + window_offsets],
                    1,
                ),
            ]
        )

        duplicate_of, merged_rows = merge_runs(
            windows,
            np.append(num_buffered, counts),
            np.append(merge_keys[0], merge_keys),
        )
        # Exclude self-matches caused by duplicate input rows.
        is_duplicate = (duplicate_of >= 0) & (
            locations[_resolve_first_occurrences(duplicate_of)] != locations
        ).any(axis=1)
        yield _duplicate_ranges(
            chunk, offsets, np.sort(positions[is_duplicate[num_buffered:]]), window
        )
        current_key = merge_keys[-1]
        windows = windows[merged_rows]
        locations = locations[merged_rows]


def _resolve_first_occurrences(duplicate_of: np.ndarray) -> np.ndarray:
    """Follow the ``duplicate_of`` pointers to each window's first occurrence."""
    roots = np.where(duplicate_of < 0, np.arange(len(duplicate_of)), duplicate_of)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    return roots


def merge_runs(
    windows: np.ndarray, lengths: np.ndarray, merge_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent sorted runs of distinct windows pairwise until one run remains per merge key.

    Each window of the later run is looked up in the earlier run by binary search. A match is a
    duplicate; otherwise the search gives the insertion point. Prefixing each window with its pair
    index lets a single search handle all pairs.

    Returns:
        The row of each window's match in an earlier run (-1 if none), and the rows of the last key's merged run.
    """
    key_bytes = np.empty((len(windows), 4 + windows.shape[1]), np.uint8)
    key_bytes[:, 4:] = windows
    search_keys = key_bytes.view(f"S{key_bytes.shape[1]}").ravel()
    duplicate_of = np.full(len(windows), -1)
    rows = np.arange(len(windows))
    run_idx = segment_ids(lengths)
    while (is_later_run := concat_ranges(0, find_runs(merge_keys)[1]) % 2 == 1).any():
        pair_idx = (np.cumsum(~is_later_run) - 1)[run_idx]
        key_bytes[rows, :4] = pair_idx.astype(">u4")[:, None].view(np.uint8)
        is_later = is_later_run[run_idx]
        earlier_keys = search_keys[rows[~is_later]]
        later_keys = search_keys[rows[is_later]]
        slots = np.searchsorted(earlier_keys, later_keys)
        is_new = (
            earlier_keys.take(slots, mode="clip") != later_keys
            if len(earlier_keys)
            else np.ones(len(slots), bool)
        )
        duplicate_of[rows[is_later][~is_new]] = rows[~is_later][slots[~is_new]]
        rows = np.insert(rows[~is_later], slots[is_new], rows[is_later][is_new])
        run_idx = np.insert(
            pair_idx[~is_later], slots[is_new], pair_idx[is_later][is_new]
        )
        merge_keys = merge_keys[~is_later_run]
    return duplicate_of, rows[run_idx == len(merge_keys) - 1]


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        data, offsets = to_values_and_offsets(chunk["text"])
        doc_idx = segment_ids(chunk["repeats"].value_lengths().fill_null(0).to_numpy())
        # Add the row index to the offsets so that ranges from adjacent documents are never merged.
        shift = offsets[doc_idx] + doc_idx
        starts, stops = (
            bound.to_numpy() + shift for bound in chunk["repeats"].flatten().flatten()
        )
        max_stops = np.maximum.accumulate(stops)
        first, counts = find_runs(np.cumsum(starts > np.append(-1, max_stops)[:-1]))
        doc_idx = doc_idx[first]
        starts = starts[first] - shift[first]
        stops = max_stops[first + counts - 1] - shift[first]

        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[doc_idx] + starts, stops - starts)] = False
        bounds = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "place": chunk["place"],
                "has_id": chunk["has_id"],
                "n_bytes": np.diff(offsets),
                "kept": binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(stops - starts)[bounds],
                ),
                "removed": list_array(
                    pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                    bounds,
                ),
            }
        )
