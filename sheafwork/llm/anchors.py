"""Anchors: position-independent fingerprints of byte windows (winnowing; Schleimer et al., 2003).

A window's anchor is the minimum hash of its k-grams. Adjacent windows usually share an anchor and
form a span. A window can only have a duplicate if its anchor occurs in at least two spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheafwork.llm.arrays import (
    HASH_MULTIPLIER,
    to_values_and_offsets,
    mix64,
    sliding_uint64,
)
from sheafwork.llm.shared_keys import ChunkKeys

_SLICE_SIZE = 1 << 15
_PERIODIC_SPAN_BITS = 10


def anchor_spans(texts: pa.Array, window: int) -> ChunkKeys:
    """Group each text's windows into spans, keyed by anchor, with the first window's ``start`` and a ``size``."""
    data, offsets = to_values_and_offsets(texts)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    slice_results = [
        _find_span_starts(data, offsets, window, start)
        for start in range(0, len(data) - window + 1, _SLICE_SIZE)
    ]
    positions, anchors = map(
        np.concatenate,
        zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *slice_results),
    )
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = positions - offsets[doc_indices]
    sizes = np.minimum(
        np.diff(positions, append=len(data)), window_counts[doc_indices] - starts
    )
    in_bounds = sizes > 0
    return ChunkKeys(
        mix64(anchors[in_bounds]),
        doc_indices[in_bounds],
        {"start": starts[in_bounds], "size": sizes[in_bounds]},
        {},
    )


def _find_span_starts(
    data: np.ndarray, offsets: np.ndarray, window: int, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span start positions and their anchors for one cache-sized slice."""
    # Look back one window so that a text's spans don't depend on slice boundaries.
    base = max(start - window, 0)
    hashes, hashes_per_window = _hash_substrings(
        data[base : start + _SLICE_SIZE + window - 1], window
    )
    min_hashes = _sliding_minimum(hashes, hashes_per_window)
    is_boundary = np.ones(len(min_hashes), bool)
    is_boundary[1:] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[
        offsets[slice(*np.searchsorted(offsets, [base, base + len(min_hashes)]))] - base
    ] = True

    # An anchor that recurs while it is still the minimum needs a second span. In periodic text this
    # happens every period, so after the first recurrence, start only one span per block.
    candidates = np.flatnonzero(
        is_boundary | (hashes[hashes_per_window - 1 :] == min_hashes)
    )
    positions = candidates + base
    is_span_start = is_boundary[candidates]
    block_ids = (
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
        >> _PERIODIC_SPAN_BITS
    )
    is_span_start[1:] |= is_boundary[candidates[:-1]] | (
        block_ids[1:] != block_ids[:-1]
    )
    is_span_start &= positions >= start
    return positions[is_span_start], min_hashes[candidates[is_span_start]]


def _hash_substrings(data: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Return the hash of the k-gram at each position, and the number of k-grams per window."""
    hashes = sliding_uint64(data)[: len(data) - 7] * HASH_MULTIPLIER
    kgram_length = 8
    hashes ^= hashes >> np.uint64(29)
    while 6 * kgram_length <= window:
        hashes = (
            hashes[:-kgram_length] * (HASH_MULTIPLIER + np.uint64(kgram_length))
            + hashes[kgram_length:]
        )
        kgram_length *= 2
    return hashes, window - kgram_length + 1


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
