"""Build the suffix array and longest common prefix (LCP) array for a shard of bytes."""

from __future__ import annotations

import numpy as np

from sheafwork.llm.arrays import sliding_uint64, find_runs

_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, stably sorted by at least their first ``depth`` bytes.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with
    equal prefixes form a group, ranked by its last slot. Each pass sorts the unresolved groups by
    the rank of the suffix that follows the sorted prefix, which doubles the sorted depth. Singleton
    groups are skipped in later passes. Group rank, sort key and offset are packed into one integer,
    so a single sort refines all groups.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold {MAX_SHARD_BYTES} bytes at most")
    slots = np.arange(size)
    prefixes = (
        sliding_uint64(data, ">u8")[:size] >> np.uint64(64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    keys = (
        prefixes << 3 | np.minimum(size - slots, _INITIAL_DEPTH)
    ) << _POSITION_BITS | slots
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    sorted_depth = _INITIAL_DEPTH
    while len(slots):
        keys.view(np.uint64).sort()
        suffixes = keys & MAX_SHARD_BYTES
        suffix_array[slots] = suffixes
        if sorted_depth >= depth:
            break
        starts, lengths = find_runs(keys >> _POSITION_BITS)
        new_ranks = np.repeat(slots[starts] + lengths, lengths)
        ranks[suffixes] = new_ranks
        unsorted = np.flatnonzero(np.repeat(lengths > 1, lengths))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            new_ranks[unsorted] << _POSITION_BITS
            | ranks.take(suffixes + sorted_depth, mode="clip")
        ) << _POSITION_BITS | suffixes
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit``.

    As in Kasai et al. (2001), suffixes are processed in text order, and each reuses the match
    length of the adjacent text position. When their predecessors are also adjacent, the length
    follows directly, so bytes are compared only once per run of such positions.
    """
    size = len(data)
    predecessor = np.empty(size, np.int32)
    predecessor[suffix_array] = np.concatenate([[size], suffix_array[:-1]])[:size]
    positions = np.arange(size, dtype=np.int32)
    first_byte_matches = (data == data.take(predecessor, mode="clip")) & (
        predecessor < size
    )
    starts, lengths = find_runs(
        np.where(first_byte_matches, predecessor - positions, size + positions)
    )
    run_ends = starts + lengths - 1
    match_lengths = _common_prefix_lengths(data, run_ends, predecessor[run_ends], limit)
    return np.minimum(
        np.repeat((match_lengths + run_ends).astype(np.int32), lengths) - positions,
        limit,
    )[suffix_array]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time up to ``limit``."""
    words = np.ascontiguousarray(sliding_uint64(data))
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    match_lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active) and offset < limit:
        diff_bits = words.take(left + offset, mode="clip") ^ words.take(
            right + offset, mode="clip"
        )
        match_lengths[active] = offset + (
            np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        ).astype(np.int64)
        equal = np.flatnonzero(diff_bits == 0)
        active = active[equal]
        left = left[equal]
        right = right[equal]
        offset = offset + 8
    return np.minimum(match_lengths, max_lengths)
