"""Vectorized NumPy and Arrow helpers for processing batches of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that match on all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, and the per-key sum of each integer column."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], *(
        np.add.reduceat(column[order], starts, dtype=np.int64) for column in columns
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit hashes in ascending order, along with their original indices.

    Indices are packed into the low bits, since sorting values is several times faster than ``argsort``.
    A second sort corrects the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        fixup_order = np.argsort(hashes, kind="stable")
        return hashes.take(fixup_order), order.take(fixup_order)
    return hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, and each input hash's index into them."""
    hashes, order = sort_hashes(hashes)
    starts, lengths = find_runs(hashes)
    codes = np.empty(len(order), np.int32)
    codes[order] = segment_ids(lengths)
    return hashes.take(starts), codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read an 8-byte integer at every offset from 0 to ``len(data)`` inclusive, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def to_values_and_offsets(
    array: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat ``dtype`` array, and the row offsets into it."""
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_binary(array.type) or pa.types.is_large_string(
        array.type
    )
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        array.offset + len(array) + 1,
    )[array.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        data.view(dtype),
        (offsets - offsets[0]).astype(np.int64) // np.dtype(dtype).itemsize,
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array; the inverse of :func:`to_values_and_offsets`."""
    offsets_buffer = (
        pa.array(offsets * values.dtype.itemsize).cast(pa.int32()).buffers()[1]
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of text, to bound task memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[text_col]).to_numpy() + 1, chunk_bytes
        ):
            yield batch[row_slice]


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data, offsets = to_values_and_offsets(texts)
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] & ~continues_word) - starts
    byte_windows = sliding_uint64(
        data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    )

    hashes = (
        mix64(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_block_counts)
    tail_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        byte_windows[starts[word_indices] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - tail_offsets, 8)]
    )
    hashes[long_words] += segment_sums(
        mix64(mix64(tail_blocks) + tail_offsets.view(np.uint64)), tail_block_counts
    )
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))
