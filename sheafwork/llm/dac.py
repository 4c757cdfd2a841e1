"""Directly addressable codes (DACs; Brisaboa, Ladra and Navarro, 2013) and their file format.

Each id is split into bit chunks, least significant first. Level 0 stores the first chunk of every
id, and each subsequent level stores the next chunk of the ids that need one. A continuation bitmap
marks the entries that extend to the next level, and a rank directory over the bitmap gives their
positions there. This allows random access to any id without decoding its neighbours.

File layout: ``MAGIC``, an 8-byte header length, a JSON header, and the little-endian arrays that
the header lists by name, dtype and length. Each section is padded to a multiple of eight bytes.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAGIC = b"TOKDAC01"
DEFAULT_WIDTHS = (8, 4, 4, 8, 8)
_WORDS_PER_BLOCK = 4
_PAGE_SIZE = 8192


@dataclass(frozen=True)
class _PagedArray:
    """A file-backed array that reads pages on demand."""

    file: pa.NativeFile
    offset: int
    dtype: np.dtype
    length: int

    def read(self, start: int = 0, count: int | None = None) -> np.ndarray:
        count = (
            self.length - start if count is None else min(count, self.length - start)
        )
        itemsize = self.dtype.itemsize
        return np.frombuffer(
            self.file.read_at(count * itemsize, self.offset + start * itemsize),
            self.dtype,
            count,
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        pages = np.unique(positions // _PAGE_SIZE)
        page_data = np.concatenate(
            [
                np.zeros(0, self.dtype),
                *(self.read(page * _PAGE_SIZE, _PAGE_SIZE) for page in pages.tolist()),
            ]
        )
        return page_data[
            np.searchsorted(pages, positions // _PAGE_SIZE) * _PAGE_SIZE
            + positions % _PAGE_SIZE
        ]


def write_codes(
    stream: pa.NativeFile,
    ids: np.ndarray,
    extra_arrays: Mapping[str, np.ndarray],
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> None:
    """Write uint32 ids as DACs with ``widths`` bits per level (1, 2, 4 or 8), along with ``extra_arrays``."""
    if not set(widths) <= {1, 2, 4, 8} or int(ids.max(initial=0)) >> sum(widths):
        raise ValueError(f"levels of {widths} bits cannot hold these ids")
    arrays = dict(extra_arrays)
    remaining = ids.astype(np.uint32, copy=False)
    counts = []
    for level, width in enumerate(widths):
        counts.append(len(remaining))
        chunks_per_byte = 8 // width
        chunks = np.pad(
            remaining.astype(np.uint8) & (1 << width) - 1,
            (0, -len(remaining) % chunks_per_byte),
        )
        arrays[f"chunks{level}"] = sum(
            chunks[slot::chunks_per_byte] << slot * width
            for slot in range(chunks_per_byte)
        )
        remaining = remaining >> width
        has_next = remaining != 0
        padding = -len(remaining) % (64 * _WORDS_PER_BLOCK)
        bitmap = np.packbits(np.pad(has_next, (0, padding)), bitorder="little").view(
            "<u8"
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_BLOCK).sum(axis=1)
        arrays[f"bitmap{level}"], arrays[f"ranks{level}"] = bitmap, (
            np.cumsum(popcounts) - popcounts
        ).astype("<u4")
        remaining = remaining[has_next]
    array_specs = [
        (name, array.dtype.str, len(array)) for name, array in arrays.items()
    ]
    header = json.dumps(
        {"widths": list(widths), "counts": counts, "arrays": array_specs}
    ).encode()
    for section in (
        MAGIC,
        len(header).to_bytes(8, "little"),
        header,
        *(array.tobytes() for array in arrays.values()),
    ):
        stream.write(section + bytes(-len(section) % 8))


class CodeFileReader:
    """Reader for DAC files written by :func:`write_codes`."""

    def __init__(self, file: pa.NativeFile) -> None:
        preamble = file.read_at(16, 0)
        if preamble[:8] != MAGIC:
            raise ValueError("this is no file of directly addressable codes")
        size = int.from_bytes(preamble[8:], "little")
        header = json.loads(file.read_at(size, 16))
        self._widths = header["widths"]
        self._counts = header["counts"]
        self._arrays = {}
        offset = 16
        for name, dtype, length in header["arrays"]:
            offset += size + -size % 8
            self._arrays[name] = _PagedArray(file, offset, np.dtype(dtype), length)
            size = length * np.dtype(dtype).itemsize
        if file.size() < offset + size:
            raise ValueError("the file of directly addressable codes is truncated")

    def __len__(self) -> int:
        return self._counts[0]

    def array(self, name: str) -> np.ndarray:
        """Read the named array in full."""
        return self._arrays[name].read()

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at the given positions by following their chunks through the levels."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("a position lies outside the file")
        ids = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level, width in enumerate(self._widths):
            bit_offset = positions * width
            chunk = (
                self._arrays[f"chunks{level}"][bit_offset >> 3] >> (bit_offset & 7)
                & (1 << width) - 1
            )
            ids[pending] |= (chunk << shift).astype(np.uint32)
            has_next, rank = self._rank(level, positions)
            pending = pending[has_next]
            positions = rank[has_next]
            shift = shift + width
        return ids

    def all(self) -> np.ndarray:
        """Decode all ids in order. Processing the levels in reverse avoids rank lookups."""
        ids = np.zeros(0, np.uint32)
        for level in reversed(range(len(self._widths))):
            width, count, packed = (
                self._widths[level],
                self._counts[level],
                self.array(f"chunks{level}"),
            )
            slots = [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)]
            values = np.stack(slots, axis=1).ravel()[:count].astype(np.uint32)
            has_next = np.unpackbits(
                self.array(f"bitmap{level}").view(np.uint8),
                count=count,
                bitorder="little",
            )
            values[np.flatnonzero(has_next.view(bool))] |= ids << width
            ids = values
        return ids

    def _rank(self, level: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's continuation bit and the number of set bits before it."""
        block, bit_offset = np.divmod(positions, 64 * _WORDS_PER_BLOCK)
        slots = np.arange(_WORDS_PER_BLOCK)
        words = self._arrays[f"bitmap{level}"][
            block[:, None] * _WORDS_PER_BLOCK + slots
        ]
        word = words[np.arange(len(block)), bit_offset >> 6]
        mask = np.uint64(1) << (bit_offset & 63).astype(np.uint64)
        word_rank = (np.bitwise_count(words) * (slots < bit_offset[:, None] >> 6)).sum(
            axis=1, dtype=np.int64
        )
        return word & mask != 0, self._arrays[f"ranks{level}"][
            block
        ] + word_rank + np.bitwise_count(word & mask - 1)
