"""Cache token ids so that each distinct word is tokenised once per task.

Byte-level BPE splits text into pre-tokens with :data:`SPLIT_PATTERN` and encodes each independently.
The pattern always starts a new pre-token at a space adjacent to a printable ASCII character, and
between an ASCII letter and an ASCII non-letter. Texts are split into fragments at these boundaries,
and only cache misses are sent to the tokenizer. The ids match those from tokenising whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheafwork.llm.arrays import binary_array, to_values_and_offsets, list_array

# Byte-level BPE pre-tokenisation pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 4 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_FRAGMENTS_PER_CALL = 4096


class FragmentCache:
    """A cache of token ids keyed by text fragment, cleared when it exceeds ``max_bytes``."""

    def __init__(
        self,
        tokenize: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 32 << 20,
    ) -> None:
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._clear()

    def encode(self, texts: pa.Array, no_split_mask: np.ndarray) -> pa.Array:
        """Return the token ids of each text. Texts flagged in ``no_split_mask`` are tokenised whole."""
        data, offsets = to_values_and_offsets(texts)
        split_points = _find_split_points(data, offsets, no_split_mask)
        fragments = binary_array(data, split_points).dictionary_encode()
        cache_indices = self._entries(fragments.dictionary)
        ids = self._ids.take(cache_indices[fragments.indices.to_numpy()])
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        )

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        if self._known.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1, np.int32)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(start, _FRAGMENTS_PER_CALL)
            for start in range(0, len(misses), _FRAGMENTS_PER_CALL)
        )
        ids = [
            pa.array(
                self._tokenize(batch.cast(pa.string()).to_pylist()), _TOKEN_IDS_TYPE
            )
            for batch in batches
        ]
        self._known, self._ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def _clear(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, no_split_mask: np.ndarray
) -> np.ndarray:
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_printable = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        | is_printable[:-1] & is_space[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_printable[1:]
    # Don't split before a text's trailing space: the lookahead byte belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] &= ~is_space[offsets[offsets > 0] - 1]
    for row in np.flatnonzero(no_split_mask):
        is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
