"""Detect and redact PII, using regexes for standard formats and a character-level tagger for the rest.

The tagger processes the full text in overlapping windows, and each character is scored by the
window that gives it the most context. Spans come from Viterbi decoding over the whole text: path
scores are propagated forward across window boundaries, and the best tags are recovered by
backtracking across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sheafwork.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from sheafwork.llm.corpus import quoted_col, with_struct_fields
from sheafwork.llm.pii_patterns import KINDS, Span, is_plausible, pattern_spans
from sheafwork.llm.pii_training import SPANS_TYPE, PiiModel
from sheafwork.llm.tagger import PADDING, Tagger, encode_symbols

STRIDE, MARGIN = 320, 24
_WINDOWS_AT_ONCE = 1000
_CHUNK_BYTES = 2 << 20
_IMPOSSIBLE_SCORE = -1e4


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add or replace the ``pattern_spans`` (regex matches) and ``spans`` (all detections) columns.

    A span has a ``kind``, and ``start`` and ``end`` offsets in code points. Tagger spans are included
    if they overlap no regex match and pass validation for their kind. Both lists are sorted by
    kind, in ``KINDS`` order, and then by start. A null text has no spans. Rows are processed
    independently, so there is no shuffle, and ids and duplicates have no effect.
    """
    result_type = pa.struct({"pattern_spans": SPANS_TYPE, "spans": SPANS_TYPE})

    @F.arrow_udf(from_arrow_type(result_type))
    def find_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_chunks(batches):
            yield pa.array(_detect_spans(texts, model), result_type)

    return with_struct_fields(
        docs, find_pii_udf(F.make_valid_utf8(quoted_col(text_col))), result_type.names
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. A null text stays null, and other
    columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_chunks(batches):
            detections = _detect_spans(texts, model)
            yield pa.array(
                [
                    text and _redact_spans(text, spans)
                    for text, (_, spans) in zip(texts, detections)
                ],
                pa.string(),
            )

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it when the column is used downstream.
    return docs.withColumn(
        text_col,
        redact_pii_udf.asNondeterministic()(F.make_valid_utf8(quoted_col(text_col))),
    )


def predict_spans(texts: list[str], model: PiiModel) -> list[list[Span]]:
    """Return the spans predicted for each text by the tagger alone."""
    spans_by_text = [[] for _ in texts]
    if not model.kinds or not any(texts):
        return spans_by_text
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // STRIDE)
    text_offsets = lengths_to_offsets(window_counts * STRIDE + MARGIN)
    symbols = np.full(text_offsets[-1] + MARGIN, PADDING, np.uint8)
    for offset, text in zip(text_offsets + MARGIN, texts):
        symbols[offset : offset + len(text)] = encode_symbols(text)
    text_idx = segment_ids(window_counts)
    window_offsets = concat_ranges(0, window_counts) * STRIDE
    windows = sliding_window_view(symbols, STRIDE + 2 * MARGIN)[
        text_offsets[text_idx] + window_offsets
    ]

    has_next = np.append(text_idx[1:] == text_idx[:-1], False)
    paths = _decode_tags(windows, has_next, model.tagger)
    decoded_idx = np.array(sorted(paths), np.int64)
    run_starts, run_lengths = find_runs(
        text_idx[decoded_idx], decoded_idx - np.arange(len(decoded_idx))
    )
    for first_window, num_windows in zip(decoded_idx[run_starts], run_lengths):
        tags = np.concatenate(
            [
                paths[window_idx]
                for window_idx in range(first_window, first_window + num_windows)
            ]
        )
        for start, length in zip(*find_runs(tags)):
            if tags[start]:
                span_start = int(window_offsets[first_window] + start)
                spans_by_text[text_idx[first_window]].append(
                    Span(
                        model.kinds[tags[start] - 1],
                        span_start,
                        span_start + int(length),
                    )
                )
    return spans_by_text


def _score_windows(windows: np.ndarray, tagger: Tagger) -> np.ndarray:
    """Compute emission scores for the characters in each window, excluding the margins."""
    time_major = np.ascontiguousarray(windows.T, np.intp)
    scores = tagger.emissions(time_major)[MARGIN:-MARGIN]
    np.copyto(
        scores[:, 1:],
        _IMPOSSIBLE_SCORE,
        where=time_major[MARGIN:-MARGIN, None] == PADDING,
    )
    return scores


def _decode_tags(
    windows: np.ndarray, has_next: np.ndarray, tagger: Tagger
) -> dict[int, np.ndarray]:
    """Return the tags on each text's Viterbi path, keyed by window index. Omitted windows contain only tag 0."""
    entry_scores = tagger.fresh_entries(len(windows))
    may_have_span = np.zeros(len(windows), bool)
    for indices in _split_batches(np.arange(len(windows))):
        may_have_span[indices] = tagger.finds_spans(
            _score_windows(windows[indices], tagger),
            entry_scores[:, indices[0] :],
            has_next[indices],
        )

    # Backtrack from each window where a span may end, through all the earlier windows that the span covers.
    paths = {}
    next_tags = np.zeros(len(windows), np.int64)
    pending = np.flatnonzero(may_have_span)
    while len(pending):
        assumed_next_tags = next_tags.copy()
        for indices in _split_batches(pending):
            tags = tagger.best_paths(
                _score_windows(windows[indices], tagger),
                entry_scores.take(indices, axis=1),
                assumed_next_tags[indices],
            )
            paths.update(zip(indices, tags.T))
            next_tags[indices - 1] = tags[0] * has_next[indices - 1]
        pending = np.flatnonzero(next_tags != assumed_next_tags)
    return paths


def _split_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(indices, -(-len(indices) // _WINDOWS_AT_ONCE))


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    for texts in batches:
        for chunk_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy() + STRIDE, _CHUNK_BYTES
        ):
            yield texts[chunk_slice].to_pylist()


def _detect_spans(
    texts: list[str | None], model: PiiModel
) -> list[tuple[list[Span], list[Span]]]:
    texts, kinds, detections = [text or "" for text in texts], KINDS + model.kinds, []
    for text, tagger_spans in zip(texts, predict_spans(texts, model)):
        regex_spans, regex_mask = pattern_spans(text), bytearray(
            len(text) if tagger_spans else 0
        )
        for span in regex_spans if tagger_spans else ():
            regex_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        extra_spans = [
            span
            for span in tagger_spans
            if not any(regex_mask[span.start : span.end])
            and is_plausible(span.kind, text[span.start : span.end])
        ]
        detections.append(
            (
                regex_spans,
                sorted(
                    regex_spans + extra_spans,
                    key=lambda span: (kinds.index(span.kind), span.start),
                ),
            )
        )
    return detections


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
