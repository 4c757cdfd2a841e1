"""Generate labelled spans for the PII tagger and train it on a bounded sample."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheafwork.llm.corpus import quoted_col, text_or_empty
from sheafwork.llm.pii_patterns import Span, luhn_sum, pattern_spans
from sheafwork.llm.tagger import PADDING, Tagger, encode_symbols
from sheafwork.sources.scratch import MaterializedResult

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Templates for each PII kind; the None key holds non-PII hard negatives. Placeholders: # is a digit,
# % a hex digit, W a word, N a number up to 255, T a top-level domain and K an uppercase letter.
VALUE_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W_W##@W.W.T",
        "W at W dot T",
        "W.W at W dot T",
        "W [at] W [dot] T",
        "W[at]W[dot]T",
        "W(at)W.T",
        "W.W (at) W (dot) T",
        "W @ W . T",
    ],
    "ip": [
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%:%%%%::%%%%:%%%",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    None: [
        "19##",
        "20##-0#-1#",
        "1#/0#/20##",
        "1#:##:##",
        "20##-0#-2# 1#:##",
        "#.#",
        "v#.##.#",
        "$#,###.##",
        "###,###,###",
        "N",
        "N W N",
        "19##-20##",
        "%%%%%%%%%%%%%%%%%%%%%%%%",
        "W=%%%%%%%%%%%%",
        "KKKK#KK##KKK#K",
        "https://W.T/W/####",
        "W.W()",
        "@W",
        "W at W",
        "(N)",
        "N, N, N",
        "#.######",
    ],
}
_PASSAGE_LENGTH = 240
_PADDING_LENGTH = 24


@dataclass(frozen=True)
class PiiModel:
    """A trained tagger and the PII ``kinds`` its tags map to, starting at tag 1."""

    tagger: Tagger
    kinds: tuple[str, ...]


def generate_weak_labels(
    docs: DataFrame, text_col: str = "text", examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate roughly ``examples`` rows of ``text`` and labelled ``spans`` from an unlabelled corpus.

    Passages from sampled documents are labelled by pattern matching and augmented with synthetic
    values from :data:`VALUE_TEMPLATES`. This lets the tagger learn formats that the patterns miss,
    in the context of real corpus text. Null and empty texts are skipped.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _inject_synthetic_pii(row["text"], random.Random(f"{seed} {row}"))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})
    texts = docs.select(F.make_valid_utf8(text_or_empty(text_col)).alias("text"))
    num_docs = max(docs.count(), 1)
    start_expr = (
        f"1 + pmod(xxhash64(text, draw), greatest(length(text) - {_PASSAGE_LENGTH}, 1))"
    )
    return (
        _sample_by_hash(texts.where("text <> ''"), examples, num_docs, seed)
        .withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(max(examples // num_docs, 1))))
        )
        .selectExpr(f"substring(text, {start_expr}, {_PASSAGE_LENGTH}) AS text", "draw")
        .distinct()
        .mapInArrow(label_batches, from_arrow_schema(schema))
    )


def train_tagger(
    labelled: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    max_rows: int = 5000,
    steps: int = 400,
    hidden: int = 12,
    seed: int = 0,
) -> PiiModel:
    """Train a tagger on up to ``max_rows`` hash-sampled texts and their (``kind``, ``start``, ``end``) spans.

    Null texts are treated as empty, null spans are ignored, and texts are deduplicated. If there
    are no spans, the model detects nothing.
    """
    examples = labelled.select(
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
        quoted_col(spans_col).alias("spans"),
    )
    materialized = MaterializedResult(examples)
    sample = (
        _sample_by_hash(
            materialized.rows, 2 * max_rows, materialized.measured["rows"], seed
        )
        .groupBy("text")
        .agg(F.max("spans").alias("spans"))
        .orderBy(F.xxhash64("text"))
        .take(max_rows)
    )
    materialized.release()
    spans = [
        [span for span in row.spans or () if span and None not in span]
        for row in sample
    ]
    kinds = tuple(sorted({span.kind for row_spans in spans for span in row_spans}))
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(len(kinds) + 1, hidden, features=8, rng=rng)
    if kinds:
        stream = np.concatenate(
            [
                _encode_example(row.text, row_spans, kinds)
                for row, row_spans in zip(sample, spans)
            ],
            axis=1,
        )
        tagger.fit(
            _sample_batches(stream, rng),
            0.04 * np.minimum(1, np.linspace(2.5, 0.02, steps)),
        )
    return PiiModel(tagger, kinds)


def _sample_by_hash(
    df: DataFrame, sample_size: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample roughly ``sample_size`` out of ``total_rows`` rows by hashing their text."""
    return df.where(
        F.pmod(F.xxhash64(F.lit(seed), "text"), max(total_rows, 1)) < sample_size
    )


def _encode_example(text: str, spans: list[Span], kinds: tuple[str, ...]) -> np.ndarray:
    """Encode a text as symbols (row 0) and tags (row 1), with trailing padding to separate examples."""
    encoded = np.zeros((2, len(text) + _PADDING_LENGTH), np.int16)
    encoded[0] = np.append(encode_symbols(text), [PADDING] * _PADDING_LENGTH)
    for span in spans:
        encoded[1, max(span.start, 0) : min(span.end, len(text))] = (
            kinds.index(span.kind) + 1
        )
    return encoded


def _sample_batches(
    stream: np.ndarray, rng: np.random.Generator, length: int = 72, size: int = 48
) -> Iterator[np.ndarray]:
    """Yield batches of symbol and tag windows indefinitely, sampling half near span starts and half uniformly."""
    span_starts = np.flatnonzero(
        (np.diff(stream[1], prepend=0) != 0) & (stream[1] != 0)
    )
    while True:
        starts = rng.integers(stream.shape[1], size=size)
        if len(span_starts):
            starts[::2] = rng.choice(span_starts, size // 2) - rng.integers(
                length // 2, size=size // 2
            )
        yield stream.take(
            starts + np.arange(length)[:, None], axis=1, mode="wrap"
        ).astype(np.int64)


def generate_synthetic_value(
    kind: str | None, template: str, rng: random.Random
) -> str:
    """Generate a random value from a template in :data:`VALUE_TEMPLATES`."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase + "aeionrst" * 2, k=rng.randint(3, 9))
        ),
        "N": lambda: str(rng.randrange(256)),
        "T": lambda: rng.choice(["com", "com", "org", "net", "edu", "io", "de", "fr"]),
        "K": lambda: rng.choice(string.ascii_uppercase),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if kind == "card":
        value = value[:-1] + str(
            -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return value


def _inject_synthetic_pii(
    passage: str, rng: random.Random, num_values: int = 3
) -> dict:
    """Insert synthetic values between words, and return the new text with all of its PII spans."""
    spans = pattern_spans(passage)
    boundaries = [
        pos
        for pos in range(len(passage) + 1)
        if pos in (0, len(passage)) or passage[pos - 1].isspace()
    ]
    boundaries = [
        pos
        for pos in boundaries
        if not any(span.start < pos < span.end for span in spans)
    ]
    for pos in sorted(
        rng.sample(boundaries, min(num_values, len(boundaries))), reverse=True
    ):
        kind = rng.choice([*VALUE_TEMPLATES, "email", None])
        value = generate_synthetic_value(kind, rng.choice(VALUE_TEMPLATES[kind]), rng)
        prefix, suffix = rng.choice(
            [("", " ")] * 4
            + [("", ". "), ("", ", "), ("", "\n"), ("<", "> "), ('"', '" ')]
        )
        if pos == len(passage):
            prefix, suffix = " " + prefix, suffix.rstrip()
        shift = len(prefix + value + suffix)
        spans = [
            (
                Span(span.kind, span.start + shift, span.end + shift)
                if span.start >= pos
                else span
            )
            for span in spans
        ]
        spans += (
            [Span(kind, pos + len(prefix), pos + len(prefix + value))] if kind else []
        )
        passage = passage[:pos] + prefix + value + suffix + passage[pos:]
    return {"text": passage, "spans": spans}
