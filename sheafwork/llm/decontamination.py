"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

Text is normalised by lower-casing A to Z and splitting on non-alphanumeric ASCII characters. Every
run of ``window`` consecutive words in an item is a benchmark n-gram; a shorter item with at least
one word forms a single n-gram. Document n-grams are joined to benchmark n-grams by hash, and each
match is verified against the actual words to rule out hash collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafwork.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_keyed_struct,
    quoted_col,
    document_key,
    lower_ascii,
    text_or_empty,
)
from sheafwork.sources.scratch import materialize, materialize_with_metrics

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
_ROW_OVERHEAD = 64

CONTAMINATION_SQL = r"""
WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM item_words WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM doc_words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
"""


@dataclass(frozen=True)
class BenchmarkNgrams:
    """Materialized benchmark n-grams, their ``widths`` in words, and whether they are small enough to broadcast."""

    rows: DataFrame
    widths: list[int]
    small: bool

    def lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table derived from the n-grams if they are small; otherwise the join shuffles."""
        return F.broadcast(df) if self.small else df


def build_benchmark_ngrams(
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
    broadcast_bytes: int = 128 << 20,
) -> BenchmarkNgrams:
    """Materialize the n-grams of all benchmark items, marking them for broadcast if they fit in ``broadcast_bytes``.

    Items with no words produce no n-grams. Rows with the same id are treated as one item. Items with
    a null id still produce matches, but are omitted from a document's ``items``.
    """
    rows, metrics = materialize_with_metrics(
        benchmark.select(
            quoted_col(id_col).cast("string").alias("item"), _normalized_words(text_col)
        )
        .select(
            "*",
            F.explode(
                F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
            ).alias("at"),
        )
        .select("item", F.slice("words", "at", window).alias("ngram"))
        .filter("size(ngram) > 0")
        .selectExpr(
            "item",
            "xxhash64(ngram) AS hash",
            "concat_ws(' ', ngram) AS phrase",
            "size(ngram) AS width",
        )
        .distinct(),
        widths=F.collect_set("width"),
        size=F.sum(F.octet_length(F.concat_ws("", "item", "phrase")) + _ROW_OVERHEAD),
    )
    return BenchmarkNgrams(
        rows,
        sorted(metrics["widths"]) or [window],
        (metrics["size"] or 0) <= broadcast_bytes,
    )


def find_contamination(
    docs: DataFrame,
    ngrams: BenchmarkNgrams,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``items`` for each input row.

    ``n_hit`` counts the words covered by benchmark n-grams. Null text has zero words. Each row is
    evaluated on its own text, even if its id is null or duplicated. Other columns are ignored. Only
    matches and counts are shuffled, never document text.
    """
    matches = materialize(_find_ngram_matches(docs, ngrams, id_col, text_col))
    matched_items = (
        matches.join(ngrams.lookup(ngrams.rows.select("phrase", "item")), "phrase")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    n_words = F.regexp_count(text_or_empty(text_col), F.lit(_WORD)).cast("long")
    return (
        docs.select(
            *document_key(id_col, text_col),
            quoted_col(id_col).alias("doc_id"),
            n_words.alias("n_words"),
        )
        .join(_compute_coverage(matches), DOC_KEY_COLUMNS, "left")
        .join(matched_items, DOC_KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    ngrams: BenchmarkNgrams,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows containing a benchmark n-gram. Other rows are unchanged, including duplicates and null texts."""
    contaminated = materialize(
        _find_ngram_matches(docs, ngrams, id_col, text_col)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return (
        to_keyed_struct(docs, id_col, text_col)
        .join(contaminated, DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    ngrams: BenchmarkNgrams,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows.

    The remaining text is preserved verbatim, null text stays null, and other columns are unchanged.
    """
    text = F.col("row")[text_col]
    segments = F.when(
        F.col("n_hit").isNotNull(), F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0)
    )
    remaining_text = F.concat_ws(
        "",
        F.regexp_extract(text, f"^{_GAP}", 0),
        F.expr(
            "flatten(transform(gaps, gap -> slice(pieces, gap.covered + 1, gap.start - gap.covered)))"
        ),
        F.expr("slice(pieces, last_stop + 1, size(pieces))"),
    )
    cleaned_text = F.when(F.col("n_hit").isNull(), text).otherwise(remaining_text)
    return (
        to_keyed_struct(docs, id_col, text_col)
        .join(
            _compute_coverage(_find_ngram_matches(docs, ngrams, id_col, text_col)),
            DOC_KEY_COLUMNS,
            "left",
        )
        .select("*", F.explode(F.array(segments)).alias("pieces"))
        .select(
            *(
                (cleaned_text if name == text_col else F.col("row")[name]).alias(name)
                for name in docs.columns
            )
        )
    )


def _normalized_words(text_col: str) -> Column:
    """Return the normalised ``words`` column, wrapped in a generator to prevent inlining into filters and projections."""
    return F.explode(
        F.array(
            F.regexp_extract_all(lower_ascii(text_or_empty(text_col)), F.lit(_WORD), 0)
        )
    ).alias("words")


def _find_ngram_matches(
    docs: DataFrame, ngrams: BenchmarkNgrams, id_col: str, text_col: str
) -> DataFrame:
    """Return the document key, ``start`` and ``stop`` word offsets, and ``phrase`` of each verified n-gram match."""
    phrases_by_hash = ngrams.rows.groupBy("hash").agg(
        F.collect_set("phrase").alias("phrases")
    )
    return (
        docs.select(*document_key(id_col, text_col), quoted_col(text_col).alias("text"))
        .select(*DOC_KEY_COLUMNS, _normalized_words("text"))
        .select("*", F.explode(F.lit(ngrams.widths)).alias("width"))
        .filter("width <= size(words)")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS start")
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "start",
            "start + width AS stop",
            "slice(words, start + 1, width) AS ngram",
        )
        .join(ngrams.lookup(phrases_by_hash), F.xxhash64("ngram") == F.col("hash"))
        .withColumn("phrase", F.concat_ws(" ", "ngram"))
        .filter("array_contains(phrases, phrase)")
        .select(*DOC_KEY_COLUMNS, "start", "stop", "phrase")
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Compute ``n_hit``, ``gaps`` (clean word ranges before matches) and ``last_stop`` per matched document."""
    preceding_rows = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*DOC_KEY_COLUMNS, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("covered", F.coalesce(F.max("stop").over(preceding_rows), F.lit(0)))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.expr("sum(greatest(stop - greatest(start, covered), 0)) AS n_hit"),
            F.expr(
                "sort_array(collect_list(IF(start > covered, struct(covered, start), NULL))) AS gaps"
            ),
            F.max("stop").alias("last_stop"),
        )
    )
