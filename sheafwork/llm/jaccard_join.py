"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted by ascending corpus-wide document frequency. Two sets can only be similar if
their prefixes share a shingle, so candidate pairs come from a join on the prefixes. Length,
positional and suffix filters prune the candidates, and each remaining pair is verified once.

A large cluster of near-duplicates would still produce a quadratic number of pairs, so clustering
runs in two passes. The first pairs each set with one leader per prefix shingle, which connects such
a cluster with a linear number of pairs. The second checks all remaining pairs, but only across
components. Edges within a component do not affect connectivity, so the result is exact.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheafwork.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    mix64,
    columns_to_numpy,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    hash_words,
)
from sheafwork.llm.blocks import eager_shuffle_cleanup
from sheafwork.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_keyed_struct,
    to_keyed_bytes,
    restore_doc_id,
    total_text_bytes,
)
from sheafwork.llm.shared_keys import ChunkKeys, map_shared_keys
from sheafwork.operators.graph import connected_components
from sheafwork.operators.skew import lookup_join
from sheafwork.sources.scratch import MaterializedResult, materialize

_BYTES_PER_WORD = 6
_SUFFIX_DEPTH = 2
_SET_KEY_COLUMNS = ["size", "digest"]


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each input row.

    A document's shingle set contains its distinct n-grams of ``words`` words; a shorter document forms
    a single shingle. Words are split on ASCII whitespace, and A to Z are lower-cased. Documents are
    linked when their Jaccard similarity is at least ``threshold``, checked with integer arithmetic.
    A component's id is its smallest document id, or null if all its ids are null. Documents with null
    text or no words are singletons. Rows with the same id are each evaluated on their own text, and
    duplicate rows are treated like any other copy. Other columns are ignored.
    """
    members = _assign_components(docs, id_col, text_col, words, threshold).withColumn(
        "doc_id", restore_doc_id()
    )
    grouped = members.filter("component IS NOT NULL")
    component_stats = grouped.groupBy("component").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    singletons = members.filter("component IS NULL").selectExpr(
        "doc_id", "size", "doc_id", "1L"
    )
    return (
        lookup_join(grouped, component_stats, "component")
        .select("doc_id", "size", "least", "rows")
        .union(singletons)
        .toDF("doc_id", "n_shingles", "component_id", "component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of :func:`near_duplicate_groups`.

    Null ids sort last. Documents with no words are kept, but rows with the same id and text are deduplicated.
    """
    grouped = _assign_components(docs, id_col, text_col, words, threshold).filter(
        "component IS NOT NULL"
    )
    representatives = grouped.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    duplicates = lookup_join(grouped, representatives, "component").filter(
        F.struct(*DOC_KEY_COLUMNS) != F.col("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("place")
    )
    return (
        to_keyed_struct(docs, id_col, text_col)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(
            materialize(duplicates.select(*DOC_KEY_COLUMNS).distinct()),
            DOC_KEY_COLUMNS,
            "left_anti",
        )
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.75,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs linked in :func:`near_duplicate_groups`, collapsing documents with identical shingle sets.

    The number of pairs is quadratic in the size of a group of similar but distinct texts. Prefer
    :func:`near_duplicate_groups` unless the individual pairs are needed.

    Returns:
        Two DataFrames. The first has pairs of representatives, ``doc_a`` and ``doc_b``, and their
        ``similarity``. The second has one row per input row: ``doc_id``, ``representative`` (the
        smallest id with the same shingle set) and ``n_links`` (the number of other rows it is
        linked to). A document with no words is its own representative.
    """
    similarity = _as_fraction(threshold)
    doc_sets, sets = _materialize_sets(docs, id_col, text_col, words, similarity)
    prefixes = materialize(_explode_prefixes(sets.rows, similarity)).withColumn(
        "component", F.col("node")
    )
    edges = materialize(
        _verified(_pairs_across_components(prefixes, similarity), sets.rows, similarity)
    )
    members = lookup_join(
        doc_sets.rows.drop("tokens"), sets.rows.drop("tokens"), _SET_KEY_COLUMNS
    ).select(restore_doc_id(), "node")
    node_stats = materialize(
        members.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    )
    endpoints = edges.join(node_stats.toDF("node", "a", "n_a"), "node").join(
        node_stats.toDF("target", "b", "n_b"), "target"
    )
    link_counts = node_stats.selectExpr("node", "n - 1 AS n").union(
        endpoints.selectExpr("stack(2, node, n_b, target, n_a)")
    )
    link_totals = node_stats.drop("n").join(
        link_counts.groupBy("node").agg(F.sum("n").alias("n_links")), "node"
    )
    linked = lookup_join(
        members.filter("node IS NOT NULL"), link_totals, "node"
    ).select("doc_id", "least", "n_links")
    singletons = members.filter("node IS NULL").selectExpr(
        "doc_id", "doc_id AS representative", "0L AS n_links"
    )
    pairs = endpoints.selectExpr(
        "least(a, b) AS doc_a", "IF(least(a, b) = a, b, a) AS doc_b", "similarity"
    )
    return pairs, singletons.union(linked)


def _as_fraction(threshold: float) -> Fraction:
    if not 0.0001 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.0001 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def _materialize_sets(
    docs: DataFrame, id_col: str, text_col: str, words: int, similarity: Fraction
) -> tuple[MaterializedResult, MaterializedResult]:
    """Materialize each row's ordered shingle set, and the distinct candidate sets with a ``node`` id each."""
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_sets = MaterializedResult(
            map_shared_keys(
                to_keyed_bytes(docs, id_col, text_col),
                partial(_extract_shingles, words=words),
                partial(_build_ordered_sets, similarity=similarity),
                "place long, variant long, has_id boolean, size long, digest long, tokens array<long>",
                expected_keys=total_text_bytes(docs, text_col) / _BYTES_PER_WORD,
                per_key={},
                per_document={"size": "i8", "digest": "i8"},
            )
        )
        distinct_sets = (
            doc_sets.rows.filter("size(tokens) > 0")
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(F.first("tokens").alias("tokens"))
        )
        return doc_sets, MaterializedResult(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, words: int, threshold: float
) -> DataFrame:
    """Return each row's document key, set ``size`` and ``component`` (null if it cannot match any other row)."""
    similarity = _as_fraction(threshold)
    doc_sets, sets = _materialize_sets(docs, id_col, text_col, words, similarity)
    with eager_shuffle_cleanup(docs.sparkSession):
        components = lookup_join(
            sets.rows.drop("tokens"), _find_components(sets.rows, similarity), "node"
        )
        members = materialize(
            lookup_join(
                doc_sets.rows.drop("tokens"), components, _SET_KEY_COLUMNS
            ).selectExpr(
                *DOC_KEY_COLUMNS, "has_id", "size", "coalesce(least, node) AS component"
            )
        )
    doc_sets.release()
    sets.release()
    return members


def _extract_shingles(texts: pa.Array, words: int) -> ChunkKeys:
    """Extract each text's distinct shingle hashes, along with the size and digest of its set."""
    hashes, lengths = hash_words(texts)
    counts = np.maximum(lengths - words + 1, lengths > 0)
    # Zero-pad each text so that a short text still yields one full shingle.
    offsets = lengths_to_offsets(lengths + words - 1)
    padded = np.zeros(offsets[-1] + words - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(words):
        window_hashes = (
            window_hashes * HASH_MULTIPLIER + padded[shift : shift + offsets[-1]]
        )
    keys = mix64(window_hashes[concat_ranges(offsets[:-1], counts)])
    doc_indices = segment_ids(counts)

    dedup_keys = keys + doc_indices.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(dedup_keys)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[1:][np.diff(dedup_keys[order]) == 0]] = False
    keys = keys[keep_mask]
    doc_indices = doc_indices[keep_mask]
    sizes = np.bincount(doc_indices, minlength=len(texts))
    return ChunkKeys(
        keys,
        doc_indices,
        {},
        {"size": sizes, "digest": segment_sums(keys, sizes).view(np.int64)},
    )


def _build_ordered_sets(
    docs: SimpleNamespace, shared: SimpleNamespace, similarity: Fraction
) -> pa.RecordBatch:
    """Encode each document's shared shingles as ``tokens``, sorted from rare to common.

    A token packs the log document frequency into the high bits and the shingle id into the low bits.
    Shingles unique to one document would sort first and never match, so they are only counted (set size
    minus token count). Documents with too few shared shingles to reach the threshold get no tokens.
    """
    counts = np.bincount(shared.owner, minlength=len(docs.size))
    counts[counts * similarity.denominator < docs.size * similarity.numerator] = 0
    keep_mask = counts[shared.owner] > 0
    log_frequency = np.ceil(3 * np.log2(shared.count[keep_mask])).astype(np.int64)
    tokens = log_frequency << 56 | shared.number[keep_mask]
    sorted_tokens = list_array(
        tokens[np.lexsort((tokens, shared.owner[keep_mask]))],
        lengths_to_offsets(counts),
    )
    doc_columns = {
        name: getattr(docs, name)
        for name in (*DOC_KEY_COLUMNS, "has_id", *_SET_KEY_COLUMNS)
    }
    return pa.record_batch(doc_columns | {"tokens": sorted_tokens})


def _find_components(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Map each ``node`` connected to a smaller node to the minimum node id (``least``) in its component."""
    prefixes = MaterializedResult(_explode_prefixes(sets, similarity))
    leader_pairs = materialize(_pairs_with_leaders(prefixes.rows, similarity))
    leader_edges = materialize(_verified(leader_pairs, sets, similarity))
    components = connected_components(leader_edges)
    labelled_prefixes = MaterializedResult(
        lookup_join(prefixes.rows, components, "node")
        .withColumn("component", F.coalesce("least", "node"))
        .drop("least")
    )
    remaining_pairs = _pairs_across_components(labelled_prefixes.rows, similarity).join(
        leader_pairs, ["node", "target"], "left_anti"
    )
    cross_component_edges = MaterializedResult(
        _verified(materialize(remaining_pairs), sets, similarity)
    )
    prefixes.release()
    labelled_prefixes.release()
    if not cross_component_edges.measured["rows"]:
        return components
    return connected_components(
        cross_component_edges.rows.drop("similarity").union(components)
    )


def _explode_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Explode each set's prefix into one row per ``token``, with ``rest`` counting the tokens from it onwards.

    ``indexed`` marks the shorter indexing prefix, which any similar set of equal or greater size must overlap.
    """
    num, den = similarity.as_integer_ratio()
    min_overlap = f"(size * {num} + {den - 1}) DIV {den}"
    is_indexed = f"rest * {num + den} >= size * {2 * num}"
    return sets.selectExpr(
        "node",
        "size",
        "bigint(size(tokens)) AS shared",
        f"posexplode(slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))) AS (position, token)",
    ).selectExpr(
        "token",
        "node",
        "size",
        "shared",
        "shared - position AS rest",
        f"{is_indexed} AS indexed",
    )


def _candidate_filter(
    x_suffix_len: str, y_suffix_len: str, similarity: Fraction
) -> str:
    """Build the SQL predicate for the length and positional filters, given each set's remaining token count."""
    num, den = similarity.as_integer_ratio()
    return (
        f"least(x.size, y.size) * {den} >= greatest(x.size, y.size) * {num} "
        f"AND least({x_suffix_len}, {y_suffix_len}) * {num + den} >= (x.size + y.size) * {num}"
    )


def _deduplicate_pairs(matches: DataFrame, suffix_len_field: str) -> DataFrame:
    """Deduplicate unordered ``(x, y)`` pairs, keeping the suffix lengths that cover all their common tokens."""
    return (
        matches.selectExpr(
            "IF(x.node < y.node, x, y) AS x", "IF(x.node < y.node, y, x) AS y"
        )
        .groupBy(F.col("x.node").alias("node"), F.col("y.node").alias("target"))
        .agg(
            F.max(f"x.{suffix_len_field}").alias("node_rest"),
            F.max(f"y.{suffix_len_field}").alias("target_rest"),
        )
    )


def _pairs_with_leaders(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each set with each prefix token's leader: the set where that token has the earliest relative position."""
    entries = prefixes.selectExpr(
        "token", "struct(1 - rest / size AS before, node, size, shared) AS x"
    )
    leaders = entries.groupBy("token").agg(F.min("x").alias("y"))
    matches = lookup_join(entries, leaders, "token").filter("x.node <> y.node")
    return _deduplicate_pairs(
        matches.filter(_candidate_filter("x.shared", "y.shared", similarity)), "shared"
    )


def _pairs_across_components(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return all candidate pairs from different components that share a prefix token and pass the filters.

    Each set is joined to one summary per token and component before being joined to that component's
    sets, so pairs within a component are never generated. Both joins can be split to handle hot tokens.
    """
    num, den = similarity.as_integer_ratio()
    index = prefixes.filter("indexed").selectExpr(
        "token", "component AS other", "struct(size, node, rest) AS y"
    )
    summaries = index.groupBy("token", "other").agg(
        F.min("y.size").alias("smallest"),
        F.expr(f"max(y.rest * {num + den} - y.size * {num}) AS room"),
    )
    probes = (
        lookup_join(prefixes, summaries, "token", "inner")
        .filter(f"component <> other AND smallest <= size AND room >= size * {num}")
        .filter(f"rest * {num + den} >= (size + smallest) * {num}")
        .selectExpr("token", "other", "struct(size, node, rest) AS x")
    )
    matches = probes.join(index, ["token", "other"]).filter(
        f"y < x AND {_candidate_filter('x.rest', 'y.rest', similarity)}"
    )
    return _deduplicate_pairs(matches, "rest")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the ``(node, target)`` pairs that pass the suffix filter and verification, with their ``similarity``."""
    num, den = similarity.as_integer_ratio()
    for side in ("node", "target"):
        pairs = (
            pairs.join(
                sets.selectExpr(f"node AS {side}", f"size AS {side}_size", "tokens"),
                side,
            )
            .withColumn(
                f"{side}_suffix", F.expr(f"slice(tokens, -{side}_rest, {side}_rest)")
            )
            .drop("tokens")
        )
    min_overlap = f"((node_size + target_size) * {num} + {num + den - 1}) DIV {num + den} AS needed"
    return (
        pairs.selectExpr(
            "node",
            "target",
            "node_size + target_size AS total",
            "node_suffix",
            "target_suffix",
            min_overlap,
        )
        .mapInArrow(
            _compute_overlaps, "node long, target long, total long, overlap long"
        )
        .filter("overlap > 0")
        .selectExpr("node", "target", "overlap / (total - overlap) AS similarity")
    )


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = map(
            sufficient_overlap,
            *columns_to_numpy(batch, "node_suffix", "target_suffix", "needed"),
        )
        yield batch.select(["node", "target", "total"]).append_column(
            "overlap", pa.array(overlaps, pa.int64())
        )


def sufficient_overlap(x: np.ndarray, y: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if it is below ``needed``.

    The suffix filter can reject a pair early, without computing the intersection.
    """
    if hamming_lower_bound(x, y, _SUFFIX_DEPTH) > len(x) + len(y) - 2 * needed:
        return 0
    overlap = int(np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x))
    return overlap if overlap >= needed else 0


def hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by comparing partition sizes around pivots."""
    if not depth or not len(x) or not len(y):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    has_pivot = int(split < len(x) and x[split] == y[mid])
    left_bound = hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - has_pivot
        + hamming_lower_bound(x[split + has_pivot :], y[mid + 1 :], depth - 1)
    )
