"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

The index is a table with one row per shard, which can be stored as Parquet and searched many times.
Queries are batched into blocks and replicated to every shard, and the per-shard results are merged.

A row is skipped if its id is null, or its vector is null, empty, all zeros, or contains a null or
non-finite value. Vectors of different dimensions are never compared. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheafwork.llm.arrays import concat_ranges
from sheafwork.llm.corpus import quoted_col
from sheafwork.llm.hnsw import NO_NEIGHBOUR, HnswGraph
from sheafwork.operators.skew import lookup_join
from sheafwork.sources.scratch import materialize

_INDEX_SCHEMA = "dims int, shard long, degree int, vectors binary, neighbours binary, copies binary, ids binary"


def build_index(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build an index of all valid rows, with about ``shard_rows`` rows per shard.

    Rows are sharded by a hash that includes the id, so a very common vector does not cause skew.
    Identical vectors in a shard share one node. Duplicate rows are dropped. Empty input gives no shards.

    Args:
        degree: Number of edges per new node (HNSW ``M``); base-layer nodes may have twice as many.
        beam: Number of candidates considered when selecting edges (HNSW ``efConstruction``).
    """

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, dims = rows.sort_by("id"), key[0].as_py()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        unique_vectors, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = HnswGraph.build(unique_vectors[np.argsort(permutation)], degree, beam)
        row_to_node = permutation[row_to_node.ravel()]
        arrays = {
            "vectors": graph.vectors,
            "neighbours": graph.flat(),
            "copies": np.bincount(row_to_node),
            "ids": rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
        }
        header = {
            "dims": [key[0]],
            "shard": [key[1]],
            "degree": pa.array([degree], pa.int32()),
        }
        return pa.table(
            header | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    sharded_df = _assign_hash_groups(
        _filter_valid_embeddings(embeddings, id_col, vector_col), shard_rows, "shard"
    )
    return materialize(
        sharded_df.groupBy("dims", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 160,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in
    double precision. Ties go to the smaller id. A query's own id is excluded from its results. Rows
    that share an id are deduplicated, keeping the minimum distance between any of their vectors.

    Args:
        beam: Beam width per shard (HNSW ``efSearch``); larger values improve recall but are slower.
    """
    search_fn = partial(HnswGraph.search, beam=max(beam, k + 1))
    return _search_and_merge(
        index,
        _filter_valid_embeddings(queries, id_col, vector_col),
        k,
        block_rows,
        search_fn,
    )


def exact_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Like :func:`nearest_neighbours`, but by brute force over all indexed vectors, to measure recall."""

    def get_all_nodes(graph: HnswGraph, query_block: np.ndarray) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(graph.vectors)), (len(query_block), len(graph.vectors))
        )

    return _search_and_merge(
        index,
        _filter_valid_embeddings(queries, id_col, vector_col),
        k,
        2048,
        get_all_nodes,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approx_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _filter_valid_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return (
        embeddings.select(
            quoted_col(id_col).cast("long"),
            quoted_col(vector_col).cast("array<double>"),
        )
        .toDF("id", "vector")
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .withColumn("dims", F.size("vector"))
    )


def _assign_hash_groups(
    df: DataFrame, rows_per_group: int, group_col: str
) -> DataFrame:
    """Deduplicate rows and hash them into groups of about ``rows_per_group``, separately for each vector length."""
    group_counts_df = materialize(
        df.groupBy("dims").agg(F.ceil(F.count("*") / rows_per_group).alias("groups"))
    )
    group_id = F.pmod(F.xxhash64("id", "vector"), "groups").alias(group_col)
    return (
        lookup_join(df, group_counts_df, "dims", "inner")
        .select("dims", group_id, "id", "vector")
        .distinct()
    )


def _search_and_merge(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: Callable[[HnswGraph, np.ndarray], np.ndarray],
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield _search_shard(
                    {name: batch[name][row_idx] for name in batch.schema.names},
                    k,
                    search_fn,
                )

    query_blocks_df = (
        _assign_hash_groups(queries, block_rows, "block")
        .groupBy("dims", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("members"))
        .selectExpr(
            "dims", "members.id AS query_ids", "flatten(members.vector) AS queries"
        )
    )
    return (
        query_blocks_df.join(
            index.groupBy("dims").agg(F.max("shard").alias("last")), "dims"
        )
        .selectExpr(
            "dims", "explode(sequence(0L, last)) AS shard", "query_ids", "queries"
        )
        .join(index, ["dims", "shard"])
        .mapInArrow(search_shards, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search_shard(
    row: dict[str, pa.Scalar],
    k: int,
    search_fn: Callable[[HnswGraph, np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Search one shard and return the ``k`` nearest candidate ids for each query in a block."""
    vectors, neighbours, ids_per_node, ids = (
        np.frombuffer(row[name].as_py(), dtype)
        for name, dtype in (
            ("vectors", "f8"),
            ("neighbours", "i4"),
            ("copies", "i8"),
            ("ids", "i8"),
        )
    )
    graph = HnswGraph.from_flat(
        vectors.reshape(len(ids_per_node), -1), neighbours, row["degree"].as_py()
    )
    query_ids = row["query_ids"].values.to_numpy()
    id_offsets = np.cumsum(ids_per_node) - ids_per_node
    queries = row["queries"].values.to_numpy().reshape(len(query_ids), -1)
    results = []
    for query_id, query, nodes in zip(query_ids, queries, search_fn(graph, queries)):
        nodes = nodes[nodes != NO_NEIGHBOUR]
        scores = np.repeat(
            np.sqrt(np.square(graph.vectors[nodes] - query).sum(axis=1)),
            ids_per_node[nodes],
        )
        candidate_ids = ids[concat_ranges(id_offsets[nodes], ids_per_node[nodes])]
        order = np.lexsort((candidate_ids, scores))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        top_k = order[candidate_ids[order] != query_id][:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.record_batch(
        [np.concatenate(values) for values in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
