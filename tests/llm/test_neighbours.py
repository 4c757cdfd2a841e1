import math

import numpy as np
import pyarrow as pa
import pytest

from sheafwork.llm.hnsw import NO_NEIGHBOUR, HnswGraph
from sheafwork.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.corpora import sorted_rows


def make_embeddings(spark, rows):
    extra_fields = dict.fromkeys(
        ["id", "vector", "dims", "shard", "score"], pa.string()
    )
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())} | extra_fields
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 129, 900])
def test_hnsw_edges_are_valid_and_search_finds_every_node(size):
    vectors = np.random.default_rng(size).normal(size=(size, 8))
    graph = HnswGraph.from_flat(
        vectors, HnswGraph.build(vectors, degree=6, beam=32).flat(), degree=6
    )
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            neighbours = slots[slots != NO_NEIGHBOUR].tolist()
            assert (
                node not in neighbours
                and len(set(neighbours)) == len(neighbours)
                and max(neighbours, default=0) < len(layer)
            )
    assert graph.search(vectors, 32)[:, 0].tolist() == list(range(size))


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_against_brute_force(spark, clusters):
    rng = np.random.default_rng(12)
    vectors = (
        rng.normal(size=(3000, 32))
        + rng.normal(0, 9, (clusters, 32))[np.arange(3000) % clusters]
    ).astype("f4")
    vectors[1::3] = vectors[1]
    embeddings_df = make_embeddings(spark, list(enumerate(vectors)))
    index = build_index(embeddings_df, shard_rows=1500)
    queries_df = embeddings_df.filter("vec_id % 23 = 0")
    approx_df = nearest_neighbours(index, queries_df, beam=40, block_rows=50)
    exact_df = exact_neighbours(index, queries_df)

    expected = []
    for query_id in range(0, 3000, 23):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, pytest.approx(distances[vec_id], 1e-12))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert sorted(map(tuple, exact_df.collect())) == expected
    assert recall(approx_df, exact_df) >= 0.97


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        *enumerate(invalid_vectors, 20),
        (None, [1, 1]),
        (30, [1, 1, 1]),
        (1, [1, 1]),
        (5, [1, 2]),
        (4, [2, 1]),
    ]
    embeddings_df = make_embeddings(
        spark, rows + [(3, [1, 1]), (3, [1, 1]), (4, [9, 9]), (6, [1, 2.0**100])]
    )
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df, shard_rows=3),
        embeddings_df.filter("vec_id = 1 OR vec_id >= 20"),
    )
    assert sorted_rows(neighbours_df.collect()) == [
        (1, 1, 3, 0),
        (1, 2, 4, 1),
        (1, 3, 5, 1),
        (1, 4, 6, 2.0**100),
    ]


def test_empty_index_returns_no_neighbours(spark):
    neighbours_df = nearest_neighbours(
        build_index(make_embeddings(spark, [])), make_embeddings(spark, [(1, [1])])
    )
    assert neighbours_df.collect() == [] and recall(neighbours_df, neighbours_df) == 1
