"""Test the distributed algorithms against brute-force implementations."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from sheafwork.operators.graph import (
    connected_components,
    count_sources,
    compute_shortest_paths,
    roll_up,
    trace_ancestry,
)
from sheafwork.operators.similarity import find_similar_sets
from sheafwork.operators.skew import exact_percentiles, with_successor
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.scratch import MaterializedParts
from tests.helpers import (
    SKEW_JOIN_CONFIG,
    assert_same_rows,
    get_executed_plan,
    find_skew_joins,
)


def generate_edge_case_graph(rng):
    """Return edges for a long chain with shuffled node names, a cycle, a hub with high in- and out-degree, and noise."""
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    edges = [
        *itertools.pairwise(chain),
        *((f"r{n}", f"r{(n + 1) % 7}") for n in range(7)),
    ]
    edges += [(f"in{n}", "hub") for n in range(30)] + [
        ("hub", f"x{n}") for n in range(30)
    ]
    edges += [(f"x{rng.randrange(90)}", f"x{rng.randrange(90)}") for _ in range(80)]
    return edges + [("r3", "hub"), ("self", "self"), (chain[-1], "end")] + edges[:5]


def distances_from(start, neighbours):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in neighbours[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_compute_shortest_paths(spark):
    edges = generate_edge_case_graph(random.Random(1))
    goals = {"end", "self", "r0", "x1", "x40", "x41", "x77"}
    neighbours = defaultdict(set)
    for node, target in edges:
        neighbours[node].add(target)
    edge_rows = [(*edge, False, 1) for edge in edges] + [
        (*edge, True, 1) for edge in edges if edge[1] in goals
    ]
    assert_same_rows(
        compute_shortest_paths(
            create_literal_table(
                spark,
                edge_rows,
                "node string, target string, is_goal boolean, hops int",
            ),
            hub_degree=2,
        ),
        [
            (node, target, hops)
            for node in list(neighbours)
            for target, hops in distances_from(node, neighbours).items()
            if target in goals
        ],
    )


@pytest.mark.parametrize("hub_degree", [2, 1000])
def test_count_sources(spark, hub_degree):
    rng = random.Random(5)
    edges = [
        (f"n{rng.randrange(120)}", f"n{rng.randrange(rng.choice([12, 130]))}")
        for _ in range(190)
    ]
    nodes = {f"n{n}": rng.random() < 0.5 for n in range(120)}
    neighbours = defaultdict(set)
    source_distances = defaultdict(list)
    for node, target in edges:
        neighbours[node].add(target)
    for source in filter(nodes.get, nodes):
        for target, hops in distances_from(source, neighbours).items():
            source_distances[target].append(hops)
    counts_df = count_sources(
        create_literal_table(spark, edges, "node string, target string"),
        create_literal_table(spark, nodes.items(), "node string, is_source boolean"),
        hub_degree,
    )
    expected = [
        (node, len(hops), min(hops))
        for node, hops in source_distances.items()
        if nodes.get(node) is False
    ]
    assert_same_rows(counts_df, expected)


def test_roll_up(spark):
    rng = random.Random(6)
    parents = {
        n: rng.choice([None, n - 1, n - 1, rng.randrange(150)]) if n else None
        for n in range(150)
    }
    parents |= (
        {n: 200 + (n + 1) % 11 for n in range(200, 215)}
        | {n: n - 1 for n in range(215, 290)}
        | {300: 300}
    )
    subtrees, roots = defaultdict(dict), {}
    for start in parents:
        node, hops = start, 0
        while node is not None and start not in subtrees[node]:
            subtrees[node][start], roots[start] = hops, (
                node if parents[node] is None else None
            )
            node, hops = parents[node], hops + 1
    nodes_df = create_literal_table(spark, parents.items(), "node int, parent int")
    metrics_df = nodes_df.selectExpr(
        "*", "node AS total", "node AS most", "IF(node % 7 = 0, 0, NULL) AS nearest"
    )
    assert_same_rows(
        roll_up(metrics_df, ["total"], ["most"], ["nearest"]),
        [
            (
                node,
                sum(subtree),
                max(subtree),
                min((subtree[n] for n in subtree if n % 7 == 0), default=None),
                roots[node],
            )
            for node, subtree in subtrees.items()
        ],
    )


def test_count_sources_bounds_materialized_rows_on_long_chain(spark, monkeypatch):
    row_counts = []
    original_add = MaterializedParts.add

    def add_and_count_rows(parts, df):
        materialized_df = original_add(parts, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(MaterializedParts, "add", add_and_count_rows)
    chain_df = spark.range(1000).selectExpr(
        "id AS node", "id + 1 AS target", "id % 2 = 0 AS is_source"
    )
    counts_df = count_sources(
        chain_df.select("node", "target"), chain_df.select("node", "is_source")
    )
    assert_same_rows(
        counts_df, [(node, node // 2 + 1, 1) for node in range(1, 1000, 2)]
    )
    assert sum(row_counts) < 2 * 1000 * math.log2(1000)


def test_hot_parent_key_triggers_skew_join(spark, configure, monkeypatch):
    plans = []
    original_add_measured = MaterializedParts.add_measured

    def capture_plan_and_add(parts, df, **metrics):
        plans.append(get_executed_plan(df))
        return original_add_measured(parts, df, **metrics)

    configure(SKEW_JOIN_CONFIG)
    monkeypatch.setattr(MaterializedParts, "add_measured", capture_plan_and_add)
    children_df = spark.range(9000).selectExpr(
        "md5(string(id))", "IF(id % 3 = 0, 'hot', string(id))", "false", "1"
    )
    edges_df = create_literal_table(
        spark,
        [("hot", "goal", True, 1)],
        "node string, target string, is_goal boolean, hops int",
    )
    assert compute_shortest_paths(edges_df.union(children_df)).count() == 3001
    assert "[via" in find_skew_joins("".join(plans))


def test_connected_components(spark):
    edges = generate_edge_case_graph(random.Random(2))
    neighbours = defaultdict(set)
    for node, target in edges:
        neighbours[node].add(target)
        neighbours[target].add(node)
    component_ids = {
        node: min(distances_from(node, neighbours)) for node in list(neighbours)
    }
    assert_same_rows(
        connected_components(
            create_literal_table(spark, edges, "node string, target string")
        ),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_trace_ancestry(spark):
    parents = {f"d{n}": f"d{n + 1}" for n in range(200)} | {
        f"r{n}": f"r{(n + 1) % 21}" for n in range(21)
    }
    parents |= {f"t{n}": f"t{n + 1}" for n in range(9)} | {
        "t9": "r4",
        "self": "self",
        "top": None,
        "kid": "top",
    }
    nodes_df = create_literal_table(
        spark, parents.items(), "node string, parent string"
    ).selectExpr("*", "node AS name")
    result = trace_ancestry(nodes_df).collect()
    assert len(result) == len(parents)
    for row in result:
        chain, node = [], row.node
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        assert (row.chain, row.cyclic) == (chain, node in chain)
        assert row.cyclic or (row.root, row.path) == (node, "/".join(reversed(chain)))


@pytest.mark.parametrize("percent", [30, 50, 100])
def test_find_similar_sets(spark, percent):
    rng = random.Random(percent)
    pool = [f"m{n}" for n in range(25)]
    sets = {
        f"s{n}": set(rng.choices(pool, range(25), k=rng.randint(0, 14)))
        for n in range(150)
    }
    sets |= {f"copy{n}": sets["s1"] for n in range(4)} | {
        f"hot{n}": {"m24", f"own{n // 2}"} for n in range(20)
    }
    expected = [
        (a, b, len(x & y), len(x | y), round(len(x & y) / len(x | y), 9))
        for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
        if x and len(x & y) * 100 >= len(x | y) * percent
    ]
    rows = [
        (set_id, rng.sample(sorted(members), len(members)))
        for set_id, members in sets.items()
    ]
    assert_same_rows(
        find_similar_sets(
            create_literal_table(spark, rows, "owner string, members array<string>"),
            percent,
        ),
        expected,
    )


def test_finds_successors_across_blocks(spark):
    positions_by_key = {"a": [-9, -1, 0, 1, 3, 4, 5, 400, 2**50], "b": [7], "c": [3, 4]}
    rows = [(key, n, f"v{n}") for key, ns in positions_by_key.items() for n in ns]
    df = create_literal_table(spark, rows, "k string, n bigint, v string")
    assert_same_rows(
        with_successor(df, ["k"], "n", "v", block_bits=2).select(
            "k", "n", "successor.v"
        ),
        [
            (key, n, None if m is None else f"v{m}")
            for key, ns in positions_by_key.items()
            for n, m in zip(ns, [*ns[1:], None])
        ],
    )


def test_exact_percentiles(spark):
    rng = random.Random(4)
    groups = {
        f"g{size}": sorted(rng.randrange(-20, 90) for _ in range(size))
        for size in (1, 2, 10, 11, 500)
    }
    df = create_literal_table(
        spark,
        [(key, n) for key, ns in groups.items() for n in ns],
        "k string, n bigint",
    )
    assert_same_rows(
        exact_percentiles(
            df, "k", "n", {"p50": 50, "p90": 90, "most": 100}, block_bits=3
        ),
        [
            (
                key,
                len(ns),
                *(ns[math.ceil(len(ns) * p / 100) - 1] for p in (50, 90, 100)),
            )
            for key, ns in groups.items()
        ],
    )
