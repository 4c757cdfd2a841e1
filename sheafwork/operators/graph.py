"""Traverse folder trees and derivation graphs of any depth, including graphs with cycles.

Each iteration multiplies the length of the known paths instead of extending them by one hop. Its
result is materialized on shared storage for as long as it is needed. Only counts are returned
to the driver between iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.operators.skew import lookup_join, bloom_semi_join
from sheafwork.sources.scratch import (
    MaterializedResult,
    MaterializedParts,
    materialize,
    materialize_with_metrics,
)

_JUMPS_PER_PASS = 3


def trace_ancestry(nodes: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``parent`` until the chain leaves ``nodes`` or forms a cycle.

    Args:
        nodes: ``node`` (unique), ``parent`` and a non-null ``name``.

    Returns:
        ``node``; ``chain``, the node and its distinct ancestors; ``path``, their names from the
        top down; ``root``, the parent that ends the chain; and ``cyclic``. For a cyclic chain
        ``path`` and ``root`` are undefined.
    """
    checkpoint = MaterializedResult(
        nodes.selectExpr(
            "node",
            "array(node) AS chain",
            "name AS path",
            "parent AS root",
            "false AS cyclic",
            "parent IS NOT NULL AS open",
        )
    )
    while True:
        state = checkpoint.rows
        ancestors = state.selectExpr("node AS above_node", "struct(*) AS above")
        for _ in range(_JUMPS_PER_PASS):
            # Finished nodes share a few roots, so use their own id as the join key to avoid skew.
            state = (
                state.join(
                    ancestors,
                    F.expr("IF(open, root, node) = above_node AND open"),
                    "left",
                )
                .withColumn(
                    "closes", F.expr("arrays_overlap(chain, above.chain) IS TRUE")
                )
                .selectExpr(
                    "node",
                    "coalesce(array_union(chain, above.chain), chain) AS chain",
                    "concat_ws('/', above.path, path) AS path",
                    "IF(above IS NULL, root, above.root) AS root",
                    "cyclic OR closes OR above.cyclic IS TRUE AS cyclic",
                    "above.open IS TRUE AND NOT closes AS open",
                )
            )
        checkpoint = checkpoint.replaced_by(state, open=F.count_if("open"))
        if not checkpoint.measured["open"]:
            return checkpoint.rows.drop("open")


def roll_up(
    nodes: DataFrame,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
    distances: Sequence[str] = (),
) -> DataFrame:
    """Aggregate values over each node and all of its descendants, using pointer jumping.

    After each iteration, a node holds the aggregates of its descendants within some stride and points
    to the ancestor that far up. Propagating them to that ancestor doubles the stride, so each iteration
    stores one row per node. This would overcount on a cycle, so cycle nodes get their component's totals.

    Args:
        nodes: ``node`` (unique), ``parent`` (null or one of the nodes), and the columns below.
        sum_cols: Integer columns to sum.
        max_cols: Columns to take the maximum of.
        distances: Columns to take the minimum of, after adding one per edge traversed.

    Returns:
        ``node``, the aggregates, and ``top``: the node's root, or null if its parent chain enters a cycle.
    """
    own_values_sql = ", ".join(
        f"CAST({name} AS decimal(38, 0)) AS {name}" for name in sum_cols
    )
    initial_state = nodes.selectExpr(
        "*", f"struct({own_values_sql}) AS own"
    ).selectExpr(
        "node",
        "struct(parent AS up, node AS top, node AS least, own) AS walk",
        "own.*",
        *max_cols,
        *distances,
    )
    checkpoint, stride, previous_count = (
        MaterializedResult(initial_state, open=F.count("walk.up")),
        1,
        None,
    )
    # If an iteration completes no traversal, the active ones are in cycles; continue until each has covered its cycle.
    while (active_count := checkpoint.measured["open"]) and (
        active_count != previous_count or stride < active_count
    ):
        state = checkpoint.rows
        active = checkpoint.rows.filter("walk.up IS NOT NULL").withColumn(
            "up", F.col("walk.up")
        )
        next_pointers = lookup_join(
            active, state.selectExpr("node AS up", "walk AS next"), "up", "inner"
        ).selectExpr(
            "node",
            "struct(next.up, next.top, least(walk.least, next.least) AS least, walk.own) AS walk",
        )
        messages = active.selectExpr(
            "up AS node",
            *sum_cols,
            *max_cols,
            *(f"{d} + {stride} AS {d}" for d in distances),
        )
        next_state = (
            state.withColumn("walk", F.expr("IF(walk.up IS NULL, walk, NULL)"))
            .unionByName(next_pointers, allowMissingColumns=True)
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("walk", *max_cols)),
                *(F.sum(name).alias(name) for name in sum_cols),
                *(F.min(name).alias(name) for name in distances),
            )
        )
        checkpoint, stride, previous_count = (
            checkpoint.replaced_by(next_state, open=F.count("walk.up")),
            2 * stride,
            active_count,
        )

    state = checkpoint.rows
    if active_count:
        # Every active traversal now ends on its cycle, and every cycle node is the endpoint of a traversal.
        cyclic_paths = state.filter("walk.up IS NOT NULL")
        cycle_ids = cyclic_paths.selectExpr("node AS up", "walk.least AS cycle")
        endpoints = lookup_join(
            cyclic_paths.select("walk.up", "walk.own"), cycle_ids, "up", "inner"
        )
        totals = endpoints.groupBy("cycle").agg(
            F.struct(*(F.sum(f"own.{name}").alias(name) for name in sum_cols)).alias(
                "all"
            )
        )
        cycle_nodes = lookup_join(
            endpoints.selectExpr("up AS node", "cycle").distinct(), totals, "cycle"
        )
        state = state.join(cycle_nodes, "node", "left").withColumns(
            {n: F.coalesce(f"all.{n}", n) for n in sum_cols}
        )
    bigint_sums = [f"bigint({name}) AS {name}" for name in sum_cols]
    return state.selectExpr(
        "node",
        *bigint_sums,
        *max_cols,
        *distances,
        "IF(walk.up IS NULL, walk.top, NULL) AS top",
    )


def compute_shortest_paths(edges: DataFrame, hub_degree: int = 64) -> DataFrame:
    """Return the minimum ``hops`` from each ``node`` to every reachable goal, given as ``target``.

    In each iteration, a node inherits the goals of its successors and shortcuts its edges through
    their outgoing edges, which halves every chain. Hubs propagate their goals but are not bypassed,
    to avoid a cross product of their predecessors and successors. This adds iterations but does not
    affect the result. Each iteration stores only the remaining edges and any new or shorter goal paths.

    Args:
        edges: ``node``, ``target``, ``is_goal`` and positive ``hops``. A path continues through a
            non-goal target and ends at a goal; a target with both roles needs a row for each.
        hub_degree: The out-degree above which a node is a hub.
    """
    keys = ("node", "target", "is_goal")
    metric_exprs = {
        "farthest_goal": F.expr("max(IF(is_goal, hops, NULL))"),
        "shortest_link": F.expr("min(IF(is_goal, NULL, hops))"),
    }
    initial_edges = edges.groupBy(*keys).agg(F.expr("bigint(min(hops)) AS hops"))
    checkpoints = MaterializedParts(initial_edges.sparkSession, initial_edges.schema)
    latest, metrics = checkpoints.add_measured(
        initial_edges, **metric_exprs, total=F.sum("hops"), longest=F.max("hops")
    )
    max_path_hops = metrics["total"]
    max_edge_hops = metrics["longest"]
    max_goal_hops = 0

    while metrics["shortest_link"] and metrics["farthest_goal"]:
        max_goal_hops = max(max_goal_hops, metrics["farthest_goal"])
        if metrics["shortest_link"] >= max_goal_hops + max_edge_hops:
            # The nearest undiscovered goal would be one edge beyond a known one; no remaining edge is short enough.
            break
        active_edges = latest.filter("NOT is_goal")
        goals = checkpoints.read().filter("is_goal")
        out_degrees = active_edges.groupBy("node").count()
        hubs = out_degrees.filter(f"count > {hub_degree}")
        next_edges = (
            lookup_join(active_edges, hubs, "node", "left_anti")
            .union(hubs.selectExpr("node", "node", "false", "0L"))
            .union(goals)
            .toDF("via", "target", "is_goal", "further")
        )
        candidate_paths = (
            active_edges.selectExpr("node", "target AS via", "hops")
            .join(next_edges, "via")
            .selectExpr(*keys, "hops + further AS hops", "bigint(NULL) AS known")
            .filter(f"hops <= {max_path_hops} AND (is_goal OR node <> target)")
        )
        updates = (
            candidate_paths.union(
                lookup_join(goals, out_degrees, "node", "left_semi").selectExpr(
                    *keys, "NULL", "hops"
                )
            )
            .groupBy(*keys)
            .agg(F.expr("min(hops) AS hops"), F.expr("min(known) AS known"))
            .filter("known IS NULL OR hops < known")
        )
        latest, metrics = checkpoints.add_measured(
            updates.drop("known"), **metric_exprs
        )
    paths = materialize(
        checkpoints.read()
        .filter("is_goal")
        .groupBy("node", "target")
        .agg(F.expr("min(hops) AS hops"))
    )
    checkpoints.release()
    return paths


def find_nodes_reaching_marked(
    edges: DataFrame, marked: DataFrame, max_bfs_steps: int = 16
) -> DataFrame:
    """Return each ``node`` that is ``marked`` or can reach a marked node along ``node`` -> ``target`` edges.

    A reverse breadth-first search from the marked nodes runs for up to ``max_bfs_steps``, shuffling only
    the edges into the frontier. Longer paths fall back to shortest paths over all remaining edges.
    """
    stored_edges = MaterializedResult(edges.select("node", "target"))
    seeds = marked.select("node").distinct()
    visited = MaterializedParts(edges.sparkSession, seeds.schema)
    frontier, metrics = visited.add_measured(seeds, rows=F.count("*"))
    for _ in range(max_bfs_steps):
        if not metrics["rows"]:
            break
        predecessors = (
            bloom_semi_join(stored_edges.rows, frontier.toDF("target"), "target")
            .select("node")
            .distinct()
        )
        unvisited = lookup_join(predecessors, visited.read(), "node", "left_anti")
        frontier, metrics = visited.add_measured(unvisited, rows=F.count("*"))
    if metrics["rows"]:
        remaining_edges = lookup_join(
            stored_edges.rows, visited.read(), "node", "left_anti"
        )
        remaining_edges = remaining_edges.selectExpr(
            "node", "target", "false AS is_goal", "1 AS hops"
        )
        ancestors = compute_shortest_paths(
            remaining_edges.union(frontier.selectExpr("node", "''", "true", "1"))
        ).select("node")
        visited.add(lookup_join(ancestors, frontier, "node", "left_anti"))
    stored_edges.release()
    return visited.read()


def count_sources(
    edges: DataFrame, nodes: DataFrame, hub_degree: int = 1024
) -> DataFrame:
    """Count the distinct ``sources`` of each reachable non-source ``target``, with their minimum ``hops``.

    Enumerating every source-target pair would be quadratic on chains and at hubs, so source counts
    are simply summed along chains of nodes with one outgoing edge. Only forks (nodes that sources
    reach and that have multiple outgoing edges) are paired with their reachable nodes, and those
    traversals stop at hubs. Forks that reach the same hubs form an equivalence class, and nodes
    downstream of those hubs are counted once per class.

    Args:
        edges: ``node`` and ``target``. Edges to unknown nodes are ignored.
        nodes: ``node`` (unique) and its ``is_source`` flag.
        hub_degree: The in-degree above which a node with outgoing edges is a hub.
    """
    nodes = materialize(nodes)
    valid_edges = lookup_join(
        edges.filter("node <> target"),
        nodes.selectExpr("node AS target"),
        "target",
        "left_semi",
    )
    edges = materialize(valid_edges.distinct())
    degrees = (
        edges.selectExpr("stack(2, target, NULL, node, target) AS (node, parent)")
        .groupBy("node")
        .agg(
            F.expr(
                f"count_if(parent IS NULL) > {hub_degree} AND count(parent) > 0 AS is_hub"
            ),
            F.expr("count(parent) > 1 AS branches"),
            F.expr("IF(count(parent) = 1, max(parent), NULL) AS parent"),
        )
    )
    connected_nodes = materialize(nodes.join(degrees, "node"))
    seeds = connected_nodes.selectExpr(
        "node",
        "parent",
        "bigint(is_source) AS sources",
        "IF(is_source, 0L, NULL) AS lead",
    )
    node_roles, metrics = materialize_with_metrics(
        connected_nodes.join(roll_up(seeds, ["sources"], distances=["lead"]), "node"),
        hubs=F.count_if("is_hub"),
    )
    targets = node_roles.selectExpr("node AS target", "is_hub", "is_source")
    forks = node_roles.filter("branches AND sources > 0").select(
        "node", "sources", "lead"
    )

    def label_edges(
        df: DataFrame, continue_condition: str, goal_condition: str
    ) -> DataFrame:
        labelled = df.withColumn("is_goal", F.expr("explode(array(false, true))"))
        return labelled.filter(f"IF(is_goal, {goal_condition}, {continue_condition})")

    # Traverse the edges in reverse so each node collects only the forks and hubs that reach it.
    reversed_edges = lookup_join(edges, node_roles, "node", "inner").selectExpr(
        "target AS node",
        "node AS target",
        "1 AS hops",
        "is_hub",
        "branches AND sources > 0 AS is_fork",
    )
    local_paths = compute_shortest_paths(
        label_edges(reversed_edges, "NOT is_hub", "is_hub OR is_fork")
    ).toDF("target", "node", "hops")
    local_paths = materialize(
        lookup_join(local_paths, targets, "target").filter("is_hub OR NOT is_source")
    )
    fork_paths = lookup_join(local_paths, forks, "node", "inner").withColumn(
        "hops", F.expr("lead + hops")
    )
    # If a cycle leads from a fork back into its own chain, the fork's count already includes the chain's sources.
    chain_counts = node_roles.filter("sources > 0 AND NOT is_source").selectExpr(
        "nvl(top, node)", "node", "sources", "lead"
    )
    partial_counts = (
        fork_paths.filter("NOT is_source")
        .select("node", "target", "sources", "hops")
        .union(chain_counts)
        .groupBy("node", "target")
        .agg(F.max("sources").alias("sources"), F.min("hops").alias("hops"))
    )
    if metrics["hubs"]:
        hub_edges = lookup_join(
            local_paths, node_roles.filter("is_hub").select("node"), "node", "left_semi"
        )
        paths_from_hubs = compute_shortest_paths(
            label_edges(hub_edges, "is_hub", "NOT is_source")
        )
        partial_counts = _count_sources_by_class(
            partial_counts, fork_paths.filter("is_hub"), paths_from_hubs
        )
    return partial_counts.groupBy("target").agg(
        F.sum("sources").alias("sources"), F.min("hops").alias("hops")
    )


def _count_sources_by_class(
    direct_counts: DataFrame, paths_to_hubs: DataFrame, paths_from_hubs: DataFrame
) -> DataFrame:
    """Return partial counts (``target``, ``hops``, ``sources``) that include each source once per target."""
    fork_hubs = paths_to_hubs.selectExpr(
        "node", "sources", "target AS hub", "hops AS arrival"
    )
    classes = fork_hubs.groupBy("node").agg(
        F.expr("struct(bit_xor(xxhash64(hub)), bit_xor(xxhash64(0, hub))) AS class")
    )
    class_hubs = (
        lookup_join(fork_hubs, classes, "node")
        .groupBy("class", "hub")
        .agg(F.sum("sources").alias("sources"), F.min("arrival").alias("arrival"))
    )
    indirect_counts = (
        class_hubs.join(paths_from_hubs.withColumnRenamed("node", "hub"), "hub")
        .groupBy("class", "target", "sources")
        .agg(F.expr("min(arrival + hops) AS hops"))
    )
    counted_pairs = indirect_counts.selectExpr("class", "target", "true AS counted")
    flagged_counts = lookup_join(
        lookup_join(direct_counts, classes, "node"), counted_pairs, ["class", "target"]
    )
    return indirect_counts.select("target", "hops", "sources").union(
        flagged_counts.selectExpr("target", "hops", "IF(counted, 0, sources)")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node (``least``) of its component, omitting the minimum itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of edges never grows, and a node's neighbours are
    only ever reduced to their minimum, so it scales to nodes of any degree.

    Args:
        edges: ``node`` and ``target``; direction and duplicates are ignored.
    """

    def get_min_neighbours(pairs: DataFrame, key: str) -> DataFrame:
        return pairs.groupBy(F.expr(f"high AS {key}")).agg(F.expr("min(low) AS least"))

    checkpoint = MaterializedResult(
        edges.filter("node <> target")
        .selectExpr("greatest(node, target) AS high", "least(node, target) AS low")
        .distinct()
    )
    while True:
        min_neighbours = get_min_neighbours(checkpoint.rows, "low")
        large_star = checkpoint.rows.selectExpr("high", "low", "false AS moved")
        for _ in range(_JUMPS_PER_PASS):
            large_star = lookup_join(large_star, min_neighbours, "low").selectExpr(
                "high",
                "coalesce(least, low) AS low",
                "moved OR least IS NOT NULL AS moved",
            )
        small_star = lookup_join(
            large_star, get_min_neighbours(large_star, "high"), "high"
        ).selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        distinct_edges = small_star.groupBy("high", "low").agg(
            F.expr("bool_or(moved) AS moved")
        )
        checkpoint = checkpoint.replaced_by(distinct_edges, moved=F.count_if("moved"))
        if not checkpoint.measured["moved"]:
            return checkpoint.rows.selectExpr("high AS node", "low AS least")
