"""Exact set similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.text import fingerprint
from sheafwork.operators.skew import lookup_join, repartition_for_expansion
from sheafwork.sources.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    Identical sets are deduplicated before comparison, so a folder copied many times adds work
    only where it adds output rows.

    Args:
        sets: A unique ``owner`` and its distinct ``members``. Empty sets are ignored.
        threshold_pct: The minimum Jaccard similarity, from 1 to 100.

    Returns:
        ``owner_a`` < ``owner_b``, ``shared_count``, ``union_count`` and ``similarity``.
    """
    owner_sets = materialize(
        sets.withColumn("set_id", fingerprint(F.sort_array("members"))).withColumn(
            "size", F.expr("bigint(size(members))")
        )
    ).filter("size > 0")
    distinct_sets = owner_sets.drop("owner").dropDuplicates(["set_id"])

    def select_members(side: str) -> DataFrame:
        return distinct_sets.selectExpr(
            f"set_id AS set_{side}", f"members AS members_{side}"
        )

    def select_owners(side: str) -> DataFrame:
        return owner_sets.selectExpr(f"set_id AS set_{side}", f"owner AS {side}")

    candidates = _find_candidate_pairs(
        distinct_sets.selectExpr("set_id", "size", "explode(members) AS member"),
        threshold_pct,
    )
    similar_pairs = (
        lookup_join(
            lookup_join(candidates, select_members("a"), "set_a"),
            select_members("b"),
            "set_b",
        )
        .withColumn(
            "shared_count",
            F.expr("bigint(size(array_intersect(members_a, members_b)))"),
        )
        .selectExpr(
            "set_a",
            "set_b",
            "shared_count",
            "size_a + size_b - shared_count AS union_count",
        )
        .filter(f"shared_count * 100 >= union_count * {threshold_pct}")
    )
    identical_pairs = (
        owner_sets.groupBy("set_id", "size")
        .count()
        .filter("count > 1")
        .select("set_id", "set_id", "size", "size")
    )
    # Repartition by owner so the pairs of a heavily duplicated set are generated across many tasks.
    return (
        repartition_for_expansion(
            similar_pairs.union(identical_pairs).join(select_owners("a"), "set_a"), "a"
        )
        .join(select_owners("b"), "set_b")
        .filter("set_a <> set_b OR a < b")
        .selectExpr(
            "least(a, b) AS owner_a",
            "greatest(a, b) AS owner_b",
            "shared_count",
            "union_count",
            "shared_count / union_count AS similarity",
        )
    )


def find_similar_large_sets(memberships: DataFrame, threshold_pct: int) -> DataFrame:
    """Like :func:`find_similar_sets`, but for sets of any size: no set is ever collected into one row.

    Args:
        memberships: An ``owner`` and one ``member`` of its set. Duplicates and rows with nulls are dropped.
        threshold_pct: The minimum Jaccard similarity, from 1 to 100.
    """
    distinct_members = (
        memberships.selectExpr("owner AS set_id", "member").dropna().distinct()
    )
    set_sizes = distinct_members.groupBy("set_id").agg(F.expr("count(*) AS size"))
    members = materialize(lookup_join(distinct_members, set_sizes, "set_id"))
    candidate_members = lookup_join(
        members.selectExpr("set_id AS set_a", "member"),
        _find_candidate_pairs(members, threshold_pct),
        "set_a",
        "inner",
    )
    return (
        lookup_join(
            candidate_members,
            members.selectExpr("set_id AS set_b", "member"),
            ["set_b", "member"],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.expr("count(*) AS shared_count"))
        .withColumn("union_count", F.expr("size_a + size_b - shared_count"))
        .filter(f"shared_count * 100 >= union_count * {threshold_pct}")
        .selectExpr(
            "least(set_a, set_b) AS owner_a",
            "greatest(set_a, set_b) AS owner_b",
            "shared_count",
            "union_count",
            "shared_count / union_count AS similarity",
        )
    )


def _find_candidate_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Use prefix filtering to find pairs of different sets that may be similar.

    With members ranked by ascending frequency, two similar sets must share a member in their prefixes
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). High-frequency
    members rank last, so they generate very few false-positive candidates.
    """
    shared_members = members.groupBy("member").count().filter("count > 1")
    ranked = lookup_join(members, shared_members, "member", "inner").withColumn(
        "remaining",
        F.expr(
            "row_number() OVER (PARTITION BY set_id ORDER BY count DESC, member DESC)"
        ),
    )
    index_prefixes = ranked.filter(
        f"remaining * {100 + threshold_pct}L >= 2 * size * {threshold_pct}"
    ).selectExpr(
        "member", "set_id AS set_a", "size AS size_a", "remaining AS remaining_a"
    )
    probe_prefixes = ranked.filter(
        f"remaining * 100L >= size * {threshold_pct}"
    ).selectExpr(
        "member", "set_id AS set_b", "size AS size_b", "remaining AS remaining_b"
    )
    return (
        index_prefixes.join(probe_prefixes, "member")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            f"least(remaining_a, remaining_b) * {100 + threshold_pct}L >= (size_a + size_b) * {threshold_pct}"
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
