"""Skew-resistant joins, next-row lookups and percentiles for data with hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafwork.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table so that AQE can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join come
    directly from a shuffle and no later step relies on the join's partitioning. A lookup that was
    just aggregated by the join key breaks the first condition, and an aggregation after the join
    breaks the second. A null-safe comparison shuffles on derived key expressions, which meets both.

    Null keys therefore match each other; filter them out of the lookup if that is not wanted.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], filter_bits: int = 27
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches of ``keys_df``.

    Builds a Bloom filter from the keys and broadcasts it as 64-bit words. There are at most
    ``2 ** filter_bits / 64`` words regardless of the key count; more keys only raise the false
    positive rate. Key types must be the same on both sides, and null keys match each other.
    """
    bit = f"pmod(xxhash64({on if isinstance(on, str) else ', '.join(on)}), {1 << filter_bits})"
    words = keys_df.groupBy(F.expr(f"{bit} DIV 64 AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit} % 64)) AS bits")
    )
    is_set = F.expr(f"{bit} DIV 64 = word AND bit_get(bits, {bit} % 64) = 1")
    return df.join(F.broadcast(words), is_set, "left_semi"), df.join(
        F.broadcast(words), is_set, "left_anti"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return exactly the rows that match ``keys_df``, using a Bloom prefilter to minimize the shuffle."""
    return lookup_join(
        split_by_bloom_filter(df, keys_df, on)[0], keys_df, on, "left_semi"
    )


def repartition_for_expansion(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition small rows before they expand, with an explicit count so AQE does not coalesce the partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def with_successor(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *value_cols: str,
    block_bits: int = 10,
) -> DataFrame:
    """Add ``successor``: a struct of ``order_col`` and ``value_cols`` from the group's next row, or null.

    Equivalent to ``lead`` without a window over the whole group. ``order_col`` must be an integer
    that is unique within a group, so blocks of adjacent values have a bounded size. ``lead`` runs
    within each block, and only each block's first row is compared across blocks.
    """
    row_struct = F.struct(order_col, *value_cols)
    with_blocks = df.withColumn("block", F.shiftright(order_col, block_bits))
    next_block_start = F.lead("opening").over(
        Window.partitionBy(*keys).orderBy("block")
    )
    block_successors = (
        with_blocks.groupBy(*keys, "block")
        .agg(F.min(row_struct).alias("opening"))
        .select(*keys, "block", next_block_start.alias("bridge"))
        .filter("bridge IS NOT NULL")
    )
    next_in_block = F.lead(row_struct).over(
        Window.partitionBy(*keys, "block").orderBy(order_col)
    )
    return (
        with_blocks.join(block_successors, [*keys, "block"], "left")
        .withColumn("successor", F.coalesce(next_in_block, "bridge"))
        .drop("block", "bridge")
    )


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    block_bits: int = 16,
) -> DataFrame:
    """Compute ``row_count`` and exact nearest-rank percentiles of the integer ``value_col`` per ``key``.

    Values are counted first. A running total within each block of adjacent values, plus the
    total of all earlier blocks, gives every value's rank without sorting a group in one task.
    """
    block = F.shiftright(value_col, block_bits).alias("block")
    value_counts = materialize(df.groupBy(key, block, value_col).count())
    key_window = Window.partitionBy(key)
    block_offsets = (
        value_counts.groupBy(key, "block")
        .agg(F.sum("count").alias("size"))
        .select(
            key,
            "block",
            (F.sum("size").over(key_window.orderBy("block")) - F.col("size")).alias(
                "earlier"
            ),
            F.sum("size").over(key_window).alias("row_count"),
        )
    )
    rank_in_block = F.sum("count").over(
        Window.partitionBy(key, "block").orderBy(value_col)
    )
    ranked = value_counts.join(block_offsets, [key, "block"]).withColumn(
        "rank", rank_in_block + F.col("earlier")
    )
    return ranked.groupBy(key, "row_count").agg(
        *(
            F.min(
                F.when(F.expr(f"rank * 100 >= row_count * {percent}"), F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
