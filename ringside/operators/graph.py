"""Connected components of the who-fought-whom graph.

Uses the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
grouped minimum and a join over the edge table, so it is fully distributed;
the number of rounds grows with the logarithm of the graph size, not with
its diameter. The edge table is checkpointed each round, so lineage stays
short and a lost executor repeats one round at most.

A hub node (the placeholder opponent has edges to a large share of all
fighters) only appears as a grouping key of a minimum, which combines
map-side, and as the key of a join against a one-row-per-node table, which
adaptive execution splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fight_edges(fights: DataFrame) -> DataFrame:
    """One undirected edge per pair of fighters who met, as (a, b) with a > b."""
    a, b = F.col("fighter1_id"), F.col("fighter2_id")
    return (fights.where(a.isNotNull() & b.isNotNull() & (a != b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of its neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
            .distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(low, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node of its component.

    Output: node, component_id. Nodes may be of any ordered type; strings
    compare in code-point (UTF-8 byte) order. Steps repeat until the edge
    table no longer changes, which holds for every finite graph.
    """
    current, size = edges.checkpoint(eager=True), -1
    while True:
        nxt = small_star(large_star(current)).checkpoint(eager=True)
        before, size = size, nxt.count()
        if size == before and nxt.exceptAll(current).isEmpty():
            break
        current = nxt
    sym = _both_ways(current)
    return sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component_id")).select(
        F.col("u").alias("node"), "component_id")


def fighter_components(fights: DataFrame) -> DataFrame:
    """Each fighter of the clean fights with its component id and size."""
    comp = components(fight_edges(fights))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(
        F.col("node").alias("fighter_id"), "component_id",
        F.col("component_size").cast("long").alias("component_size"))
