"""Connected components, from links between nodes or from groups that nodes share.

Components are found by alternating stars. Every round first hangs a node's larger neighbours on
its smallest neighbour, then does the same with its smaller ones; links turn into stars around each
component's smallest node, and a chain of n nodes takes about log n rounds. Both steps are a
``min`` per node, which Spark aggregates before the shuffle, and a join that hands it back, whose
hot keys adaptive execution splits. Nothing is paired within a group and nothing is collected.
Each round is checkpointed to the reliable checkpoint folder, so the lineage stays short and a
lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.lake import checkpoint_root


def _hang(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest b of its a, as ``low``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _hang(both).where("b > a").select(
        F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    pairs = F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return _hang(links).select(F.inline(pairs)).where("a > b").distinct()


def link_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node that a link joins to another one.

    ``component`` is the smallest node that can be reached. Links may repeat and point either way;
    those with a null end or from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left) != F.col(right)).distinct().checkpoint()
    before, state = None, (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    while (now := links.agg(*state).first()) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    # Only stars are left: each node but the smallest has one link, to the smallest.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group"
                         ) -> DataFrame:
    """``(node, component)`` for every node of ``memberships(node, group)``.

    Nodes are linked when they share a group: each is linked to its group's smallest node, so a
    group of any size gives as many links as it has members. ``component`` is the smallest node
    connected to the node, itself included.
    """
    checkpoint_root(memberships.sparkSession)
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct(
    ).checkpoint()
    shared = members.groupBy("group").agg(F.min("node").alias("hub"), F.max("node").alias("last")
                                          ).where("hub < last")
    found = link_components(members.join(shared, "group").select("node", "hub"), "node", "hub")
    return members.select("node").distinct().join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
