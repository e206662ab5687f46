"""Connected components of a large graph by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import stored


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links between different nodes, each from the higher to the lower."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _roots(hooks: DataFrame) -> DataFrame:
    """Follows each node's hook to the end of its chain, doubling the distance each time."""
    while True:
        onward = hooks.select(F.col("node").alias("via"), F.col("to").alias("onward"))
        hooks = stored(hooks.join(onward, F.col("to") == F.col("via"), "left").select("node", F.coalesce("onward", "to").alias("to"), F.col("onward").isNotNull().alias("moved")), "hooks")
        if hooks.filter("moved").isEmpty():
            return hooks.select("node", "to")
        hooks = hooks.drop("moved")


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``pairs`` (a, b).

    Each node hooks to its lowest neighbour, chains of hooks are followed to their ends, and
    the graph is contracted to those; this repeats until no link is left.  Neighbours are
    reduced to their minimum before any shuffle, so a node with very many is no burden.
    Nodes must not be NULL.
    """
    links = stored(_links(pairs), "links")
    member = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        roots = _roots(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")))
        of = lambda name: roots.select(F.col("node").alias(f"{name}_node"), F.col("to").alias(f"{name}_to"))
        moved = links.join(of("a"), F.col("a") == F.col("a_node"), "left").join(of("b"), F.col("b") == F.col("b_node"), "left")
        links = stored(_links(moved.select(F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))), "links")
        member = stored(member.join(of("c"), F.col("component") == F.col("c_node"), "left").select("node", F.coalesce("c_to", "component").alias("component")), "members")
    return member
