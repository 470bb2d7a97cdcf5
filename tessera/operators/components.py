"""Connected components of a graph given as edges, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: bigint), root being its component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Components turn into stars in about
    log(n) rounds, and the edges never grow in number. Neighbour lists are never gathered: the
    smallest neighbour is an aggregate that is joined back, so a node with very many
    neighbours does not land in one task. Each round is a checkpoint, so lost executors cost
    one round at most. Self loops and repeated edges do no harm; no edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)

    def settled(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = settled(edges).checkpoint()
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        pairs = settled(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = settled(pairs.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")).checkpoint()
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def group_by_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, root) for every row of ``nodes`` (node): a node without edges is its own root."""
    found = connected_components(edges)
    return nodes.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def star_links(members: DataFrame, *keys: str) -> DataFrame:
    """Edges (a, b) that connect the rows of ``members`` (node, *keys) with equal keys: each to the smallest one.

    The smallest is an aggregate that is joined back, so no group is gathered or paired with itself."""
    smallest = members.groupBy(*keys).agg(F.min("node").alias("b"))
    return members.join(smallest, [*keys]).where("node <> b").select(F.col("node").alias("a"), "b")
