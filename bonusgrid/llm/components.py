"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusgrid.llm.common import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (columns ``a``, ``b``: long) with its ``root``.

    Nodes have the same root exactly if a path joins them. Each round lets every
    node follow its first neighbour, by value in the first round and by a fresh
    hash order afterwards, and redraws the edges between the nodes followed.
    Edges inside a merged group vanish, so the graph shrinks by a constant
    factor a round whatever its shape: long chains and hubs with very many
    neighbours take about log(n) rounds. A hub costs one partial minimum per
    task, and its edges are joined, never gathered. Null nodes and self-loops
    are ignored; an empty edge table gives an empty result.
    """
    left = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    left = stored(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots, turn = None, 0
    while not left.isEmpty():
        def order(node: str, turn: int = turn) -> Column:
            rank = F.xxhash64(F.col(node), F.lit(turn)) if turn else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        followed = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", order("a"))["node"].alias("next")),
            "followed")
        left = stored(
            left.join(followed.select(F.col("node").alias("a"), F.col("next").alias("na")), "a")
            .join(followed.select(F.col("node").alias("b"), F.col("next").alias("nb")), "b")
            .where("na <> nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(),
            "edges")
        if roots is None:
            roots = followed.withColumnRenamed("next", "root")
        else:
            step = followed.select(F.col("node").alias("root"), "next")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        turn += 1
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(roots, "roots")
