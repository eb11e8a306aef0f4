"""Connected components of a large graph, by contracting it until no edge is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiematch.llm.tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (BIGINT columns ``a`` and ``b``).

    Each step sends every node to the first node of its neighbourhood and keeps
    the edges between different targets. Steps order nodes by number first, which
    ends star-shaped groups at once, then by a new hash each time, which shrinks
    chains by a constant share on average. Targets are grouped minima, combined
    before the shuffle, so a node with very many neighbours is no burden. All
    tables stay in Spark; only the number of edges left comes to the driver.
    """
    left = save(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    moves = []
    while left.limit(1).count():
        step = len(moves)
        order = F.col("to") if step % 2 == 0 else F.xxhash64(F.lit(step), "to")
        near = left.selectExpr("inline(array(struct(a AS node, b AS to), struct(b AS node, a AS to), struct(a AS node, a AS to), struct(b AS node, b AS to)))")
        move = save(near.groupBy("node").agg(F.min_by("to", order).alias("to")), "moves")
        moves.append(move)
        ends = [move.select(F.col("node").alias(c), F.col("to").alias(f"{c}2")) for c in ("a", "b")]
        moved = left.join(ends[0], "a").join(ends[1], "b").where("a2 <> b2")
        left = save(moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = moves.pop()
    while moves:
        later = result.select(F.col("node").alias("to"), F.col("to").alias("end"))
        result = moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    return result.select("node", F.col("to").alias("component"))
