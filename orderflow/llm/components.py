"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair with the node's smallest neighbour.

    The minima are combined before the shuffle and stored, so the join's two sides are
    plain shuffles that Spark may split where one node has very many neighbours.
    """
    least = stored(pairs.groupBy("node").agg(F.min("other").alias("least")), "least")
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``links`` has two integer columns, ``a`` and ``b``; order, repeats, self-links and null
    ends don't matter. Nodes with no link to another node, and components' smallest nodes,
    are left out. Each round hangs every node on a smaller one; the number of rounds grows
    with the logarithm of the longest chain.
    """
    tree = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        both = tree.unionByName(tree.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = stored(
            _with_least(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct(),
            "large-star",
        )
        ends = F.array(F.struct(F.col("node").alias("node")), F.struct(F.col("other").alias("node")))
        tree = stored(
            _with_least(large).select(F.explode(ends).alias("end"), F.col("least").alias("other")).selectExpr("end.node", "other").where("node > other").distinct(),
            "small-star",
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select("node", F.col("other").alias("component"))
        before = now
