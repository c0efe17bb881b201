"""Connected components of a large graph, kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``).

    The component is its smallest node.  Every pass links each node's
    neighbours to the smallest of them and then halves the way to it, so
    the number of passes grows with the logarithm of the longest path.
    All state is in tables, so Spark can split the joins on a node with very
    many neighbours.  An edge table without rows gives none.
    """
    links = stage(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .distinct(), "links")
    before = None
    while True:
        # Larger neighbours go to the smallest node around.
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = stage(both.groupBy("node").agg(F.least(F.min("to"), "node").alias("low")), "smallest-neighbours")
        upper = stage(both.where("to > node").join(smallest, "node").select(
            F.col("to").alias("node"), F.col("low").alias("to")), "upper-links")
        # Then a node and its smaller neighbours go to the smallest of those.
        lower = stage(upper.groupBy("node").agg(F.min("to").alias("low")), "lowest-links")
        moved = upper.join(lower, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).where("node != to")
        links = stage(moved.unionByName(lower.select("node", F.col("low").alias("to"))).distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
