"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Tie each node and its neighbours to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    tied = both.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"))
    return (tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the smallest node reachable.

    Each round re-hangs every neighbourhood on its smallest node, until all nodes
    hang on their root, which takes a number of rounds logarithmic in the longest path
    for common graphs.  Rounds are written as tables, so lineage stays short.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "components")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark, edges = state, stored(_stars(edges), "components")
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.union(edges.select("b", "b").distinct().toDF("node", "root"))
