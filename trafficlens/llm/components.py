"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `edges` (columns a, b); the root is the component's smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours; the number of rounds grows with the logarithm of
    the component size. Aggregates combine before each shuffle, but the edges of
    one node are joined in one task: two numbers per edge, which may spill to disk.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        edges = stored(_smaller_to_lowest(_larger_to_lowest(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest).distinct()
