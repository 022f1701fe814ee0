"""Totals over every subtree of a very large tree, by parallel tree contraction.

Each round rakes and compresses. Rake adds all leaves to their parents and
takes them off. Compress folds every chain of nodes with a single child into
the node below it: pointers along the chain double their reach with each join,
so a chain of n nodes takes log2(n) joins. A round leaves at most half of the
leaves, so the rounds grow with the logarithm of the tree, however deep or
broad it is. Folded nodes get their totals back at the end, last round first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Rows (node, *values): for each node the sums of the value columns over its whole subtree.

    `tree` has a unique `node`, its `parent` (null at the top) and the value
    columns (long, not null); it may hold several trees. An empty tree gives
    no rows. Children are summed before they are sent, and the joins are one
    to one, so a node with very many children doesn't meet in one task.
    """
    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("open_children"))
    # above_*: sums of the nodes folded between a node and its present parent.
    none_above = [F.lit(0).cast("long").alias(f"above_{v}") for v in values]
    rest = tree.join(children, "node", "left").select("node", "parent", F.coalesce("open_children", F.lit(0)).alias("open_children"), *values, *none_above)
    rest = stored(rest, "tree")
    finished, folded = [], []
    while not rest.isEmpty():
        finished.append(rest.where("open_children = 0").select("node", *values))
        raked = stored(_rake(rest, values), "tree-raked")
        chains = _chains(raked.where("open_children = 1"), values)
        folded.append(chains)
        rest = stored(_without_chains(raked, chains, values), "tree")
    for chains in reversed(folded):
        totals = _all(finished)
        below = totals.select(F.col("node").alias("below"), *[F.col(v).alias(f"below_{v}") for v in values])
        finished.append(stored(chains.join(below, "below").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]), "tree-unfolded"))
    return _all(finished) if finished else tree.select("node", *values)


def _all(parts: list[DataFrame]) -> DataFrame:
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    return together


def _rake(rest: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that aren't leaves, with their leaves' sums added; `below` is the child of those with one child left."""
    leaf = F.col("open_children") == 0
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    gains = rest.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(leaf).alias("leaves"),
        F.max(F.when(~leaf, F.col("node"))).alias("below"),
        *[total(leaf, F.col(v) + F.col(f"above_{v}")).alias(f"gain_{v}") for v in values],
        *[total(~leaf, F.col(f"above_{v}")).alias(f"way_{v}") for v in values],
    )
    return rest.where(~leaf).join(gains, "node").select(
        "node", "parent", "below", (F.col("open_children") - F.col("leaves")).alias("open_children"),
        *[(F.col(v) + F.col(f"gain_{v}")).alias(v) for v in values],
        *[f"above_{v}" for v in values], *[f"way_{v}" for v in values],
    )


def _chains(single: DataFrame, values: list[str]) -> DataFrame:
    """Each node with one child: the first node below it that has none or several, and the sums on the way there."""
    way = [(F.col(v) + F.col(f"way_{v}")).alias(v) for v in values]
    chains = single.select("node", "parent", "below", F.lit(1).cast("long").alias("steps"), *way, *[f"above_{v}" for v in values], F.lit(True).alias("moved"))
    while not chains.where("moved").isEmpty():
        onward = chains.select(F.col("node").alias("below"), F.col("below").alias("next"), F.col("steps").alias("next_steps"), *[F.col(v).alias(f"next_{v}") for v in values])
        plus = lambda name: (F.col(name) + F.coalesce(f"next_{name}", F.lit(0))).alias(name)
        chains = chains.join(onward, "below", "left").select(
            "node", "parent", F.coalesce("next", "below").alias("below"), plus("steps"), *map(plus, values), *[f"above_{v}" for v in values], F.col("next").isNotNull().alias("moved")
        )
        chains = stored(chains, "tree-chains")
    return chains


def _without_chains(raked: DataFrame, chains: DataFrame, values: list[str]) -> DataFrame:
    """The other nodes; one below a chain takes the chain's parent, and its sums as `above_*`."""
    sums: list[Column] = [(F.col(v) + F.col(f"above_{v}")).alias(v) for v in values]
    tops = chains.groupBy(F.col("below").alias("node")).agg(F.max_by(F.struct("parent", *sums), "steps").alias("top"))
    kept = raked.where("open_children <> 1").join(tops, "node", "left")
    joined = F.col("top").isNotNull()
    return kept.select(
        "node", F.when(joined, F.col("top.parent")).otherwise(F.col("parent")).alias("parent"), "open_children", *values,
        *[F.when(joined, F.col(f"top.{v}")).otherwise(F.col(f"above_{v}")).alias(f"above_{v}") for v in values],
    )
