"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Conversations that begin with the same turns share the trie's nodes, one for
each distinct sequence of first turns. Training or serving that caches a
shared prefix computes its tokens once; `saved_chars` tells how much that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.digests import joined_sha256
from trafficlens.llm.storage import stored
from trafficlens.llm.tree_contraction import subtree_totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per trie node: each distinct sequence of first turns (role and text), and the root for none.

    conv_id: the smallest conversation beginning with it; depth: its turns;
    parent_conv_id: the parent's conv_id; n_convs: conversations beginning with
    it; n_children; n_leaves: nodes of its subtree without children;
    saved_chars: over its subtree, characters of the last turn times the
    conversations beyond the first; ends_sha256: digest of the ids of those
    that end there, ascending, comma-joined.

    `conversations` may list (in `conv_col`) conversations that have no turns.
    Turns go by number, nulls first; of equal numbers, by role and a hash of
    the text. Null roles and texts count as empty. Null ids form one
    conversation, which only names a node that has no other. Empty tables give
    no rows. Sequences are told apart by 128-bit hashes, so a text of any
    length takes a few bytes after the first scan.
    """
    prefixes = stored(_prefixes(turns, conv_col, turn_col, role_col, text_col), "prefixes")
    everyone = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col(conv_col).alias("conv_id"))).distinct()
    nodes = stored(_nodes(prefixes, everyone), "prefix-nodes")
    family = stored(_with_parents(nodes), "prefix-families")
    children = family.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(family.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix-children")
    own = counted.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    totals = subtree_totals(own, ["n_leaves", "saved_chars"])
    result = counted.join(totals, "node").join(_ends(prefixes, everyone), ["depth", "key_a", "key_b"], "left")
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per turn, with the keys of the sequence up to it (key_*) and up to the turn before (parent_*)."""
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    hashes = F.xxhash64(F.lit("a"), role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b")
    small = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), *hashes, F.length(text).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = small.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    keyed = placed.withColumns({f"key_{c}": F.bit_xor(c).over(so_far) for c in "ab"})
    last = F.lead("depth").over(in_order).isNull().alias("last")
    return keyed.select("conv_id", "depth", "key_a", "key_b", *[F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in "ab"], "chars", last)


def _nodes(prefixes: DataFrame, everyone: DataFrame) -> DataFrame:
    shared = prefixes.groupBy("depth", "key_a", "key_b", "parent_a", "parent_b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"))
    zero = lambda name: F.lit(0).cast("long").alias(name)
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(zero("depth"), zero("key_a"), zero("key_b"), zero("parent_a"), zero("parent_b"), "conv_id", "n_convs", zero("chars"))
    return shared.union(root).withColumn("node", F.monotonically_increasing_id())


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with `parent` and `parent_conv_id`.

    Both sides come straight from stored tables, so adaptive execution can
    split a parent with very many children over several tasks.
    """
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"))
    return nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")


def _ends(prefixes: DataFrame, everyone: DataFrame) -> DataFrame:
    """Digests of the ids of the conversations that end at each node."""
    ended = prefixes.where("last").select("conv_id", "depth", "key_a", "key_b")
    turnless = everyone.exceptAll(ended.select("conv_id")).select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "key_a", "key_b")])
    key = F.struct("depth", "key_a", "key_b").alias("key")
    rows = ended.union(turnless).select(key, "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return joined_sha256(rows.select("key", F.col("conv_id").cast("string").alias("text")), ",").select("key.*", "sha256")
