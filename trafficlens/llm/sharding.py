"""Shards of equal row counts by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring, and every row a place on it. A
row goes to the next virtual node clockwise; if that shard is full, it goes on
to the next one that isn't. Shards are full at an equal share of the rows, so
their counts differ by one at most, and when shards are added most rows stay.

The ring is cut into a fixed number of arcs. How many rows of an arc go to
which shard is decided on the small table of arcs; a row then only needs its
rank within its own arc.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

ARCS = 1 << 14
VIRTUAL_NODES = 128


def assign_shards(docs: DataFrame, shards: int = 8, *, id_col: str = "doc_id", text_col: str = "text", arcs: int = ARCS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus one), text_crc32, shard, and slot, its place in the shard from 0.

    The same table gives the same shards in every run. Null texts count as
    empty. Rows with a null or repeated id spread by their text; equal rows are
    interchangeable. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(rows.withColumn("arc", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(arcs))), "shard-rows")
    spans = _spans(rows.groupBy("arc").agg(F.count(F.lit(1)).alias("waiting")), shards, arcs, virtual_nodes)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")) - 1)
    # At most one span per arc and shard, whatever the number of rows.
    placed = ranked.join(spans, "arc").where("rank >= first AND rank < first + taken")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def _spans(waiting: DataFrame, shards: int, arcs: int, virtual_nodes: int) -> DataFrame:
    """Rows (arc, first, taken, shard, first_slot): which ranks of an arc go to which shard.

    Each pass sends all waiting rows to the next shard with room. Shards take
    them in ring order until they are full; a pass that leaves rows waiting
    fills a shard, so there are at most as many passes as shards.
    """
    spark = waiting.sparkSession
    waiting = stored(waiting.withColumn("first", F.lit(0).cast("long")), "shard-arcs")
    n = waiting.agg(F.coalesce(F.sum("waiting"), F.lit(0))).first()[0]
    room = {s: n // shards + (s < n % shards) for s in range(shards)}
    filled = dict.fromkeys(room, 0)
    passes = []
    while n:
        offered = _next_shard(spark, waiting, [s for s in room if room[s] > filled[s]], arcs, virtual_nodes)
        in_shard = lambda sizes: F.element_at(F.create_map(*[F.lit(x).cast("long") for item in sizes.items() for x in item]), F.col("shard").cast("long"))
        before = F.sum("waiting").over(Window.partitionBy("shard").orderBy("arc")) - F.col("waiting") + in_shard(filled)
        taken = F.greatest(F.lit(0), F.least("waiting", in_shard(room) - F.col("first_slot")))
        done = stored(offered.withColumn("first_slot", before).withColumn("taken", taken), "shard-pass")
        passes.append(done.where("taken > 0").select("arc", "first", "taken", "shard", "first_slot"))
        for shard, rows in done.groupBy("shard").agg(F.sum("taken")).collect():
            filled[shard] += rows
            n -= rows
        waiting = done.where("waiting > taken").select("arc", (F.col("waiting") - F.col("taken")).alias("waiting"), (F.col("first") + F.col("taken")).alias("first"))
    empty = waiting.select("arc", "first", F.col("waiting").alias("taken"), F.lit(0).alias("shard"), F.col("first").alias("first_slot")).where("false")
    return reduce(DataFrame.union, passes, empty)


def _next_shard(spark: SparkSession, waiting: DataFrame, with_room: list[int], arcs: int, virtual_nodes: int) -> DataFrame:
    """The arcs with the shard of the next virtual node clockwise, of those with room."""
    nodes = spark.range(virtual_nodes).select(F.explode(F.array(*map(F.lit, with_room))).alias("shard"), "id")
    nodes = nodes.select("shard", F.pmod(F.xxhash64("shard", "id"), F.lit(arcs)).alias("at"))
    # The nodes once more, one turn further on, for arcs behind the last node.
    nodes = nodes.union(nodes.select("shard", F.col("at") + arcs))
    points = waiting.select(F.col("arc").alias("at"), F.lit(None).cast("int").alias("shard"), F.struct("*").alias("own")).unionByName(nodes, allowMissingColumns=True)
    # One window over the ring: arcs and virtual nodes are bounded by their parameters.
    ahead = Window.orderBy(F.col("at").desc(), F.col("own").isNotNull(), F.col("shard").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.select("own", F.last("shard", ignorenulls=True).over(ahead).alias("shard")).where("own IS NOT NULL").select("own.*", "shard")
