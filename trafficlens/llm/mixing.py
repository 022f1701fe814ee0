"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source gets a number of slots in proportion to its target. All slots lie
on a line, source after source, and van der Corput order (bits of the position
reversed) visits the line evenly, so at every point of the schedule each
source has had its share. A source's slots, ranked in schedule order, take the
equal-token blocks of its shuffled documents in turn, and begin again when all
were taken.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BLOCK_WORDS = 512
MIN_BLOCKS = 256
#: Rows that one task ranks or sums at a time.
ROWS_PER_BUCKET = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words of the whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to rows (source, source_size): each source's share of all words.

    Sources weigh `weights` in turn, by code point, null last. A target stops at
    `max_repeats` times the source's size, and the excess goes to the others by
    weight until none is above.
    """
    place = _running(sizes.withColumn("one", F.lit(1)), [], [F.col("source").isNull(), F.col("source")], "one", bucket=None)
    weighted = stored(place.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))).withColumn("cap", (F.col("source_size") * max_repeats).cast("double")), "source-weights")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # the level only rises, and each round caps at least one more source
        full = F.col("cap") <= F.col("weight") * level
        got = weighted.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if got[2] == capped or not got[1]:
            break
        capped, level = got[2], (total - (got[0] or 0)) / got[1]
    return weighted.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _running(rows: DataFrame, group: list[str], order: list[Column], value: str, bucket: Column | None) -> DataFrame:
    """Add `before`: the sum of `value` over the rows of the group that come earlier in order.

    With `bucket`, a number that rises with the order, each (group, bucket) is
    summed by itself and shifted by the sums of the buckets before it, so a
    group of any size is spread over many tasks.
    """
    within = Window.partitionBy(*group, *(["bucket"] if bucket is not None else [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if bucket is None:
        return rows.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)).cast("long"))
    rows = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*group, "bucket").agg(F.sum(value).alias("sum")).select(*group, "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("shift"))
    summed = rows.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(shifts, [*group, "bucket"]).withColumn("before", (F.col("before") + F.col("shift")).cast("long")).drop("bucket", "shift")


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, min_blocks: int = MIN_BLOCKS) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, taken), one per document.

    `taken` counts the words that the mix takes of the document, repeats
    included: at most `max_repeats` times its size. Each source's taken words
    meet its target to half a block. The result depends on the rows alone.
    Null texts have size 0 and nothing taken; null sources form one source.
    """
    docs, sources, taken, _ = _plan(docs, id_col, text_col, source_col, weights, max_repeats, block_words, min_blocks)
    words = taken.groupBy("source_key", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    out = docs.join(words, ["source_key", "start"], "left").join(sources.select("source_key", "source_size", "target"), "source_key")
    return out.select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixing_schedule(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, min_blocks: int = MIN_BLOCKS) -> DataFrame:
    """The mix itself: rows (position, source, doc_id, first_word, words), to be read in order of position.

    Each row is a run of words of one document, from `first_word` (0-based) on.
    """
    docs, _, pieces, slots = _plan(docs, id_col, text_col, source_col, weights, max_repeats, block_words, min_blocks)
    runs = pieces.drop("times").join(slots, ["source_key", "block"]).join(docs.where("size > 0"), ["source_key", "start"])
    return runs.select("position", "source", "doc_id", "first_word", "words")


def _plan(docs, id_col, text_col, source_col, weights, max_repeats, block_words, min_blocks):
    """Documents laid out per source, sources with targets, document pieces with how often their block is taken, and slots."""
    key = F.xxhash64("source")
    shuffled = F.xxhash64("doc_id", "text_hash")
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), F.xxhash64(text_col).alias("text_hash"))
    sized = stored(sized.select("doc_id", "source", "size", key.alias("source_key"), shuffled.alias("order")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    n_docs = sized.count()
    # Hash order is uniform, so its leading bits cut a source into buckets of like size.
    buckets = max(1, n_docs // ROWS_PER_BUCKET)
    by_order = (F.floor(F.col("order") / (2.0**64 / buckets))).cast("long")
    laid = stored(_running(sized, ["source_key"], [F.col("order"), F.col("size"), F.col("doc_id")], "size", by_order).withColumnRenamed("before", "start"), "document-layout")

    targets = source_targets(totals, weights, max_repeats).withColumn("source_key", key)
    n_blocks = F.least("source_size", F.greatest(F.lit(min_blocks), F.ceil(F.col("source_size") / block_words)))
    counted = targets.withColumn("blocks", n_blocks).withColumn("slots", F.when(F.col("source_size") > 0, F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), F.col("blocks") * max_repeats)).otherwise(0))
    sources = stored(_running(counted, [], [F.col("source").isNull(), F.col("source")], "slots", None).withColumnRenamed("before", "first_slot"), "source-slots")
    slots = _ranked_slots(sources)

    times = slots.groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times"))
    # Block b holds the words from floor(b * source_size / blocks) up to where the next one begins.
    block_start = lambda block: F.expr(f"CAST({block} AS decimal(20,0)) * source_size DIV blocks")
    block_of = lambda word: F.expr(f"(CAST({word} AS decimal(20,0)) * blocks - 1) DIV source_size")
    spans = laid.where("size > 0").select("source_key", "start", "size").join(sources.select("source_key", "source_size", "blocks"), "source_key")
    pieces = spans.withColumn("block", F.explode(F.sequence(block_of("start + 1"), block_of("start + size"))))
    low, high = F.greatest("start", block_start("block")), F.least(F.col("start") + F.col("size"), block_start("block + 1"))
    pieces = pieces.select("source_key", "start", "block", (low - F.col("start")).alias("first_word"), (high - low).alias("words"))
    return laid, sources, pieces.join(times, ["source_key", "block"]), slots


def _ranked_slots(sources: DataFrame) -> DataFrame:
    """Rows (source_key, position, block): every slot with its place in the schedule and the block it takes."""
    n_slots = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, ceil(log2(n_slots + 1)))
    in_runs = sources.where("slots > 0").select("source_key", "first_slot", "slots", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / ROWS_PER_BUCKET))).alias("run"))
    low = F.col("run") * ROWS_PER_BUCKET
    slot = F.explode(F.sequence(low, F.least(low + ROWS_PER_BUCKET, F.col("slots")) - 1)).alias("slot")
    spread = in_runs.repartition("source_key", "run").select("source_key", "blocks", "first_slot", slot)
    point = F.conv(F.reverse(F.lpad(F.bin(F.col("first_slot") + F.col("slot")), bits, "0")), 2, 10).cast("long")
    placed = spread.select("source_key", "blocks", point.alias("position"), F.lit(1).alias("one"))
    per_bucket = F.floor(F.col("position") / max(1, (1 << bits) * ROWS_PER_BUCKET // max(n_slots, 1)))
    ranked = _running(placed, ["source_key"], [F.col("position")], "one", per_bucket.cast("long"))
    return ranked.select("source_key", "position", (F.col("before") % F.col("blocks")).alias("block"))
