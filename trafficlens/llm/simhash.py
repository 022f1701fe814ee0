"""Near-duplicates by SimHash fingerprints.

Words run between ASCII white space and A-Z are lower-cased. A fingerprint bit
is set when it is set in over half of the hashes of the text's word shingles,
repeats included. Texts whose fingerprints differ in few bits are linked, and
linked texts form groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Row v holds the eight bits of the byte v, lowest first.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a whole text; fewer words than a shingle make one shingle, no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = (starts + lengths)[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts.tolist(), ends)), dtype="<u8", count=len(ends))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number; null counts as an empty text."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, *, blocks: int | None = None, crowded: int = 256) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints (column `fp`) that differ in at most `max_bits` bits.

    The 64 bits are cut into blocks. Two close fingerprints differ in at most
    `max_bits` of them, so they agree on all others: each fingerprint is filed
    under every choice of agreeing blocks, and only fingerprints filed together
    are compared. Where more than `crowded` are filed together, their members
    are filed again under finer blocks, which leave at most 3 * max_bits bits
    open, so the comparisons stay in proportion to the fingerprints.
    """
    blocks = blocks or 2 * max_bits
    filed = fingerprints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in _masks(blocks, max_bits)])).alias("choice", "kept"))
    together = filed.groupBy("choice", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    filed = stored(filed.join(together, ["choice", "kept"]), "fingerprint-blocks")
    finest = 64 // 3
    small = filed if blocks >= finest else filed.where(F.col("n") <= crowded)
    left, right = small.select("choice", "kept", F.col("fp").alias("a")), small.select("choice", "kept", F.col("fp").alias("b"))
    same_file = (left["choice"] == right["choice"]) & (left["kept"] == right["kept"])
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = left.join(right, same_file & close).select("a", "b").distinct()
    if blocks < finest:
        rest = filed.where(F.col("n") > crowded).select("fp").distinct()
        if not rest.isEmpty():
            pairs = pairs.union(close_pairs(rest, max_bits, blocks=min(finest, blocks * 2), crowded=crowded)).distinct()
    return pairs


def _masks(blocks: int, open_blocks: int) -> list[int]:
    """Signed 64-bit masks that keep all but `open_blocks` of the blocks, one for each choice."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    kept = ((1 << 64) - 1 - sum(chosen) for chosen in combinations(parts, open_blocks))
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, `row_key`, `fp` and `component_id`, the smallest id in its group.

    `row_key` hashes the id and the text, to find the row again. Null texts
    count as empty; all texts without words share fingerprint 0 and one group.
    Null ids come back as null and never name a group that has another id.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), fingerprint(text_col, shingle_words).alias("fp"))
    ids = stored(ids, "fingerprints")
    distinct = stored(ids.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return ids.join(grouped.join(names, "root").select("fp", "component_id", "root"), "fp").select("doc_id", "row_key", "fp", "component_id", "root")


def keep_one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays, unchanged.

    Ties (a repeated id) go to the smallest hash of id and text; of rows equal
    in both, one stays. Null ids come last.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key"))
    rows = found.groupBy("row_key").agg(F.count(F.lit(1)).alias("copies"))
    # Rows to leave out or to thin are few beside those that stay, so only they are joined to the texts.
    special = stored(rows.join(first.withColumn("first", F.lit(True)), "row_key", "left").where("first IS NULL OR copies > 1"), "dropped-duplicates")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row_key"))
    unique = keyed.join(special.select("row_key"), "row_key", "left_anti")
    repeated = keyed.join(special.where("first"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return unique.select("doc.*").union(repeated.select("doc.*"))
