"""Finding benchmark items inside long documents.

Containment is the share of an item's distinct word shingles that the document
has. Items are put in partitions by size. Each partition has its own MinHash
sketch length: the smallest hashes of an item, so many that a document with
the asked containment must hold one of them. Any hit makes a candidate, and
the exact share of shingles decides. A short item in a very long document is
thus as sure a find as in a short one.

Words are lower-cased runs of ASCII letters and digits and of all characters
beyond ASCII, so white space, line breaks and punctuation don't hide a passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Documents are dropped only for items of at least this many words: shorter ones, such as "Yes", are everyday phrases.
MIN_ITEM_WORDS = 8
#: Items sent to the executors at once; more items are searched in further passes.
ITEMS_PER_PASS = 50_000
TO_SPACE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PRIME = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(TO_SPACE).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """64-bit hash of the `size` words from each position on; equal within one process only."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    raw = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    n = len(words) - size + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        hashes = (hashes ^ raw[k : n + k]) * PRIME
        hashes ^= hashes >> np.uint64(29)
    return hashes


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[k:] for k in range(size))))


@dataclass
class SizePartition:
    """Items of one shingle length and size class: sketch hash -> positions of the items that have it."""

    shingle_words: int
    fewest: int
    sketch: dict[int, list[int]]
    hashes: np.ndarray


def sketch_items(items: list[tuple[int, str | None]], shingle_words: int, min_containment: float) -> tuple[list[SizePartition], list[set]]:
    """The size partitions over the items, and each item's exact shingles.

    An item with fewer words than a shingle is one shingle of its own length.
    """
    exact, parts = [], defaultdict(lambda: defaultdict(list))
    for k, (_, text) in enumerate(items):
        words = words_of(text)
        size = min(shingle_words, len(words))
        exact.append(shingles(words, size) if words else set())
        if words:
            hashes = np.unique(shingle_hashes(words, size))
            largest = (1 << len(hashes).bit_length()) - 1
            # A document may lack `largest - ceil(...)` of the shingles, so one more is never missed whole.
            length = largest - ceil(min_containment * largest - 1e-9) + 1
            for h in hashes[:length].tolist():
                parts[size, (largest + 1) // 2][h].append(k)
    return [SizePartition(size, fewest, dict(sketch), np.sort(np.fromiter(sketch, dtype=np.uint64))) for (size, fewest), sketch in sorted(parts.items())], exact


def search_text(text: str | None, parts: list[SizePartition], exact: list[set], min_containment: float) -> Iterator[tuple[int, float]]:
    """(position of the item, containment) for each item that the whole text contains."""
    words = words_of(text)
    hashed = {size: shingle_hashes(words, size) for size in {p.shingle_words for p in parts}}
    found: set[int] = set()
    for part in parts:
        own = hashed[part.shingle_words]
        if len(own) >= min_containment * part.fewest:
            at = np.minimum(np.searchsorted(part.hashes, own), len(part.hashes) - 1)
            for h in set(own[part.hashes[at] == own].tolist()):
                found.update(part.sketch[h])
    have: dict[int, set] = {}
    for k in sorted(found):
        size = len(next(iter(exact[k])))
        if size not in have:
            have[size] = shingles(words, size)
        share = len(exact[k] & have[size]) / len(exact[k])
        if share >= min_containment - 1e-9:
            yield k, share


def find_contained_items(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Rows (doc_id, row_key, item_id, containment) for each document row and each item it contains.

    `row_key` hashes the id and the text, to find the row again. Null texts and
    texts without words contain nothing and are contained nowhere. Items that
    repeat give a row each.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, row_key long, item_id {items.schema[item_id_col].dataType.simpleString()}, containment double"
    doc_type, item_type = texts.schema["doc_id"].dataType, items.schema[item_id_col].dataType
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _in_blocks(items.select(F.col(item_id_col), F.col(item_text_col)).toLocalIterator(), ITEMS_PER_PASS):
        result = result.union(texts.mapInArrow(_searcher([tuple(r) for r in block], shingle_words, min_containment, doc_type, item_type), schema))
    return result


def _in_blocks(rows: Iterable, size: int) -> Iterator[list]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _searcher(items: list[tuple], shingle_words: int, min_containment: float, doc_type, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    doc_type, item_type = to_arrow_type(doc_type), to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, exact = sketch_items(items, shingle_words, min_containment)
        for batch in batches:
            rows, found, shares = [], [], []
            for row, text in enumerate(batch.column(2)):
                for k, share in search_text(text.as_py(), parts, exact, min_containment):
                    rows.append(row), found.append(items[k][0]), shares.append(share)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at).cast(doc_type), batch.column(1).take(at), pa.array(found, item_type), pa.array(shares, pa.float64())], ["doc_id", "row_key", "item_id", "containment"])

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT, min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """The documents that contain no item of at least `min_item_words` words, unchanged."""
    kept = docs
    for block in _in_blocks(items.select(F.col(item_id_col), F.col(item_text_col)).toLocalIterator(), ITEMS_PER_PASS):
        long_enough = [tuple(r) for r in block if len(words_of(r[1])) >= min_item_words]
        kept = kept.where(~_contains_any(long_enough, shingle_words, min_containment)(F.col(text_col)))
    return kept


def _contains_any(items: list[tuple], shingle_words: int, min_containment: float):
    @F.arrow_udf("boolean")
    def contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts, exact = sketch_items(items, shingle_words, min_containment)
        for texts in batches:
            yield pa.array([any(True for _ in search_text(t.as_py(), parts, exact, min_containment)) for t in texts], pa.bool_())

    return contaminated
