"""Token counts per document for a byte-level BPE vocabulary, without encoding whole texts.

BPE never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have pieces. Each distinct pre-token of the corpus is counted once.
Frequent ones, a bounded dictionary, go to every executor; the rare rest is
joined to the documents' pre-token frequencies.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

#: How byte-level BPE cuts text before merging: letters, digits, English endings, other signs, white space.
PRE_TOKEN = r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
MAX_FREQUENT = 400_000
#: Distinct pre-tokens that a task holds before it hands their counts on.
HELD = 500_000


class PreTokenizer:
    """Cuts texts as the vocabulary's library does; added tokens in a text are one token each."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        cut = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in or depend on their surroundings are not supported")
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.cut = regex.compile(PRE_TOKEN)

    def pre_tokens(self, text: str) -> tuple[int, list[str]]:
        """Number of added tokens in the text, and all its pre-tokens in order."""
        parts = self.added.split(text) if self.added else [text]
        found = self.cut.findall(parts[0])
        for part in parts[1:]:
            found += self.cut.findall(part)
        return len(parts) - 1, found


def count_tokens(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens; null texts count as empty.

    `tokenizer_file` is a tokenizer's JSON file. Counts equal the library's for
    the whole text without begin and end tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pieces = stored(_distinct_pre_tokens(texts, vocabulary).withColumn("pieces", _piece_count("pre_token", vocabulary)), "pre-token-pieces")
    least = _frequent_from(pieces, max_frequent)
    frequent = pieces.where(F.col("times") >= least).select("pre_token", "pieces").toArrow()

    # Equal rows meet under one key and are told apart by their number only.
    key = ["doc_id", "n_bytes", "text_hash"]
    keyed = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, text_hash long, known long, pre_token string, times long"
    parts = keyed.mapInArrow(_known_and_rare(frequent, vocabulary), schema)
    parts = stored(parts, "token-parts")
    rare = parts.where("pre_token IS NOT NULL").join(pieces.where(F.col("times") < least).select("pre_token", "pieces"), "pre_token")
    rare = rare.select(*key, (F.col("times") * F.col("pieces")).alias("known"), F.lit(0).alias("copies"))
    whole = parts.where("pre_token IS NULL").select(*key, "known", F.lit(1).alias("copies"))
    summed = whole.union(rare).groupBy(*key).agg(F.sum("known").alias("known"), F.sum("copies").alias("copies"))
    each = summed.select("doc_id", "n_bytes", F.expr("known DIV copies").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("doc_id", "n_bytes", "n_tokens")


def _distinct_pre_tokens(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (pre_token, times) over the whole corpus."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, held = PreTokenizer(vocabulary), Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(cutter.pre_tokens(text.as_py())[1])
                if len(held) > HELD:
                    yield from _as_batches(held)
                    held = Counter()
        yield from _as_batches(held)

    return texts.select("text").mapInArrow(found, "pre_token string, times long").groupBy("pre_token").agg(F.sum("times").alias("times"))


def _as_batches(held: Counter, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    table = pa.table({"pre_token": pa.array(held.keys(), pa.string()), "times": pa.array(held.values(), pa.int64())})
    yield from table.to_batches(max_chunksize=rows)


def _piece_count(pre_token: str, vocabulary: str) -> Column:
    @F.arrow_udf("int")
    def pieces(tokens: pa.Array) -> pa.Array:
        return pa.array(_piece_counts(tokens.to_pylist(), vocabulary), pa.int32())

    return pieces(pre_token)


_LOADED: dict[int, object] = {}


def _piece_counts(pre_tokens: Iterable[str], vocabulary: str) -> list[int]:
    """Number of pieces of each pre-token; the library loads once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = Tokenizer.from_str(vocabulary)
    return [len(e) for e in _LOADED[key].encode_batch_fast(list(pre_tokens), add_special_tokens=False)]


def _frequent_from(pieces: DataFrame, max_frequent: int) -> int:
    """Smallest power of two such that at most `max_frequent` pre-tokens occur that often."""
    sizes = pieces.groupBy(F.floor(F.log2("times")).alias("power")).count().collect()
    total, least = 0, 1 << 62
    for power, n in sorted(((r["power"], r["count"]) for r in sizes), reverse=True):
        total += n
        if total > max_frequent:
            break
        least = 1 << power
    return least


def _known_and_rare(frequent: pa.Table, vocabulary: str):
    """For each text one row with the tokens known from the dictionary, and one for each rare pre-token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokenizer(vocabulary)
        pieces = dict(zip(frequent["pre_token"].to_pylist(), frequent["pieces"].to_pylist()))
        for batch in batches:
            rows, known, rare, times = [], [], [], []
            for row, text in enumerate(batch.column(3)):
                n_added, found = cutter.pre_tokens(text.as_py())
                each = [*map(pieces.get, found)]
                if None in each:
                    for token, n in Counter(t for t, known_pieces in zip(found, each) if known_pieces is None).items():
                        rows.append(row), known.append(None), rare.append(token), times.append(n)
                rows.append(row), known.append(n_added + sum(filter(None, each))), rare.append(None), times.append(None)
            at = pa.array(rows, pa.int64())
            columns = [batch.column(k).take(at) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(known, pa.int64()), pa.array(rare, pa.string()), pa.array(times, pa.int64())], ["doc_id", "n_bytes", "text_hash", "known", "pre_token", "times"])

    return count
