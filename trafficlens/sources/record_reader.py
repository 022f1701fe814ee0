"""Records of CSV files of any size, each file read by many tasks.

Spark's text source cuts a large file into blocks of whole lines, but a quoted
field may hold line breaks, so a block can begin inside a record. Three steps
find the records without moving the text:

1. Every block reports how it ends if it begins outside a quoted field, and
   how it ends if it begins inside one.
2. Running through these answers in file order tells every block how it really
   begins. That is one small row per block.
3. Every block gives the records that begin and end in it. The few that cross
   blocks are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Fields without an open quote: a quote counts only where a field begins.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_CLOSED = re.compile(rf"{_FIELD}(?:,{_FIELD})*+")
_BLOCK = ["file", "block", "length"]


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after the line, given whether one was before it."""
    if '"' not in line:
        return inside
    return _CLOSED.fullmatch('"' + line if inside else line) is None


def read_lines(files: DataFrame) -> DataFrame:
    """Rows (file, block, length, value) of text files: lines in file order within each block, with a CR kept at their end."""
    meta = F.col("_metadata")
    return files.select(meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), meta["file_block_length"].alias("length"), "value")


def split_records(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(headers, records) of CSV files, folders or globs.

    headers: (file, name, header) with each file's first record, null for a
    file without any. records: (file, record) for all others; blank lines are none.
    A quote that never closes takes the rest of its file into one record.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    files = (reader.option("pathGlobFilter", glob) if glob else reader).load(paths)
    lines = read_lines(files)
    # One small row per block of many megabytes comes to the driver and goes to every task.
    found = lines.mapInArrow(_block_ends, "file string, block long, length long, from_outside boolean, from_inside boolean, header string").collect()
    states = _block_states(found)
    known = spark.createDataFrame([s[:5] for s in states], "file string, block long, length long, inside boolean, open_end boolean")
    lines = lines.join(F.broadcast(known), _BLOCK, "left").select(*_BLOCK, "inside", "open_end", "value")
    records = lines.drop("open_end").mapInArrow(_whole_records, "file string, record string")
    if any(inside or open_end for _, _, _, inside, open_end, _ in states):
        crossing = lines.where("inside OR open_end").drop("open_end")
        records = records.union(_joined(crossing.mapInArrow(_pieces, "file string, block long, begins boolean, piece string")))
    first = {s[0]: s[5] for s in states if s[5]}
    # The list of files, unlike their rows, has the empty ones too; it writes local paths with more slashes.
    paths = [path.replace("file:///", "file:/", 1) for path in files.inputFiles()]
    named = [(file, unquote(file.rsplit("/", 1)[-1]), first.get(file)) for file in paths]
    return spark.createDataFrame(named, "file string, name string, header string"), records


def _block_states(found: Iterable) -> list[tuple]:
    """(file, block, length, whether it begins and whether it ends inside a quoted field, header) for each block."""
    states, file, inside = [], None, False
    for r in sorted(found, key=lambda r: (r.file, r.block)):
        if r.file != file:
            file, inside = r.file, False
        after = r.from_inside if inside else r.from_outside
        states.append((r.file, r.block, r.length, inside, after, r.header))
        inside = after
    return states


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """Each block of a task (all columns but the last) with its lines; a block is read to its end before the next."""
    for block, runs in groupby(_runs(batches), key=itemgetter(0)):
        yield block, chain.from_iterable(lines for _, lines in runs)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str]]]:
    for batch in batches:
        *about, value = batch.columns
        codes = [c.dictionary_encode().indices.to_numpy() for c in about[:2]]
        changes = [np.flatnonzero(np.diff(c)) + 1 for c in codes]
        edges = [0, *np.unique(np.concatenate(changes)).tolist(), len(value)]
        for start, end in pairwise(edges):
            if end > start:
                yield tuple(c[start].as_py() for c in about), value[start:end].to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def ends() -> Iterator[tuple]:
        for (file, block, length), lines in _blocks(batches):
            outside, inside, header = False, True, None
            first: list[str] | None = [] if block == 0 else None
            for line in lines:
                outside, inside = ends_inside(line, outside), ends_inside(line, inside)
                if first is not None and (first or line.rstrip("\r")):
                    first.append(line)
                    if not outside:
                        header, first = _record(first), None
            yield file, block, length, outside, inside, _record(first) if first else header

    kinds = [("file", pa.string()), ("block", pa.int64()), ("length", pa.int64()), ("from_outside", pa.bool_()), ("from_inside", pa.bool_()), ("header", pa.string())]
    return _batches(ends(), pa.schema(kinds))


def _record(lines: list[str]) -> str:
    return "\n".join(lines).removesuffix("\r")


def _cut(lines: Iterator[str], inside: bool) -> Iterator[tuple[bool, bool, list[str]]]:
    """(begins here, ends here, lines) for each record or piece of one in a block."""
    begins, own = not inside, []
    for line in lines:
        own.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            yield begins, True, own
            begins, own = True, []
    if own:
        yield begins, False, own


def _without_header(cut: Iterator[tuple], block: int) -> Iterator[tuple]:
    """The records of a block but for blank lines and, in a file's first block, the first record."""
    skip = block == 0
    for begins, ends, own in cut:
        if begins and ends and not _record(own):
            continue
        if skip:
            skip = False
            continue
        yield begins, ends, own


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def whole() -> Iterator[tuple]:
        for (file, block, _, inside), lines in _blocks(batches):
            if inside is None:
                raise RuntimeError(f"{file} was cut into other blocks than a moment ago; read it again")
            for begins, ends, own in _without_header(_cut(lines, inside), block):
                if begins and ends:
                    yield file, _record(own)

    return _batches(whole(), pa.schema([("file", pa.string()), ("record", pa.string())]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple]:
        for (file, block, _, inside), lines in _blocks(batches):
            for begins, ends, own in _without_header(_cut(lines, inside), block):
                if not (begins and ends):
                    yield file, block, begins, "\n".join(own)

    return _batches(pieces(), pa.schema([("file", pa.string()), ("block", pa.int64()), ("begins", pa.bool_()), ("piece", pa.string())]))


def _joined(pieces: DataFrame) -> DataFrame:
    """Records from their pieces: each one that begins opens a record, and the others carry it on."""
    so_far = Window.partitionBy("file").orderBy("block", "begins")
    numbered = pieces.withColumn("number", F.count_if("begins").over(so_far))
    own = F.array_sort(F.collect_list(F.struct("block", "piece")))
    together = numbered.where("number > 0").groupBy("file", "number").agg(F.array_join(F.transform(own, lambda p: p["piece"]), "\n").alias("record"))
    return together.select("file", F.regexp_replace("record", r"\r\z", "").alias("record"))
