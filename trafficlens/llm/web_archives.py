"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package is a ZIP file with two stored (uncompressed) members: the records,
each a gzip member of its own, and an index with every record's place. The
reader takes the ZIP's directory (ZIP64 included) from the end of the file,
finds the members, and reads ranges of records straight from the package. It
also reads packages that other software wrote; a member that the ZIP file
itself compresses has to be read from its start, by one task.
Packages may lie in any store that pyarrow opens by URI and all executors see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

#: Payloads of at least this many bytes are stored once; later records point to the first.
MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
TASKS_PER_PACKAGE = 2
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PAGE_URN = "urn:x-page:"


def write_packages(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES, captured: datetime | None = None) -> DataFrame:
    """Write a record per page into new packages under `folder`; rows (path, records) name the finished ones.

    Of equal payloads of at least `min_revisit_bytes`, the page with the largest
    id keeps the payload and the others are revisits of it; rows that share
    that id all keep theirs. A null payload is empty; an empty table gives no
    packages. `captured` dates the records, by default with the current time.
    Rows are computed once and only the packages they name count, so a task
    that runs twice adds nothing.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha1("html"))
    large = own.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Stored first, so that Spark can send these few digests to the pages, or split the copies of one page.
    large = stored(large, "repeated-payloads")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("kept")), F.col("kept"))
    rows = own.join(large, "digest", "left").select("page_id", "url", F.col("html").cast("binary").alias("payload"), "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, records in _packages(batches, folder, date):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return rows.mapInArrow(write, "path string, records long")


def _packages(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[tuple[str, int]]:
    """Pack rows into files of about PACKAGE_BYTES."""
    rows = (dict(zip(batch.schema.names, values)) for batch in batches for values in zip(*(column for column in batch.columns)))
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    row = next(rows, None)
    while row is not None:
        name, index, at = f"pages-{uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while row is not None and at < PACKAGE_BYTES:
                    record = gzip.compress(make_record(date=date, **{k: v.as_py() for k, v in row.items()}), compresslevel=4, mtime=0)
                    member.write(record)
                    index.append((at, len(record)))
                    at += len(record)
                    row = next(rows, None)
            with package.open(INDEX, "w", force_zip64=True) as member:
                for offset, length in index:
                    member.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        yield f"{folder}/{name}", len(index)


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that keeps only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: its name, where its bytes lie, and whether the ZIP file compresses them."""

    name: str
    start: int
    length: int
    deflated: bool = False


def zip_members(file, size: int) -> list[Member]:
    """The members of a ZIP file by its central directory; `file` can seek and read."""

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 22 - 65_535)
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        # The ZIP64 locator stands right before and says where the full record lies.
        locator = read(tail_start + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        count, length, start = struct.unpack_from("<QQQ", read(struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, at, members = read(start, length), 0, []
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        packed, full, local = _zip64_values(directory[at + 46 + n_name : at + 46 + n_name + n_extra], packed, full, local)
        at += 46 + n_name + n_extra + n_comment
        if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            if name.endswith((".warc", ".warc.gz")):
                raise ValueError(f"{name} is compressed by method {method}, which can't be read")
            continue
        own_name, own_extra = struct.unpack_from("<HH", read(local, 30), 26)
        members.append(Member(name, local + 30 + own_name + own_extra, packed, method == zipfile.ZIP_DEFLATED))
    return members


def _zip64_values(extra: bytes, packed: int, full: int, local: int) -> tuple[int, int, int]:
    """Replace values that didn't fit 32 bits by those in the ZIP64 extra field, which lists only these."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            full, packed, local = (next(wide, v) if v == 0xFFFFFFFF else v for v in (full, packed, local))
        at += 4 + length
    return packed, full, local


def record_ranges(file, size: int) -> Iterator[tuple[int, int, str]]:
    """(start, length, form) of runs of whole records, about RANGE_BYTES each where the package has an index.

    form names what to undo, outermost first: `deflate`, `gzip`, both or nothing.
    """
    members = zip_members(file, size)
    places = _indexed_places(file, members)
    for member in members:
        if member.name.endswith((".warc", ".warc.gz")):
            form = " ".join(["deflate"] * member.deflated + ["gzip"] * member.name.endswith(".gz"))
            start = 0
            for place in [] if member.deflated else sorted(places.get(member.name.rsplit("/", 1)[-1], [])):
                if place - start >= RANGE_BYTES and place < member.length:
                    yield member.start + start, place - start, form
                    start = place
            if member.length > start:
                yield member.start + start, member.length - start, form


def _indexed_places(file, members: list[Member]) -> dict[str, list[int]]:
    """Offsets of records in each archive member, from the package's indexes: lines that end in a JSON object."""
    places: dict[str, list[int]] = {}
    for member in members:
        if member.name.startswith("indexes/"):
            form = " ".join(["deflate"] * member.deflated + ["gzip"] * member.name.endswith(".gz"))
            for line in _opened(file, member.start, member.length, form):
                about = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
                if "offset" in about:
                    places.setdefault(about.get("filename", RECORDS).rsplit("/", 1)[-1], []).append(int(about["offset"]))
    return places


class _Range(io.RawIOBase):
    """A stretch of a file as a file of its own, read as needed."""

    def __init__(self, file, start: int, length: int):
        self.file, self.left = file, length
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


class _Inflated(io.RawIOBase):
    """The content of a stream that a ZIP file compressed."""

    def __init__(self, packed):
        self.packed, self.inflater = packed, zlib.decompressobj(-15)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = more = b""
        while not data and not self.inflater.eof:
            more = self.inflater.unconsumed_tail or self.packed.read(1 << 16)
            data = self.inflater.decompress(more, len(buffer))
            if not more and not data:
                raise EOFError("the ZIP file ends inside a compressed member")
        buffer[: len(data)] = data
        return len(data)


def _opened(file, start: int, length: int, form: str) -> io.BufferedIOBase:
    stream = io.BufferedReader(_Range(file, start, length), 1 << 20)
    if "deflate" in form:
        stream = io.BufferedReader(_Inflated(stream), 1 << 20)
    return gzip.GzipFile(fileobj=stream) if "gzip" in form else stream


def read_records(file, start: int, length: int, form: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each WARC record in a stretch of a package; field names in lower case."""
    stream = _opened(file, start, length, form)
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, stream.read(int(fields["content-length"]))


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """One row per record of the packages named in column `path`.

    Columns: page_id, url, payload (null for revisits), payload_bytes and
    payload_digest (hex SHA-1) of the full payload, record_type, refers_to, and
    record_id as written. Ids that other software gave have no page_id, and a
    revisit that states no size or SHA-1 has null there.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                found = list(record_ranges(file, file.size()))
            yield pa.RecordBatch.from_pydict({"path": [path] * len(found), "start": [f[0] for f in found], "length": [f[1] for f in found], "form": [f[2] for f in found]}, schema=pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("form", pa.string())]))

    ranges = packages.select("path").mapInArrow(locate, "path string, start long, length long, form string")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(place["path"])
                with store.open_input_file(name) as file:
                    rows = [_page_row(*r) for r in read_records(file, place["start"], place["length"], place["form"])]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A row of a few bytes stands for megabytes of records, so the number of tasks is set here: Spark would merge such rows.
    tasks = max(spark.sparkContext.defaultParallelism, TASKS_PER_PACKAGE * packages.count())
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string")


def _page_row(fields: dict[str, str], block: bytes) -> dict:
    def page(name: str) -> int | None:
        own = fields.get(name, "").strip("<>").removeprefix(PAGE_URN)
        return int(own) if own.removeprefix("-").isdecimal() else None

    head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    row = {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"), "record_id": fields.get("warc-record-id")}
    if fields["warc-type"] != "revisit":
        return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    stated = next((int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), None)
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    is_sha1 = kind.lower() == "sha1" and len(digest) == 32
    return row | {"payload": None, "payload_bytes": stated, "payload_digest": base64.b32decode(digest).hex() if is_sha1 else None}
