"""SHA-256 digests of long texts that stand in many rows, computed as the rows stream by."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, separator: str) -> DataFrame:
    """One row (key, sha256) per key of `rows` (columns key, text): the digest of its texts, joined.

    Rows of one key must lie in one partition, together and in the order to
    join them in. Only one batch of rows is in memory at a time, so a key may
    have any number of rows. Null texts count as empty; no rows give no keys.
    """
    key_type = rows.schema["key"].dataType
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, texts, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            at = 0
            for key, run in groupby(keys):
                size = sum(1 for _ in run)
                piece = separator.join(t or "" for t in texts[at : at + size]).encode("utf-8", "replace")
                at += size
                if running is not None and key == current:
                    running.update(between + piece)
                    continue
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = key, hashlib.sha256(piece)
            yield _batch(done, batch.schema.field(0).type)
        if running is not None:
            yield _batch([(current, running.hexdigest())], None)

    def _batch(done: list[tuple], kind: pa.DataType | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["key", "sha256"])

    return rows.select("key", "text").mapInArrow(digest, f"key {key_type.simpleString()}, sha256 string")
