"""Reading many SQLite log databases as one table, in parallel.

A Python data source: planning lists the database files and splits each into
rowid ranges; every range is one input partition, read by one task through the
standard-library `sqlite3` module in read-only mode. No file is opened for
writing and no range is read twice. Executors must reach the files (shared
storage); the module itself travels with the job.

Values follow the loader layout: text columns as text; integer columns keep
whole numbers, including text or real values with a zero fraction (`12.0`),
and give NULL for anything else (`abc`).
"""

from __future__ import annotations

import glob
import os
import re
import sqlite3
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from trafficlens.schema import LOADER_COLUMNS, ddl_of

# The data source is rebuilt inside Python workers. Shipping this module by
# value lets workers run it even where the package is not installed; the
# reader below refers only to this module's own names and plain values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOADER_KINDS = dict(LOADER_COLUMNS)
_LOADER_DDL = ddl_of(LOADER_COLUMNS).replace("`", "")

_WHOLE = re.compile(r"[+-]?[0-9]+(\.0+)?")
_EXTENSIONS = (".sqlite", ".sqlite3", ".db")


def _open_read_only(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{os.path.abspath(path)}?mode=ro", uri=True)


def _as_int(v):
    """A whole number that fits 64 bits, also from text; anything else is None."""
    n = _whole(v)
    return n if n is not None and -(1 << 63) <= n < 1 << 63 else None


def _whole(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    text = v.decode("utf-8", "replace") if isinstance(v, bytes) else str(v)
    return int(text.split(".")[0]) if len(text) < 100 and _WHOLE.fullmatch(text) else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    return str(v)


class RowidRange(InputPartition):
    def __init__(self, path: str, low: int, high: int):
        super().__init__((path, low, high))
        self.path, self.low, self.high = path, low, high


def list_database_files(path: str) -> list[str]:
    """Database files under a folder (by extension), or the files a glob or comma list names."""
    paths: list[str] = []
    for part in path.split(","):
        part = part.strip()
        if os.path.isdir(part):
            paths += [p for p in sorted(glob.glob(os.path.join(part, "*"))) if p.endswith(_EXTENSIONS)]
        else:
            paths += sorted(glob.glob(part))
    return sorted(set(paths))


class SQLiteLogReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options.get("table", "logs")
        self.rows_per_split = int(options.get("rows_per_split", "1000000"))
        self.columns = [f.name for f in schema.fields]
        self.kinds = dict(_LOADER_KINDS)

    def partitions(self) -> list[InputPartition]:
        parts: list[InputPartition] = []
        for path in list_database_files(self.path):
            with _open_read_only(path) as con:
                low, high = con.execute(f'SELECT MIN(rowid), MAX(rowid) FROM "{self.table}"').fetchone()
            if low is None:
                continue
            start = low
            while start <= high:
                end = min(start + self.rows_per_split - 1, high)
                parts.append(RowidRange(path, start, end))
                start = end + 1
        return parts

    def read(self, partition: RowidRange) -> Iterator:
        """Rows of one rowid range as Arrow record batches (columnar transfer to the JVM)."""
        import pyarrow as pa

        cols = ", ".join(f'"{c}"' for c in self.columns)
        integer = [self.kinds.get(c) == "bigint" for c in self.columns]
        types = [pa.int64() if i else pa.string() for i in integer]
        con = _open_read_only(partition.path)
        try:
            cur = con.execute(
                f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?', (partition.low, partition.high)
            )
            while True:
                batch = cur.fetchmany(10000)
                if not batch:
                    break
                arrays = [
                    pa.array([(_as_int if i else _as_text)(row[k]) for row in batch], type=t)
                    for k, (i, t) in enumerate(zip(integer, types))
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=self.columns)
        finally:
            con.close()


class SQLiteLogSource(DataSource):
    """`spark.read.format("sqlite_logs").option("path", folder).load()`"""

    @classmethod
    def name(cls) -> str:
        return "sqlite_logs"

    def schema(self) -> str:
        return _LOADER_DDL

    def reader(self, schema) -> DataSourceReader:
        return SQLiteLogReader(self.options, schema)


def read_sqlite_logs(spark: SparkSession, path: str, table: str = "logs", rows_per_split: int = 1_000_000) -> DataFrame:
    """All rows of the `table` of every SQLite database under `path`, in the loader layout."""
    spark.dataSource.register(SQLiteLogSource)
    return (
        spark.read.format("sqlite_logs")
        .option("path", path)
        .option("table", table)
        .option("rows_per_split", str(rows_per_split))
        .load()
    )
