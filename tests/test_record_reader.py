"""Large CSV files: many small blocks give the records that a plain reader finds from start to end."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.sources import csv_exports
from trafficlens.sources.record_reader import read_lines, split_records

# Made-up fields: separators, quotes, line breaks, and one far longer than a block.
FIELDS = ["", "plain", "a,b", 'say "hi"', "two\nlines", 'x\r\n"y",\n,z', '"', "\n", "Łódź ", "long\n" * 200, "long," * 90]


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def plain(text):
    return [tuple(v or None for v in row) for row in csv.reader(io.StringIO(text, newline="")) if row]


@pytest.mark.parametrize("seed,line_end", [(1, "\n"), (2, "\r\n"), (3, "\n")])
def test_blocks_give_the_records_of_a_plain_reader(spark, scratch_dir, small_blocks, seed, line_end):
    rng = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(["one", 'two\nwith "quotes"', "three"])
    for _ in range(60):
        writer.writerow(rng.choices(FIELDS, k=3))
        out.write(rng.choice(["", "", line_end]))
    text = out.getvalue()
    write(scratch_dir, "a b%.csv", text)
    write(scratch_dir, "again.csv", text)
    assert read_lines(spark.read.text(scratch_dir)).select("file", "block").distinct().count() > 20
    headers, records = split_records(spark, scratch_dir)
    fields = lambda column: csv_exports.record_fields(F.col(column)).alias("f")
    header, *expected = plain(text)
    assert [(r.name, tuple(r.f)) for r in headers.select("name", fields("header")).orderBy("name").collect()] == [("a b%.csv", header), ("again.csv", header)]
    assert sorted((tuple(r.f) for r in records.select(fields("record")).collect()), key=repr) == sorted(expected * 2, key=repr)


# Made-up exports with text after a closing quote, and a quote that never closes.
ODD_EXPORTS = {
    "after.csv": 'app,srcname\n"a"b,"c "" d" e\n"","x"\n',
    "open.csv": 'app,srcname\nx,y"z\n"never closed,\n1,2',
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "unknown.csv": "app,vd\n1,2\n",
    "header only.csv": "app",
}


def test_files_in_storage_and_in_a_table_are_read_alike(spark, scratch_dir, small_blocks):
    for name, text in ODD_EXPORTS.items():
        write(scratch_dir, name, text)
    table = spark.createDataFrame(list(ODD_EXPORTS.items()), "file_name string, content string")
    for rows, rejected in (csv_exports.read_logs_csv(spark, scratch_dir), csv_exports.parse_exports(table)):
        assert sorted((r.source_file, r.app, r.srcname) for r in rows.fillna("").collect()) == [
            ("after.csv", "", "x"), ("after.csv", "ab", 'c " d e'), ("open.csv", "never closed,\n1,2", ""), ("open.csv", "x", 'y"z'),
        ]
        assert sorted(tuple(r) for r in rejected.collect()) == [("blank.csv", "empty file"), ("empty.csv", "empty file"), ("unknown.csv", "unknown columns: vd")]
