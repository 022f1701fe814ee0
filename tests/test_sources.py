"""Sources and sinks: round trips through CSV exports and SQLite files, with odd rows."""

from __future__ import annotations

import os
import sqlite3

from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.operators.normalize import empty_to_null
from trafficlens.plans import load_jobs
from trafficlens.schema import LOADER_COLUMNS, LOADER_NAMES
from trafficlens.sources import csv_exports
from trafficlens.sources.sqlite import read_sqlite_logs


def _multiset_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_round_trip_keeps_every_row(spark, odd):
    back = load_jobs.exported_and_reloaded(spark, odd)
    assert _multiset_equal(back, empty_to_null(tables.traffic_logs(spark, odd)))


def test_parser_binds_by_header_and_rejects_unknown_columns(spark):
    # Made-up export files: reordered and missing columns, quoting, CRLF, junk integers.
    good = (
        'srcname,app,duration,date,time,policyname\r\n'
        'host-1,"Face, book",12.0,2026-03-02,10:00:00,"He said ""hi""\nthen left"\r\n'
        ',Łódź app ,abc,2026-03-02,,\r\n'
        'host-3,x,1e3,,10:00:01,p\r\n'
    )
    bad = "date,time,vd\n2026-03-02,10:00:00,root\n"
    files = spark.createDataFrame([("a.csv", good), ("b.csv", bad), ("c.csv", "")], "file_name string, content string")
    rows, rejected = csv_exports.parse_exports(files)
    got = sorted(((r.srcname, r.app, r.duration, r.date, r.time, r.policyname, r.sentbyte) for r in rows.collect()), key=repr)
    assert got == sorted([
        ("host-1", "Face, book", 12, "2026-03-02", "10:00:00", 'He said "hi"\nthen left', None),
        (None, "Łódź app ", None, "2026-03-02", None, None, None),
        ("host-3", "x", None, None, "10:00:01", "p", None),
    ], key=repr)
    assert {(r.source_file, r.reason) for r in rejected.collect()} == {("b.csv", "unknown columns: vd"), ("c.csv", "empty file")}


def test_load_appends_to_day_partitions_and_reruns_append_again(spark, sf0001, scratch_dir):
    files = tables.read_table(spark, sf0001, "log_files")
    table = os.path.join(scratch_dir, "logs")
    csv_exports.load_csv_exports(files, table)
    first = spark.read.parquet(table).count()
    csv_exports.load_csv_exports(files, table)
    assert spark.read.parquet(table).count() == 2 * first
    assert "log_date" in spark.read.parquet(table).columns
    rows, _ = csv_exports.parse_exports(files)
    assert first == rows.count()


def test_log_folder_takes_only_log_csv_names(spark):
    names = ["logi_1.csv", "LOGI_2.csv", "x_logi.csv.bak", "logi_3.txt", "eksport.csv", "aLoGi.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    taken = [r.file_name for r in df.where(csv_exports.name_matches_log_files(F.col("file_name"))).collect()]
    assert sorted(taken) == ["LOGI_2.csv", "aLoGi.csv", "logi_1.csv"]


def test_read_folder_of_export_files(spark, scratch_dir):
    # Made-up export files written to a folder, then read as whole files.
    for name, text in [("logi_a.csv", "app,duration\nFacebook,5\n"), ("logi_b.csv", "duration,app\r\n7,YouTube\r\n")]:
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows, _ = csv_exports.read_logs_csv(spark, scratch_dir, glob="*.csv")
    assert sorted((r.app, r.duration, r.source_file) for r in rows.collect()) == [
        ("Facebook", 5, "logi_a.csv"), ("YouTube", 7, "logi_b.csv")
    ]


def test_inferred_types(spark, scratch_dir):
    files = spark.createDataFrame([("a.csv", "n,x,s\n1,1.5,a\n2.0,2,b\n,3,\n")], "file_name string, content string")
    out = csv_exports.replace_logs_inferred(files, os.path.join(scratch_dir, "t"))
    assert dict(out.dtypes) == {"n": "bigint", "x": "double", "s": "string", "source_file": "string"}


def test_sqlite_reader_reads_every_file_once(spark, scratch_dir):
    # Made-up SQLite log files, with integer columns holding text and reals.
    ddl = ", ".join(f'"{n}" {"INTEGER" if k == "bigint" else "TEXT"}' for n, k in LOADER_COLUMNS)
    base = {n: None for n in LOADER_NAMES}
    rows = [dict(base, app="Facebook", duration=12), dict(base, app="Facebook", duration=12),
            dict(base, app="x", duration="12.0"), dict(base, app="y", duration="abc"), dict(base, app="z", duration=3.5)]
    for i in range(3):
        con = sqlite3.connect(os.path.join(scratch_dir, f"part{i}.sqlite"))
        con.execute(f"CREATE TABLE logs ({ddl})")
        con.executemany(f"INSERT INTO logs VALUES ({','.join('?' * len(LOADER_NAMES))})", [tuple(r[n] for n in LOADER_NAMES) for r in rows])
        con.commit()
        con.close()
    df = read_sqlite_logs(spark, scratch_dir, rows_per_split=2)
    got = sorted(((r.app, r.duration) for r in df.collect()), key=repr)
    assert got == sorted([("Facebook", 12), ("Facebook", 12), ("x", 12), ("y", None), ("z", None)] * 3, key=repr)
    assert df.rdd.getNumPartitions() == 9


def test_read_log_directory_applies_the_name_rule(spark, scratch_dir):
    # Made-up export files with names the rule takes and names it skips.
    names = {"logi_a.csv": "app\nA\n", "LOGI_b.csv": "app\nB\n", "logi_c.csv.bak": "app\nC\n", "eksport.csv": "app\nD\n"}
    for name, text in names.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows, _ = csv_exports.read_log_directory(spark, scratch_dir)
    assert sorted(r.app for r in rows.collect()) == ["A", "B"]


def test_replace_logs_makes_a_new_current_version(spark, scratch_dir, sf0001):
    from trafficlens.sources.versions import latest_version

    files = tables.read_table(spark, sf0001, "log_files")
    rows, _ = csv_exports.parse_exports(files)
    path = os.path.join(scratch_dir, "t")
    first = csv_exports.replace_logs(rows, path)
    second = csv_exports.replace_logs(rows.limit(5), path)
    assert first != second and os.path.isdir(first)
    assert latest_version(spark, path).count() == 5


def test_canonical_table_prunes_days(spark, sf0001, scratch_dir):
    from trafficlens.operators.filters import filter_recent

    logs = tables.canonical_traffic(spark, sf0001)
    path = os.path.join(scratch_dir, "canon")
    logs.write.partitionBy("log_date").parquet(path)
    stored = tables.canonical_table(spark, path)
    assert stored.columns == logs.columns
    recent = filter_recent(stored)
    assert "PartitionFilters: [isnotnull(log_date" in recent._jdf.queryExecution().executedPlan().toString()
    assert recent.exceptAll(filter_recent(logs)).count() == 0


def test_generated_rows_survive_export_and_reload(spark, scratch_dir):
    """Made-up rows full of separators, quotes, line breaks, spaces and Polish letters."""
    import random

    from trafficlens.schema import LOADER_SCHEMA

    rnd = random.Random(20260302)
    alphabet = list('abcXYZ019 ,"\'\r\nąęłńóśźżĄĘŁŃÓŚŹŻ\t;|') + ["", " "]

    def text():
        if rnd.random() < 0.15:
            return None
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) or None

    def number():
        return None if rnd.random() < 0.15 else rnd.randint(-(2**40), 2**40)

    rows = [
        tuple(number() if f.dataType.simpleString() == "bigint" else text() for f in LOADER_SCHEMA.fields)
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, LOADER_SCHEMA)
    out = os.path.join(scratch_dir, "export")
    csv_exports.export_logs_csv(df, out, max_records_per_file=40)
    back, rejected = csv_exports.read_logs_csv(spark, out, glob="*.csv")
    assert rejected.count() == 0
    assert _multiset_equal(back.select(*LOADER_NAMES), empty_to_null(df))


def test_read_logs_csv_takes_files_and_globs(spark, scratch_dir):
    # Made-up export files in two layouts.
    a, b = os.path.join(scratch_dir, "one.csv"), os.path.join(scratch_dir, "two.csv")
    with open(a, "w", encoding="utf-8") as f:
        f.write("app,duration\nFacebook,5\n")
    with open(b, "w", encoding="utf-8") as f:
        f.write("duration,app,srcname\n7,YouTube,host\n")
    rows, rejected = csv_exports.read_logs_csv(spark, [a, os.path.join(scratch_dir, "t*.csv")])
    assert sorted((r.app, r.duration, r.srcname) for r in rows.collect()) == [("Facebook", 5, None), ("YouTube", 7, "host")]
    assert rejected.count() == 0
