"""The daily usage table: neither the order nor the grouping of files matters, nor files sent again."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from trafficlens.sources import csv_exports
from trafficlens.streaming.daily_usage import count_new_files, daily_usage_now, rejected_files, start_daily_usage
from trafficlens.streaming.ingest import arriving_files

# Made-up export files: repeats within and across files, late records, a bad date, an unknown column.
HEADER = "date,time,srcname,app,duration,sentbyte\n"
A, B, C, D = (f"2026-03-0{day},10:00:00,host-{day},{app},{day},100\n" for day, app in ((2, "Facebook"), (3, "DNS"), (4, ""), (2, "DNS")))
FILES = {
    "one.csv": HEADER + A * 3 + B,
    "two.csv": HEADER + A * 2 + C + "2026-02-30,10:00:00,host,x,1,1\n",
    "late.csv": HEADER + D + B + B + D,
    "one again.csv": HEADER + A * 3 + B,
    "other order.csv": "app,time,date,sentbyte,srcname,duration\nFacebook,10:00:00,2026-03-02,100,host-2,2\n",
    "bad.csv": "date,vd\n2026-03-02,root\n",
}
EXPECTED = [(2, "DNS", 2, 4000, 200), (2, "Facebook", 3, 6000, 300), (3, "DNS", 2, 6000, 200), (4, None, 1, 4000, 100)]


def test_any_order_and_grouping_gives_the_same_table(spark, scratch_dir):
    rng = random.Random(2)
    for trial, sizes in enumerate([(6,), (1, 2, 3), (2, 2, 2, 2)]):
        files = rng.sample(list(FILES.items()), 6)
        files += files[:2]  # some arrive in two batches
        table = os.path.join(scratch_dir, str(trial))
        assert daily_usage_now(spark, table) is None
        for size in sizes:
            batch, files = files[:size], files[size:]
            count_new_files(spark.createDataFrame(batch, "file_name string, content string"), table)
        got = [(r.log_date.day, r.app, r.sessions, r.total_duration_ms, r.total_bytes) for r in daily_usage_now(spark, table).collect()]
        assert sorted(got, key=repr) == sorted(EXPECTED, key=repr)
        assert [tuple(r) for r in rejected_files(spark, table).collect()] == [("bad.csv", "unknown columns: vd")]


def test_column_kinds(spark):
    text = "n,X,s,gone\n1,1e3,a,NA\n+2,.5,,\n-3,12.0\n99999999999999999999,nan,1,2,3\n"
    files = [("a.csv", text), ("b.csv", "x,N,only header\n7,8\n"), ("c.csv", ""), ("d.csv", "alone\n")]
    out = csv_exports.column_kinds(spark.createDataFrame(files, "file_name string, content string")).collect()
    # type, then missing, whole, decimal and text values
    assert {r.column_name: tuple(r)[1:] for r in out} == {
        "n": ("double", 0, 4, 1, 0), "x": ("double", 1, 1, 3, 0), "s": ("string", 2, 1, 0, 1), "gone": ("bigint", 3, 1, 0, 0), "only header": (None, 1, 0, 0, 0), "alone": (None, 0, 0, 0, 0),
    }


def test_replaying_files_is_counted_by_hand(spark, sf0001, scratch_dir):
    from trafficlens import tables

    files = tables.read_table(spark, sf0001, "log_files")
    rows, _ = csv_exports.parse_exports(files)
    most = defaultdict(int)
    for record, n in Counter(map(tuple, csv_exports.with_log_date(rows).where("log_date IS NOT NULL").collect())).items():
        own = record[:26] + record[27:]  # without the file's name
        most[own] = max(most[own], n)
    count_new_files(files, scratch_dir)
    count_new_files(files.where("file_name < 'logi_2026-03-15'"), scratch_dir)
    usage = daily_usage_now(spark, scratch_dir).collect()
    sessions = Counter()
    for record, n in most.items():
        sessions[record[26], record[5], record[15]] += n
    assert {(r.log_date, r.srcname, r.app): r.sessions for r in usage} == dict(sessions)


def test_landed_files_are_counted_once_whatever_their_names(spark, scratch_dir):
    landing, table, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "table", "checkpoint"))
    os.mkdir(landing)
    files = list(FILES.items()) + [("logi [1] {a,b}* 50%20 ąę?.csv", HEADER + '2026-03-05,10:00:00,"host\n5",DNS,1,1\n'), ("empty.csv", "")]
    for part in (files[:3], files[3:], []):
        for name, text in part:
            with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
                f.write(text)
        start_daily_usage(spark, landing, table, checkpoint).awaitTermination()
    got = [(r.log_date.day, r.app, r.sessions, r.total_duration_ms, r.total_bytes) for r in daily_usage_now(spark, table).collect()]
    assert sorted(got, key=repr) == sorted([*EXPECTED, (5, "DNS", 1, 1000, 1)], key=repr)
    rejected = {tuple(r) for r in rejected_files(spark, table).collect()}
    # Spark's file streams pass over empty files.
    assert rejected - {("empty.csv", "empty file")} == {("bad.csv", "unknown columns: vd")}


def test_a_stream_gives_file_names_as_they_are(spark, scratch_dir):
    landing, seen = os.path.join(scratch_dir, "landing"), []
    os.mkdir(landing)
    for name in ("logi ąę 1+1 50%20.csv", "plain.csv"):
        with open(os.path.join(landing, name), "w") as f:
            f.write("date\n")
    stream = arriving_files(spark, landing).writeStream.foreachBatch(lambda files, _: seen.extend(r.file_name for r in files.collect()))
    stream.option("checkpointLocation", os.path.join(scratch_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen) == ["logi ąę 1+1 50%20.csv", "plain.csv"]
