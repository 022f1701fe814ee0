"""Rows that must not get lost: old files, partial snapshots, stray quotes, long trend lists. All inputs are made up."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from trafficlens.functions.numbers import loose_bigint
from trafficlens.functions.timestamps import parse_log_timestamp
from trafficlens.operators import responses, usage
from trafficlens.operators.computed_analysis import computed_analyses
from trafficlens.sources.csv_exports import parse_exports
from trafficlens.sources.sqlite import _as_int
from trafficlens.streaming.ingest import run_ingest_once
from trafficlens.streaming.live import latest_snapshot


def test_files_with_old_modification_times_load(spark, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.mkdir(landing)
    for name, age_days in (("new.csv", 0), ("old.csv", 10)):
        with open(f"{landing}/{name}", "w") as file:
            file.write(f"date,time,app\n2026-03-02,10:00:00,{name}\n")
        os.utime(f"{landing}/{name}", (time.time() - age_days * 86_400,) * 2)
        run_ingest_once(spark, landing, f"{scratch_dir}/table", f"{scratch_dir}/state", f"{scratch_dir}/rejected")
    assert sorted(r.app for r in spark.read.parquet(f"{scratch_dir}/table").collect()) == ["new.csv", "old.csv"]


def test_snapshots_come_from_finished_attempts(spark, scratch_dir):
    def write(batch, attempt, rows):
        path = f"{scratch_dir}/batch={batch}/attempt={attempt}"
        spark.createDataFrame(rows, "k string, n long").coalesce(1).write.parquet(path)
        return path

    partial = write(1, "a", [("x", 5)])
    os.remove(f"{partial}/_SUCCESS")
    write(0, "c", [("x", 1), ("z", 9)])
    write(1, "b", [("x", 5), ("y", 6)])
    assert {tuple(r) for r in latest_snapshot(spark, scratch_dir, ["k"]).collect()} == {("x", 5), ("y", 6), ("z", 9)}


def test_quotes_inside_plain_fields_are_text(spark):
    content = 'srcname,app,duration\n5" screen,h1,3\n"a ""b""\nc",h2,"12\n"\n,,\nh"3",h4,12.0\n'
    rows, rejected = parse_exports(spark.createDataFrame([("f", content)], "file_name string, content string"))
    got = [(r.srcname, r.app, r.duration) for r in rows.collect()]
    assert got == [('5" screen', "h1", 3), ('a "b"\nc', "h2", None), (None, None, None), ('h"3"', "h4", 12)]
    assert rejected.count() == 0


def test_trailing_line_breaks_and_wide_numbers_are_invalid(spark):
    row = spark.createDataFrame([("12\n", "2026-03-02 10:00:00\n")], "n string, t string")
    assert row.select(loose_bigint(F.col("n")), parse_log_timestamp(F.col("t"))).first() == (None, None)
    assert [_as_int(v) for v in ("99999999999999999999", 1 << 63, "-5", "7.0", 1e300)] == [None, None, -5, 7, None]


def test_every_trend_is_in_the_analysis(spark):
    rows = [("u", f"app{a}", f"2026-03-{d:02d} 10:00:00", 1000 * d) for a in range(8) for d in range(2, 12)]
    logs = spark.createDataFrame(rows, "srcname string, app string, t string, duration_ms long").withColumn("ts", F.col("t").cast("timestamp_ntz"))
    more = {c: F.lit(None).cast("string") for c in ("category", "apprisk", "action", "srcip", "dstip", "device")}
    logs = logs.drop("t").withColumns(more | {"log_date": F.to_date("ts"), "bytes_sent": F.lit(1), "bytes_received": F.lit(1)})
    assert len(computed_analyses(logs).first().analysis.trends) == 8


def test_sections_of_stored_answers_become_typed_rows(spark):
    text = """{"trends": [{"metric": "m", "direction": "up", "magnitude": -2.5, "time_period": "p", "significance": "s"}, {"metric": 3, "magnitude": "9"}, "x"],
      "recommendations": [{"priority": "urgent", "title": "t", "description": "d", "estimated_impact": "e", "implementation_effort": "i", "success_metrics": ["a", "b"]},
                          {"success_metrics": ["a", 1]}, {"success_metrics": []}]}"""
    answers = spark.createDataFrame([(1, text), (2, "no answer"), (3, "{}")], "response_id long, text string")
    trends = [tuple(r) for r in responses.flatten_trends(answers).orderBy("position").collect()]
    assert trends == [(1, 0, "m", "up", -2.5, "p", "s", True), (1, 1, *[None] * 5, False), (1, 2, *[None] * 5, False)]
    actions = responses.flatten_recommendations(answers).orderBy("position").collect()
    assert [(r.priority, r.success_metrics, r.item_ok) for r in actions] == [("urgent", ["a", "b"], True), (None, None, False), (None, [], False)]


def test_gateway_share_per_day(spark):
    rows = [("gw-nat-01", 5), ("GW-2", None), ("user", 15), (None, 0)]
    logs = spark.createDataFrame(rows, "srcname string, bytes_sent long").withColumns({"bytes_received": F.lit(None).cast("long"), "ts": F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"), "log_date": F.lit("2026-03-02").cast("date")})
    assert tuple(usage.gateway_share(logs).first())[1:] == (4, 2, 0.5, 20, 5, 0.25)
