"""Previews, column profiles, approximate figures and inferred loads, on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.operators import usage
from trafficlens.plans import log_reports
from trafficlens.sources import csv_exports


def test_preview_gives_stored_rows(spark, odd):
    stored = Counter(map(tuple, tables.traffic_logs(spark, odd).collect()))
    shown = Counter(map(tuple, log_reports.log_preview(spark, odd).collect()))
    assert shown.total() == min(10, stored.total()) and shown <= stored
    rows = spark.createDataFrame([(3, "a"), (None, "b"), (1, "c"), (2, "d")], "n int, s string")
    assert [r.s for r in usage.preview(rows, 3, order_by=["n"]).collect()] == ["c", "d", "a"]
    assert usage.preview(rows, 9).count() == 4


def test_profile_counts_nulls_but_not_empty_texts(spark):
    rows = spark.createDataFrame([("", 1), (None, None), ("x", None), ("x", None)], "s string, n bigint")
    assert [tuple(r) for r in usage.profile_columns(rows).collect()] == [(1, "s", "string", 4, 1), (2, "n", "bigint", 4, 3)]
    assert [r.total_rows for r in usage.profile_columns(rows.limit(0)).collect()] == [0, 0]


def test_approximate_users_lie_within_five_percent(spark, sf001):
    logs = tables.canonical_traffic(spark, sf001)
    exact = {r.app: (r.n, r.u) for r in logs.groupBy("app").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("srcname").alias("u")).collect()}
    found = {r.app: (r.sessions, r.approx_users) for r in usage.approx_unique_users_by_app(logs).collect()}
    assert found.keys() == exact.keys()
    assert all(found[a][0] == n and abs(found[a][1] - u) <= 0.05 * u for a, (n, u) in exact.items())


def test_approximate_quantiles_lie_within_one_percent_of_the_rank(spark, sf001):
    logs = tables.canonical_traffic(spark, sf001)
    values: dict = {}
    for app, ms in logs.where("duration_ms IS NOT NULL").select("app", "duration_ms").collect():
        values.setdefault(app, []).append(ms)
    found = usage.approx_duration_quantiles_by_app(logs).collect()
    assert {r.app: r.n for r in found} == {app: len(own) for app, own in values.items()}
    for r in found:
        own = sorted(values[r.app])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = own.index(value) + 1, len(own) - own[::-1].index(value)
            assert first - 0.01 * r.n <= ceil(q * r.n) <= last + 0.01 * r.n


def test_inferred_load_joins_spellings_and_reads_missing_values(spark, scratch_dir):
    files = [("a.csv", "app,n\nFacebook,1\nNA,n/a\n"), ("b.csv", "N,App\r\n2,YouTube\r\nnull,\r\n"), ("c.csv", ""), ("d.csv", None)]
    out = csv_exports.replace_logs_inferred(spark.createDataFrame(files, "file_name string, content string"), f"{scratch_dir}/t")
    assert dict(out.dtypes) == {"App": "string", "N": "bigint", "source_file": "string"}
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("Facebook", 1, "a.csv"), (None, None, "a.csv"), ("YouTube", 2, "b.csv"), (None, None, "b.csv")], key=str)


def test_recent_days_reach_the_scan(spark, sf0001):
    plan = log_reports.recent_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2026-" in plan
