"""Text formats and rendered tables: golden cases, a Python re-statement, and reference SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests.oracle import assert_same_rows
from tests.test_responses import _bytes, _count, _duration
from trafficlens.functions import numbers
from trafficlens.operators import reports
from trafficlens.plans import log_reports, report_jobs
from pyspark.sql import functions as F


def _one(spark, value, fn, kind="bigint"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(fn(F.col("x")).alias("t")).collect()[0].t


@pytest.mark.parametrize(
    "ms,text",
    [(None, "0 sekund"), (-5, "0 sekund"), (0, "0 sekund"), (500, "0 sekund"), (1500, "2 sekund"), (59999, "60 sekund"),
     (60000, "1.0 minut"), (75000, "1.2 minut"), (5400000, "1.5 godzin (90 minut)"), (86400000, "1.0 dni (24.0 godzin)")],
)
def test_format_duration_golden(spark, ms, text):
    assert _one(spark, ms, numbers.format_duration) == text


@pytest.mark.parametrize(
    "n,text",
    [(None, "0 B"), (0, "0 B"), (1023, "1023.0 B"), (1024, "1.0 KB"), (1280, "1.2 KB"), (1048575, "1024.0 KB"), (2**50, "1024.0 TB")],
)
def test_format_bytes_golden(spark, n, text):
    assert _one(spark, n, numbers.format_bytes) == text


@pytest.mark.parametrize("x,kind,text", [(1234567, "bigint", "1 234 567"), (2.5, "double", "2"), (-1234, "bigint", "-1 234"), (None, "bigint", "None")])
def test_format_count_golden(spark, x, kind, text):
    assert _one(spark, x, numbers.format_count, kind) == text


@pytest.mark.parametrize("ms,hours", [(18000, 0.01), (-18000, -0.01), (17999, 0.0), (None, None), (3600000, 1.0), (5382000, 1.5)])
def test_duration_hours_golden(spark, ms, hours):
    assert _one(spark, ms, numbers.duration_hours) == hours


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def py(v):
    return None if pd.isna(v) else int(v)


def test_format_jobs_match_python(spark, data_dir):
    sessions = pd.read_parquet(os.path.join(data_dir, "session_logs.parquet"))
    traffic = pd.read_parquet(os.path.join(data_dir, "traffic_logs.parquet"))
    want = {py(v): _duration(py(v)) for v in sessions["duration"].unique()}
    got = {r.duration: r.text for r in log_reports.duration_texts(spark, data_dir).collect()}
    assert got == want
    want = {py(v): _bytes(py(v)) for v in traffic["rcvdbyte"].unique()}
    assert {r.rcvdbyte: r.text for r in log_reports.byte_texts(spark, data_dir).collect()} == want
    want = {py(v): ("None" if py(v) is None else _count(py(v))) for v in traffic["sentbyte"].unique()}
    assert {r.sentbyte: r.text for r in log_reports.count_texts(spark, data_dir).collect()} == want


def test_render_table_matches_reference_sql(spark, data_dir):
    assert_same_rows(report_jobs.user_top_app_tables(spark, data_dir), data_dir, reports.RENDER_TABLE_SQL)


def test_python_float_text_matches_repr(spark):
    import random

    rnd = random.Random(7)
    values = [681458.651, 12345678.9, 1e7, 1e-4, 2e-5, 1.5e16, 0.1 + 0.2, -12345678.9, 0.0]
    values += [rnd.uniform(0, 1e12) for _ in range(300)] + [round(rnd.uniform(0, 1e9), 3) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(numbers.python_float_text(F.col("x")).alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_reports_render_for_every_answer_and_user(spark, sf001):
    stored = report_jobs.reports_from_stored_answers(spark, sf001).collect()
    assert len(stored) == len(pd.read_parquet(os.path.join(sf001, "analysis_responses.parquet")))
    assert all(r.report.startswith("# Raport analizy ruchu sieciowego") for r in stored)
    users = report_jobs.user_reports(spark, sf001).collect()
    traffic = pd.read_parquet(os.path.join(sf001, "traffic_logs.parquet"))
    named = traffic["srcname"].replace("", None).dropna().nunique()
    assert len(users) == named
    assert all("## Ustalenia" in r.report and "## Dane źródłowe" in r.report for r in users)
