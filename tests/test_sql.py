"""Ad-hoc SQL and the SQL conformance queries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from trafficlens import tables
from trafficlens.operators import sql
from trafficlens.plans import sql_reports as jobs

CASES = [
    ("run_sql", jobs.app_counts, sql.RUN_SQL_SQL),
    ("sql_equi_join", jobs.social_beside_total, sql.SQL_EQUI_JOIN_SQL),
    ("sql_semi_anti_join", jobs.facebook_days_without_risk, sql.SQL_SEMI_ANTI_JOIN_SQL),
    ("sql_range_join", jobs.overlapping_sessions, sql.SQL_RANGE_JOIN_SQL),
    ("sql_window", jobs.app_day_windows, sql.SQL_WINDOW_SQL),
    ("sql_set_ops", jobs.app_day_set_ops, sql.SQL_SET_OPS_SQL),
    ("sql_having_subquery", jobs.above_average_users, sql.SQL_HAVING_SUBQUERY_SQL),
    ("sql_scalars", jobs.app_pattern_scalars, sql.SQL_SCALARS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, ref):
    assert_same_rows(job(spark, sf001), sf001, ref)


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, ref):
    assert_same_rows(job(spark, odd), odd, ref)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE logs",
        "CREATE TABLE t AS SELECT * FROM logs",
        "INSERT INTO logs SELECT * FROM logs",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP TABLE logs",
        "WITH x AS (SELECT 1) INSERT INTO logs SELECT * FROM logs",
        "",
    ],
)
def test_run_sql_rejects_changes(spark, sf0001, statement):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(sql.ReadOnlyQueryError):
        sql.run_sql(tables.canonical_traffic(spark, sf0001), statement)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_run_sql_keeps_comments_and_trailing_semicolon(spark, sf0001):
    logs = tables.canonical_traffic(spark, sf0001)
    out = sql.run_sql(logs, "SELECT COUNT(*) AS n FROM logs -- all rows\n;")
    assert out.collect()[0].n == logs.count()


def test_overlap_count_equals_brute_force_on_built_rows(spark):
    """Built sessions with equal starts, touching ends and repeats, checked by brute force."""
    import datetime as dt

    base = dt.datetime(2026, 3, 2, 9, 0, 0)
    raw = [
        ("a", 0, 60_000), ("a", 0, 60_000), ("a", 30_000, 10_000), ("a", 60_000, 5_000),
        ("a", 3_500_000, 400_000), ("a", 3_700_000, 1_000), ("b", 0, 0), ("b", 10, 3_600_000 * 30),
        ("b", 7_200_000, 1_000), ("c", 5, None),
    ]
    rows = [(u, base + dt.timedelta(milliseconds=o), d) for u, o, d in raw]
    logs = spark.createDataFrame(rows, "srcname string, ts timestamp_ntz, duration_ms bigint")
    got = {r.srcname: (r.sessions, r.overlapping_pairs) for r in
           sql.run_sql(logs, sql.OVERLAPPING_SESSIONS_QUERY, {"bucket_micros": sql.HOUR_MICROS}).collect()}
    sessions = [(u, t, t + dt.timedelta(milliseconds=d)) for u, t, d in rows if d and d > 0]
    want = {}
    for i, (u, s, e) in enumerate(sessions):
        n, p = want.get(u, (0, 0))
        p += sum(1 for (v, s2, e2) in sessions[i + 1:] if v == u and s < e2 and s2 < e)
        want[u] = (n + 1, p)
    assert got == want


def test_run_sql_binds_named_parameters(spark, sf0001):
    logs = tables.canonical_traffic(spark, sf0001)
    out = sql.run_sql(logs, "SELECT COUNT(*) AS n FROM logs WHERE app = :app", {"app": "Facebook"})
    assert out.collect()[0].n == logs.where("app = 'Facebook'").count()


def test_joins_sets_and_subqueries_on_built_rows(spark):
    """Expected results worked out by hand; the rows are made up for the test."""
    rows = [
        ("ann", "2026-03-02", "Facebook", "Social.Media", "low", 2000),
        ("ann", "2026-03-02", "Excel", "Collaboration", "elevated", 7000),
        ("ann", "2026-03-03", "Facebook", "Social.Media", None, 1000),
        ("ann", "2026-03-03", "Facebook", "Social.Media", None, 1000),
        ("bob", "2026-03-02", "Facebook", "Social.Media", "low", None),
        ("cat", "2026-03-02", "Excel", "Collaboration", "low", 3000),
        (None, "2026-03-04", "Facebook", "Social.Media", "elevated", 90000),
        ("bob", None, "Facebook", "Social.Media", "low", 500),
        ("ann", "2026-03-03", "YouTube", "Video/Audio", "low", 0),
        ("cat", "2026-03-04", "YouTube", "Video/Audio", "low", 0),
    ]
    logs = spark.createDataFrame(rows, "srcname string, day string, app string, category string, apprisk string, duration_ms long")
    logs = logs.selectExpr("srcname", "CAST(day AS date) AS log_date", "app", "category", "apprisk", "duration_ms")
    found = lambda query: sorted(tuple(map(str, r)) for r in sql.run_sql(logs, query).collect())
    assert found(sql.SOCIAL_BESIDE_TOTAL_QUERY) == [("ann", "11.0", "4.0"), ("bob", "0.5", "0.5"), ("cat", "3.0", "None")]
    assert found(sql.FACEBOOK_DAYS_WITHOUT_RISK_QUERY) == [("ann", "2026-03-03"), ("bob", "2026-03-02")]
    assert found(sql.ABOVE_AVERAGE_USERS_QUERY) == [("ann", "11.0")]
    either = [("either", "ann", "2026-03-02"), ("either", "ann", "2026-03-03"), ("either", "bob", "2026-03-02"), ("either", "cat", "2026-03-04")]
    first_only = [("first_only", "ann", "2026-03-02"), ("first_only", "bob", "2026-03-02")]
    assert found(sql.APP_DAY_SET_OPS_QUERY) == [("both", "ann", "2026-03-03"), *either, *first_only]
