"""Trends, anomalies, insights and recommendations against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from trafficlens.operators import analysis
from trafficlens.plans import analysis_reports as jobs

CASES = [
    ("detect_trends", jobs.app_trends, analysis.DETECT_TRENDS_SQL),
    ("detect_trends_by_user", jobs.app_trends_by_user, analysis.DETECT_TRENDS_BY_USER_SQL),
    ("detect_anomalies", jobs.app_anomalies, analysis.DETECT_ANOMALIES_SQL),
    ("derive_insights", jobs.user_insights, analysis.DERIVE_INSIGHTS_SQL),
    ("derive_recommendations", jobs.user_recommendations, analysis.DERIVE_RECOMMENDATIONS_SQL),
    ("assemble_analysis", jobs.user_analysis_summary, analysis.ASSEMBLE_ANALYSIS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, ref):
    assert_same_rows(job(spark, sf001), sf001, ref)


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, ref):
    assert_same_rows(job(spark, odd), odd, ref)


def test_daily_rollup_written_by_day_matches_reference(spark, sf001):
    from trafficlens.operators import usage
    from trafficlens.plans import log_reports

    assert_same_rows(log_reports.daily_usage_table(spark, sf001), sf001, usage.DAILY_USAGE_ROLLUP_SQL)


def test_trends_and_anomalies_from_the_rollup_equal_those_from_logs(spark, sf001, scratch_dir):
    from trafficlens import tables
    from trafficlens.operators import usage

    logs = tables.canonical_traffic(spark, sf001)
    usage.write_daily_usage(usage.daily_usage(logs), scratch_dir + "/daily")
    rollup = spark.read.parquet(scratch_dir + "/daily")
    daily = usage.daily_series_from_rollup(rollup, "app")
    for a, b in [
        (analysis.detect_trends(logs), analysis.detect_trends(None, daily=daily)),
        (analysis.detect_anomalies(logs), analysis.detect_anomalies(None, daily=daily)),
    ]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
