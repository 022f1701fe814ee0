"""Plan shape: no cartesian products, no Python in the hot path, filters at the scan."""

from __future__ import annotations

import pytest

from trafficlens.plans import (
    analysis_reports,
    conversation_reports,
    log_reports,
    report_jobs,
    response_reports,
    sql_reports,
)

JOBS = {
    "top_apps": log_reports.top_apps,
    "social_media_time_by_user": log_reports.social_media_time_by_user,
    "filter_recent": log_reports.recent_rows,
    "top_apps_per_user": log_reports.top_apps_per_user,
    "usage_by_category": log_reports.usage_by_category,
    "traffic_by_hour": log_reports.traffic_by_hour,
    "sql_range_join": sql_reports.overlapping_sessions,
    "sql_semi_anti_join": sql_reports.facebook_days_without_risk,
    "sql_having_subquery": sql_reports.above_average_users,
    "detect_trends_by_user": analysis_reports.app_trends_by_user,
    "detect_anomalies": analysis_reports.app_anomalies,
    "assemble_analysis": analysis_reports.user_analysis_summary,
    "flatten_analysis": response_reports.answer_insight_rows,
    "answer_questions": conversation_reports.answered_questions,
    "render_table": report_jobs.user_top_app_tables,
    "render_report": report_jobs.stored_reports,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_python(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan holds {word}"


@pytest.mark.parametrize("job", [log_reports.social_media_time_by_user, log_reports.social_media_rows])
def test_social_filter_reaches_the_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PushedFilters: [Or(In(appcat" in plan


def test_columns_are_pruned_at_the_scan(spark, sf0001):
    plan = _plan(log_reports.top_apps(spark, sf0001))
    assert "ReadSchema: struct<srcname:string,app:string,duration:bigint>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from trafficlens import tables
    from trafficlens.operators import analysis, usage

    logs = tables.canonical_traffic(spark, sf0001)
    for fn in (usage.top_apps, usage.top_apps_per_user, analysis.derive_insights, usage.summarize_statistics):
        a, b = fn(logs.repartition(1)), fn(logs.repartition(7, "app"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_group_counts_add_up_to_the_total(spark, sf0001):
    from pyspark.sql import functions as F

    from trafficlens import tables
    from trafficlens.operators import usage

    logs = tables.canonical_traffic(spark, sf0001)
    total = logs.count()
    assert usage.usage_by_category(logs).agg(F.sum("sessions")).first()[0] == total
    assert usage.risk_exposure(logs).agg(F.sum("sessions")).first()[0] == total
    assert usage.daily_usage(logs).agg(F.sum("sessions")).first()[0] == logs.where("ts IS NOT NULL").count()
