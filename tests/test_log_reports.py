"""Log reports against their reference SQL, on the regular and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from trafficlens.operators import normalize, usage
from trafficlens.plans import log_reports as jobs

CASES = [
    ("top_apps", jobs.top_apps, usage.TOP_APPS_SQL, True),
    ("social_media_time_by_user", jobs.social_media_time_by_user, usage.SOCIAL_MEDIA_TIME_BY_USER_SQL, True),
    ("apps_by_duration", jobs.apps_by_duration, usage.APPS_BY_DURATION_SQL, True),
    ("apps_by_sessions", jobs.apps_by_sessions, usage.APPS_BY_SESSIONS_SQL, True),
    ("apps_by_transfer", jobs.apps_by_transfer, usage.APPS_BY_TRANSFER_SQL, True),
    ("most_active_users", jobs.most_active_users, usage.MOST_ACTIVE_USERS_SQL, True),
    ("traffic_by_hour", jobs.traffic_by_hour, usage.TRAFFIC_BY_HOUR_SQL, False),
    ("usage_by_category", jobs.usage_by_category, usage.USAGE_BY_CATEGORY_SQL, False),
    ("risk_exposure", jobs.risk_exposure, usage.RISK_EXPOSURE_SQL, False),
    ("usage_by_device", jobs.usage_by_device, usage.USAGE_BY_DEVICE_SQL, False),
    ("top_flows", jobs.top_flows, usage.TOP_FLOWS_SQL, True),
    ("usage_by_policy", jobs.usage_by_policy, usage.USAGE_BY_POLICY_SQL, False),
    ("top_apps_per_user", jobs.top_apps_per_user, usage.TOP_APPS_PER_USER_SQL, False),
    ("productivity_by_user", jobs.productivity_by_user, usage.PRODUCTIVITY_BY_USER_SQL, False),
    ("summarize_statistics", jobs.summarize_statistics, usage.SUMMARIZE_STATISTICS_SQL, False),
    ("dataset_stats", jobs.dataset_stats, usage.DATASET_STATS_SQL, False),
    ("diagnose_log_table", jobs.diagnose_log_table, usage.DIAGNOSE_LOG_TABLE_SQL, False),
    ("filter_social_media", jobs.social_media_rows, usage.FILTER_SOCIAL_MEDIA_SQL, False),
    ("tag_non_business", jobs.non_business_flags, usage.TAG_NON_BUSINESS_SQL, False),
    ("filter_working_hours", jobs.working_hours_rows, usage.FILTER_WORKING_HOURS_SQL, False),
    ("filter_recent", jobs.recent_rows, usage.FILTER_RECENT_SQL, False),
    ("duration_hours", jobs.duration_hours, usage.DURATION_HOURS_SQL, False),
    ("empty_to_null", jobs.raw_logs_without_empty_text, normalize.EMPTY_TO_NULL_SQL, False),
    ("normalize_logs", jobs.normalized_logs, normalize.NORMALIZE_LOGS_SQL, False),
    ("dedupe_log_rows", jobs.deduplicated_rows, normalize.DEDUPE_LOG_ROWS_SQL, False),
    ("quarantine_bad_timestamps", jobs.quarantined_rows, normalize.QUARANTINE_BAD_TIMESTAMPS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_usage_by_os_matches_reference(spark, sf001):
    assert_same_rows(jobs.usage_by_os(spark, sf001), sf001, usage.USAGE_BY_OS_SQL)


def test_late_rows_by_file_against_python(spark, sf001):
    import csv
    import io
    import os
    import re
    from datetime import date

    import pandas as pd

    from trafficlens.plans import load_jobs
    from trafficlens.schema import LOADER_NAMES

    files = pd.read_parquet(os.path.join(sf001, "log_files.parquet"))
    want = []
    for name, content in zip(files.file_name, files.content):
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        if set(recs[0]) - set(LOADER_NAMES):
            continue
        m = re.search(r"([0-9]{4}-[0-9]{2}-[0-9]{2})", name)
        first = date.fromisoformat(m.group(1)) if m else None
        late_days = []
        for r in recs[1:]:
            d = dict(zip(recs[0], r))
            text = f"{d.get('date') or ''} {d.get('time') or ''}"
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
                try:
                    day = date.fromisoformat(text[:10])
                except ValueError:
                    continue
                if first and day < first:
                    late_days.append(day)
        want.append((name, first, len(recs) - 1, len(late_days), min(late_days) if late_days else None))
    got = sorted(tuple(r) for r in load_jobs.late_rows_per_file(spark, sf001).collect())
    assert got == sorted(want)


def test_quarantine_keeps_every_row_somewhere(spark, odd, scratch_dir):
    from trafficlens import tables

    traffic, sessions = tables.traffic_logs(spark, odd), tables.session_logs(spark, odd)
    good, bad = normalize.load_with_quarantine(traffic, sessions, scratch_dir + "/main", scratch_dir + "/q")
    assert good.count() + bad.count() == traffic.count() + sessions.count()
    assert good.where("ts IS NULL").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"missing", "unparseable"}
