"""Active time, users, devices and habits against brute force over small tables and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.oracle import assert_same_rows
from trafficlens import tables
from trafficlens.operators import conversations, patterns, people, privacy
from trafficlens.operators.filters import tag_non_business
from trafficlens.operators.responses import audit_stored_analyses
from trafficlens.plans import people_reports
from trafficlens.schema import CANONICAL_SCHEMA

MONDAY = dt.datetime(2026, 3, 2)


def logs(spark, rows):
    """Canonical rows from dicts; columns not given are NULL."""
    return spark.createDataFrame([tuple({"log_date": r.get("ts") and r["ts"].date(), **r}.get(f.name) for f in CANONICAL_SCHEMA) for r in rows], CANONICAL_SCHEMA)


def active_seconds(rows):
    """Seconds of each user and day in which a session runs, by marking every second."""
    covered = defaultdict(set)
    for r in rows:
        if r.is_non_business and r.srcname is not None and r.ts is not None and (r.duration_ms or 0) > 0:
            for second in range(r.duration_ms // 1000):
                at = r.ts + dt.timedelta(seconds=second)
                covered[r.srcname, at.date()].add(at)
    return {key: float(len(seconds)) for key, seconds in covered.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_active_time_equals_marked_seconds(spark, folder, request):
    table = tables.canonical_traffic(spark, request.getfixturevalue(folder))
    expected = active_seconds(tag_non_business(table).collect())
    out = people.active_time_by_user(table).collect()
    assert {(r.user, r.log_date): r.active_seconds for r in out} == expected and len(out) == len(expected)


def test_active_time_of_overlapping_sessions_across_midnight(spark):
    late = MONDAY + dt.timedelta(hours=23, minutes=59, seconds=30)
    own = [dict(srcname="a", app="Facebook", ts=late, duration_ms=60_500), dict(srcname="a", app="Netflix", ts=late, duration_ms=1000), dict(srcname="a", app="Excel", ts=MONDAY, duration_ms=9000)]
    out = people.active_time_by_user(logs(spark, own * 3)).collect()
    assert sorted((r.log_date.day, r.active_seconds) for r in out) == [(2, 30.0), (3, 30.5)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_missing_names_come_from_the_device(spark, folder, request):
    table = tables.canonical_traffic(spark, request.getfixturevalue(folder))
    rows = table.collect()
    names = defaultdict(Counter)
    for r in rows:
        if r.srcname is not None and r.mastersrcmac is not None:
            names[r.mastersrcmac.upper()][r.srcname.upper()] += 1
    owner = {device: min(c, key=lambda n: (-c[n], n)) for device, c in names.items()}

    def resolved(r):
        if r.srcname is not None:
            return r.srcname.upper(), "name"
        user = owner.get((r.mastersrcmac or "").upper())
        return user, "device" if user else None

    out = people.resolve_users(table).collect()
    assert Counter(map(tuple, out)) == Counter((*r, *resolved(r)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_device_is_the_one_last_seen_at_the_address(spark, folder, request):
    table = tables.canonical_all(spark, request.getfixturevalue(folder))
    rows = table.collect()
    seen = defaultdict(list)
    for r in rows:
        if r.ts is not None and r.srcip is not None and r.mastersrcmac is not None:
            seen[r.srcip].append((r.ts, r.mastersrcmac.lower()))

    def answer(r):
        until = [s for s in seen.get(r.srcip, []) if r.ts is not None and s[0] <= r.ts]
        latest = max((ts for ts, _ in until), default=None)
        return min((mac for ts, mac in until if ts == latest), default=None), latest

    expected = Counter((r.source, r.ts, r.srcip, r.srcname, *answer(r)) for r in rows if r.mastersrcmac is None)
    assert Counter(map(tuple, people.device_at_address(table).collect())) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_response_times_match_reference_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(people_reports.chat_response_times(spark, folder), folder, conversations.DAILY_RESPONSE_TIMES_SQL)


def test_claims_are_held_against_the_logs(spark):
    # Made-up stored answers.
    claim = lambda n, start, end: f'Here: {{"insights": [], "statistics": {{"total_records": {n}, "date_range": {{"start": {start}, "end": {end}}}}}}}'
    days = '"2026-03-02"', '"2026-03-03"'
    answers = [
        (1, "a", claim(3, *days)), (2, "p", claim(3, days[0], '"March"')), (3, "ALL", claim("4.0", "null", days[1])), (4, "none", claim(0, *days)),
        (5, None, claim(99999999999999999999, *days)), (6, "a", "no answer"), (7, "a", "{}"),
    ]
    rows = [dict(srcname="a", policyname="p", ts=MONDAY), dict(srcname="a", policyname="a", ts=MONDAY + dt.timedelta(days=1)), dict(srcname="a"), dict(policyname="p", ts=MONDAY)]
    out = audit_stored_analyses(spark.createDataFrame(answers, "response_id long, scope string, text string"), logs(spark, rows))
    got = {r.response_id: (r.claimed_records, r.actual_records, r.records_match, r.actual_end and r.actual_end.day, r.period_match) for r in out.collect()}
    assert got == {1: (3, 3, True, 3, True), 2: (3, 2, False, 2, False), 3: (None, 4, None, 3, None), 4: (0, 0, True, None, False), 5: (None, 0, None, None, False), 7: (None, 3, None, 3, None)}


def test_segments_are_nearly_the_closest_possible(spark, sf001):
    table = tables.canonical_traffic(spark, sf001)
    shares = {r.user: r.shares for r in patterns.category_shares(table).collect()}
    out = {r.user: r for r in patterns.segment_users(table, k=5).collect()}
    assert set(out) == set(shares) and {r.segment for r in out.values()} == set(range(5))
    groups = defaultdict(list)
    for user, r in out.items():
        groups[r.segment].append(shares[user])
    distance2 = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centre = lambda own: [sum(c) / len(own) for c in zip(*own)]
    for user, r in out.items():
        assert r.distance**2 == pytest.approx(distance2(shares[user], centre(groups[r.segment])), abs=1e-9)

    def plain_k_means(rng):
        centres = rng.sample(list(shares.values()), 5)
        for _ in range(30):
            near = defaultdict(list)
            for p in shares.values():
                near[min(range(5), key=lambda c: distance2(p, centres[c]))].append(p)
            centres = [centre(near[c]) if near[c] else centres[c] for c in range(5)]
        return sum(min(distance2(p, c) for c in centres) for p in shares.values())

    rng = random.Random(4)
    assert sum(r.distance**2 for r in out.values()) <= 1.25 * min(plain_k_means(rng) for _ in range(40))


def test_few_profiles_are_segments_of_their_own(spark):
    rows = [dict(srcname=u, category=c, duration_ms=ms) for u, c, ms in [("a", "x", 5), ("b", "x", 9), ("c", None, 3), ("c", "x", 3), ("d", "y", 0)]]
    out = {r.user: (r.segment, r.distance) for r in patterns.segment_users(logs(spark, rows)).collect()}
    assert out["a"] == out["b"] and out["a"][0] != out["c"][0] and {d for _, d in out.values()} == {0.0} and set(out) == {"a", "b", "c"}
    assert patterns.segment_users(logs(spark, rows[4:])).count() == 0


def test_app_sets_equal_a_full_count(spark):
    rng = random.Random(8)
    days = {(f"u{u}", MONDAY + dt.timedelta(days=d)): rng.sample("abcdef", rng.randint(1, 5)) for u in range(6) for d in range(5)}
    rows = [dict(srcname=rng.choice([u, u.upper()]), ts=day, app=app) for (u, day), apps in days.items() for app in apps] * 2
    having = lambda apps: sum(set(apps) <= set(own) for own in days.values())
    expected = {}
    for size in range(2, 7):
        for apps in itertools.combinations("abcdef", size):
            if having(apps) >= 3:  # a tenth of 30
                lift = having(apps) / 30
                for app in apps:
                    lift /= having([app]) / 30
                expected[apps] = (having(apps), pytest.approx(having(apps) / 30), pytest.approx(lift))
    got = {tuple(r.apps): (r.user_days, r.share, r.lift) for r in patterns.apps_used_together(logs(spark, rows + [dict(srcname="u1", app="z"), dict(ts=MONDAY, app="z")])).collect()}
    assert got == expected and any(n == 3 for n, _, _ in expected.values())
    assert patterns.apps_used_together(logs(spark, [])).count() == 0


def test_period_users_are_close_to_the_exact_count(spark, sf001):
    rows = [r for r in tables.canonical_traffic(spark, sf001).collect() if r.ts is not None]
    per_day = defaultdict(list)
    for r in rows:
        per_day[r.app, r.log_date].append(r.srcname)
    out = people_reports.users_in_any_period(spark, sf001).collect()
    assert len(out) == 3 * len(per_day)
    for r in out:
        names = [n for back in range(r.days) for n in per_day.get((r.app, r.log_date - dt.timedelta(days=back)), [])]
        exact = len(set(names) - {None})
        assert r.sessions == len(names) and abs(r.approx_users - exact) <= 0.05 * exact


@pytest.mark.parametrize("minutes", [60, 1])
def test_bypassed_blocks_equal_a_full_search(spark, minutes):
    rng = random.Random(minutes)
    rows = [
        dict(srcname=rng.choice(["a", "A", "b", "gw-1", None]), app=rng.choice(["x", "y", None]), policyname=rng.choice(["p", "q", None]), action=rng.choice(["deny", "deny", "accept", None]),
             ts=rng.choice([None, *[MONDAY + dt.timedelta(minutes=rng.randint(0, 600), seconds=rng.choice([0, 1]))] * 9]))
        for _ in range(500)
    ]
    rows += rows[:60]
    used = [r for r in rows if r["srcname"] and r["srcname"] != "gw-1" and r["app"] and r["ts"]]
    expected = defaultdict(lambda: [0, 0, 0])
    for r in (r for r in used if r["action"] == "deny"):
        later = [o for o in used if o["action"] != "deny" and (o["srcname"].upper(), o["app"]) == (r["srcname"].upper(), r["app"]) and dt.timedelta(0) < o["ts"] - r["ts"] <= dt.timedelta(minutes=minutes)]
        counts = expected[r["policyname"], r["app"]]
        for k, found in enumerate([True, bool(later), any(o["policyname"] != r["policyname"] for o in later)]):
            counts[k] += found
    out = people.bypassed_blocks(logs(spark, rows), minutes=minutes).collect()
    assert {(r.policyname, r.app): [r.denied_sessions, r.bypassed_sessions, r.other_policy_sessions] for r in out} == dict(expected)


def test_pseudonyms_are_keyed_and_only_the_owner_can_undo_them(spark, sf0001):
    table = tables.canonical_all(spark, sf0001)
    copy = privacy.pseudonymize_logs(table, "made-up key")
    owners = {(r.kind, r.pseudonym): r.value for r in privacy.pseudonym_owners(table, "made-up key").collect()}
    back = lambda r: tuple(owners[privacy.NAMED_COLUMNS[c], r[c]] if c in privacy.NAMED_COLUMNS and r[c] else r[c] for c in copy.columns)
    plain = lambda r: tuple(r[c].upper() if c in privacy.NAMED_COLUMNS and r[c] else r[c] for c in copy.columns)
    assert Counter(map(back, copy.collect())) == Counter(map(plain, table.collect()))
    row = copy.where("srcname IS NOT NULL").first()
    assert row.srcname == hmac.new(b"made-up key", f"user:{owners['user', row.srcname]}".encode(), hashlib.sha256).hexdigest()
    assert not {r.srcname for r in privacy.pseudonymize_logs(table, "another").where("srcname IS NOT NULL").collect()} & {p for _, p in owners}
