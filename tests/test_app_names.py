"""Names for sessions without an app: each level of evidence, and accuracy on sessions held back."""

from __future__ import annotations

from collections import Counter, defaultdict

from trafficlens.operators import app_names
from trafficlens.plans import people_reports

SCHEMA = "dstip string, dstport bigint, proto bigint, service string, app string"


def _guesses(spark, known, asked):
    df = lambda rows: spark.createDataFrame(rows, SCHEMA)
    found = app_names.guess_apps(df(known), df([(*place, None) for place in asked])).collect()
    return {tuple(r.place): r.named_app for r in found}


def test_the_closest_level_with_enough_sessions_names_the_app(spark):
    web, game = ("10.0.0.1", 443, 6, "HTTPS"), ("10.0.0.1", 27015, 17, "udp/27015")
    known = [(*web, "YouTube")] * 30 + [(*web, "youtube ")] * 20 + [(*web, "Netflix")] * 40 + [(*game, "Steam")] * 20
    known += [("10.0.0.2", 53, 17, "DNS", "DNS"), ("10.0.0.1", 53, 17, "DNS", "Tunnel")]
    rare, elsewhere, unknown = ("10.0.0.1", 53, 17, "DNS"), ("10.9.9.9", 27015, 17, "udp/27015"), (None, None, None, None)
    nowhere = (None, 27015, 17, "udp/27015")
    assert _guesses(spark, known, [web, web, game, rare, elsewhere, unknown, nowhere]) == {
        web: "YouTube", game: "Steam", rare: "YouTube", elsewhere: "Steam", unknown: "YouTube", nowhere: "Steam",
    }
    assert _guesses(spark, [], [web]) == {}


def test_no_filter_restates_the_hash_of_the_whole_row(spark, sf0001):
    from trafficlens import tables

    for part in app_names.split_logs(tables.canonical_traffic(spark, sf0001)):
        plan = part._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("xxhash64" in line for line in plan)
        assert not any("Filter" in line and "xxhash64" in line for line in plan)


def test_names_are_as_good_as_the_commonest_app_at_the_address(spark, sf001):
    from trafficlens import tables

    logs = tables.canonical_traffic(spark, sf001)
    known, _ = app_names.split_logs(logs)
    rows = people_reports.named_sessions(spark, sf001).collect()
    held = [r for r in rows if r.held_back]
    with_app = logs.where("app IS NOT NULL").count()
    assert len(rows) - len(held) == logs.where("app IS NULL").count()
    assert len(held) + known.count() == with_app and 0.08 < len(held) / with_app < 0.12
    assert all(r.named_app for r in rows) and all((r.app is None) != r.held_back for r in rows)
    at_address = defaultdict(Counter)
    for r in known.select("dstip", "app").collect():
        at_address[r.dstip][r.app.strip().lower()] += 1
    right = sum(r.named_app.strip().lower() == r.app.strip().lower() for r in held)
    plain = sum(bool(at_address[r.dstip]) and at_address[r.dstip].most_common(1)[0][0] == r.app.strip().lower() for r in held)
    assert right >= plain - 0.01 * len(held)
