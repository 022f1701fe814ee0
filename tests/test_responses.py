"""Stored answers and results, checked against a brute-force reading in plain Python.

The Python side reads every stored answer with `json.loads` and applies the
rules directly, one answer at a time.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from tests.oracle import assert_same_rows
from trafficlens.operators import responses
from trafficlens.plans import response_reports as jobs


def _parse(text):
    if text is None:
        return None
    a, b = text.find("{"), text.rfind("}")
    if a < 0 or b < a:
        return None
    try:
        doc = json.loads(text[a : b + 1])
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _accepted(doc):
    return doc is not None and all(not (s in doc and not isinstance(doc[s], list)) for s in responses.LIST_SECTIONS)


def _answers(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "analysis_responses.parquet"))[["response_id", "text"]].itertuples(index=False)


def _fmt(x, decimals):
    return f"{x:.{decimals}f}"


def _duration(ms):
    if not ms or ms <= 0:
        return "0 sekund"
    s = ms / 1000.0
    h, m, d = s / 3600, s / 60, s / 3600 / 24
    if d >= 1:
        return f"{_fmt(d, 1)} dni ({_fmt(h, 1)} godzin)"
    if h >= 1:
        return f"{_fmt(h, 1)} godzin ({_fmt(m, 0)} minut)"
    if m >= 1:
        return f"{_fmt(m, 1)} minut"
    return f"{_fmt(s, 0)} sekund"


def _bytes(n):
    if not n or n <= 0:
        return "0 B"
    units, i, size = ["B", "KB", "MB", "GB", "TB"], 0, float(n)
    while size >= 1024.0 and i < len(units) - 1:
        size /= 1024.0
        i += 1
    return f"{size:.1f} {units[i]}"


def _count(x):
    return f"{x:,.0f}".replace(",", " ")


def _metric_text(name, value):
    if value is None:
        return "None"
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, float)):
        low = name.lower()
        if any(w in low for w in ("duration", "time", "czas")):
            return _duration(value)
        if "byte" in low:
            return _bytes(value)
        return _count(value)
    return json.dumps(value, separators=(",", ":"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_parse_analysis_json(spark, data_dir):
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if _accepted(doc):
            stats = isinstance(doc.get("statistics"), dict)
            want.append((rid, True, *(len(doc.get(s, [])) for s in responses.LIST_SECTIONS), stats, None))
        else:
            want.append((rid, False, None, None, None, False, None if text is None else text[:500]))
    assert _rows(jobs.answer_parse_status(spark, data_dir)) == sorted(want)


def test_validate_analysis(spark, data_dir):
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        keys = set(doc) if doc is not None else set()
        want.append((rid, bool(keys & set(responses.CONTENT_KEYS)), set(responses.ALL_SECTIONS) <= keys))
    assert _rows(jobs.answer_validity(spark, data_dir)) == sorted(want)


def test_flatten_analysis(spark, data_dir):
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if not _accepted(doc):
            continue
        for pos, item in enumerate(doc.get("insights", [])):
            obj = item if isinstance(item, dict) else {}
            texts = [obj.get(f) if isinstance(obj.get(f), str) else None for f in responses.INSIGHT_FIELDS[:5]]
            sd = obj.get("supporting_data")
            sd_map = None
            if isinstance(sd, dict):
                sd_map = tuple(sorted((k, v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))) for k, v in sd.items()))
            ok = isinstance(item, dict) and sorted(item) == sorted(responses.INSIGHT_FIELDS)
            want.append((rid, pos, *texts, sd_map, ok))
    got = sorted(
        tuple(r[:7]) + (None if r[7] is None else tuple(sorted(r[7].items())),) + (r[8],)
        for r in jobs.answer_insight_rows(spark, data_dir).collect()
    )
    assert got == sorted(want)


def test_executive_summary(spark, data_dir):
    names = {"high": "wysokim", "medium": "średnim", "low": "niskim"}
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if not _accepted(doc):
            continue
        high = [i for i in doc.get("insights", []) if isinstance(i, dict) and i.get("impact") == "high"]
        stats = doc.get("statistics") if isinstance(doc.get("statistics"), dict) else {}
        total = stats.get("total_records", 0)
        conf = doc.get("confidence_overall")
        title = None
        if high:
            t = high[0].get("title")
            title = t if isinstance(t, str) else "Zidentyfikowano krytyczny wzorzec"
        want.append((rid, int(total) if total is not None else 0, len(high), names.get(conf, "średnim") if isinstance(conf, str) else "średnim", title))
    assert _rows(jobs.answer_summary_figures(spark, data_dir)) == sorted(want)


def test_render_trends(spark, data_dir):
    words = {"increasing": "wzrost", "decreasing": "spadek", "stable": "stabilny", "volatile": "niestabilny"}
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if not _accepted(doc):
            continue
        for pos, t in enumerate(doc.get("trends", [])):
            t = t if isinstance(t, dict) else {}
            m = t.get("magnitude")
            num = m if isinstance(m, (int, float)) and not isinstance(m, bool) else None
            change = "bez zmian" if not num else f"{num:+.1f}%"
            metric = t.get("metric")
            metric = "Nieznana metryka" if metric is None else (metric if isinstance(metric, str) else json.dumps(metric))
            d = t.get("direction")
            want.append((rid, pos, metric, words.get(d, "stabilny") if isinstance(d, str) else "stabilny", change))
    assert _rows(jobs.answer_trend_lines(spark, data_dir)) == sorted(want)


def test_rank_recommendations(spark, data_dir):
    order = ["critical", "high", "medium", "low"]
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if not _accepted(doc):
            continue
        seen = {}
        for pos, r in enumerate(doc.get("recommendations", [])):
            r = r if isinstance(r, dict) else {}
            p = r.get("priority")
            if p not in order:
                continue
            seen[p] = seen.get(p, 0) + 1
            title = r.get("title") if isinstance(r.get("title"), str) else None
            want.append((rid, pos, p, order.index(p) + 1, seen[p], title))
    assert _rows(jobs.answer_ranked_recommendations(spark, data_dir)) == sorted(want)


def test_format_metrics(spark, data_dir):
    want = []
    for rid, text in _answers(data_dir):
        doc = _parse(text)
        if not _accepted(doc) or not isinstance(doc.get("statistics"), dict):
            continue
        km = doc["statistics"].get("key_metrics")
        if not isinstance(km, dict):
            continue
        for k, v in km.items():
            want.append((rid, k, _metric_text(k, v)))
    assert _rows(jobs.answer_metric_texts(spark, data_dir)) == sorted(want)


def test_result_tables_match_reference_sql(spark, data_dir):
    assert_same_rows(jobs.result_completeness(spark, data_dir), data_dir, responses.SCORE_RESULT_COMPLETENESS_SQL)
    assert_same_rows(jobs.result_status(spark, data_dir), data_dir, responses.CLASSIFY_RESULT_STATUS_SQL)


@pytest.mark.parametrize(
    "text,ok",
    [
        ('Here: {"insights": []} done', True),
        ("{}", True),
        ("no braces", False),
        ("} {", False),
        ("{'a': 1}", False),
        ('{"a": 1} x {"a": 2}', False),
        ('{"a": 1}] x {"b": 2}', False),
        ('{"a": 1}} x {"b": 2}', False),
        ('```json\n{"insights": [], "trends": [1]}\n```', True),
        ('{"insights": "none"}', False),
        (None, False),
    ],
)
def test_parse_edge_cases(spark, text, ok):
    df = spark.createDataFrame([(1, text)], "response_id bigint, text string")
    assert responses.parse_analysis_json(df).collect()[0].parse_ok is ok
