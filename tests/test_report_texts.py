"""Whole report texts for a stored answer and a question, both made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import reports
from trafficlens.plans import conversation_reports
from trafficlens.schema import LOADER_SCHEMA

ANSWER = {
    "insights": [
        {"category": "time_waste", "title": "Long breaks", "description": "Two hours a day", "confidence": "high", "impact": "high", "supporting_data": {}},
        {"category": "security", "title": "Old system", "impact": "low"},
        {"category": "weather", "title": "Rain"},
    ],
    "trends": [
        {"metric": "Facebook", "direction": "increasing", "magnitude": 15.04, "time_period": "March", "significance": "high"},
        {"metric": "DNS", "direction": "odd", "magnitude": 0},
    ],
    "recommendations": [
        {"priority": "low", "title": "Later"},
        {"priority": "critical", "title": "Block", "description": "At once", "estimated_impact": "high", "implementation_effort": "low", "success_metrics": ["a", "b"]},
        {"priority": "critical", "title": "Train"},
        {"priority": "urgent", "title": "Of no known priority"},
    ],
    "statistics": {
        "total_records": 12345, "date_range": {"start": "2026-03-02", "end": "2026-03-29"}, "data_quality_score": 0.987,
        "key_metrics": {"total_bytes": 2048, "total_duration": 90061000, "unique_users": 1500, "note": "ok"},
    },
    "confidence_overall": "high", "data_completeness": 0.5, "processing_time_ms": 12.4,
}
SECTIONS = {
    "summary": """## Podsumowanie

Przeanalizowano 12 345 rekordów: 1 ustaleń o wysokim wpływie, przy wysokim poziomie pewności.
Najważniejsze ustalenie: Long breaks.""",
    "insights": """## Ustalenia

### Bezpieczeństwo

- **Old system** (pewność średnia, wpływ niski)
  Brak opisu

### Strata czasu

- **Long breaks** (pewność wysoka, wpływ wysoki)
  Two hours a day

### Inne

- **Rain** (pewność średnia, wpływ średni)
  Brak opisu""",
    "trends": """## Trendy

- **Facebook**: +15.0% (wzrost), okres March, istotność high
- **DNS**: bez zmian (stabilny), okres analizowany, istotność średnia""",
    "recommendations": """## Rekomendacje

### Priorytet: Krytyczny

1. **Block**
   At once
   - Wpływ: high
   - Nakład pracy: low
   - Mierniki sukcesu: a, b

2. **Train**
   Brak opisu
   - Wpływ: nieznany
   - Nakład pracy: nieznany

### Priorytet: Niski

1. **Later**
   Brak opisu
   - Wpływ: nieznany
   - Nakład pracy: nieznany""",
    "supporting_data": """## Dane źródłowe

- Liczba rekordów: 12 345
- Zakres dat: 2026-03-02 – 2026-03-29
- Jakość danych: 98.7%
- Kompletność analizy: 50.0%
- Czas przetwarzania: 12 ms

### Kluczowe metryki

- **note**: ok
- **total_bytes**: 2.0 KB
- **total_duration**: 1.0 dni (25.0 godzin)
- **unique_users**: 1 500""",
}
EMPTY = {
    "insights": "## Ustalenia\n\nBrak istotnych ustaleń.",
    "trends": "## Trendy\n\nBrak wyraźnych trendów w badanym okresie.",
    "recommendations": "## Rekomendacje\n\nBrak rekomendacji.",
    "supporting_data": "## Dane źródłowe\n\n- Liczba rekordów: 0\n- Jakość danych: 0.0%\n- Kompletność analizy: 0.0%",
}


@pytest.fixture()
def answers(spark):
    rows = [(1, "a", f"Here: {json.dumps(ANSWER)} as asked"), (2, "a", '{"content": 1}'), (3, "a", "no answer")]
    return spark.createDataFrame(rows, "response_id long, scope string, text string")


@pytest.mark.parametrize("section", SECTIONS)
def test_sections(answers, section):
    got = {r.response_id: r.markdown for r in reports.render_section(answers, section).collect()}
    assert got[1] == SECTIONS[section] and got.keys() == {1, 2}
    assert section not in EMPTY or got[2] == EMPTY[section]


def test_whole_report(answers):
    got = {r.response_id: (r.is_valid, r.report) for r in reports.render_stored_reports(answers, F.lit("2026-03-30 08:00:00")).collect()}
    footer = "---\nWygenerowano: 2026-03-30 08:00:00 | Poziom pewności: Wysoki"
    assert got[1] == (True, "\n\n".join(["# Raport analizy ruchu sieciowego", *SECTIONS.values(), footer]))
    notice = "Zapisana odpowiedź nie zawiera analizy w oczekiwanym układzie, więc raportu nie utworzono."
    assert got[2][0] and got[3] == (False, f"# Raport analizy ruchu sieciowego\n\n## Analiza niedostępna\n\n{notice}")


def test_answers_to_questions(spark, scratch_dir):
    log = {"date": "2026-03-02", "time": "10:00:00", "srcname": "host-1", "app": "Facebook", "duration": 5400}
    spark.createDataFrame([tuple(log.get(f.name) for f in LOADER_SCHEMA)], LOADER_SCHEMA).write.parquet(f"{scratch_dir}/traffic_logs.parquet")
    turns = [(1, "Top aplikacje"), (2, "Kto spędza najwięcej czasu na social media?"), (3, "")]
    spark.createDataFrame([(c, 0, "user", t) for c, t in turns], "conv_id long, turn long, role string, text string").write.parquet(f"{scratch_dir}/chat_turns.parquet")
    got = {r.conv_id: r.result_text for r in conversation_reports.answered_questions(spark, scratch_dir).collect()}
    table = lambda header, row: f"Znaleziono 1 wyników:\n\n{header}\n{'-' * 80}\n{row}"
    assert got == {
        1: table("app | usage_count | total_seconds | total_hours | unique_users", "Facebook | 1 | 5400.0 | 1.5 | 1"),
        2: table("user | total_seconds | total_hours | sessions", "host-1 | 5400.0 | 1.5 | 1"),
        3: table(" | ".join(LOADER_SCHEMA.names), " | ".join(str(log.get(n)) for n in LOADER_SCHEMA.names)),
    }
