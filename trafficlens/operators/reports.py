"""Rendered text: result tables and Markdown analysis reports.

Reports are built on executors, one row per analysis, from Column expressions
(higher-order functions over the analysis sections), so rendering a report for
every user is one job with no Python in the hot path. A renderer takes the
analysis as a VARIANT, so stored answers and analyses computed from the logs
(turned into JSON) share the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.catalog import (
    CONFIDENCE_PL,
    CONFIDENCE_TITLE_PL,
    INSIGHT_SECTION_ORDER,
    PRIORITIES,
    PRIORITY_PL,
    RESULT_COUNT_LINE,
)
from trafficlens.functions import jsontext as J
from trafficlens.functions.numbers import format_count, format_decimal, python_float_text
from trafficlens.operators import responses as R
from trafficlens.operators.normalize import LOGS_CTE_SQL
from trafficlens.operators.ranking import top_k

RULE_LINE = "-" * 80


def value_text(c: Column, data_type: T.DataType) -> Column:
    """A cell as text, the way the fixed queries print it: NULL is `None`, doubles as Python prints them."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = python_float_text(c.cast("double"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def render_table(logs: DataFrame, n: int = 5) -> DataFrame:
    """Each user's top `n` apps by sessions, rendered as the fixed queries' result table.

    Aggregating to (user, app) and keeping the top `n` bounds every collected
    group to `n` short lines, however many rows a user has.
    """
    per_app = logs.where(F.col("srcname").isNotNull()).groupBy("srcname", "app").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_ms").alias("_ms")
    )
    per_app = per_app.select("srcname", "app", "sessions", (F.col("_ms") / 1000).cast("bigint").alias("duration_s"))
    top = top_k(per_app, "sessions", n, ["app"], per=["srcname"], rank_column="_rank")
    rendered = result_text_ordered(top, by="srcname", rank="_rank", columns=["app", "sessions", "duration_s"])
    return rendered.select("srcname", "text")


def result_text_ordered(df: DataFrame, by: str | None, rank: str, columns: Sequence[str]) -> DataFrame:
    """Rows as the plain-text result table, one text per `by` group (or one in all).

    Lines: the count line, a blank line, the column names joined by ` | `, 80
    dashes, then one line per row in `rank` order (the rank is not printed).
    Only the count line when there are no rows. Callers bound each group first
    (a top-k), so the collected lines stay small.
    """
    fields = {f.name: f for f in df.schema.fields}
    header = " | ".join(columns)
    line = F.concat_ws(" | ", *[value_text(F.col(c), fields[c].dataType) for c in columns])
    keys = [by] if by else []
    keyed = df.select(*keys, F.struct(F.col(rank).alias("k"), line.alias("line")).alias("_row"))
    agg = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_list("_row")).alias("_rows"))
    lines = F.array_join(F.transform(F.col("_rows"), lambda r: r.getField("line")), "\n")
    prefix, suffix = RESULT_COUNT_LINE.split("{n}")
    first = F.concat(F.lit(prefix), F.col("row_count").cast("string"), F.lit(suffix))
    text = F.when(F.col("row_count") == 0, first).otherwise(
        F.concat(first, F.lit("\n\n" + header + "\n" + RULE_LINE + "\n"), lines)
    )
    return agg.select(*keys, F.col("row_count").cast("bigint").alias("row_count"), text.alias("text"))


# ---------------------------------------------------------------------------
# Markdown sections of an analysis held as a VARIANT.

def _label(value: Column, names: dict[str, str], default: str) -> Column:
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[value], F.lit(default))


_CONFIDENCE_BADGE = {"high": "pewność wysoka", "medium": "pewność średnia", "low": "pewność niska"}
_IMPACT_BADGE = {"high": "wpływ wysoki", "medium": "wpływ średni", "low": "wpływ niski"}
_SECTION_TITLES = {
    "usage_patterns": "Wzorce użytkowania",
    "performance": "Wydajność",
    "security": "Bezpieczeństwo",
    "trends": "Trendy",
    "policy_violations": "Naruszenia zasad",
    "time_waste": "Strata czasu",
    "security_risk": "Ryzyko bezpieczeństwa",
    "productivity_analysis": "Produktywność",
}


def _text_or(item: Column, name: str, default: str) -> Column:
    return F.coalesce(J.text_field(item, name), F.lit(default))


def insights_markdown(doc: Column) -> Column:
    """The findings section: grouped by category in a fixed order, then any other categories."""
    items = R._section(doc, "insights")

    def line(i: Column) -> Column:
        return F.concat(
            F.lit("- **"), _text_or(i, "title", "Ustalenie"), F.lit("** ("),
            _label(J.text_field(i, "confidence"), _CONFIDENCE_BADGE, _CONFIDENCE_BADGE["medium"]), F.lit(", "),
            _label(J.text_field(i, "impact"), _IMPACT_BADGE, _IMPACT_BADGE["medium"]), F.lit(")\n  "),
            _text_or(i, "description", "Brak opisu"),
        )

    def in_category(cat: str):
        return lambda i: F.coalesce(J.text_field(i, "category") == cat, F.lit(False))

    blocks = []
    for cat in INSIGHT_SECTION_ORDER:
        chosen = F.filter(items, in_category(cat))
        blocks.append(
            F.when(F.size(chosen) > 0, F.concat(F.lit(f"### {_SECTION_TITLES[cat]}\n\n"), F.array_join(F.transform(chosen, line), "\n\n")))
        )
    others = F.filter(
        items, lambda i: ~F.coalesce(J.text_field(i, "category").isin(INSIGHT_SECTION_ORDER), F.lit(False))
    )
    blocks.append(F.when(F.size(others) > 0, F.concat(F.lit("### Inne\n\n"), F.array_join(F.transform(others, line), "\n\n"))))
    body = F.concat_ws("\n\n", *blocks)
    return F.concat(
        F.lit("## Ustalenia\n\n"),
        F.when(F.size(items) == 0, F.lit("Brak istotnych ustaleń.")).otherwise(body),
    )


def trends_markdown(doc: Column) -> Column:
    """The trends section: metric, signed change and direction, period and significance."""
    items = R._section(doc, "trends")

    def line(t: Column) -> Column:
        metric = F.coalesce(J.text_field(t, "metric"), F.lit("Nieznana metryka"))
        return F.concat(
            F.lit("- **"), metric, F.lit("**: "), R._magnitude_text(J.field(t, "magnitude")),
            F.lit(" ("), R._direction_pl(J.text_field(t, "direction")), F.lit("), okres "),
            _text_or(t, "time_period", "analizowany"), F.lit(", istotność "), _text_or(t, "significance", "średnia"),
        )

    return F.concat(
        F.lit("## Trendy\n\n"),
        F.when(F.size(items) == 0, F.lit("Brak wyraźnych trendów w badanym okresie.")).otherwise(
            F.array_join(F.transform(items, line), "\n")
        ),
    )


def recommendations_markdown(doc: Column) -> Column:
    """The recommendations section: by priority, numbered within each, with impact, effort and measures."""
    items = R._section(doc, "recommendations")

    def block(p: str) -> Column:
        chosen = F.filter(items, lambda r: F.coalesce(J.text_field(r, "priority") == p, F.lit(False)))

        def line(r: Column, i: Column) -> Column:
            metrics = F.try_variant_get(J.field(r, "success_metrics"), "$", "array<string>")
            metrics_line = F.when(
                F.size(F.coalesce(metrics, F.array().cast("array<string>"))) > 0,
                F.concat(F.lit("\n   - Mierniki sukcesu: "), F.array_join(metrics, ", ")),
            ).otherwise(F.lit(""))
            return F.concat(
                (i + 1).cast("string"), F.lit(". **"), _text_or(r, "title", "Rekomendacja"), F.lit("**\n   "),
                _text_or(r, "description", "Brak opisu"),
                F.lit("\n   - Wpływ: "), _text_or(r, "estimated_impact", "nieznany"),
                F.lit("\n   - Nakład pracy: "), _text_or(r, "implementation_effort", "nieznany"),
                metrics_line,
            )

        return F.when(
            F.size(chosen) > 0,
            F.concat(F.lit(f"### Priorytet: {PRIORITY_PL[p]}\n\n"), F.array_join(F.transform(chosen, line), "\n\n")),
        )

    body = F.concat_ws("\n\n", *[block(p) for p in PRIORITIES])
    return F.concat(
        F.lit("## Rekomendacje\n\n"),
        F.when(body == "", F.lit("Brak rekomendacji.")).otherwise(body),
    )


def supporting_data_markdown(doc: Column) -> Column:
    """Record count, date range, quality and completeness, timing if it was measured, then the formatted key metrics."""
    stats = J.field(doc, "statistics")
    total = F.coalesce(F.try_variant_get(stats, "$.total_records", "bigint"), F.lit(0))
    start = F.try_variant_get(stats, "$.date_range.start", "string")
    end = F.try_variant_get(stats, "$.date_range.end", "string")
    quality = F.coalesce(F.try_variant_get(stats, "$.data_quality_score", "double"), F.lit(0.0))
    complete = F.coalesce(F.try_variant_get(doc, "$.data_completeness", "double"), F.lit(0.0))
    timing = F.try_variant_get(doc, "$.processing_time_ms", "double")
    km = F.coalesce(
        F.when(J.kind(stats).startswith("OBJECT"), F.try_variant_get(stats, "$.key_metrics", "map<string,variant>")),
        F.create_map().cast("map<string,variant>"),
    )
    metric_lines = F.transform(
        F.map_entries(km),
        lambda e: F.concat(F.lit("- **"), e.getField("key"), F.lit("**: "), R.format_metric_value(e.getField("key"), e.getField("value"))),
    )
    lines = F.concat_ws(
        "\n",
        F.concat(F.lit("- Liczba rekordów: "), format_count(total)),
        F.when(start.isNotNull() & end.isNotNull() & (start != "") & (end != ""), F.concat(F.lit("- Zakres dat: "), start, F.lit(" – "), end)),
        F.concat(F.lit("- Jakość danych: "), format_decimal(quality * 100, 1), F.lit("%")),
        F.concat(F.lit("- Kompletność analizy: "), format_decimal(complete * 100, 1), F.lit("%")),
        F.when(timing.isNotNull(), F.concat(F.lit("- Czas przetwarzania: "), format_decimal(timing, 0), F.lit(" ms"))),
    )
    metrics = F.when(F.size(metric_lines) > 0, F.concat(F.lit("\n\n### Kluczowe metryki\n\n"), F.array_join(metric_lines, "\n")))
    return F.concat(F.lit("## Dane źródłowe\n\n"), lines, F.coalesce(metrics, F.lit("")))


def summary_markdown(doc: Column) -> Column:
    """The executive summary: records, high-impact findings, confidence and the top finding."""
    items = R._section(doc, "insights")
    high = F.filter(items, lambda i: F.coalesce(J.text_field(i, "impact") == "high", F.lit(False)))
    total = F.coalesce(F.try_variant_get(doc, "$.statistics.total_records", "bigint"), F.lit(0))
    conf = _label(J.text_field(doc, "confidence_overall"), CONFIDENCE_PL, CONFIDENCE_PL["medium"])
    first = F.try_element_at(high, F.lit(1))
    top = F.when(
        first.isNotNull(),
        F.concat(F.lit("Najważniejsze ustalenie: "), _text_or(first, "title", "Zidentyfikowano krytyczny wzorzec"), F.lit(".")),
    ).otherwise(F.lit("Nie wykryto ustaleń o wysokim wpływie; szczegóły poniżej."))
    return F.concat(
        F.lit("## Podsumowanie\n\nPrzeanalizowano "), format_count(total), F.lit(" rekordów: "),
        F.size(high).cast("string"), F.lit(" ustaleń o wysokim wpływie, przy "), conf, F.lit(" poziomie pewności.\n"), top,
    )


def report_markdown(doc: Column, generated_at: Column) -> Column:
    """The full report: summary, findings, trends, recommendations, supporting data and a footer.

    An answer that is not a valid analysis gets a short notice instead.
    """
    keys = J.object_keys(doc)
    valid = F.coalesce(F.arrays_overlap(keys, F.array(*map(F.lit, R.CONTENT_KEYS))), F.lit(False))
    conf_title = _label(J.text_field(doc, "confidence_overall"), CONFIDENCE_TITLE_PL, CONFIDENCE_TITLE_PL["medium"])
    body = F.concat_ws(
        "\n\n",
        F.lit("# Raport analizy ruchu sieciowego"),
        summary_markdown(doc),
        insights_markdown(doc),
        trends_markdown(doc),
        recommendations_markdown(doc),
        supporting_data_markdown(doc),
        F.concat(F.lit("---\nWygenerowano: "), generated_at, F.lit(" | Poziom pewności: "), conf_title),
    )
    notice = F.concat(
        F.lit("# Raport analizy ruchu sieciowego\n\n## Analiza niedostępna\n\n"),
        F.lit("Zapisana odpowiedź nie zawiera analizy w oczekiwanym układzie, więc raportu nie utworzono."),
    )
    return F.when(valid, body).otherwise(notice)


def render_stored_reports(
    answers: DataFrame, generated_at: Column, id_col: str = "response_id", keep: tuple[str, ...] = ("scope",)
) -> DataFrame:
    """One Markdown report per stored answer, with whether the answer was a valid analysis.

    `generated_at` is a column (such as the answer's own time) so output repeats
    run after run. Each answer is parsed once into a column every section reads.
    """
    parsed = answers.select(F.col(id_col), *keep, generated_at.alias("_generated_at"), J.parse_strict_object(F.col("text")).alias("doc"))
    doc = F.col("doc")
    keys = J.object_keys(doc)
    valid = F.coalesce(F.arrays_overlap(keys, F.array(*map(F.lit, R.CONTENT_KEYS))), F.lit(False))
    return parsed.select(F.col(id_col), *keep, valid.alias("is_valid"), report_markdown(doc, F.col("_generated_at")).alias("report"))


def render_section(answers: DataFrame, section: str, id_col: str = "response_id") -> DataFrame:
    """One section of the report for each accepted stored answer."""
    renderers = {
        "insights": insights_markdown,
        "trends": trends_markdown,
        "recommendations": recommendations_markdown,
        "supporting_data": supporting_data_markdown,
        "summary": summary_markdown,
    }
    return R.accepted_rows(answers, F.struct(renderers[section](F.col("doc")).alias("markdown")), id_col=id_col)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

RENDER_TABLE_SQL = LOGS_CTE_SQL + """
, per AS (
  SELECT srcname, app, COUNT(*) AS sessions, CAST(SUM(duration_ms) // 1000 AS BIGINT) AS duration_s,
         row_number() OVER (PARTITION BY srcname ORDER BY COUNT(*) DESC, app ASC NULLS LAST) AS rn
  FROM logs WHERE srcname IS NOT NULL GROUP BY srcname, app
)
SELECT srcname,
       'Znaleziono ' || COUNT(*) || ' wyników:' || chr(10) || chr(10) || 'app | sessions | duration_s' || chr(10)
       || repeat('-', 80) || chr(10)
       || string_agg(COALESCE(app, 'None') || ' | ' || sessions || ' | ' || COALESCE(CAST(duration_s AS VARCHAR), 'None'),
                     chr(10) ORDER BY rn) AS text
FROM per WHERE rn <= 5 GROUP BY srcname
"""
