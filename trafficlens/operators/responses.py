"""Stored analysis answers and stored query results.

Answers are text that should hold one JSON object with the sections
`insights`, `trends`, `recommendations` (lists) and `statistics` (an object).
Parsing is strict and runs in the JVM (see `trafficlens.functions.jsontext`);
each answer is one row, so the work is spread over tasks like any other scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.catalog import (
    CONFIDENCE_PL,
    DIRECTION_PL,
    NO_CHANGE_PL,
    PRIORITIES,
    TOP_FINDING_FALLBACK_PL,
    UNKNOWN_METRIC_PL,
)
from trafficlens.functions import jsontext as J
from trafficlens.functions.numbers import format_bytes, format_count, format_duration, format_signed_percent

LIST_SECTIONS = ["insights", "trends", "recommendations"]
ALL_SECTIONS = ["insights", "trends", "statistics", "recommendations"]
CONTENT_KEYS = ["insights", "analysis", "content"]
INSIGHT_FIELDS = ["category", "title", "description", "confidence", "impact", "supporting_data"]


def parsed_answers(df: DataFrame, text_col: str = "text", id_col: str = "response_id") -> DataFrame:
    """(id, text, doc): `doc` is the parsed object as VARIANT, NULL when it does not parse."""
    return df.select(F.col(id_col), F.col(text_col).alias("text"), J.parse_strict_object(F.col(text_col)).alias("doc"))


def _sections_ok(doc: Column) -> Column:
    """Every list section is absent or a list."""
    ok = doc.isNotNull()
    for s in LIST_SECTIONS:
        f = J.field(doc, s)
        ok = ok & (f.isNull() | J.kind(f).startswith("ARRAY"))
    return ok


def accepted_rows(df: DataFrame, row: Column, id_col: str = "response_id", text_col: str = "text") -> DataFrame:
    """(id, fields of `row`) for each answer that parses with list sections as lists.

    `row` is a struct built from the column `doc`. Refused answers yield no row
    through a generator over an empty list rather than a filter: a filter would
    be pushed below the parsing projection and repeat the parse in every
    expression that reads the document.
    """
    parsed = parsed_answers(df, text_col, id_col)
    return parsed.select(F.col(id_col), F.inline(F.when(_sections_ok(F.col("doc")), F.array(row))))


def _section(doc: Column, name: str) -> Column:
    """A list section as ARRAY<VARIANT>; an absent section is an empty list."""
    return F.coalesce(J.list_field(doc, name), F.array().cast("array<variant>"))


def parse_analysis_json(df: DataFrame, text_col: str = "text", id_col: str = "response_id", prefix_chars: int = 500) -> DataFrame:
    """Per answer: parse_ok, section sizes, whether statistics is an object, and a prefix on failure."""
    parsed = parsed_answers(df, text_col, id_col)
    doc = F.col("doc")
    ok = _sections_ok(doc)
    counts = [F.when(ok, F.size(_section(doc, s))).cast("int").alias(f"{s[:-1]}_count") for s in LIST_SECTIONS]
    return parsed.select(
        F.col(id_col),
        ok.alias("parse_ok"),
        *counts,
        (ok & F.coalesce(J.kind(J.field(doc, "statistics")).startswith("OBJECT"), F.lit(False))).alias("has_statistics"),
        F.when(~ok, F.substring(F.col("text"), 1, prefix_chars)).alias("raw_prefix"),
    )


def validate_analysis(df: DataFrame, text_col: str = "text", id_col: str = "response_id") -> DataFrame:
    """Per answer: valid if it holds insights, analysis or content; and whether all four sections are there."""
    parsed = parsed_answers(df, text_col, id_col)
    keys = J.object_keys(F.col("doc"))
    has_any = F.coalesce(F.arrays_overlap(keys, F.array(*map(F.lit, CONTENT_KEYS))), F.lit(False))
    has_all = F.coalesce(F.size(F.array_except(F.array(*map(F.lit, ALL_SECTIONS)), keys)) == 0, F.lit(False))
    return parsed.select(F.col(id_col), has_any.alias("is_valid"), has_all.alias("has_all_sections"))


def _items(df: DataFrame, section: str, id_col: str) -> DataFrame:
    """One row per element of a list section of accepted answers: (id, position, item)."""
    parsed = parsed_answers(df, id_col=id_col)
    doc = F.col("doc")
    items = F.when(_sections_ok(doc), _section(doc, section))
    return parsed.select(F.col(id_col), F.posexplode(items).alias("position", "item"))


def scope_periods(logs: DataFrame, every: str = "ALL") -> DataFrame:
    """Rows (scope, records, first_day, last_day) for each user, each policy, and all rows together.

    The logs are read once. A row counts once for a user and a policy of the same name.
    """
    scopes = F.array_distinct(F.array("srcname", "policyname", F.lit(every)))
    return logs.select("log_date", F.explode(scopes).alias("scope")).where("scope IS NOT NULL").groupBy("scope").agg(
        F.count(F.lit(1)).alias("records"), F.min("log_date").alias("first_day"), F.max("log_date").alias("last_day")
    )


def audit_stored_analyses(answers: DataFrame, logs: DataFrame, id_col: str = "response_id") -> DataFrame:
    """The record count and period that each accepted answer claims, beside those of its scope's log rows.

    `records_match` and `period_match` are NULL where the answer makes no such claim.
    """
    statistics = J.field(F.col("doc"), "statistics")
    total, dates = J.field(statistics, "total_records"), J.field(statistics, "date_range")
    whole = F.when(J.kind(total).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(total, "$", "bigint"))
    claims = F.struct(whole.alias("claimed_records"), J.text_field(dates, "start").alias("claimed_start"), J.text_field(dates, "end").alias("claimed_end"))
    accepted = accepted_rows(answers.withColumn("answer", F.struct(id_col, "scope")), claims, "answer").select("answer.*", "claimed_records", "claimed_start", "claimed_end")
    scoped = accepted.join(scope_periods(logs), "scope", "left")
    records = F.coalesce("records", F.lit(0))
    is_day = lambda claim, day: F.coalesce(F.col(claim) == F.date_format(day, "yyyy-MM-dd"), F.lit(False))
    claimed = F.col("claimed_start").isNotNull() & F.col("claimed_end").isNotNull()
    return scoped.select(
        id_col, "scope", "claimed_records", records.alias("actual_records"), (F.col("claimed_records") == records).alias("records_match"),
        "claimed_start", "claimed_end", F.col("first_day").alias("actual_start"), F.col("last_day").alias("actual_end"),
        F.when(claimed, is_day("claimed_start", "first_day") & is_day("claimed_end", "last_day")).alias("period_match"),
    )


def _has_exactly(item: Column, fields: tuple[str, ...]) -> Column:
    """Whether the item is an object with just these keys."""
    return F.coalesce(F.array_sort(J.object_keys(item)) == F.array_sort(F.array(*map(F.lit, fields))), F.lit(False))


def flatten_trends(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Trends as typed rows with their position; item_ok when exactly the five fields are there."""
    item = F.col("item")
    magnitude = J.field(item, "magnitude")
    number = F.when(J.kind(magnitude).rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT)"), F.try_variant_get(magnitude, "$", "double"))
    return _items(df, "trends", id_col).select(
        F.col(id_col),
        F.col("position").cast("int"),
        *[J.text_field(item, f).alias(f) for f in ("metric", "direction")],
        number.alias("magnitude"),
        *[J.text_field(item, f).alias(f) for f in ("time_period", "significance")],
        _has_exactly(item, ("metric", "direction", "magnitude", "time_period", "significance")).alias("item_ok"),
    )


def flatten_recommendations(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Recommendations as typed rows with their position; item_ok when exactly the six fields are there."""
    item = F.col("item")
    texts = ("priority", "title", "description", "estimated_impact", "implementation_effort")
    metrics = J.list_field(item, "success_metrics")
    only_text = F.forall(metrics, lambda m: F.coalesce(J.kind(m) == "STRING", F.lit(False)))
    return _items(df, "recommendations", id_col).select(
        F.col(id_col),
        F.col("position").cast("int"),
        *[J.text_field(item, f).alias(f) for f in texts],
        F.when(only_text, F.transform(metrics, lambda m: F.try_variant_get(m, "$", "string"))).alias("success_metrics"),
        _has_exactly(item, (*texts, "success_metrics")).alias("item_ok"),
    )


def flatten_analysis(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Insights as typed rows with their position; item_ok when exactly the six fields are there."""
    items = _items(df, "insights", id_col)
    item = F.col("item")
    keys = J.object_keys(item)
    exact = F.coalesce(F.array_sort(keys) == F.array_sort(F.array(*map(F.lit, INSIGHT_FIELDS))), F.lit(False))
    support = J.field(item, "supporting_data")
    support_map = F.when(J.kind(support).startswith("OBJECT"), F.try_variant_get(support, "$", "map<string,string>"))
    return items.select(
        F.col(id_col),
        F.col("position").cast("int"),
        *[J.text_field(item, f).alias(f) for f in INSIGHT_FIELDS[:5]],
        support_map.alias("supporting_data"),
        exact.alias("item_ok"),
    )


def executive_summary(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Figures of each answer's executive summary: records, high-impact count, confidence, top finding."""
    doc = F.col("doc")
    insights = _section(doc, "insights")
    high = F.filter(insights, lambda i: F.coalesce(J.text_field(i, "impact") == "high", F.lit(False)))
    conf_map = F.create_map(*[x for k, v in CONFIDENCE_PL.items() for x in (F.lit(k), F.lit(v))])
    confidence = F.coalesce(conf_map[J.text_field(doc, "confidence_overall")], F.lit(CONFIDENCE_PL["medium"]))
    first_high = F.try_element_at(high, F.lit(1))
    title = F.when(
        first_high.isNotNull(), F.coalesce(J.text_field(first_high, "title"), F.lit(TOP_FINDING_FALLBACK_PL))
    )
    total = F.coalesce(F.try_variant_get(doc, "$.statistics.total_records", "bigint"), F.lit(0)).cast("bigint")
    row = F.struct(
        total.alias("total_records"),
        F.size(high).cast("int").alias("high_impact_count"),
        confidence.alias("confidence"),
        title.alias("top_insight_title"),
    )
    return accepted_rows(df, row, id_col=id_col)


def _magnitude_text(m: Column) -> Column:
    num = F.when(J.is_number(m), F.try_variant_get(m, "$", "double"))
    return F.when(num.isNull() | (num == 0), F.lit(NO_CHANGE_PL)).otherwise(format_signed_percent(num))


def _direction_pl(d: Column) -> Column:
    names = F.create_map(*[x for k, v in DIRECTION_PL.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(names[d], F.lit(DIRECTION_PL["stable"]))


def render_trends(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Per stored trend: direction in Polish and the signed percentage change."""
    items = _items(df, "trends", id_col)
    item = F.col("item")
    metric = J.field(item, "metric")
    metric_text = F.when(metric.isNull() | (J.kind(metric) == "VOID"), F.lit(UNKNOWN_METRIC_PL)).otherwise(
        F.try_variant_get(metric, "$", "string")
    )
    return items.select(
        F.col(id_col),
        F.col("position").cast("int"),
        metric_text.alias("metric"),
        _direction_pl(J.text_field(item, "direction")).alias("direction_pl"),
        _magnitude_text(J.field(item, "magnitude")).alias("change_text"),
    )


def rank_recommendations(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Recommendations with a known priority, ordered by priority and numbered within it."""
    items = _items(df, "recommendations", id_col)
    item = F.col("item")
    priority = J.text_field(item, "priority")
    order = F.array_position(F.array(*map(F.lit, PRIORITIES)), priority).cast("int")
    ranked = items.select(
        F.col(id_col),
        F.col("position").cast("int"),
        priority.alias("priority"),
        order.alias("priority_order"),
        J.text_field(item, "title").alias("title"),
    ).where(F.col("priority_order") > 0)
    w = Window.partitionBy(id_col, "priority").orderBy("position")
    return ranked.select(
        id_col, "position", "priority", "priority_order", F.row_number().over(w).cast("int").alias("number"), "title"
    )


def format_metric_value(name: Column, value: Column) -> Column:
    """A metric value as report text, in a format picked from the lower-cased name.

    Numbers: a duration if the name holds duration, time or czas; bytes if it
    holds byte; else a count. Strings pass through; JSON null prints None.
    """
    lname = F.lower(name)
    k = J.kind(value)
    integral = k.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    as_double = F.try_variant_get(value, "$", "double")
    count_text = F.when(integral, format_count(F.try_variant_get(value, "$", "bigint"))).otherwise(format_count(as_double))
    number_text = (
        F.when(lname.rlike("duration|time|czas"), format_duration(as_double))
        .when(lname.contains("byte"), format_bytes(as_double))
        .otherwise(count_text)
    )
    return (
        F.when(k == "VOID", F.lit("None"))
        .when(J.is_number(value), number_text)
        .when(k == "STRING", F.try_variant_get(value, "$", "string"))
        .when(k == "BOOLEAN", F.initcap(F.try_variant_get(value, "$", "string")))
        .otherwise(F.to_json(value))
    )


def format_metrics(df: DataFrame, id_col: str = "response_id") -> DataFrame:
    """One row per answer and key metric, with the metric rendered as report text."""
    parsed = parsed_answers(df, id_col=id_col)
    doc = F.col("doc")
    metrics = J.field(doc, "statistics")
    km = F.when(
        _sections_ok(doc) & J.kind(metrics).startswith("OBJECT"),
        F.try_variant_get(metrics, "$.key_metrics", "map<string,variant>"),
    )
    exploded = parsed.select(F.col(id_col), F.explode(km).alias("metric", "value"))
    return exploded.select(id_col, "metric", format_metric_value(F.col("metric"), F.col("value")).alias("text"))


def score_result_completeness(results: DataFrame, by: str = "scope", scale: int = 100) -> DataFrame:
    """Per scope: counted lines of its usable results, and min(1, lines / scale).

    A result counts unless it is NULL or contains `error` in any case; it adds
    its count of line breaks, or 1 if it has none.
    """
    text = F.col("result")
    usable = text.isNotNull() & ~F.lower(text).contains("error")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = F.when(usable, F.greatest(breaks, F.lit(1))).otherwise(F.lit(0))
    agg = results.groupBy(F.col(by).alias("scope")).agg(F.sum(lines).cast("bigint").alias("records"))
    return agg.select(
        "scope",
        "records",
        F.least(F.lit(1.0), F.col("records") / F.lit(float(scale))).alias("score"),
        F.lit(True).alias("valid"),
    )


def classify_result_status(results: DataFrame, id_col: str = "result_id") -> DataFrame:
    """success, empty or error from each stored result's text and rows (stored status unused)."""
    text = F.lower(F.col("result"))
    no_rows = F.col("data").isNull() | (F.size(F.col("data")) == 0)
    status = (
        F.when(text.isNull() | (text == "") | text.contains("error"), F.lit("error"))
        .when(no_rows & (text.contains("no results") | text.contains("empty")), F.lit("empty"))
        .otherwise(F.lit("success"))
    )
    return results.select(F.col(id_col), status.alias("status"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the result tables, which need no JSON parsing.

SCORE_RESULT_COMPLETENESS_SQL = """
SELECT scope, CAST(SUM(CASE WHEN result IS NOT NULL AND NOT contains(lower(result), 'error')
                            THEN greatest(length(result) - length(replace(result, chr(10), '')), 1) ELSE 0 END) AS BIGINT) AS records,
       least(1.0, SUM(CASE WHEN result IS NOT NULL AND NOT contains(lower(result), 'error')
                           THEN greatest(length(result) - length(replace(result, chr(10), '')), 1) ELSE 0 END) / 100.0) AS score,
       true AS valid
FROM query_results GROUP BY scope
"""

CLASSIFY_RESULT_STATUS_SQL = """
SELECT result_id,
       CASE WHEN result IS NULL OR result = '' OR contains(lower(result), 'error') THEN 'error'
            WHEN (data IS NULL OR len(data) = 0) AND (contains(lower(result), 'no results') OR contains(lower(result), 'empty')) THEN 'empty'
            ELSE 'success' END AS status
FROM query_results
"""
