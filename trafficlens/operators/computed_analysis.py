"""A full analysis per scope computed from the logs, in the stored-answer layout.

The statistics, findings, trends and recommendations of `analysis` are put
together per scope as one nested row with the sections of a stored answer
(`insights`, `trends`, `statistics`, `recommendations`, overall confidence,
completeness). Every collected list is bounded: at most one finding per rule,
one recommendation per finding, and one trend per app, strongest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.catalog import INSIGHT_RULES
from trafficlens.operators import analysis, usage

# Finding texts per rule (Polish): title and description templates; {m} is the
# measure and {t} the threshold.
FINDING_TEXT = {
    "policy_violations": (
        "Social media w godzinach pracy",
        "{m} sesji social media w godzinach pracy bez blokady (próg {t}).",
    ),
    "time_waste": (
        "Długi czas na aplikacjach niebiznesowych",
        "Najgorszego dnia {m} minut w aplikacjach niebiznesowych (próg {t}).",
    ),
    "security_risk": (
        "Sesje z aplikacjami podwyższonego ryzyka",
        "{m} sesji z aplikacjami o ryzyku podwyższonym (próg {t}).",
    ),
    "productivity_analysis": (
        "Niska produktywność w godzinach pracy",
        "{m}% czasu pracy przypadło na aplikacje niebiznesowe (próg {t}%).",
    ),
}

# Effort of each action and how its success is measured (Polish).
ACTION_DETAILS = {
    "policy_violations": ("średni", ["liczba sesji social media w godzinach pracy"]),
    "time_waste": ("niski", ["minuty dziennie w aplikacjach niebiznesowych"]),
    "security_risk": ("wysoki", ["liczba sesji z aplikacjami ryzykownymi"]),
    "productivity_analysis": ("średni", ["udział czasu niebiznesowego w godzinach pracy"]),
}


def _ordered_items(entries: Column) -> Column:
    """Sort collected (o, item) entries by `o` and keep the items.

    The comparator looks only at `o`: the default ordering rejects structs
    that hold maps.
    """
    def by_order(a: Column, b: Column) -> Column:
        return F.when(a.getField("o") < b.getField("o"), -1).when(a.getField("o") > b.getField("o"), 1).otherwise(0)

    return F.transform(F.array_sort(entries, by_order), lambda x: x.getField("item"))


def _finding_title(category: Column) -> Column:
    expr = F.lit(None).cast("string")
    for cat, (title, _) in FINDING_TEXT.items():
        expr = F.when(category == cat, F.lit(title)).otherwise(expr)
    return expr


def _finding_description(category: Column, measure: Column, threshold: Column) -> Column:
    expr = F.lit(None).cast("string")
    for cat, (_, template) in FINDING_TEXT.items():
        before, rest = template.split("{m}")
        middle, after = rest.split("{t}")
        text = F.concat(F.lit(before), F.format_number(measure, 1), F.lit(middle), F.format_number(threshold, 0), F.lit(after))
        expr = F.when(category == cat, text).otherwise(expr)
    return expr


def findings_and_actions(insights: DataFrame) -> DataFrame:
    """Per scope with findings: `insights` and `recommendations`, lists in the stored-answer layout and the rules' order."""
    order = F.array_position(F.array(*[F.lit(c) for c, _, _ in INSIGHT_RULES]), F.col("category"))
    effort = F.create_map(*[x for c, (e, _) in ACTION_DETAILS.items() for x in (F.lit(c), F.lit(e))])
    measures = F.create_map(*[x for c, (_, m) in ACTION_DETAILS.items() for x in (F.lit(c), F.array(*map(F.lit, m)))])
    # Findings and their recommendations come from the same rows, so one
    # aggregation per scope gathers both lists.
    findings = insights.select("*", *analysis.recommendation_columns()).select(
        "scope",
        F.struct(
            order.alias("o"),
            F.struct(
                F.col("category"),
                _finding_title(F.col("category")).alias("title"),
                _finding_description(F.col("category"), F.col("measure"), F.col("threshold")).alias("description"),
                F.col("confidence"),
                F.col("impact"),
                F.create_map(F.lit("measure"), F.col("measure").cast("string"), F.lit("threshold"), F.col("threshold").cast("string")).alias("supporting_data"),
            ).alias("item"),
        ).alias("x"),
        F.struct(
            F.col("action_rank").alias("o"),
            F.struct(
                F.col("priority"),
                F.col("action").alias("title"),
                F.concat(F.lit("Odpowiedź na ustalenie: "), F.col("category")).alias("description"),
                F.col("priority").alias("estimated_impact"),
                effort[F.col("category")].alias("implementation_effort"),
                measures[F.col("category")].alias("success_metrics"),
            ).alias("item"),
        ).alias("y"),
    )
    return findings.groupBy("scope").agg(
        _ordered_items(F.collect_list("x")).alias("insights"), _ordered_items(F.collect_list("y")).alias("recommendations")
    )


def daily_totals(logs: DataFrame, scope: str = "srcname") -> DataFrame:
    """Per non-NULL scope, app and day, everything that the scope's analysis adds up: the logs are read once."""
    cells = sum((F.count(c) for c in ("srcname", "app", "duration_ms", "bytes_sent", "bytes_received")), F.count("ts"))
    more = {
        "first_ts": F.min("ts"), "last_ts": F.max("ts"), "ms": F.sum("duration_ms"), "timed": F.count("duration_ms"),
        "bytes": F.sum(usage._total_bytes()), "filled": cells, "with_ts": F.count("ts"),
    }
    return analysis.daily_measures(logs.where(F.col(scope).isNotNull()), [F.col(scope).alias("scope"), "app"], more=more)


def _statistics(days: DataFrame) -> DataFrame:
    return days.groupBy("scope").agg(
        F.sum("rows").alias("total_records"),
        F.min("first_ts").alias("date_start"),
        F.max("last_ts").alias("date_end"),
        F.sum("ms").alias("total_duration"),
        F.try_divide(F.sum("ms").cast("double"), F.sum("timed")).alias("average_duration"),
        F.sum("bytes").alias("total_bytes"),
        F.countDistinct("app").alias("unique_apps"),
        (F.sum("filled") / (F.sum("rows") * F.lit(6.0))).alias("data_quality_score"),
        (F.sum("with_ts") / F.sum("rows")).alias("data_completeness"),
    )


def computed_analyses(logs: DataFrame, scope: str = "srcname", generated_at: str | None = None) -> DataFrame:
    """One row per non-NULL scope: (scope, analysis) with `analysis` in the stored-answer layout."""
    return analyses_of_days(daily_totals(logs, scope), generated_at)


def analyses_of_days(days: DataFrame, generated_at: str | None = None) -> DataFrame:
    """`computed_analyses` from the daily totals, which are best written first: they are read several times."""
    stats = _statistics(days)
    sums = [F.sum(c).alias(c) for c in analysis.DAILY_MEASURES]
    insights = analysis.fired_rules(analysis.measures_of_days(days.groupBy("scope", "log_date").agg(*sums), "scope"))
    series = days.where("log_date IS NOT NULL").select("scope", "app", "log_date", F.coalesce("ms", F.lit(0)).cast("double").alias("value"))
    trends = analysis.detect_trends(None, scope="scope", daily=series)
    finding_items = findings_and_actions(insights)

    strength = Window.partitionBy("scope").orderBy(F.abs(F.col("magnitude")).desc_nulls_last(), F.col("key").asc_nulls_last())
    trend_items = trends.withColumn("_r", F.row_number().over(strength)).select(
        "scope",
        F.struct(
            F.col("_r").alias("o"),
            F.struct(
                F.concat(F.coalesce(F.col("key"), F.lit("(brak aplikacji)")), F.lit(" – czas sesji")).alias("metric"),
                F.col("direction"),
                F.col("magnitude"),
                F.col("time_period"),
                F.col("significance"),
            ).alias("item"),
        ).alias("x"),
    ).groupBy("scope").agg(_ordered_items(F.collect_list("x")).alias("trends"))

    statistics = F.struct(
        F.col("total_records"),
        F.struct(
            F.date_format("date_start", "yyyy-MM-dd").alias("start"), F.date_format("date_end", "yyyy-MM-dd").alias("end")
        ).alias("date_range"),
        F.create_map(
            F.lit("total_duration"), F.col("total_duration").cast("double"),
            F.lit("average_duration"), F.col("average_duration"),
            F.lit("total_bytes"), F.col("total_bytes").cast("double"),
            F.lit("unique_apps"), F.col("unique_apps").cast("double"),
        ).alias("key_metrics"),
        F.col("data_quality_score"),
    )
    out = stats.join(finding_items, "scope", "left").join(trend_items, "scope", "left")
    empty = F.array()
    confidence = F.when(F.col("total_records") >= 50, "high").when(F.col("total_records") >= 20, "medium").otherwise("low")
    doc = F.struct(
        F.coalesce(F.col("insights"), empty.cast(finding_items.schema["insights"].dataType)).alias("insights"),
        F.coalesce(F.col("trends"), empty.cast(trend_items.schema["trends"].dataType)).alias("trends"),
        statistics.alias("statistics"),
        F.coalesce(F.col("recommendations"), empty.cast(finding_items.schema["recommendations"].dataType)).alias("recommendations"),
        confidence.alias("confidence_overall"),
        F.col("data_completeness"),
        F.lit(generated_at).cast("string").alias("analysis_timestamp"),
    )
    return out.select("scope", doc.alias("analysis"))
