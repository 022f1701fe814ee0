"""Computed analysis: trends, anomalies, rule-based insights and recommendations.

Everything starts from a daily aggregate (scope, key, day), which is small next
to the logs and reused by every step. Thresholds are parameters; the defaults
are the library's policy.

Daily series. Per key and calendar day, the sum of non-NULL `duration_ms` of
rows with a valid timestamp, with 0 for days without rows, over every day from
the first to the last day of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.catalog import INSIGHT_RULES
from trafficlens.operators.filters import in_working_hours, is_non_business, is_social
from trafficlens.operators.normalize import LOGS_CTE_SQL


def _scope_cols(scope: str | None) -> list[str]:
    return [scope] if scope else []


def daily_series(logs: DataFrame, key: str = "app", metric: str = "duration_ms", scope: str | None = None) -> DataFrame:
    """Sparse daily sums: (scope?, key, log_date, value) for days that have rows."""
    return (
        logs.where(F.col("ts").isNotNull())
        .groupBy(*_scope_cols(scope), key, "log_date")
        .agg(F.coalesce(F.sum(metric), F.lit(0)).cast("double").alias("value"))
    )


def _day_bounds(df: DataFrame) -> tuple[Column, Column]:
    """First and last day of a table with `log_date`, as date literals.

    One small aggregate gives the two values; used as literals they appear in
    many expressions without repeating a subquery, and prune day partitions.
    """
    row = df.agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi")).first()
    return F.lit(row.lo).cast("date"), F.lit(row.hi).cast("date")


def detect_trends(
    logs: DataFrame,
    key: str = "app",
    metric: str = "duration_ms",
    scope: str | None = None,
    min_change_pct: float = 5.0,
    volatile_cv: float = 0.5,
    trend_r: float = 0.4,
    strong_r: float = 0.7,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Classify each key's daily series as increasing, decreasing, stable or volatile.

    `daily` may give the sparse daily series (scope?, key, log_date, value)
    directly, for instance re-aggregated from the daily usage table, so the
    logs need not be scanned again; `logs` is then unused.

    With D days and h = floor(D/2), `magnitude` is the % change from the first h
    days to the last h. `cv` is the population deviation over the mean, `r` the
    correlation of the value with the day index.

    The statistics come from the sparse daily sums: a day without rows adds a
    known term (value 0), so the zero days are never materialised. Deviations
    are taken around the key's mean (two-pass), which keeps them exact enough
    for the thresholds.
    """
    daily = daily if daily is not None else daily_series(logs, key, metric, scope)
    lo, hi = _day_bounds(daily if logs is None else logs.where(F.col("ts").isNotNull()))
    n_days = (F.datediff(hi, lo) + F.lit(1)).cast("double")
    half = F.floor(n_days / 2)
    idx = F.datediff(F.col("log_date"), lo).cast("double")
    group = _scope_cols(scope) + [key]
    w = Window.partitionBy(*[F.col(c) for c in group])
    mean = F.sum("value").over(w) / n_days
    with_mean = daily.select(*group, "value", idx.alias("i"), mean.alias("mean"), n_days.alias("d"), half.alias("h"))
    agg = with_mean.groupBy(*group).agg(
        F.first("mean").alias("mean"),
        F.first("d").alias("d"),
        F.first("h").alias("h"),
        F.count(F.lit(1)).alias("present"),
        F.sum(F.pow(F.col("value") - F.col("mean"), 2)).alias("sq_present"),
        F.sum((F.col("i") - (F.col("d") - 1) / 2) * F.col("value")).alias("co"),
        F.sum(F.when(F.col("i") < F.col("h"), F.col("value")).otherwise(0.0)).alias("first_sum"),
        F.sum(F.when(F.col("i") >= F.col("d") - F.col("h"), F.col("value")).otherwise(0.0)).alias("last_sum"),
    )
    d, m = F.col("d"), F.col("mean")
    var_v = (F.col("sq_present") + (d - F.col("present")) * m * m) / d
    sd_v = F.sqrt(F.greatest(var_v, F.lit(0.0)))
    sd_i = F.sqrt((d * d - 1) / 12)
    cov = F.col("co") / d
    r = F.when((sd_v > 0) & (sd_i > 0), cov / (sd_v * sd_i)).otherwise(F.lit(0.0))
    cv = F.when(m != 0, sd_v / m).otherwise(F.lit(0.0))
    magnitude = F.when(
        F.col("first_sum") != 0, F.lit(100.0) * (F.col("last_sum") - F.col("first_sum")) / F.col("first_sum")
    )
    stats = agg.select(*group, magnitude.alias("magnitude"), cv.alias("cv"), r.alias("r"))
    mag, cv_c, r_c = F.col("magnitude"), F.col("cv"), F.col("r")
    trending = mag.isNotNull() & (F.abs(mag) >= min_change_pct) & ((cv_c <= volatile_cv) | (F.abs(r_c) >= trend_r))
    direction = (
        F.when(trending & (mag > 0), F.lit("increasing"))
        .when(trending, F.lit("decreasing"))
        .when(cv_c > volatile_cv, F.lit("volatile"))
        .otherwise(F.lit("stable"))
    )
    significance = (
        F.when(F.abs(r_c) >= strong_r, F.lit("high")).when(F.abs(r_c) >= trend_r, F.lit("medium")).otherwise(F.lit("low"))
    )
    period = F.concat(F.date_format(lo, "yyyy-MM-dd"), F.lit("/"), F.date_format(hi, "yyyy-MM-dd"))
    out = stats.select(
        *([F.col(scope).alias("scope")] if scope else []),
        F.col(key).alias("key"),
        F.lit(metric).alias("metric"),
        direction.alias("direction"),
        mag.alias("magnitude"),
        period.alias("time_period"),
        significance.alias("significance"),
    )
    return out


def dense_daily_series(daily: DataFrame, key: str, scope: str | None = None) -> DataFrame:
    """The daily series with a 0 for every day without rows.

    Each key explodes into its own list of days (no cross join); the sparse
    sums join back on (key, day) with a NULL-safe key.
    """
    lo, hi = _day_bounds(daily)
    group = _scope_cols(scope) + [key]
    keys = daily.select(*group).distinct()
    grid = keys.select(*group, F.explode(F.sequence(lo, hi)).alias("log_date"))
    sparse = daily.select(*[F.col(c).alias(f"_sparse_{c}") for c in group], F.col("log_date").alias("_sparse_day"), "value")
    cond = [F.col(c).eqNullSafe(F.col(f"_sparse_{c}")) for c in group] + [F.col("log_date") == F.col("_sparse_day")]
    joined = grid.join(sparse, on=cond, how="left")
    return joined.select(*group, "log_date", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def detect_anomalies(
    logs: DataFrame,
    key: str = "app",
    metric: str = "duration_ms",
    window_days: int = 7,
    z_threshold: float = 3.0,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Days whose value is far from the key's previous `window_days` days.

    baseline = mean of the previous days, sd = their sample deviation; a day is
    flagged when sd > 0 and |value - baseline| / sd >= `z_threshold`. A day
    without rows is a 0 and can itself be flagged. The rolling window runs over
    one key's days, a partition bounded by the number of days.
    """
    sparse = daily if daily is not None else daily_series(logs, key, metric)
    dense = dense_daily_series(sparse, key)
    w = Window.partitionBy(key).orderBy("log_date").rowsBetween(-window_days, -1)
    scored = dense.select(
        F.col(key).alias("key"),
        "log_date",
        "value",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("value").over(w).alias("baseline"),
        F.stddev_samp("value").over(w).alias("_sd"),
    )
    scored = scored.where((F.col("_n") == window_days) & (F.col("_sd") > 0))
    scored = scored.withColumn("zscore", (F.col("value") - F.col("baseline")) / F.col("_sd"))
    return scored.where(F.abs(F.col("zscore")) >= z_threshold).select("key", "log_date", "value", "baseline", "zscore")


#: Row count and the parts of the insight measures, which add up over rows.
DAILY_MEASURES = ("rows", "violations", "risky", "work_ms", "work_nb_ms", "nb_ms")


def daily_measures(
    logs: DataFrame, by: list[Column | str], weight: Column | None = None, start: int = 9, end: int = 17, more: dict[str, Column] | None = None
) -> DataFrame:
    """The `DAILY_MEASURES` per `by` and day, and `more` aggregates by name.

    `weight` says for how many equal rows each row stands; one if not given.
    """
    weight = F.lit(1) if weight is None else weight
    work = in_working_hours(start, end)
    nb = is_non_business()
    not_denied = F.coalesce(F.col("action") != "deny", F.lit(True))
    rows = lambda test: F.sum(F.when(test, weight).otherwise(0))
    time = F.col("duration_ms") * weight
    return logs.groupBy(*by, "log_date").agg(
        F.sum(weight).alias("rows"),
        rows(is_social() & work & not_denied).alias("violations"),
        rows(F.col("apprisk") == "elevated").alias("risky"),
        F.sum(F.when(work, time)).alias("work_ms"),
        F.sum(F.when(work & nb, time)).alias("work_nb_ms"),
        F.sum(F.when(nb, time)).alias("nb_ms"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )


def scope_measures(logs: DataFrame, scope: str = "srcname", start: int = 9, end: int = 17) -> DataFrame:
    """Per non-NULL scope: row count and the four insight measures.

    Aggregated first per (scope, day), which spreads a scope holding many rows
    over its days and gives the worst day for the time-waste measure, then per
    scope.
    """
    return measures_of_days(daily_measures(logs.where(F.col(scope).isNotNull()), [scope], start=start, end=end), scope)


def measures_of_days(per_day: DataFrame, scope: str) -> DataFrame:
    """The insight measures of each scope from its daily measures, one row per scope and day."""
    agg = per_day.groupBy(scope).agg(
        F.sum("rows").alias("rows"),
        F.sum("violations").cast("double").alias("policy_violations"),
        F.max(F.when(F.col("log_date").isNotNull(), F.col("nb_ms"))).alias("_worst_nb_ms"),
        F.sum("risky").cast("double").alias("security_risk"),
        F.sum("work_ms").alias("_work_ms"),
        F.sum("work_nb_ms").alias("_work_nb_ms"),
    )
    share = F.try_divide(F.coalesce(F.col("_work_nb_ms"), F.lit(0)).cast("double"), F.col("_work_ms").cast("double"))
    return agg.select(
        F.col(scope).alias("scope"),
        "rows",
        "policy_violations",
        (F.col("_worst_nb_ms") / F.lit(60000.0)).alias("time_waste"),
        "security_risk",
        (F.lit(100.0) * share).alias("productivity_analysis"),
    )


def _level(measure: Column, threshold: Column) -> Column:
    return (
        F.when(measure >= threshold * 1.2, F.lit("high"))
        .when(measure >= threshold * 1.1, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def _confidence(rows: Column) -> Column:
    return F.when(rows >= 50, F.lit("high")).when(rows >= 20, F.lit("medium")).otherwise(F.lit("low"))


def derive_insights(
    logs: DataFrame, scope: str = "srcname", thresholds: dict[str, float] | None = None
) -> DataFrame:
    """One row per scope and fired rule: measure, threshold, impact and confidence.

    A rule fires when its measure reaches its threshold. Impact is `high` from
    1.2 times the threshold and `medium` from 1.1; confidence follows the
    scope's row count (50 and 20).
    """
    return fired_rules(scope_measures(logs, scope), thresholds)


def fired_rules(measures: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """The findings, as `derive_insights` returns them, behind the measures of each scope."""
    limits = {c: t for c, t, _ in INSIGHT_RULES}
    limits.update(thresholds or {})
    items = F.array(
        *[
            F.struct(
                F.lit(i).alias("order"),
                F.lit(c).alias("category"),
                F.col(c).cast("double").alias("measure"),
                F.lit(float(limits[c])).alias("threshold"),
            )
            for i, c in enumerate(limits)
        ]
    )
    long = measures.select("scope", "rows", F.inline(items))
    fired = long.where(F.col("measure") >= F.col("threshold"))
    return fired.select(
        "scope",
        "category",
        "measure",
        "threshold",
        _level(F.col("measure"), F.col("threshold")).alias("impact"),
        _confidence(F.col("rows")).alias("confidence"),
    )


def recommendation_columns() -> list[Column]:
    """priority, action and action_rank of a finding row (category and impact columns)."""
    actions = F.create_map(*[x for c, _, a in INSIGHT_RULES for x in (F.lit(c), F.lit(a))])
    ranks = F.create_map(*[x for i, (c, _, _) in enumerate(INSIGHT_RULES) for x in (F.lit(c), F.lit(i + 1))])
    priority = F.when((F.col("category") == "security_risk") & (F.col("impact") == "high"), F.lit("critical")).otherwise(
        F.col("impact")
    )
    return [
        priority.alias("priority"),
        actions[F.col("category")].alias("action"),
        ranks[F.col("category")].cast("int").alias("action_rank"),
    ]


def derive_recommendations(insights: DataFrame) -> DataFrame:
    """One prioritised action per insight.

    Priority equals impact, except that a high-impact security risk is
    critical. The actions and their rank come from a short literal table, so
    the lookup is a map expression, not a join.
    """
    return insights.select("scope", "category", *recommendation_columns())


def assemble_analysis(logs: DataFrame, scope: str = "srcname", thresholds: dict[str, float] | None = None) -> DataFrame:
    """One summary row per scope: records, fired categories, trend and recommendation counts.

    Every scope of the statistics gets a row (a NULL scope included), with an
    empty category list where nothing fired. Categories keep the rule order.
    `data_completeness` is the share of the scope's rows with a valid timestamp.
    """
    limits = {c: t for c, t, _ in INSIGHT_RULES}
    limits.update(thresholds or {})
    # Every app with a valid time has a trend, so the trends are counted without computing them.
    per_app = logs.groupBy(F.col(scope).alias("scope"), "app").agg(F.count(F.lit(1)).alias("rows"), F.count("ts").alias("with_ts"))
    stats = per_app.groupBy("scope").agg(
        F.sum("rows").alias("total_records"),
        F.sum("with_ts").alias("_with_ts"),
        F.count_if(F.col("with_ts") > 0).alias("trend_count"),
    )
    wide = scope_measures(logs, scope)
    fired = F.filter(
        F.array(*[F.when(F.col(c) >= F.lit(float(t)), F.lit(c)) for c, t in limits.items()]), lambda x: x.isNotNull()
    )
    cats = wide.select("scope", fired.alias("insight_categories"))
    out = stats.join(cats, stats["scope"].eqNullSafe(cats["scope"]), "left").drop(cats["scope"])
    categories = F.coalesce(F.col("insight_categories"), F.array().cast("array<string>"))
    return out.select(
        "scope",
        "total_records",
        categories.alias("insight_categories"),
        "trend_count",
        F.size(categories).cast("bigint").alias("recommendation_count"),
        _confidence(F.col("total_records")).alias("confidence_overall"),
        (F.col("_with_ts") / F.col("total_records")).alias("data_completeness"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests. Dense daily series through a calendar
# join, then the statistics with built-in stddev_pop and corr.

def _trend_sql(scope: str | None) -> str:
    sc = f"{scope} AS scope, " if scope else ""
    sc_g = "scope, " if scope else ""
    return LOGS_CTE_SQL + f"""
, days AS (
  SELECT MIN(log_date) AS lo, MAX(log_date) AS hi FROM logs WHERE ts IS NOT NULL
), cal AS (
  SELECT CAST(d AS DATE) AS log_date, CAST(CAST(d AS DATE) - lo AS BIGINT) AS i,
         CAST(hi - lo AS BIGINT) + 1 AS n, lo, hi
  FROM days, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
), keys AS (
  SELECT DISTINCT {sc}app AS key FROM logs WHERE ts IS NOT NULL
), sparse AS (
  SELECT {sc}app AS key, log_date, CAST(COALESCE(SUM(duration_ms), 0) AS DOUBLE) AS v
  FROM logs WHERE ts IS NOT NULL GROUP BY ALL
), dense AS (
  SELECT {'k.scope, ' if scope else ''}k.key, c.i, c.n, c.lo, c.hi, COALESCE(s.v, 0) AS v
  FROM keys k CROSS JOIN cal c
  LEFT JOIN sparse s ON s.key IS NOT DISTINCT FROM k.key AND s.log_date = c.log_date
  {'AND s.scope IS NOT DISTINCT FROM k.scope' if scope else ''}
), stats AS (
  SELECT {sc_g}key, ANY_VALUE(lo) AS lo, ANY_VALUE(hi) AS hi,
         SUM(v) FILTER (WHERE i < n // 2) AS first_sum,
         SUM(v) FILTER (WHERE i >= n - n // 2) AS last_sum,
         AVG(v) AS mean, STDDEV_POP(v) AS sd, STDDEV_POP(i) AS sdi,
         COVAR_POP(i, v) AS cov
  FROM dense GROUP BY ALL
), scored AS (
  SELECT {sc_g}key, lo, hi,
         CASE WHEN COALESCE(first_sum, 0) <> 0 THEN 100.0 * (last_sum - first_sum) / first_sum END AS magnitude,
         CASE WHEN mean <> 0 THEN sd / mean ELSE 0 END AS cv,
         CASE WHEN sd > 0 AND sdi > 0 THEN cov / (sd * sdi) ELSE 0 END AS r
  FROM stats
)
SELECT {sc_g}key, 'duration_ms' AS metric,
       CASE WHEN magnitude IS NOT NULL AND abs(magnitude) >= 5 AND (cv <= 0.5 OR abs(r) >= 0.4)
            THEN CASE WHEN magnitude > 0 THEN 'increasing' ELSE 'decreasing' END
            WHEN cv > 0.5 THEN 'volatile' ELSE 'stable' END AS direction,
       magnitude,
       strftime(lo, '%Y-%m-%d') || '/' || strftime(hi, '%Y-%m-%d') AS time_period,
       CASE WHEN abs(r) >= 0.7 THEN 'high' WHEN abs(r) >= 0.4 THEN 'medium' ELSE 'low' END AS significance
FROM scored
"""


DETECT_TRENDS_SQL = _trend_sql(None)
DETECT_TRENDS_BY_USER_SQL = _trend_sql("srcname")

DETECT_ANOMALIES_SQL = LOGS_CTE_SQL + """
, days AS (SELECT MIN(log_date) AS lo, MAX(log_date) AS hi FROM logs WHERE ts IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS log_date FROM days, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
keys AS (SELECT DISTINCT app AS key FROM logs WHERE ts IS NOT NULL),
sparse AS (SELECT app AS key, log_date, CAST(COALESCE(SUM(duration_ms), 0) AS DOUBLE) AS v FROM logs WHERE ts IS NOT NULL GROUP BY ALL),
dense AS (
  SELECT k.key, c.log_date, COALESCE(s.v, 0) AS value
  FROM keys k CROSS JOIN cal c LEFT JOIN sparse s ON s.key IS NOT DISTINCT FROM k.key AND s.log_date = c.log_date
), scored AS (
  SELECT key, log_date, value,
         COUNT(*) OVER w AS n, AVG(value) OVER w AS baseline, STDDEV_SAMP(value) OVER w AS sd
  FROM dense WINDOW w AS (PARTITION BY key ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT key, log_date, value, baseline, (value - baseline) / sd AS zscore
FROM scored WHERE n = 7 AND sd > 0 AND abs((value - baseline) / sd) >= 3
"""

_NB = (
    "(category IN ('Social.Media', 'social_media') OR app IN ('Facebook','Instagram','Twitter','TikTok','LinkedIn',"
    "'Snapchat','Pinterest','Reddit','WhatsApp','YouTube','Netflix','Twitch','Discord'))"
)
_SOC = (
    "(category IN ('Social.Media', 'social_media') OR app IN ('Facebook','Instagram','Twitter','TikTok','LinkedIn',"
    "'Snapchat','Pinterest','Reddit','WhatsApp'))"
)
_WORK = "(isodow(ts) BETWEEN 1 AND 5 AND hour(ts) >= 9 AND hour(ts) < 17)"

_MEASURES_SQL = LOGS_CTE_SQL + f"""
, per_scope AS (
  SELECT srcname AS scope, COUNT(*) AS rows,
         CAST(COUNT(*) FILTER (WHERE COALESCE({_SOC}, false) AND COALESCE({_WORK}, false)
                               AND (action IS NULL OR action <> 'deny')) AS DOUBLE) AS policy_violations,
         CAST(COUNT(*) FILTER (WHERE apprisk = 'elevated') AS DOUBLE) AS security_risk,
         100.0 * CASE WHEN SUM(duration_ms) FILTER (WHERE {_WORK}) IS NULL
                        OR SUM(duration_ms) FILTER (WHERE {_WORK}) = 0 THEN NULL
                   ELSE COALESCE(SUM(duration_ms) FILTER (WHERE {_WORK} AND {_NB}), 0)
                        / SUM(duration_ms) FILTER (WHERE {_WORK}) END AS productivity_analysis
  FROM logs WHERE srcname IS NOT NULL GROUP BY srcname
), worst AS (
  SELECT scope, MAX(ms) / 60000.0 AS time_waste FROM (
    SELECT srcname AS scope, log_date, SUM(duration_ms) FILTER (WHERE {_NB}) AS ms
    FROM logs WHERE srcname IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL) GROUP BY scope
), measures AS (
  SELECT p.*, w.time_waste FROM per_scope p LEFT JOIN worst w USING (scope)
), long AS (
  SELECT scope, rows, 'policy_violations' AS category, policy_violations AS measure, 10.0 AS threshold FROM measures
  UNION ALL SELECT scope, rows, 'time_waste', time_waste, 60.0 FROM measures
  UNION ALL SELECT scope, rows, 'security_risk', security_risk, 10.0 FROM measures
  UNION ALL SELECT scope, rows, 'productivity_analysis', productivity_analysis, 80.0 FROM measures
), insights AS (
  SELECT scope, category, CAST(measure AS DOUBLE) AS measure, CAST(threshold AS DOUBLE) AS threshold,
         CASE WHEN measure >= 1.2 * threshold THEN 'high' WHEN measure >= 1.1 * threshold THEN 'medium' ELSE 'low' END AS impact,
         CASE WHEN rows >= 50 THEN 'high' WHEN rows >= 20 THEN 'medium' ELSE 'low' END AS confidence
  FROM long WHERE measure >= threshold
)
"""

DERIVE_INSIGHTS_SQL = _MEASURES_SQL + "SELECT * FROM insights"

DERIVE_RECOMMENDATIONS_SQL = _MEASURES_SQL + """
SELECT scope, category,
       CASE WHEN category = 'security_risk' AND impact = 'high' THEN 'critical' ELSE impact END AS priority,
       CASE category
         WHEN 'policy_violations' THEN 'Blokowanie lub ograniczanie dostępu do aplikacji social media'
         WHEN 'time_waste' THEN 'Implementacja narzędzi monitoringu i raportowania'
         WHEN 'security_risk' THEN 'Wdrożenie polityk bezpieczeństwa IT'
         ELSE 'Szkolenia pracowników nt. produktywności' END AS action,
       CAST(CASE category WHEN 'policy_violations' THEN 1 WHEN 'time_waste' THEN 2
                          WHEN 'security_risk' THEN 3 ELSE 4 END AS INTEGER) AS action_rank
FROM insights
"""

ASSEMBLE_ANALYSIS_SQL = _MEASURES_SQL + """
, stats AS (SELECT srcname AS scope, COUNT(*) AS total_records, COUNT(ts) AS with_ts FROM logs GROUP BY srcname),
trend_keys AS (SELECT srcname AS scope, COUNT(DISTINCT COALESCE(app, '<null>')) AS trend_count
               FROM logs WHERE ts IS NOT NULL GROUP BY srcname),
cats AS (
  SELECT scope, list(category ORDER BY CASE category WHEN 'policy_violations' THEN 1 WHEN 'time_waste' THEN 2
                                                     WHEN 'security_risk' THEN 3 ELSE 4 END) AS cats
  FROM insights GROUP BY scope
)
SELECT s.scope, s.total_records, COALESCE(c.cats, []) AS insight_categories,
       CAST(COALESCE(t.trend_count, 0) AS BIGINT) AS trend_count,
       CAST(COALESCE(len(c.cats), 0) AS BIGINT) AS recommendation_count,
       CASE WHEN s.total_records >= 50 THEN 'high' WHEN s.total_records >= 20 THEN 'medium' ELSE 'low' END AS confidence_overall,
       s.with_ts / s.total_records AS data_completeness
FROM stats s
LEFT JOIN cats c ON s.scope IS NOT DISTINCT FROM c.scope
LEFT JOIN trend_keys t ON s.scope IS NOT DISTINCT FROM t.scope
"""
