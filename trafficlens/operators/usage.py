"""Usage reports over the canonical log table.

Every report is one `groupBy(...).agg(...)`: Spark aggregates partially in each
task before the shuffle (map-side combine), so a key that holds a large share of
rows, such as the gateway host behind which many people browse, costs one
partial row per task, not one row per session. Exact distinct counts add one
more shuffle on (key, value), which also spreads a hot key over many tasks.

Shared measures: `sessions` counts rows; `total_seconds` is the sum of non-NULL
`duration_ms` over 1000 (NULL when all are NULL); byte sums take NULL as 0 and
`total_bytes` is sent plus received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.catalog import ELEVATED_RISK, SOCIAL_APPS, SOCIAL_CATEGORIES
from trafficlens.functions.numbers import duration_hours, ms_to_seconds
from trafficlens.operators.filters import filter_social_media, in_working_hours, is_non_business
from trafficlens.operators.normalize import LOGS_CTE_SQL, NORMALIZE_LOGS_SQL
from trafficlens.operators.ranking import top_k


def _sessions() -> Column:
    return F.count(F.lit(1)).alias("sessions")


def _sum_bytes(name: str) -> Column:
    return F.sum(F.coalesce(F.col(name), F.lit(0))).alias(name)


def _total_bytes() -> Column:
    return (F.coalesce(F.col("bytes_sent"), F.lit(0)) + F.coalesce(F.col("bytes_received"), F.lit(0)))


def top_apps(logs: DataFrame, n: int = 10) -> DataFrame:
    """Apps ranked by total session time: count, seconds, hours and distinct users."""
    agg = logs.groupBy("app").agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.sum("duration_ms").alias("_ms"),
        F.countDistinct("srcname").alias("unique_users"),
    )
    out = agg.select(
        "app",
        "usage_count",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        duration_hours(F.col("_ms")).alias("total_hours"),
        "unique_users",
    )
    return top_k(out, "total_seconds", n, ["app"])


def social_media_time_by_user(
    logs: DataFrame,
    n: int = 10,
    apps: Sequence[str] = SOCIAL_APPS,
    categories: Sequence[str] = SOCIAL_CATEGORIES,
) -> DataFrame:
    """Users ranked by time on social media apps, with hours and session counts."""
    agg = filter_social_media(logs, apps, categories).groupBy(F.col("srcname").alias("user")).agg(
        F.sum("duration_ms").alias("_ms"), _sessions()
    )
    out = agg.select(
        "user",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        duration_hours(F.col("_ms")).alias("total_hours"),
        "sessions",
    )
    return top_k(out, "total_seconds", n, ["user"])


def apps_by_duration(logs: DataFrame, n: int = 5) -> DataFrame:
    """Apps ranked by summed duration in milliseconds, with session counts."""
    agg = logs.groupBy("app").agg(F.count(F.lit(1)).alias("count"), F.sum("duration_ms").alias("total_duration"))
    return top_k(agg, "total_duration", n, ["app"])


def apps_by_sessions(logs: DataFrame, n: int = 5) -> DataFrame:
    """Apps ranked by session count."""
    return top_k(logs.groupBy("app").agg(_sessions()), "sessions", n, ["app"])


def apps_by_transfer(logs: DataFrame, n: int = 10) -> DataFrame:
    """Apps ranked by bytes sent plus received."""
    agg = logs.groupBy("app").agg(_sum_bytes("bytes_sent"), _sum_bytes("bytes_received"))
    agg = agg.withColumn("total_bytes", F.col("bytes_sent") + F.col("bytes_received"))
    return top_k(agg, "total_bytes", n, ["app"])


def most_active_users(logs: DataFrame, n: int = 10) -> DataFrame:
    """Users ranked by session count, with time, bytes and distinct apps."""
    agg = logs.groupBy(F.col("srcname").alias("user")).agg(
        _sessions(),
        F.sum("duration_ms").alias("_ms"),
        F.sum(_total_bytes()).alias("total_bytes"),
        F.countDistinct("app").alias("unique_apps"),
    )
    out = agg.select("user", "sessions", ms_to_seconds(F.col("_ms")).alias("total_seconds"), "total_bytes", "unique_apps")
    return top_k(out, "sessions", n, ["user"])


def traffic_by_hour(logs: DataFrame) -> DataFrame:
    """Traffic per hour of day, with hours ranked by bytes (ties share a rank).

    The rank runs over at most 24 aggregated rows, so its single partition is
    bounded whatever the table size.
    """
    agg = (
        logs.where(F.col("ts").isNotNull())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(_sessions(), F.sum(_total_bytes()).alias("total_bytes"), F.countDistinct("srcname").alias("unique_users"))
    )
    return agg.withColumn("peak_rank", F.rank().over(Window.orderBy(F.col("total_bytes").desc())))


def usage_by_category(logs: DataFrame) -> DataFrame:
    """Usage per app category with its share of all session time.

    The share divides by a total over the aggregated categories, a window over
    a small bounded table.
    """
    agg = logs.groupBy("category").agg(
        _sessions(),
        F.sum("duration_ms").alias("_ms"),
        F.sum(_total_bytes()).alias("total_bytes"),
        F.countDistinct("srcname").alias("unique_users"),
    )
    all_ms = F.sum(F.coalesce(F.col("_ms"), F.lit(0))).over(Window.partitionBy())
    return agg.select(
        "category",
        "sessions",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        "total_bytes",
        "unique_users",
        F.try_divide(F.coalesce(F.col("_ms"), F.lit(0)).cast("double"), all_ms.cast("double")).alias("time_share"),
    )


def risk_exposure(logs: DataFrame, by: str = "srcname", level: str = ELEVATED_RISK) -> DataFrame:
    """Per key: sessions and bytes that went to apps of the given risk level, and their share."""
    elevated = F.col("apprisk") == level
    agg = logs.groupBy(by).agg(
        _sessions(),
        F.count_if(F.coalesce(elevated, F.lit(False))).alias("elevated_sessions"),
        F.sum(F.when(elevated, _total_bytes()).otherwise(F.lit(0))).alias("elevated_bytes"),
    )
    return agg.withColumn("elevated_share", F.col("elevated_sessions") / F.col("sessions"))


def usage_by_device(logs: DataFrame) -> DataFrame:
    """Per device MAC: sessions, time, bytes, distinct source addresses, first and last seen."""
    agg = logs.groupBy("mastersrcmac").agg(
        _sessions(),
        F.sum("duration_ms").alias("_ms"),
        F.sum(_total_bytes()).alias("total_bytes"),
        F.countDistinct("srcip").alias("unique_ips"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return agg.select(
        "mastersrcmac",
        "sessions",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        "total_bytes",
        "unique_ips",
        "first_seen",
        "last_seen",
    )


def usage_by_os(logs: DataFrame) -> DataFrame:
    """Per device operating system: sessions, users, time, bytes and the elevated-risk share."""
    agg = logs.groupBy("osname").agg(
        _sessions(),
        F.countDistinct("srcname").alias("unique_users"),
        F.sum("duration_ms").alias("_ms"),
        F.sum(_total_bytes()).alias("total_bytes"),
        F.count_if(F.coalesce(F.col("apprisk") == ELEVATED_RISK, F.lit(False))).alias("_elevated"),
    )
    return agg.select(
        "osname",
        "sessions",
        "unique_users",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        "total_bytes",
        (F.col("_elevated") / F.col("sessions")).alias("elevated_share"),
    )


def top_flows(logs: DataFrame, n: int = 10) -> DataFrame:
    """Source and destination address pairs ranked by bytes."""
    agg = logs.groupBy("srcip", "dstip").agg(_sessions(), F.sum(_total_bytes()).alias("total_bytes"))
    return top_k(agg, "total_bytes", n, ["srcip", "dstip"])


def usage_by_policy(logs: DataFrame) -> DataFrame:
    """Per firewall policy: sessions, users, time, bytes and the share of denied sessions."""
    agg = logs.groupBy("policyname").agg(
        _sessions(),
        F.countDistinct("srcname").alias("unique_users"),
        F.sum("duration_ms").alias("_ms"),
        F.sum(_total_bytes()).alias("total_bytes"),
        F.count_if(F.coalesce(F.col("action") == "deny", F.lit(False))).alias("_denied"),
    )
    return agg.select(
        "policyname",
        "sessions",
        "unique_users",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        "total_bytes",
        (F.col("_denied") / F.col("sessions")).alias("denied_share"),
    )


def top_apps_per_user(logs: DataFrame, k: int = 3) -> DataFrame:
    """For each user, the `k` apps with the most session time, ranked 1..k.

    Aggregating to (user, app) first bounds every ranking partition by the
    number of apps, even for a user who holds a large share of rows.
    """
    agg = logs.groupBy("srcname", "app").agg(F.sum("duration_ms").alias("_ms"))
    agg = agg.select("srcname", "app", ms_to_seconds(F.col("_ms")).alias("total_seconds"))
    return top_k(agg, "total_seconds", k, ["app"], per=["srcname"], rank_column="rank")


def productivity_by_user(logs: DataFrame, start: int = 9, end: int = 17) -> DataFrame:
    """Per user, the share of working-hours session time spent on non-business apps."""
    work = logs.where(in_working_hours(start, end))
    agg = work.groupBy(F.col("srcname").alias("user")).agg(
        F.sum("duration_ms").alias("_ms"),
        F.sum(F.when(is_non_business(), F.col("duration_ms"))).alias("_nb_ms"),
    )
    nb_ms = F.when(F.col("_ms").isNotNull(), F.coalesce(F.col("_nb_ms"), F.lit(0)))
    return agg.select(
        "user",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        ms_to_seconds(nb_ms).alias("non_business_seconds"),
        F.try_divide(nb_ms.cast("double"), F.col("_ms").cast("double")).alias("non_business_share"),
    )


def summarize_statistics(logs: DataFrame, by: str = "srcname", with_completeness: bool = False) -> DataFrame:
    """Per scope: record count, time range, key metrics and a data quality score.

    The quality score is the share of non-NULL cells among the six columns that
    every analysis reads; `with_completeness` adds the share of rows with a
    valid timestamp.
    """
    quality_cols = ["ts", "srcname", "app", "duration_ms", "bytes_sent", "bytes_received"]
    filled = sum((F.count(c) for c in quality_cols[1:]), F.count(quality_cols[0]))
    # A user's own rows hold one user, or none; counting them apart would make Spark copy every row.
    users = F.max(F.col(by).isNotNull().cast("bigint")) if by == "srcname" else F.countDistinct("srcname")
    agg = logs.groupBy(F.col(by).alias("scope")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("ts").alias("date_start"),
        F.max("ts").alias("date_end"),
        F.sum("duration_ms").alias("total_duration"),
        F.avg("duration_ms").alias("average_duration"),
        F.sum(_total_bytes()).alias("total_bytes"),
        users.alias("unique_users"),
        F.countDistinct("app").alias("unique_apps"),
        filled.alias("_filled"),
        F.count("ts").alias("_with_ts"),
    )
    out = agg.withColumn("data_quality_score", F.col("_filled") / (F.col("total_records") * F.lit(6.0)))
    if with_completeness:
        out = out.withColumn("data_completeness", F.col("_with_ts") / F.col("total_records"))
    return out.drop("_filled", "_with_ts")


def dataset_stats(logs: DataFrame) -> DataFrame:
    """One row: rows, earliest and latest time, distinct users and apps.

    One scan: all five measures come from one aggregate.
    """
    return logs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("ts").alias("min_date"),
        F.max("ts").alias("max_date"),
        F.countDistinct("srcname").alias("unique_users"),
        F.countDistinct("app").alias("unique_apps"),
    )


def diagnose_log_table(logs: DataFrame, stored_columns: int) -> DataFrame:
    """Health check: size, time range, distinct users and apps, column count and emptiness."""
    stats = dataset_stats(logs)
    return stats.select(
        "total_rows",
        F.col("min_date").alias("min_ts"),
        F.col("max_date").alias("max_ts"),
        "unique_users",
        "unique_apps",
        F.lit(stored_columns).cast("bigint").alias("column_count"),
        (F.col("total_rows") == 0).alias("is_empty"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per stored column: position, name, type, row count and NULL count.

    One aggregate computes every count in a single scan; `inline` then turns the
    one wide row into one row per column.
    """
    fields = df.schema.fields
    counts = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    wide = df.agg(*counts)
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("total_rows"),
            (F.col("_rows") - F.col(f"_c{i}")).alias("null_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*items)))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to `n` rows with all columns; the first `n` in `order_by` order when given."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def daily_usage(logs: DataFrame) -> DataFrame:
    """The daily per-user, per-app usage table that trend and anomaly jobs reuse.

    Rows without a valid timestamp are left out; sessions add up to the count
    of rows with a valid `ts`.
    """
    return (
        logs.where(F.col("ts").isNotNull())
        .groupBy("log_date", "srcname", "app")
        .agg(
            _sessions(),
            F.sum("duration_ms").alias("total_duration_ms"),
            _sum_bytes("bytes_sent"),
            _sum_bytes("bytes_received"),
        )
        .withColumn("total_bytes", F.col("bytes_sent") + F.col("bytes_received"))
    )


def write_daily_usage(daily: DataFrame, path: str, files_hint: int | None = None) -> None:
    """Write the daily usage table partitioned by `log_date`.

    A range repartition on (day, user) gives each task a contiguous slice of
    days, so it writes into one or two day folders: the file count stays near
    the task count plus the day count, and a busy day is still split across
    tasks by user. The path must be new; nothing is overwritten.
    """
    parts = files_hint or daily.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = daily.repartitionByRange(int(parts), "log_date", "srcname")
    ranged.write.partitionBy("log_date").parquet(path)


def daily_series_from_rollup(rollup: DataFrame, key: str = "app", scope: str | None = None) -> DataFrame:
    """The sparse daily series (scope?, key, log_date, value) re-aggregated from the daily usage table."""
    group = ([scope] if scope else []) + [key, "log_date"]
    return rollup.groupBy(*group).agg(F.coalesce(F.sum("total_duration_ms"), F.lit(0)).cast("double").alias("value"))


def approx_unique_users_by_app(logs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Sessions per app (exact) and distinct users per app (HyperLogLog++ estimate).

    The sketch has a fixed size per group and merges across tasks, so the
    estimate needs no shuffle of user names. A 1% standard error keeps each
    estimate well within 5% of the exact count.
    """
    return logs.groupBy("app").agg(
        _sessions(), F.approx_count_distinct("srcname", rsd=relative_sd).alias("approx_users")
    )


def approx_duration_quantiles_by_app(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per app: count of durations and approximate 50th, 90th and 99th percentiles.

    `percentile_approx` keeps a bounded summary per group and task; with the
    default accuracy the rank error is at most 1/10000 of the count.
    """
    qs = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    agg = logs.where(F.col("duration_ms").isNotNull()).groupBy("app").agg(
        F.count("duration_ms").alias("n"), qs.alias("_q")
    )
    return agg.select("app", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests, over the canonical view `logs`.

_HOURS = "CAST(sign({ms}) * ((abs({ms}) + 18000) // 36000) AS BIGINT) / 100.0"
_BYTES = "COALESCE(bytes_sent, 0) + COALESCE(bytes_received, 0)"
_SOCIAL = (
    "(category IN ('Social.Media', 'social_media') OR app IN "
    "('Facebook','Instagram','Twitter','TikTok','LinkedIn','Snapchat','Pinterest','Reddit','WhatsApp'))"
)
_NON_BUSINESS = (
    "(category IN ('Social.Media', 'social_media') OR app IN "
    "('Facebook','Instagram','Twitter','TikTok','LinkedIn','Snapchat','Pinterest','Reddit','WhatsApp',"
    "'YouTube','Netflix','Twitch','Discord'))"
)
_WORKING = "(isodow(ts) BETWEEN 1 AND 5 AND hour(ts) >= 9 AND hour(ts) < 17)"

TOP_APPS_SQL = LOGS_CTE_SQL + f"""
SELECT app, COUNT(*) AS usage_count, SUM(duration_ms) / 1000.0 AS total_seconds,
       {_HOURS.format(ms='SUM(duration_ms)')} AS total_hours,
       COUNT(DISTINCT srcname) AS unique_users
FROM logs GROUP BY app
ORDER BY total_seconds DESC NULLS LAST, app ASC NULLS LAST LIMIT 10
"""

SOCIAL_MEDIA_TIME_BY_USER_SQL = LOGS_CTE_SQL + f"""
SELECT srcname AS user, SUM(duration_ms) / 1000.0 AS total_seconds,
       {_HOURS.format(ms='SUM(duration_ms)')} AS total_hours, COUNT(*) AS sessions
FROM logs WHERE {_SOCIAL} GROUP BY srcname
ORDER BY total_seconds DESC NULLS LAST, user ASC NULLS LAST LIMIT 10
"""

APPS_BY_DURATION_SQL = LOGS_CTE_SQL + """
SELECT app, COUNT(*) AS count, CAST(SUM(duration_ms) AS BIGINT) AS total_duration
FROM logs GROUP BY app ORDER BY total_duration DESC NULLS LAST, app ASC NULLS LAST LIMIT 5
"""

APPS_BY_SESSIONS_SQL = LOGS_CTE_SQL + """
SELECT app, COUNT(*) AS sessions FROM logs GROUP BY app
ORDER BY sessions DESC, app ASC NULLS LAST LIMIT 5
"""

APPS_BY_TRANSFER_SQL = LOGS_CTE_SQL + """
SELECT app, CAST(SUM(COALESCE(bytes_sent, 0)) AS BIGINT) AS bytes_sent,
       CAST(SUM(COALESCE(bytes_received, 0)) AS BIGINT) AS bytes_received,
       CAST(SUM(COALESCE(bytes_sent, 0)) + SUM(COALESCE(bytes_received, 0)) AS BIGINT) AS total_bytes
FROM logs GROUP BY app ORDER BY total_bytes DESC, app ASC NULLS LAST LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = LOGS_CTE_SQL + f"""
SELECT srcname AS user, COUNT(*) AS sessions, SUM(duration_ms) / 1000.0 AS total_seconds,
       CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes, COUNT(DISTINCT app) AS unique_apps
FROM logs GROUP BY srcname ORDER BY sessions DESC, user ASC NULLS LAST LIMIT 10
"""

TRAFFIC_BY_HOUR_SQL = LOGS_CTE_SQL + f"""
SELECT hour, sessions, total_bytes, unique_users,
       CAST(rank() OVER (ORDER BY total_bytes DESC) AS INTEGER) AS peak_rank
FROM (SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS sessions,
             CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes, COUNT(DISTINCT srcname) AS unique_users
      FROM logs WHERE ts IS NOT NULL GROUP BY 1)
"""

USAGE_BY_CATEGORY_SQL = LOGS_CTE_SQL + f"""
SELECT category, sessions, ms / 1000.0 AS total_seconds, total_bytes, unique_users,
       CASE WHEN SUM(COALESCE(ms, 0)) OVER () = 0 THEN NULL
            ELSE COALESCE(ms, 0) / SUM(COALESCE(ms, 0)) OVER () END AS time_share
FROM (SELECT category, COUNT(*) AS sessions, SUM(duration_ms) AS ms,
             CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes, COUNT(DISTINCT srcname) AS unique_users
      FROM logs GROUP BY category)
"""

RISK_EXPOSURE_SQL = LOGS_CTE_SQL + f"""
SELECT srcname, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE apprisk = 'elevated') AS elevated_sessions,
       CAST(COALESCE(SUM({_BYTES}) FILTER (WHERE apprisk = 'elevated'), 0) AS BIGINT) AS elevated_bytes,
       COUNT(*) FILTER (WHERE apprisk = 'elevated') / COUNT(*) AS elevated_share
FROM logs GROUP BY srcname
"""

USAGE_BY_DEVICE_SQL = LOGS_CTE_SQL + f"""
SELECT mastersrcmac, COUNT(*) AS sessions, SUM(duration_ms) / 1000.0 AS total_seconds,
       CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes, COUNT(DISTINCT srcip) AS unique_ips,
       MIN(ts) AS first_seen, MAX(ts) AS last_seen
FROM logs GROUP BY mastersrcmac
"""

TOP_FLOWS_SQL = LOGS_CTE_SQL + f"""
SELECT srcip, dstip, COUNT(*) AS sessions, CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes
FROM logs GROUP BY srcip, dstip
ORDER BY total_bytes DESC, srcip ASC NULLS LAST, dstip ASC NULLS LAST LIMIT 10
"""

USAGE_BY_POLICY_SQL = LOGS_CTE_SQL + f"""
SELECT policyname, COUNT(*) AS sessions, COUNT(DISTINCT srcname) AS unique_users,
       SUM(duration_ms) / 1000.0 AS total_seconds, CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE action = 'deny') / COUNT(*) AS denied_share
FROM logs GROUP BY policyname
"""

TOP_APPS_PER_USER_SQL = LOGS_CTE_SQL + """
SELECT srcname, app, total_seconds, CAST(rank AS INTEGER) AS rank FROM (
  SELECT srcname, app, SUM(duration_ms) / 1000.0 AS total_seconds,
         row_number() OVER (PARTITION BY srcname ORDER BY SUM(duration_ms) DESC NULLS LAST, app ASC NULLS LAST) AS rank
  FROM logs GROUP BY srcname, app)
WHERE rank <= 3
"""

PRODUCTIVITY_BY_USER_SQL = LOGS_CTE_SQL + f"""
SELECT user, ms / 1000.0 AS total_seconds,
       CASE WHEN ms IS NOT NULL THEN COALESCE(nb, 0) / 1000.0 END AS non_business_seconds,
       CASE WHEN ms IS NULL OR ms = 0 THEN NULL ELSE COALESCE(nb, 0) / ms END AS non_business_share
FROM (SELECT srcname AS user, SUM(duration_ms) AS ms,
             SUM(CASE WHEN {_NON_BUSINESS} THEN duration_ms END) AS nb
      FROM logs WHERE {_WORKING} GROUP BY srcname)
"""

SUMMARIZE_STATISTICS_SQL = LOGS_CTE_SQL + f"""
SELECT srcname AS scope, COUNT(*) AS total_records, MIN(ts) AS date_start, MAX(ts) AS date_end,
       CAST(SUM(duration_ms) AS BIGINT) AS total_duration, AVG(duration_ms) AS average_duration,
       CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT srcname) AS unique_users, COUNT(DISTINCT app) AS unique_apps,
       (COUNT(ts) + COUNT(srcname) + COUNT(app) + COUNT(duration_ms) + COUNT(bytes_sent) + COUNT(bytes_received))
         / (6.0 * COUNT(*)) AS data_quality_score
FROM logs GROUP BY srcname
"""

DATASET_STATS_SQL = LOGS_CTE_SQL + """
SELECT COUNT(*) AS total_rows, MIN(ts) AS min_date, MAX(ts) AS max_date,
       COUNT(DISTINCT srcname) AS unique_users, COUNT(DISTINCT app) AS unique_apps
FROM logs
"""

DIAGNOSE_LOG_TABLE_SQL = LOGS_CTE_SQL + """
SELECT COUNT(*) AS total_rows, MIN(ts) AS min_ts, MAX(ts) AS max_ts,
       COUNT(DISTINCT srcname) AS unique_users, COUNT(DISTINCT app) AS unique_apps,
       CAST(26 AS BIGINT) AS column_count, COUNT(*) = 0 AS is_empty
FROM logs
"""

DAILY_USAGE_ROLLUP_SQL = LOGS_CTE_SQL + """
SELECT log_date, srcname, app, COUNT(*) AS sessions, CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms,
       CAST(SUM(COALESCE(bytes_sent, 0)) AS BIGINT) AS bytes_sent,
       CAST(SUM(COALESCE(bytes_received, 0)) AS BIGINT) AS bytes_received,
       CAST(SUM(COALESCE(bytes_sent, 0)) + SUM(COALESCE(bytes_received, 0)) AS BIGINT) AS total_bytes
FROM logs WHERE ts IS NOT NULL GROUP BY log_date, srcname, app
"""

FILTER_SOCIAL_MEDIA_SQL = LOGS_CTE_SQL + f"SELECT * FROM logs WHERE {_SOCIAL}"

TAG_NON_BUSINESS_SQL = LOGS_CTE_SQL + f"""
SELECT *, COALESCE({_SOCIAL}, false) AS is_social, COALESCE({_NON_BUSINESS}, false) AS is_non_business FROM logs
"""

FILTER_WORKING_HOURS_SQL = LOGS_CTE_SQL + f"SELECT * FROM logs WHERE {_WORKING}"

FILTER_RECENT_SQL = LOGS_CTE_SQL + """
SELECT * FROM logs
WHERE log_date > (SELECT MAX(log_date) FROM logs) - INTERVAL 7 DAY AND log_date <= (SELECT MAX(log_date) FROM logs)
"""

DURATION_HOURS_SQL = f"""
SELECT DISTINCT duration * 1000 AS duration_ms, {_HOURS.format(ms='(duration * 1000)')} AS hours FROM traffic_logs
"""

TOP_APPS_ALL_SOURCES_SQL = f"WITH logs AS ({NORMALIZE_LOGS_SQL})\n" + TOP_APPS_SQL[len(LOGS_CTE_SQL):]

USAGE_BY_OS_SQL = LOGS_CTE_SQL + f"""
SELECT osname, COUNT(*) AS sessions, COUNT(DISTINCT srcname) AS unique_users,
       SUM(duration_ms) / 1000.0 AS total_seconds, CAST(SUM({_BYTES}) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE apprisk = 'elevated') / COUNT(*) AS elevated_share
FROM logs GROUP BY osname
"""


def gateway_share(logs: DataFrame, prefix: str = "GW-") -> DataFrame:
    """Per day, the share of sessions and bytes behind gateway hosts, whose users cannot be told apart.

    A host is a gateway if its name begins with `prefix` in any letter case.
    Rows without a valid timestamp are left out; unnamed hosts count in the totals only.
    """
    gateway = F.coalesce(F.upper("srcname").startswith(prefix.upper()), F.lit(False))
    moved = F.coalesce("bytes_sent", F.lit(0)) + F.coalesce("bytes_received", F.lit(0))
    per_day = logs.where(F.col("ts").isNotNull()).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(gateway).alias("gateway_sessions"),
        F.sum(moved).alias("total_bytes"), F.sum(F.when(gateway, moved).otherwise(0)).alias("gateway_bytes"),
    )
    return per_day.select(
        "log_date", "sessions", "gateway_sessions", (F.col("gateway_sessions") / F.col("sessions")).alias("session_share"),
        "total_bytes", "gateway_bytes", F.try_divide("gateway_bytes", "total_bytes").alias("byte_share"),
    )
