"""Ad-hoc SQL over the log view, and the SQL conformance queries.

`run_sql` lets a caller run one read-only query over the canonical logs, with
Spark SQL semantics. The conformance queries show that joins, subqueries,
windows and set operations all pass straight through to Catalyst: each is
plain Spark SQL text run by `run_sql`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from trafficlens.operators.normalize import LOGS_CTE_SQL

LOGS_VIEW = "logs"


class ReadOnlyQueryError(ValueError):
    """A statement would change data, schema or settings, or holds several statements."""


def check_read_only(spark, sql: str, args: dict | None = None) -> str:
    """Return the query text if it is one SELECT (optionally with WITH), else raise.

    The text is parsed as the body of a subquery: only a query parses there, so
    DDL, DML, SET, commands and a second statement after `;` are all rejected
    by Spark's own parser before anything runs. Analysis of a query starts no job.
    """
    text = sql.strip()
    text = re.sub(r";\s*$", "", text)
    if not text:
        raise ReadOnlyQueryError("empty query")
    try:
        spark.sql(f"SELECT * FROM (\n{text}\n) AS checked_query", args=args)
    except Exception as exc:  # the parser or analyser refused the text
        raise ReadOnlyQueryError(f"only a single read-only SELECT may run: {exc}") from exc
    return text


def run_sql(logs: DataFrame, sql: str, args: dict | None = None, view: str = LOGS_VIEW) -> DataFrame:
    """Run one caller-written read-only query over `logs`, registered as a temp view.

    Rejects statements that create, drop, insert, update, delete, alter or set
    anything, before any of them runs. This guards against mistakes, not against
    a hostile caller: built-in functions remain callable, so it is for trusted users.
    """
    spark = logs.sparkSession
    logs.createOrReplaceTempView(view)
    text = check_read_only(spark, sql, args)
    return spark.sql(text, args=args) if args else spark.sql(text)


_SOCIAL = (
    "(category IN ('Social.Media', 'social_media') OR app IN "
    "('Facebook','Instagram','Twitter','TikTok','LinkedIn','Snapchat','Pinterest','Reddit','WhatsApp'))"
)

# Rows per app, NULL app included: the conformance case of run_sql.
APP_COUNTS_QUERY = "SELECT app, COUNT(*) AS n FROM logs GROUP BY app"

# Each user's social media time beside their total: a left join of two per-user
# aggregates. Both sides come out of an aggregate hash-partitioned on srcname,
# so the join adds no shuffle of its own.
SOCIAL_BESIDE_TOTAL_QUERY = f"""
WITH total AS (
  SELECT srcname, CAST(SUM(duration_ms) AS DOUBLE) / 1000 AS total_seconds
  FROM logs WHERE srcname IS NOT NULL GROUP BY srcname
), social AS (
  SELECT srcname, CAST(SUM(duration_ms) AS DOUBLE) / 1000 AS social_seconds
  FROM logs WHERE srcname IS NOT NULL AND {_SOCIAL} GROUP BY srcname
)
SELECT t.srcname, t.total_seconds, s.social_seconds
FROM total t LEFT JOIN social s ON t.srcname = s.srcname
"""

# User-days with Facebook use and no elevated-risk session: NOT EXISTS becomes a
# left anti join. Both sides are first reduced to distinct (user, day) pairs,
# which aggregate partially before the shuffle, so a user-day with very many
# rows (a gateway host) is one row on each side of the join.
FACEBOOK_DAYS_WITHOUT_RISK_QUERY = """
WITH days AS (
  SELECT DISTINCT srcname, log_date FROM logs
  WHERE srcname IS NOT NULL AND log_date IS NOT NULL AND app = 'Facebook'
), risky AS (
  SELECT DISTINCT srcname, log_date FROM logs WHERE apprisk = 'elevated'
)
SELECT d.srcname, d.log_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM risky r WHERE r.srcname = d.srcname AND r.log_date = d.log_date)
"""

# Overlapping session pairs per user, counted without forming the pairs. The logs
# are first reduced to one row per user and instant, with the sessions that start
# and end there. A session that starts overlaps all that are open at that instant
# (earlier starts less ends so far) and the others that start with it. The open
# sessions are a running sum within a bucket of time, plus the sum of all buckets
# before, so a user with a large share of the rows is split across tasks.
OVERLAPPING_SESSIONS_QUERY = """
WITH sessions AS (
  SELECT srcname,
         timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts) AS s,
         duration_ms * 1000 AS len
  FROM logs
  WHERE srcname IS NOT NULL AND ts IS NOT NULL AND duration_ms > 0
), instants AS (
  SELECT srcname, t, t DIV :bucket_micros AS bucket, SUM(starts) AS starts, SUM(ends) AS ends
  FROM (
    SELECT srcname, inline(array(
      named_struct('t', s, 'starts', 1L, 'ends', 0L),
      named_struct('t', s + len, 'starts', 0L, 'ends', 1L)))
    FROM sessions)
  GROUP BY srcname, t
), buckets AS (
  SELECT srcname, bucket,
         COALESCE(SUM(SUM(starts - ends)) OVER (PARTITION BY srcname ORDER BY bucket
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open_before
  FROM instants GROUP BY srcname, bucket
), counted AS (
  SELECT i.srcname, i.starts,
         b.open_before - i.ends + COALESCE(SUM(i.starts - i.ends) OVER (
           PARTITION BY i.srcname, i.bucket ORDER BY i.t
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open
  FROM instants i JOIN buckets b ON i.srcname = b.srcname AND i.bucket = b.bucket
)
SELECT srcname, SUM(starts) AS sessions, SUM(starts * open + starts * (starts - 1) DIV 2) AS overlapping_pairs
FROM counted GROUP BY srcname
"""

# Per app and day: time, rank within the day, change from the previous calendar
# day, running total and 7-day mean. RANGE frames over the day number treat
# missing days as zero. Windows run on the (app, day) aggregate, one small
# partition per app.
APP_DAY_WINDOWS_QUERY = """
WITH daily AS (
  SELECT app, log_date, unix_date(log_date) AS day,
         CAST(COALESCE(SUM(duration_ms), 0) AS DOUBLE) / 1000 AS daily_seconds
  FROM logs WHERE ts IS NOT NULL AND app IS NOT NULL GROUP BY app, log_date
)
SELECT app, log_date, daily_seconds,
       CAST(RANK() OVER (PARTITION BY log_date ORDER BY daily_seconds DESC) AS INT) AS day_rank,
       daily_seconds - COALESCE(SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS change,
       SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_seconds,
       SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) / 7 AS mean_7d
FROM daily
"""

# User-days with Facebook or YouTube, with both, or with Facebook only. The two
# sets are distinct (user, day) pairs before any set operation, so the joins
# behind INTERSECT and EXCEPT never see a user-day's raw rows.
APP_DAY_SET_OPS_QUERY = """
WITH a AS (SELECT DISTINCT srcname, log_date FROM logs WHERE app = 'Facebook' AND srcname IS NOT NULL AND log_date IS NOT NULL),
     b AS (SELECT DISTINCT srcname, log_date FROM logs WHERE app = 'YouTube' AND srcname IS NOT NULL AND log_date IS NOT NULL)
SELECT 'either' AS set_name, * FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL SELECT 'both', * FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT 'first_only', * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""

# Users above the mean per-user total time: HAVING against a scalar subquery
# over a CTE of per-user totals.
ABOVE_AVERAGE_USERS_QUERY = """
WITH totals AS (
  SELECT srcname, CAST(SUM(duration_ms) AS DOUBLE) / 1000 AS total_seconds
  FROM logs WHERE srcname IS NOT NULL GROUP BY srcname
)
SELECT srcname, CAST(SUM(duration_ms) AS DOUBLE) / 1000 AS total_seconds
FROM logs WHERE srcname IS NOT NULL
GROUP BY srcname
HAVING CAST(SUM(duration_ms) AS DOUBLE) / 1000 > (SELECT AVG(total_seconds) FROM totals)
"""

# Sessions of apps whose name starts with 'face' or 'you' in any case, by
# lower-cased name, ISO weekday and part of the working day.
APP_PATTERN_SCALARS_QUERY = """
SELECT lower(app) AS app_lower,
       weekday(ts) + 1 AS weekday,
       CASE WHEN hour(ts) < 9 THEN 'before' WHEN hour(ts) < 17 THEN 'during' ELSE 'after' END AS period,
       COUNT(*) AS sessions,
       date_format(MIN(log_date), 'yyyy-MM') AS first_month,
       CAST(SUM(COALESCE(bytes_sent, 0) + COALESCE(bytes_received, 0)) AS DOUBLE) / 1048576 AS mb
FROM logs
WHERE ts IS NOT NULL AND (app ILIKE 'face%' OR app ILIKE 'you%')
GROUP BY 1, 2, 3
"""

HOUR_MICROS = 3_600_000_000


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests, over the canonical view `logs`.

RUN_SQL_SQL = LOGS_CTE_SQL + APP_COUNTS_QUERY

SQL_EQUI_JOIN_SQL = LOGS_CTE_SQL.rstrip("\n") + ", " + SOCIAL_BESIDE_TOTAL_QUERY.strip()[len("WITH "):]

SQL_SEMI_ANTI_JOIN_SQL = LOGS_CTE_SQL.rstrip("\n") + ", " + FACEBOOK_DAYS_WITHOUT_RISK_QUERY.strip()[len("WITH "):]

SQL_RANGE_JOIN_SQL = LOGS_CTE_SQL + """
, sessions AS (
  SELECT row_number() OVER () AS id, srcname, ts AS s, ts + to_milliseconds(duration_ms) AS e
  FROM logs WHERE srcname IS NOT NULL AND ts IS NOT NULL AND duration_ms > 0
)
SELECT a.srcname, COUNT(DISTINCT a.id) AS sessions,
       COUNT(b.id) AS overlapping_pairs
FROM sessions a LEFT JOIN sessions b
  ON a.srcname = b.srcname AND a.id < b.id AND a.s < b.e AND b.s < a.e
GROUP BY a.srcname
"""

SQL_WINDOW_SQL = LOGS_CTE_SQL + """
, daily AS (
  SELECT app, log_date, CAST(log_date - DATE '1970-01-01' AS BIGINT) AS day,
         COALESCE(SUM(duration_ms), 0) / 1000.0 AS daily_seconds
  FROM logs WHERE ts IS NOT NULL AND app IS NOT NULL GROUP BY app, log_date
)
SELECT app, log_date, daily_seconds,
       CAST(RANK() OVER (PARTITION BY log_date ORDER BY daily_seconds DESC) AS INTEGER) AS day_rank,
       daily_seconds - COALESCE(SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS change,
       SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_seconds,
       SUM(daily_seconds) OVER (PARTITION BY app ORDER BY day
                                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS mean_7d
FROM daily
"""

SQL_SET_OPS_SQL = LOGS_CTE_SQL.rstrip("\n") + ", " + APP_DAY_SET_OPS_QUERY.strip()[len("WITH "):]

SQL_HAVING_SUBQUERY_SQL = LOGS_CTE_SQL.rstrip("\n") + ", " + ABOVE_AVERAGE_USERS_QUERY.strip()[len("WITH "):]

SQL_SCALARS_SQL = LOGS_CTE_SQL + """
SELECT lower(app) AS app_lower, CAST(isodow(ts) AS INTEGER) AS weekday,
       CASE WHEN hour(ts) < 9 THEN 'before' WHEN hour(ts) < 17 THEN 'during' ELSE 'after' END AS period,
       COUNT(*) AS sessions, strftime(MIN(log_date), '%Y-%m') AS first_month,
       SUM(COALESCE(bytes_sent, 0) + COALESCE(bytes_received, 0)) / 1048576.0 AS mb
FROM logs
WHERE ts IS NOT NULL AND (lower(app) LIKE 'face%' OR lower(app) LIKE 'you%')
GROUP BY 1, 2, 3
"""
