"""From raw log rows to the canonical log table.

`normalize_logs` maps the loader layout (26 columns, `date` and `time` apart,
duration in seconds) and the documented layout (11 columns, one `date` text,
duration in milliseconds) to one canonical schema. Every later operator takes
that schema. All steps are narrow projections: no shuffle, and Parquet scans
keep their pushed filters and pruned columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.timestamps import duckdb_log_timestamp, parse_log_timestamp
from trafficlens.schema import CANONICAL_COLUMNS, CANONICAL_NAMES, LOADER_COLUMNS, LOADER_NAMES

TRAFFIC_SOURCE = "traffic_logs"
SESSION_SOURCE = "session_logs"

_UNIT_TO_MS = {"s": 1000, "ms": 1}


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn `''` into NULL in every string column; nothing is trimmed.

    Applying it twice gives the same result as applying it once.
    """
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _duration_ms(duration: Column, unit: str) -> Column:
    if unit not in _UNIT_TO_MS:
        raise ValueError(f"duration_unit must be one of {sorted(_UNIT_TO_MS)}, got {unit!r}")
    factor = _UNIT_TO_MS[unit]
    return duration.cast("bigint") if factor == 1 else duration.cast("bigint") * F.lit(factor)


def _col_or_null(df: DataFrame, name: str, kind: str) -> Column:
    if name in df.columns:
        return F.col(name).cast(kind)
    return F.lit(None).cast(kind)


def _canonical(
    df: DataFrame, ts_text: Column, category: str, sent: str, received: str, unit: str, source: str, keep: Sequence[str] = ()
) -> DataFrame:
    ts = parse_log_timestamp(ts_text)
    renamed = {
        "ts": ts,
        "log_date": F.to_date(ts),
        "category": _col_or_null(df, category, "string"),
        "duration_ms": _duration_ms(_col_or_null(df, "duration", "bigint"), unit),
        "bytes_sent": _col_or_null(df, sent, "bigint"),
        "bytes_received": _col_or_null(df, received, "bigint"),
        "source": F.lit(source),
    }
    out = []
    for name, kind in CANONICAL_COLUMNS:
        expr = renamed[name] if name in renamed else _col_or_null(df, name, kind)
        out.append(expr.alias(name))
    return df.select(*out, *keep)


def normalize_traffic(
    df: DataFrame, duration_unit: str = "s", source: str = TRAFFIC_SOURCE, keep: Sequence[str] = ()
) -> DataFrame:
    """Canonical rows from the loader layout; `ts` is `date || ' ' || time`.

    Columns named in `keep` (such as the source file) follow the canonical ones.
    """
    df = empty_to_null(df)
    ts_text = F.concat(F.col("date"), F.lit(" "), F.col("time"))
    return _canonical(df, ts_text, "appcat", "sentbyte", "rcvdbyte", duration_unit, source, keep)


def normalize_sessions(df: DataFrame, duration_unit: str = "ms", source: str = SESSION_SOURCE) -> DataFrame:
    """Canonical rows from the documented layout; `ts` is the `date` text."""
    df = empty_to_null(df)
    return _canonical(df, F.col("date"), "category", "bytes_sent", "bytes_received", duration_unit, source)


def normalize_logs(
    traffic: DataFrame | None = None,
    sessions: DataFrame | None = None,
    traffic_unit: str = "s",
    session_unit: str = "ms",
) -> DataFrame:
    """Map either or both layouts to the canonical schema, one row per input row.

    A text that does not form a valid timestamp gives NULL `ts` and `log_date`;
    the row stays. `source` names the layout a row came from.
    """
    parts = []
    if traffic is not None:
        parts.append(normalize_traffic(traffic, traffic_unit))
    if sessions is not None:
        parts.append(normalize_sessions(sessions, session_unit))
    if not parts:
        raise ValueError("normalize_logs needs at least one input table")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_reason(date_text: Column, time_text: Column | None, ts: Column) -> Column:
    """Why a row has no valid timestamp: `missing` or `unparseable`; NULL for good rows."""
    missing = date_text.isNull() | (date_text == "")
    if time_text is not None:
        missing = missing | time_text.isNull() | (time_text == "")
    return F.when(ts.isNotNull(), F.lit(None).cast("string")).when(missing, F.lit("missing")).otherwise(F.lit("unparseable"))


def split_bad_timestamps(traffic: DataFrame | None = None, sessions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split both layouts into (good canonical rows, bad rows with a reason).

    Bad rows keep their raw `date` and `time`, `srcname` and `app` as stored.
    Good plus bad rows add up to the input row count.
    """
    good_parts, bad_parts = [], []
    for df, kind in ((traffic, "traffic"), (sessions, "sessions")):
        if df is None:
            continue
        if kind == "traffic":
            canon = normalize_traffic(df)
            raw_time = F.col("time")
            ts = parse_log_timestamp(F.concat(F.nullif("date", F.lit("")), F.lit(" "), F.nullif("time", F.lit(""))))
            source = TRAFFIC_SOURCE
        else:
            canon = normalize_sessions(df)
            raw_time = None
            ts = parse_log_timestamp(F.nullif("date", F.lit("")))
            source = SESSION_SOURCE
        good_parts.append(canon.where(F.col("ts").isNotNull()))
        bad_parts.append(
            df.select(
                F.lit(source).alias("source"),
                F.col("date").alias("raw_date"),
                (raw_time if raw_time is not None else F.lit(None).cast("string")).alias("raw_time"),
                F.col("srcname"),
                F.col("app"),
                quarantine_reason(F.col("date"), raw_time, ts).alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    good, bad = good_parts[0], bad_parts[0]
    for g, b in zip(good_parts[1:], bad_parts[1:]):
        good, bad = good.unionByName(g), bad.unionByName(b)
    return good, bad


def load_with_quarantine(
    traffic: DataFrame | None, sessions: DataFrame | None, main_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Append good rows to the day-partitioned main table and bad rows to the quarantine table.

    Each input is read once per output; the bad rows keep their raw date and
    time and a reason. Good rows are gathered by day before writing, so a day
    has few files; a day too large for one task is split. Returns both tables
    as read back.
    """
    good, bad = split_bad_timestamps(traffic, sessions)
    good.hint("rebalance", "log_date").sortWithinPartitions("log_date").write.mode("append").partitionBy("log_date").parquet(main_path)
    bad.write.mode("append").parquet(quarantine_path)
    spark = good.sparkSession
    return spark.read.parquet(main_path), spark.read.parquet(quarantine_path)


def dedupe_log_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """One row per group of fully identical rows, with the group size.

    NULL equals NULL and case and spaces count. A grouping over all columns with
    a partial count on each side of the shuffle: repeated rows collapse before
    they are sent, and a key held by many rows is still just one group per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests: the same rules written independently.

def _duckdb_nullif_all(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"NULLIF({n}, '') AS {n}" if k == "string" else n for n, k in columns)


def duckdb_canonical_traffic(table: str = "traffic_logs") -> str:
    """DuckDB SELECT giving the canonical rows of a loader-layout table."""
    raw = f"(SELECT {_duckdb_nullif_all(LOADER_COLUMNS)} FROM {table})"
    ts = duckdb_log_timestamp("(date || ' ' || time)")
    select = {
        "ts": ts,
        "log_date": f"CAST({ts} AS DATE)",
        "category": "appcat",
        "duration_ms": "duration * 1000",
        "bytes_sent": "sentbyte",
        "bytes_received": "rcvdbyte",
        "source": "'traffic_logs'",
    }
    cols = ", ".join(f"{select.get(n, n)} AS {n}" for n in CANONICAL_NAMES)
    return f"SELECT {cols} FROM {raw}"


def duckdb_canonical_sessions(table: str = "session_logs") -> str:
    """DuckDB SELECT giving the canonical rows of a documented-layout table."""
    from trafficlens.schema import DOCUMENTED_COLUMNS

    raw = f"(SELECT {_duckdb_nullif_all(DOCUMENTED_COLUMNS)} FROM {table})"
    ts = duckdb_log_timestamp("date")
    present = {n for n, _ in DOCUMENTED_COLUMNS}
    select = {
        "ts": ts,
        "log_date": f"CAST({ts} AS DATE)",
        "duration_ms": "duration",
        "source": "'session_logs'",
    }
    kinds = dict(CANONICAL_COLUMNS)
    kinds = {k: ("TIMESTAMP" if v == "timestamp_ntz" else v.upper()) for k, v in kinds.items()}
    cols = ", ".join(
        f"{select[n] if n in select else (n if n in present else f'CAST(NULL AS {kinds[n]})')} AS {n}" for n in CANONICAL_NAMES
    )
    return f"SELECT {cols} FROM {raw}"


# The canonical traffic log table as a DuckDB common table expression named logs.
LOGS_CTE_SQL = f"WITH logs AS ({duckdb_canonical_traffic()})\n"

EMPTY_TO_NULL_SQL = f"SELECT {_duckdb_nullif_all(LOADER_COLUMNS)} FROM traffic_logs"

NORMALIZE_LOGS_SQL = f"{duckdb_canonical_traffic()} UNION ALL {duckdb_canonical_sessions()}"

DEDUPE_LOG_ROWS_SQL = (
    f"SELECT {', '.join(LOADER_NAMES)}, COUNT(*) AS copies FROM traffic_logs GROUP BY ALL"
)

QUARANTINE_BAD_TIMESTAMPS_SQL = f"""
SELECT 'traffic_logs' AS source, date AS raw_date, time AS raw_time, srcname, app,
       CASE WHEN date IS NULL OR date = '' OR time IS NULL OR time = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM traffic_logs
WHERE ({duckdb_log_timestamp("(NULLIF(date, '') || ' ' || NULLIF(time, ''))")}) IS NULL
UNION ALL
SELECT 'session_logs', date, CAST(NULL AS VARCHAR), srcname, app,
       CASE WHEN date IS NULL OR date = '' THEN 'missing' ELSE 'unparseable' END
FROM session_logs
WHERE ({duckdb_log_timestamp("NULLIF(date, '')")}) IS NULL
"""
