"""Log reports as jobs over a data folder: each takes (spark, data_dir).

These are the entry points a scheduler runs: read the stored tables, normalise,
and return the report as a lazy DataFrame for the caller to show or write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables, workspace
from trafficlens.functions import numbers
from trafficlens.operators import filters, normalize, usage


def normalized_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both log layouts in the canonical schema."""
    return tables.canonical_all(spark, data_dir)


def raw_logs_without_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw traffic table with `''` as NULL in every text column."""
    return normalize.empty_to_null(tables.traffic_logs(spark, data_dir))


def _social_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical traffic rows, pre-filtered to social media use at the Parquet scan."""
    return normalize.normalize_traffic(filters.raw_social_prefilter(tables.traffic_logs(spark, data_dir)))


def social_media_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_social_media(_social_traffic(spark, data_dir))


def non_business_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.tag_non_business(tables.canonical_traffic(spark, data_dir))


def working_hours_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_working_hours(tables.canonical_traffic(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Traffic rows of the last `days` days that the table holds."""
    raw = tables.traffic_logs(spark, data_dir)
    latest = normalize.normalize_traffic(raw).agg(F.max("log_date")).first()[0]
    if latest is not None:
        raw = filters.raw_days_prefilter(raw, latest - dt.timedelta(days=days - 1), latest)
    return filters.filter_recent(normalize.normalize_traffic(raw), days, as_of=latest)


def deduplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.dedupe_log_rows(tables.traffic_logs(spark, data_dir))


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.preview(tables.traffic_logs(spark, data_dir), n=10)


def top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_apps(tables.canonical_traffic(spark, data_dir), n=10)


def top_apps_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_apps(tables.canonical_all(spark, data_dir), n=10)


def top_apps_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_apps_per_user(tables.canonical_traffic(spark, data_dir), k=3)


def social_media_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.social_media_time_by_user(_social_traffic(spark, data_dir), n=10)


def apps_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.apps_by_duration(tables.canonical_traffic(spark, data_dir), n=5)


def apps_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.apps_by_sessions(tables.canonical_traffic(spark, data_dir), n=5)


def apps_by_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.apps_by_transfer(tables.canonical_traffic(spark, data_dir), n=10)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.dataset_stats(tables.canonical_traffic(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.profile_columns(tables.traffic_logs(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.most_active_users(tables.canonical_traffic(spark, data_dir), n=10)


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.traffic_by_hour(tables.canonical_traffic(spark, data_dir))


def usage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_by_category(tables.canonical_traffic(spark, data_dir))


def risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.risk_exposure(tables.canonical_traffic(spark, data_dir))


def usage_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_by_device(tables.canonical_traffic(spark, data_dir))


def top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_flows(tables.canonical_traffic(spark, data_dir), n=10)


def usage_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_by_os(tables.canonical_traffic(spark, data_dir))


def usage_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_by_policy(tables.canonical_traffic(spark, data_dir))


def productivity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.productivity_by_user(tables.canonical_traffic(spark, data_dir))


def summarize_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.summarize_statistics(tables.canonical_traffic(spark, data_dir))


def approx_unique_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.approx_unique_users_by_app(tables.canonical_traffic(spark, data_dir))


def approx_duration_quantiles_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.approx_duration_quantiles_by_app(tables.canonical_traffic(spark, data_dir))


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct session duration (ms) with its hours, rounded to two places."""
    ms = tables.traffic_logs(spark, data_dir).select((F.col("duration") * F.lit(1000)).alias("duration_ms")).distinct()
    return ms.select("duration_ms", numbers.duration_hours(F.col("duration_ms")).alias("hours"))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both log tables: good rows to a day-partitioned main table, rows whose date
    and time do not form a valid timestamp to a quarantine table; return the quarantine."""
    folder = workspace.fresh_folder(spark, "quarantine")
    _, bad = normalize.load_with_quarantine(
        tables.traffic_logs(spark, data_dir), tables.session_logs(spark, data_dir), f"{folder}/logs", f"{folder}/quarantine"
    )
    return bad


def diagnose_log_table(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Health check of the traffic table.

    Prints the stored column list, three sample rows and the five apps with the
    longest total duration (each a bounded result), and returns the one-row
    summary of size, time range, distinct users and apps and emptiness.
    """
    raw = tables.traffic_logs(spark, data_dir)
    logs = normalize.normalize_traffic(raw)
    if show:
        print("columns: " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw.schema.fields))
        raw.show(3, truncate=40)
        usage.apps_by_duration(logs, n=5).show(truncate=False)
    return usage.diagnose_log_table(logs, stored_columns=len(raw.columns))


def duration_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct session-export duration (ms) as Polish readable text."""
    d = tables.session_logs(spark, data_dir).select("duration").distinct()
    return d.select("duration", numbers.format_duration(F.col("duration")).alias("text"))


def byte_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct received-bytes value in binary units."""
    d = tables.traffic_logs(spark, data_dir).select("rcvdbyte").distinct()
    return d.select("rcvdbyte", numbers.format_bytes(F.col("rcvdbyte")).alias("text"))


def count_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sent-bytes value as a grouped whole number."""
    d = tables.traffic_logs(spark, data_dir).select("sentbyte").distinct()
    return d.select("sentbyte", numbers.format_count(F.col("sentbyte")).alias("text"))


def daily_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily per-user, per-app usage table, written by day, and read it back."""
    path = workspace.fresh_folder(spark, "daily_usage")
    usage.write_daily_usage(usage.daily_usage(tables.canonical_traffic(spark, data_dir)), path)
    cols = ["log_date", "srcname", "app", "sessions", "total_duration_ms", "bytes_sent", "bytes_received", "total_bytes"]
    return spark.read.parquet(path).select(*cols)


def gateway_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of sessions and bytes behind gateway hosts."""
    return usage.gateway_share(tables.canonical_traffic(spark, data_dir))
