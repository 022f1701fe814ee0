"""SQL over the log view as jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import tables
from trafficlens.operators import sql


def _run(spark: SparkSession, data_dir: str, query: str, args: dict | None = None) -> DataFrame:
    return sql.run_sql(tables.canonical_traffic(spark, data_dir), query, args=args)


def app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per app through the ad-hoc SQL entry point."""
    return _run(spark, data_dir, sql.APP_COUNTS_QUERY)


def social_beside_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.SOCIAL_BESIDE_TOTAL_QUERY)


def facebook_days_without_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.FACEBOOK_DAYS_WITHOUT_RISK_QUERY)


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.OVERLAPPING_SESSIONS_QUERY, {"bucket_micros": sql.HOUR_MICROS})


def app_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.APP_DAY_WINDOWS_QUERY)


def app_day_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.APP_DAY_SET_OPS_QUERY)


def above_average_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.ABOVE_AVERAGE_USERS_QUERY)


def app_pattern_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, sql.APP_PATTERN_SCALARS_QUERY)
