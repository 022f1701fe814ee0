"""Analysis jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import tables, workspace
from trafficlens.operators import analysis


def _daily_app_time(spark: SparkSession, data_dir: str, scope: str | None = None) -> DataFrame:
    """Daily session time per app, written once: later steps read this small table, not the logs."""
    path = workspace.fresh_folder(spark, "daily_app_time")
    analysis.daily_series(tables.canonical_traffic(spark, data_dir), "app", scope=scope).write.parquet(path)
    return spark.read.parquet(path)


def app_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of each app's daily session time over the whole period."""
    return analysis.detect_trends(None, key="app", daily=_daily_app_time(spark, data_dir))


def app_trends_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of each user's daily time per app."""
    return analysis.detect_trends(None, key="app", scope="srcname", daily=_daily_app_time(spark, data_dir, "srcname"))


def app_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-days far from the app's previous seven days."""
    return analysis.detect_anomalies(None, key="app", daily=_daily_app_time(spark, data_dir))


def user_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based findings per user."""
    return analysis.derive_insights(tables.canonical_traffic(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prioritised action per finding."""
    return analysis.derive_recommendations(analysis.derive_insights(tables.canonical_traffic(spark, data_dir)))


def user_analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis summary row per user."""
    return analysis.assemble_analysis(tables.canonical_traffic(spark, data_dir))
