"""Reports about users, devices and habits over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from trafficlens import tables, workspace
from trafficlens.operators import app_names, conversations, patterns, people, privacy, responses
from trafficlens.sources import csv_exports


def active_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real time per user and day on non-business apps."""
    return people.active_time_by_user(tables.canonical_traffic(spark, data_dir))


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its user, taken from the device where the name is missing."""
    return people.resolve_users(tables.canonical_traffic(spark, data_dir))


def devices_behind_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely device of each session that has none, from earlier sightings at its address in both log tables."""
    return people.device_at_address(tables.canonical_all(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in five groups of similar habits."""
    return patterns.segment_users(tables.canonical_traffic(spark, data_dir), k=5)


def apps_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of apps that at least a tenth of all user-days share."""
    return patterns.apps_used_together(tables.canonical_traffic(spark, data_dir))


def users_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per app over 1, 7 and 28 days, from daily summaries written first."""
    path = workspace.fresh_folder(spark, "daily_user_sketches")
    patterns.daily_user_sketches(tables.canonical_traffic(spark, data_dir)).write.parquet(path)
    return patterns.users_in_periods(spark.read.parquet(path))


def chat_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many questions were answered and how fast."""
    return conversations.daily_response_times(tables.read_table(spark, data_dir, "chat_turns"))


def stored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts and periods that stored analyses claim, beside the logs'."""
    return responses.audit_stored_analyses(tables.read_table(spark, data_dir, "analysis_responses"), tables.canonical_traffic(spark, data_dir))


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each export column, with the counts of values behind it."""
    kinds = csv_exports.column_kinds(tables.read_table(spark, data_dir, "log_files"))
    return kinds.withColumnRenamed("missing_values", "null_values")


def named_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that the firewall left without an app, and a tenth of the others as a test, with their likely app.

    The guesses are written first: Spark then knows their size, and can split a place with very many sessions.
    """
    known, unnamed = app_names.split_logs(tables.canonical_traffic(spark, data_dir))
    path = workspace.fresh_folder(spark, "app_guesses")
    app_names.guess_apps(known, unnamed).write.parquet(path)
    return app_names.name_sessions(unnamed, spark.read.parquet(path))


def bypassed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy and app, how often a denied user got through within the hour."""
    return people.bypassed_blocks(tables.canonical_traffic(spark, data_dir))


def pseudonymized_logs(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Both log tables with pseudonyms, as written for an outsider.

    The way back from each pseudonym goes to a folder of its own, together with
    the key; without a given key a new one is drawn.
    """
    key = key or secrets.token_hex(32)
    logs = tables.canonical_all(spark, data_dir)
    owners = workspace.fresh_folder(spark, "pseudonym_owners")
    privacy.pseudonym_owners(logs, key).write.parquet(f"{owners}/values")
    spark.createDataFrame([(key,)], "key string").write.parquet(f"{owners}/key")
    copy = workspace.fresh_folder(spark, "pseudonymized_logs")
    privacy.pseudonymize_logs(logs, key).write.parquet(copy)
    return spark.read.parquet(copy)
