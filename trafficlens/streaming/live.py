"""Live aggregates over a stream of log rows.

Each job is a stateful streaming aggregation in update mode: the state store
keeps the running totals per key across micro-batches and restarts (from the
checkpoint), and every micro-batch writes the keys it changed, with their new
totals, to a fresh folder under its batch id. A batch replayed after a failure
writes the same rows again under a new attempt; readers use one attempt per
batch, so a replay never counts rows twice and nothing is deleted. Every hundred
batches, the latest snapshot of all keys is written beside them, so a reader
needs that and the batches since, however long the stream has run. The current
result is each key's latest snapshot. No watermark is set: rows that arrive
weeks late still count in their own hour or day, and the state is bounded by
the number of keys (apps by users, hours by apps, users by days).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.numbers import duration_hours, ms_to_seconds
from trafficlens.operators.filters import in_working_hours, is_social
from trafficlens.operators.normalize import normalize_traffic
from trafficlens.operators.ranking import top_k
from trafficlens.schema import LOADER_SCHEMA
from trafficlens.sources.versions import complete_folders
from trafficlens.streaming.ingest import ANY_FILE_AGE

# What each job's running totals are kept by.
TOP_APPS_KEYS = ["app", "srcname"]
HOURLY_KEYS = ["window_start", "app"]
VIOLATION_KEYS = ["srcname", "log_date"]


def log_row_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw traffic rows arriving as Parquet files in `source_dir`, normalised (durations in seconds)."""
    reader = spark.readStream.schema(LOADER_SCHEMA).options(**ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_traffic(reader.parquet(source_dir))


def snapshot_writer(state_dir: str, keys: list[str], span: int = 100) -> Callable[[DataFrame, int], None]:
    """Writes each batch's changed keys, and after every `span` batches the latest snapshot of all keys."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{state_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        if (batch_id + 1) % span == 0:
            latest_snapshot(batch.sparkSession, state_dir, keys).write.parquet(f"{state_dir}/until={batch_id:012d}/attempt={uuid.uuid4().hex}")

    return write


def _start(updates: DataFrame, keys: list[str], state_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(snapshot_writer(state_dir, keys))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_folders(spark: SparkSession, state_dir: str) -> tuple[str | None, list[str]]:
    """The newest finished snapshot of all keys, None before the first, and one finished attempt of each batch since."""
    number = lambda folder: int(folder.rsplit("=", 1)[1])
    whole, last = None, -1
    for folder in reversed(complete_folders(spark, state_dir, "until=", marked=False)):
        if attempts := complete_folders(spark, folder, "attempt="):
            whole, last = attempts[0], number(folder)
            break
    # An attempt that broke off has no success mark.
    since = [b for b in complete_folders(spark, state_dir, "batch=", marked=False) if number(b) > last]
    return whole, [attempts[0] for b in since if (attempts := complete_folders(spark, b, "attempt="))]


def latest_snapshot(spark: SparkSession, state_dir: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that changed it."""
    whole, since = current_folders(spark, state_dir)
    if not whole and not since:
        raise FileNotFoundError(f"no finished batch under {state_dir}")
    parts = [spark.read.parquet(whole).withColumn("batch", F.lit(-1))] if whole else []
    if since:
        parts.append(spark.read.option("basePath", state_dir).parquet(*since).drop("attempt"))
    snaps = reduce(DataFrame.unionByName, parts)
    values = [c for c in snaps.columns if c not in (*keys, "batch")]
    latest = snaps.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*")


# Top apps -------------------------------------------------------------------

def start_top_apps(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running totals per (app, user): enough for exact counts, time and distinct users per app."""
    logs = log_row_stream(spark, source_dir)
    per_pair = logs.groupBy("app", "srcname").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_ms").alias("ms")
    )
    return _start(per_pair, TOP_APPS_KEYS, state_dir, checkpoint_dir, available_now)


def top_apps_now(spark: SparkSession, state_dir: str, n: int = 10) -> DataFrame:
    """The current top-apps ranking from the latest per-(app, user) totals."""
    pairs = latest_snapshot(spark, state_dir, TOP_APPS_KEYS)
    agg = pairs.groupBy("app").agg(
        F.sum("sessions").alias("usage_count"), F.sum("ms").alias("_ms"), F.count("srcname").alias("unique_users")
    )
    out = agg.select(
        "app",
        "usage_count",
        ms_to_seconds(F.col("_ms")).alias("total_seconds"),
        duration_hours(F.col("_ms")).alias("total_hours"),
        "unique_users",
    )
    return top_k(out, "total_seconds", n, ["app"])


# Hourly usage per app ---------------------------------------------------------

def _hour_start(ts) -> F.Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def start_hourly_app_usage(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running totals per (hour window, app); late rows update their own hour."""
    logs = log_row_stream(spark, source_dir).where(F.col("ts").isNotNull())
    total_bytes = F.coalesce(F.col("bytes_sent"), F.lit(0)) + F.coalesce(F.col("bytes_received"), F.lit(0))
    hourly = logs.groupBy(_hour_start(F.col("ts")).alias("window_start"), F.col("app")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_ms").alias("ms"), F.sum(total_bytes).alias("total_bytes")
    )
    return _start(hourly, HOURLY_KEYS, state_dir, checkpoint_dir, available_now)


def hourly_app_usage_now(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = latest_snapshot(spark, state_dir, HOURLY_KEYS)
    return latest.select("window_start", "app", "sessions", ms_to_seconds(F.col("ms")).alias("total_seconds"), "total_bytes")


# Policy violations ------------------------------------------------------------

def start_policy_violations(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, threshold: int = 10, available_now: bool = True) -> StreamingQuery:
    """Running count per (user, day) of social sessions in working hours that were not denied.

    Each micro-batch writes the (user, day) pairs whose count has reached the
    threshold: an alert is raised as soon as a day passes it.
    """
    logs = log_row_stream(spark, source_dir)
    not_denied = F.coalesce(F.col("action") != "deny", F.lit(True))
    violating = logs.where(F.col("srcname").isNotNull() & is_social() & in_working_hours() & not_denied)
    counts = violating.groupBy("srcname", "log_date").agg(F.count(F.lit(1)).alias("violations"))
    alerts = counts.where(F.col("violations") >= threshold)
    return _start(alerts, VIOLATION_KEYS, state_dir, checkpoint_dir, available_now)


def policy_violations_now(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_snapshot(spark, state_dir, VIOLATION_KEYS).select("srcname", "log_date", "violations")
