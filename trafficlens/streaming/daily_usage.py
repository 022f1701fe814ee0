"""A daily usage table that stays right while exports arrive late, in any order, or more than once.

A record that several files hold counts as often as in the file that holds it
most often. So the table keeps every distinct record of a day with that count;
new files can only raise counts, and applying a file again changes nothing. A
run replaces just the days that its files touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.normalize import normalize_traffic, quarantine_reason
from trafficlens.schema import LOADER_NAMES
from trafficlens.sources.csv_exports import parse_exports, with_log_date
from trafficlens.sources.versions import current_days, new_version_path, replace_days
from trafficlens.streaming.ingest import arriving_paths, rows_of_arrived


def count_new_files(files: DataFrame, table_path: str) -> None:
    """Bring the records and the usage of every day that the files (file_name, content) touch up to date.

    Files with unknown columns are rejected whole and listed; records without a
    valid timestamp are left out.
    """
    count_new_rows(*parse_exports(files), table_path)


def count_new_rows(rows: DataFrame, rejected: DataFrame, table_path: str) -> None:
    """`count_new_files` for files that were parsed already."""
    if days := merge_records(rows, rejected, table_path):
        replace_days(usage_of_records(current_days(rows.sparkSession, f"{table_path}/records", days)), f"{table_path}/usage")


def merge_records(rows: DataFrame, rejected: DataFrame, table_path: str) -> list[str]:
    """Merge the rows of new files into the stored records, list the rejected files, and return the days touched.

    Rows without a valid timestamp go to a table of their own. Merging a file
    again changes nothing.
    """
    spark = rows.sparkSession
    in_file = with_log_date(rows).groupBy("source_file", "log_date", *LOADER_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    # Written once: the days are needed before the records can be merged.
    arrived_path = new_version_path(f"{table_path}/arrived")
    in_file.write.parquet(arrived_path)
    rejected.write.mode("append").parquet(f"{table_path}/rejected")
    arrived = spark.read.schema(in_file.schema).parquet(arrived_path)
    arrived.where("log_date IS NULL").drop("log_date").write.mode("append").parquet(f"{table_path}/undated")
    arrived = arrived.where("log_date IS NOT NULL").drop("source_file")
    days = [r.day for r in arrived.select(F.col("log_date").cast("string").alias("day")).distinct().collect()]
    if days:
        known = current_days(spark, f"{table_path}/records", days)
        together = arrived.unionByName(known) if known else arrived
        replace_days(together.groupBy("log_date", *LOADER_NAMES).agg(F.max("copies").alias("copies")), f"{table_path}/records")
    return days


def undated_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The records set aside for want of a valid timestamp, with the reason (`missing` or `unparseable`) and their number.

    Like the others, they count as often as in the file that holds them most often.
    """
    records = spark.read.parquet(f"{table_path}/undated").groupBy(*LOADER_NAMES).agg(F.max("copies").alias("copies"))
    return records.withColumn("reason", quarantine_reason(F.col("date"), F.col("time"), F.lit(None).cast("timestamp_ntz")))


def usage_of_records(records: DataFrame) -> DataFrame:
    """Sessions, time and bytes per day, user and app, from distinct records with their `copies`."""
    logs = normalize_traffic(records, keep=["copies"])
    times = lambda c: F.sum(F.col(c) * F.col("copies"))
    sent, received = (F.coalesce(times(c), F.lit(0)) for c in ("bytes_sent", "bytes_received"))
    return logs.groupBy("log_date", "srcname", "app").agg(
        F.sum("copies").alias("sessions"), times("duration_ms").alias("total_duration_ms"),
        sent.alias("bytes_sent"), received.alias("bytes_received"), (sent + received).alias("total_bytes"),
    )


def start_daily_usage(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count files as they land. A batch repeated after a failure leaves the table as it was."""
    writer = arriving_paths(spark, landing_dir).writeStream.foreachBatch(lambda arrived, _: count_new_rows(*rows_of_arrived(arrived), table_path))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def daily_usage_now(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current usage of all days, None before any file was counted."""
    usage = current_days(spark, f"{table_path}/usage")
    return usage and usage.select("log_date", "srcname", "app", "sessions", "total_duration_ms", "bytes_sent", "bytes_received", "total_bytes")


def rejected_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The files that were refused, with the reason."""
    return spark.read.parquet(f"{table_path}/rejected").distinct()
