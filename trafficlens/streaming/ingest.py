"""Incremental loading of arriving CSV export files into the canonical log table.

A file stream over the landing folder reads each new file whole; the same JVM
parser as the batch loader binds its columns by header; rows are normalised
and appended to a Parquet table partitioned by `log_date`, so late rows land
in their own day. The Parquet file sink records committed files in its
metadata log and the checkpoint records which files were read, so a stop and
restart at any point loads every file exactly once. A second query over the
same files records the rejected ones with the reason.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.normalize import normalize_traffic
from trafficlens.sources.csv_exports import parse_exports, read_logs_csv

# Files may be moved in with old modification times. By default a file stream
# skips any that are a week older than the newest; this keeps them.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def arriving_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_name, content), one row per new file in the landing folder."""
    reader = spark.readStream.format("text").option("wholetext", "true").options(**ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(landing_dir)
    # Names come as in a URL, but with a plain "+".
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("file_name"), F.col("value").alias("content"))


def arriving_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of (path), one row per new file in the landing folder; the files themselves aren't read."""
    columns = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.format("binaryFile").schema(columns).options(**ANY_FILE_AGE).load(landing_dir).select("path")


def rows_of_arrived(arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected files) of a batch of `arriving_paths`; a file of any size is read by many tasks."""
    # A name may hold characters that have a meaning in a path pattern. Spark's file
    # streams list some files of such a batch twice, so each path is taken once.
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r.path) for r in arrived.distinct().collect()]
    return read_logs_csv(arrived.sparkSession, paths)


def canonical_rows(files: DataFrame, duration_unit: str = "s") -> tuple[DataFrame, DataFrame]:
    """(canonical rows with `source_file`, rejected files) from a batch or a stream of files."""
    rows, rejected = parse_exports(files)
    return normalize_traffic(rows, duration_unit=duration_unit, keep=["source_file"]), rejected


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    rejected_path: str,
    duration_unit: str = "s",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the two queries: rows to the day-partitioned table, rejected files to their list.

    With `available_now`, each query processes what has arrived and stops;
    starting again later continues from the checkpoint.
    """
    rows, _ = canonical_rows(arriving_files(spark, landing_dir, max_files_per_trigger), duration_unit)
    _, rejected = canonical_rows(arriving_files(spark, landing_dir, max_files_per_trigger), duration_unit)

    def start(df: DataFrame, path: str, name: str, partition: str | None) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}")
        if partition:
            writer = writer.partitionBy(partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.outputMode("append").start()

    return [start(rows, table_path, "rows", "log_date"), start(rejected, rejected_path, "rejected", None)]


def run_ingest_once(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, rejected_path: str) -> None:
    """Load whatever has arrived since the last run, and wait until it is committed."""
    for q in start_ingest(spark, landing_dir, table_path, checkpoint_dir, rejected_path):
        q.awaitTermination()
