"""Replacing a table without deleting anything: immutable version folders.

A replace writes the new rows into a new folder `version=<stamp>` under the
table path; readers take the newest complete version. Older versions stay
until their owner removes them, so a reader in the middle of a scan never
loses its files, and a failed replace leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_path(table_path: str) -> str:
    """A fresh version folder under the table; names sort in creation order."""
    return f"{table_path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, parent: str, prefix: str, marked: bool = True) -> list[str]:
    """Sorted paths of the folders in `parent` whose names begin with `prefix`; with `marked`, only those whose write finished."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and (not marked or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            names.append(name)
    return [f"{parent.rstrip('/')}/{name}" for name in sorted(names)]


def latest_version(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    versions = complete_folders(spark, table_path, "version=")
    if not versions:
        raise FileNotFoundError(f"no complete version under {table_path}")
    return spark.read.parquet(versions[-1])


def _day_folders(spark: SparkSession, table_path: str) -> dict[str, str]:
    lists = complete_folders(spark, f"{table_path}/days", "version=")
    return dict(map(tuple, spark.read.parquet(lists[-1]).select("day", "folder").collect())) if lists else {}


def replace_days(rows: DataFrame, table_path: str) -> None:
    """Replace the days (`log_date`, not NULL) that `rows` has, and leave the table's other days as they are.

    The rows go to a new folder. A short list with the current folder of each
    day is written last, so readers see all of the change or nothing.
    """
    spark, new = rows.sparkSession, new_version_path(f"{table_path}/data")
    rows.write.partitionBy("log_date").parquet(new)
    written = spark.read.parquet(new).select(F.col("log_date").cast("string")).distinct().collect()
    folders = _day_folders(spark, table_path) | {r.log_date: f"{new}/log_date={r.log_date}" for r in written}
    if folders:
        spark.createDataFrame(sorted(folders.items()), "day string, folder string").coalesce(1).write.parquet(new_version_path(f"{table_path}/days"))


def current_days(spark: SparkSession, table_path: str, days: list[str] | None = None) -> DataFrame | None:
    """The current rows of a table written by `replace_days`, of all days or of those given; None if there are none."""
    folders = [folder for day, folder in _day_folders(spark, table_path).items() if days is None or day in days]
    return spark.read.option("basePath", f"{table_path}/data").parquet(*folders).drop("version") if folders else None
