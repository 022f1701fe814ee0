"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (`traffic_logs.parquet`,
`session_logs.parquet`, ...). Paths are always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators.normalize import normalize_logs, normalize_sessions, normalize_traffic
from trafficlens.schema import CANONICAL_NAMES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; filters and column selections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def traffic_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_logs")


def session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_logs")


def canonical_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic log table in the canonical layout (durations stored in seconds)."""
    return normalize_traffic(traffic_logs(spark, data_dir), duration_unit="s")


def canonical_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session export in the canonical layout (durations stored in milliseconds)."""
    return normalize_sessions(session_logs(spark, data_dir), duration_unit="ms")


def canonical_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both log tables together in the canonical layout."""
    return normalize_logs(traffic_logs(spark, data_dir), session_logs(spark, data_dir))


def canonical_table(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored canonical log table, partitioned by `log_date` (as the loaders write it).

    Columns are plain stored values, so filters on `app` or `category` reach
    the Parquet scan and filters on `log_date` prune whole day folders. The
    columns come back in canonical order.
    """
    df = spark.read.parquet(table_path)
    return df.select(*CANONICAL_NAMES, *[c for c in df.columns if c not in CANONICAL_NAMES])
