"""Loading and exporting jobs over a data folder: each takes (spark, data_dir).

Jobs that write choose a fresh folder under the session's shared checkpoint
folder and return what they wrote, as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables, workspace
from trafficlens.schema import LOADER_NAMES
from trafficlens.sources import csv_exports


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "log_files")


def _report_rejected(rejected: DataFrame, path: str) -> None:
    """Keep the rejected files with their reasons as a table, and say where it is."""
    rejected.write.mode("append").parquet(path)
    n = rejected.sparkSession.read.parquet(path).count()
    print(f"{n} rejected files listed with reasons in {path}")


def loaded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered export into a new day-partitioned log table; list rejected files."""
    folder = workspace.fresh_folder(spark, "log_table")
    table, rejected_path = f"{folder}/logs", f"{folder}/rejected"
    csv_exports.load_csv_exports(_files(spark, data_dir), table, rejected_path)
    n = spark.read.parquet(rejected_path).count()
    print(f"{n} rejected files listed with reasons in {rejected_path}")
    return spark.read.parquet(table).select(*LOADER_NAMES, "source_file")


def log_folder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the files named like log exports (`logi` in any case, ending `.csv`)."""
    files = _files(spark, data_dir)
    taken = files.where(csv_exports.name_matches_log_files(F.col("file_name")))
    rows, rejected = csv_exports.parse_exports(taken)
    _report_rejected(rejected, workspace.fresh_folder(spark, "rejected_files"))
    return rows


def inferred_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a log table with all exports, column types inferred from the values."""
    folder = workspace.fresh_folder(spark, "inferred_logs")
    return csv_exports.replace_logs_inferred(_files(spark, data_dir), folder)


def exported_and_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the traffic table as CSV files, then read the files back with the export parser."""
    folder = workspace.fresh_folder(spark, "export")
    csv_exports.export_logs_csv(tables.traffic_logs(spark, data_dir), folder)
    rows, rejected = csv_exports.read_logs_csv(spark, folder, glob="*.csv")
    return rows.select(*LOADER_NAMES)


def load_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Append export files of any size to a new day-partitioned log table; list rejected files."""
    folder = workspace.fresh_folder(spark, "log_table")
    rows, rejected = csv_exports.read_logs_csv(spark, paths)
    csv_exports.append_to_log_table(rows, f"{folder}/logs")
    _report_rejected(rejected, f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/logs").select(*LOADER_NAMES)


def late_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted export file: rows, and rows of days before the day the file is named for."""
    rows, _ = csv_exports.parse_exports(_files(spark, data_dir))
    return csv_exports.late_rows_by_file(rows)
