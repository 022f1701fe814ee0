"""The nightly run: from newly delivered exports to findings and a report for each user.

New files are merged into stored records, so that late, repeated and broken
deliveries do no harm. For each day that they touch, small totals by name and
device are replaced. Findings come from these totals alone: who owns a device
may change with any delivery, and then sessions without a name move to their
new owner without the records being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import analysis, reports
from trafficlens.operators.computed_analysis import findings_and_actions
from trafficlens.operators.normalize import normalize_traffic
from trafficlens.operators.people import device_owners
from trafficlens.sources.csv_exports import parse_exports
from trafficlens.sources.versions import current_days, latest_version, new_version_path, replace_days
from trafficlens.streaming.daily_usage import merge_records
from trafficlens.streaming.ingest import arriving_paths, rows_of_arrived

FINDINGS_SCHEMA = "user string, category string, measure double, threshold double, impact string, confidence string"


def add_new_files(files: DataFrame, table_path: str) -> None:
    """Merge files (file_name, content) into the records and renew the totals of the days they touch."""
    add_new_rows(*parse_exports(files), table_path)


def add_new_rows(rows: DataFrame, rejected: DataFrame, table_path: str) -> None:
    """`add_new_files` for files that were parsed already."""
    if days := merge_records(rows, rejected, table_path):
        records = normalize_traffic(current_days(rows.sparkSession, f"{table_path}/records", days), keep=["copies"])
        by = [F.upper("srcname").alias("name"), F.upper("mastersrcmac").alias("device")]
        replace_days(analysis.daily_measures(records, by, F.col("copies")), f"{table_path}/totals")


def measures_by_user(totals: DataFrame) -> DataFrame:
    """The measures of each user from daily totals by name and device; those without a name go to the device's owner."""
    named = totals.where("name IS NOT NULL AND device IS NOT NULL")
    owners = device_owners(named.groupBy(F.col("device").alias("_device"), F.col("name").alias("_name")).agg(F.sum("rows").alias("n")))
    owned = totals.join(owners, F.col("name").isNull() & (F.col("device") == F.col("_device")), "left")
    own = owned.withColumn("user", F.coalesce("name", "_owner")).where("user IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in analysis.DAILY_MEASURES]
    return analysis.measures_of_days(own.groupBy("user", "log_date").agg(*sums), "user")


def write_findings(spark: SparkSession, table_path: str) -> None:
    """Write the current findings and one report for each user who has any, as new versions of both tables.

    A new version holds all users, so reports that no longer hold are replaced or gone.
    """
    totals = current_days(spark, f"{table_path}/totals")
    if totals is None:
        return
    findings_path = new_version_path(f"{table_path}/findings")
    # Written once: the reports show the same findings.
    analysis.fired_rules(measures_by_user(totals)).withColumnRenamed("scope", "user").write.parquet(findings_path)
    findings = spark.read.schema(FINDINGS_SCHEMA).parquet(findings_path)
    last_day = totals.agg(F.max("log_date").cast("string")).first()[0]
    findings_reports(findings, last_day).write.parquet(new_version_path(f"{table_path}/reports"))


def findings_reports(findings: DataFrame, last_day: str) -> DataFrame:
    """One Markdown report (user, report) of each user's findings and what to do about them."""
    lists = findings_and_actions(findings.withColumnRenamed("user", "scope"))
    docs = lists.select(F.col("scope").alias("user"), F.parse_json(F.to_json(F.struct("insights", "recommendations"))).alias("doc"))
    title = F.concat(F.lit("# Raport użytkownika "), F.col("user"))
    footer = F.lit(f"---\nDane do: {last_day}")
    parts = title, reports.insights_markdown(F.col("doc")), reports.recommendations_markdown(F.col("doc")), footer
    return docs.select("user", F.concat_ws("\n\n", *parts).alias("report"))


def run_nightly(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> None:
    """Take in the files that arrived since the last run, then write findings and reports.

    A run that broke off is made good by the next one, whichever step it had reached.
    """
    writer = arriving_paths(spark, landing_dir).writeStream.foreachBatch(lambda arrived, _: add_new_rows(*rows_of_arrived(arrived), table_path))
    writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()
    write_findings(spark, table_path)


def findings_now(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest findings, in the columns of `derive_insights` with `user` for the scope."""
    return latest_version(spark, f"{table_path}/findings")


def reports_now(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest report of each user with findings."""
    return latest_version(spark, f"{table_path}/reports")
