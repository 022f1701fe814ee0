"""Report jobs over a data folder: each takes (spark, data_dir).

The writing jobs put their output in a fresh folder under the session's shared
checkpoint folder and return the written table as read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables, workspace
from trafficlens.operators import computed_analysis, reports


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "analysis_responses")


def user_top_app_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top five apps as the fixed queries' result table."""
    return reports.render_table(tables.canonical_traffic(spark, data_dir), n=5)


def stored_insight_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.render_section(_answers(spark, data_dir), "insights")


def stored_recommendation_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.render_section(_answers(spark, data_dir), "recommendations")


def stored_supporting_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.render_section(_answers(spark, data_dir), "supporting_data")


def _answer_time() -> Column:
    return F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")


def stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full Markdown report of every stored answer; the footer carries the answer's own time."""
    return reports.render_stored_reports(_answers(spark, data_dir), _answer_time()).drop("is_valid")


def write_reports(reports_df: DataFrame, path: str) -> DataFrame:
    """Write reports as a Parquet table at a new path and return it as read back."""
    reports_df.write.parquet(path)
    return reports_df.sparkSession.read.parquet(path)


def reports_from_stored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and render one report per stored answer, written to a folder."""
    rendered = reports.render_stored_reports(_answers(spark, data_dir), _answer_time())
    return write_reports(rendered, workspace.fresh_folder(spark, "stored_reports"))


def user_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One computed analysis and one Markdown report per user, written to a folder.

    The logs are read once, into daily totals that every part of the analysis shares.
    """
    path = workspace.fresh_folder(spark, "user_daily_totals")
    computed_analysis.daily_totals(tables.canonical_traffic(spark, data_dir)).write.parquet(path)
    days = spark.read.parquet(path)
    latest = F.lit(days.agg(F.date_format(F.max("last_ts"), "yyyy-MM-dd HH:mm:ss")).first()[0])
    analyses = computed_analysis.analyses_of_days(days)
    # The analysis becomes a VARIANT once, in its own projection, so every
    # section of the report reads that column instead of converting again.
    docs = analyses.select(
        F.col("scope").alias("srcname"),
        F.to_json("analysis").alias("analysis_json"),
        F.parse_json(F.to_json("analysis")).alias("doc"),
    )
    rendered = docs.select("srcname", "analysis_json", reports.report_markdown(F.col("doc"), latest).alias("report"))
    return write_reports(rendered, workspace.fresh_folder(spark, "user_reports"))
