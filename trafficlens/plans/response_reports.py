"""Jobs over stored analysis answers and stored query results: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import tables
from trafficlens.operators import responses


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "analysis_responses")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "query_results")


def answer_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_analysis_json(_answers(spark, data_dir))


def answer_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.validate_analysis(_answers(spark, data_dir))


def answer_insight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.flatten_analysis(_answers(spark, data_dir))


def answer_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.flatten_trends(_answers(spark, data_dir))


def answer_recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.flatten_recommendations(_answers(spark, data_dir))


def answer_summary_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.executive_summary(_answers(spark, data_dir))


def answer_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.render_trends(_answers(spark, data_dir))


def answer_ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.rank_recommendations(_answers(spark, data_dir))


def answer_metric_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.format_metrics(_answers(spark, data_dir))


def result_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.score_result_completeness(_results(spark, data_dir))


def result_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_result_status(_results(spark, data_dir))
