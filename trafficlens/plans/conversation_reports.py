"""Conversation jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trafficlens import tables
from trafficlens.operators import conversations as C
from trafficlens.operators import reports, usage


def _turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "chat_turns")


def question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_questions(_turns(spark, data_dir))


def latest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.last_user_message(_turns(spark, data_dir))


def turn_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.attribute_roles(_turns(spark, data_dir))


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_transcripts(_turns(spark, data_dir))


def conversation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conversation_stats(_turns(spark, data_dir))


def _ranked(df: DataFrame, order) -> DataFrame:
    """Number the rows of a small, already limited result in the given order."""
    return df.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))


def answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each conversation's latest question with the fixed query its keywords pick.

    Each of the three fixed queries runs once, however many questions there
    are; their rendered results (three rows) join the questions by intent.
    """
    logs = tables.canonical_traffic(spark, data_dir)
    raw = tables.traffic_logs(spark, data_dir)
    top = usage.top_apps(logs, n=10)
    social = usage.social_media_time_by_user(logs, n=10)
    preview = usage.preview(raw, n=10).withColumn("_rank", F.monotonically_increasing_id())
    answers = [
        (C.INTENT_TOP_APPS, _ranked(top, [F.col("total_seconds").desc_nulls_last(), F.col("app").asc_nulls_last()]), top.columns),
        (C.INTENT_SOCIAL_TIME, _ranked(social, [F.col("total_seconds").desc_nulls_last(), F.col("user").asc_nulls_last()]), social.columns),
        (C.INTENT_PREVIEW, preview, raw.columns),
    ]
    rendered = None
    for intent, df, cols in answers:
        text = reports.result_text_ordered(df, by=None, rank="_rank", columns=cols).select(
            F.lit(intent).alias("intent"), "row_count", "text"
        )
        rendered = text if rendered is None else rendered.unionByName(text)
    questions = C.last_user_message(_turns(spark, data_dir))
    asked = questions.select(
        "conv_id", "question", C.question_intent(F.col("question")).alias("intent"), C.needs_data(F.col("question")).alias("needs_data")
    )
    joined = asked.join(F.broadcast(rendered), on="intent", how="left")
    return joined.select(
        "conv_id", "question", "intent", "needs_data", "row_count", F.col("text").alias("result_text")
    )
