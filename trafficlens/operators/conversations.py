"""Chat conversations: question intents, agent attribution, transcripts and counts.

A conversation is a table of turns (conv_id, turn, role, text). Every operator
is a projection or one aggregation per conversation; keyword tests are
`contains` on lower-cased text inside whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.catalog import AGENT_MARKERS, DATA_REQUEST_STEMS, DEFAULT_QUESTION, SOCIAL_TIME_KEYWORDS, TOP_APPS_KEYWORDS

INTENT_SOCIAL_TIME = "social_media_time_by_user"
INTENT_TOP_APPS = "top_apps"
INTENT_PREVIEW = "preview"


def _contains_all(text: Column, words: Sequence[str]) -> Column:
    out = F.lit(True)
    for w in words:
        out = out & text.contains(w)
    return out


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return out


def question_intent(text: Column) -> Column:
    """Which fixed query answers a question, from keywords in the lower-cased text."""
    low = F.lower(text)
    return (
        F.when(_contains_all(low, SOCIAL_TIME_KEYWORDS), F.lit(INTENT_SOCIAL_TIME))
        .when(_contains_all(low, TOP_APPS_KEYWORDS), F.lit(INTENT_TOP_APPS))
        .otherwise(F.lit(INTENT_PREVIEW))
    )


def needs_data(text: Column) -> Column:
    """Whether a question asks for data from the logs; false for NULL text."""
    return F.coalesce(_contains_any(F.lower(text), DATA_REQUEST_STEMS), F.lit(False))


def classify_questions(turns: DataFrame) -> DataFrame:
    """Each user turn with its intent and whether it needs data (repeats kept)."""
    users = turns.where(F.col("role") == "user")
    return users.select(
        "conv_id", "turn", "text", question_intent(F.col("text")).alias("intent"), needs_data(F.col("text")).alias("needs_data")
    )


def _sent_at(turns: DataFrame) -> Column:
    return (F.col("sent_at") if "sent_at" in turns.columns else F.lit(None).cast("timestamp")).alias("sent")


def last_user_message(turns: DataFrame, default: str = DEFAULT_QUESTION) -> DataFrame:
    """The last user question of each conversation, or `default` when it is missing or empty.

    One aggregation per conversation; `max_by` ignores rows whose ordering is
    NULL, so only user turns compete for the last place. Of several user rows
    in the last turn, one with text wins, then the latest sent, then the larger
    text, so the answer does not depend on row order.
    """
    is_user = F.col("role") == "user"
    has_text = F.coalesce(F.col("text") != "", F.lit(False))
    rank = F.when(is_user, F.struct(F.col("turn"), has_text, _sent_at(turns), F.col("text")))
    agg = turns.groupBy("conv_id").agg(F.max_by(F.when(is_user, F.col("text")), rank).alias("_q"))
    return agg.select("conv_id", F.coalesce(F.nullif(F.col("_q"), F.lit("")), F.lit(default)).alias("question"))


def agent_of(text: Column, markers: Sequence[tuple[str, str, str]] = AGENT_MARKERS) -> Column:
    """The agent an assistant message came from: the first marker (tag or phrase) it contains."""
    expr = None
    for tag, phrase, agent in markers:
        hit = F.coalesce(text.contains(tag) | text.contains(phrase), F.lit(False))
        expr = F.when(hit, F.lit(agent)) if expr is None else expr.when(hit, F.lit(agent))
    return expr.otherwise(F.lit("assistant"))


def attribute_roles(turns: DataFrame, markers: Sequence[tuple[str, str, str]] = AGENT_MARKERS) -> DataFrame:
    """User and assistant turns with the agent that wrote them; other roles are dropped."""
    kept = turns.where(F.col("role").isin("user", "assistant"))
    agent = F.when(F.col("role") == "user", F.lit("user")).otherwise(agent_of(F.col("text"), markers))
    return kept.select("conv_id", "turn", agent.alias("agent"), "text")


def render_transcripts(turns: DataFrame) -> DataFrame:
    """Each conversation as one plain-text transcript: `[AGENT]: text`, turns in order.

    The transcript is the output, so each conversation's lines are gathered in
    one group; lines are sorted inside the aggregate by turn, then by the time
    sent, the text and the agent, NULLs first, so rows sharing a turn keep a
    stable order.
    """
    kept = turns.where(F.col("role").isin("user", "assistant"))
    agent = F.when(F.col("role") == "user", F.lit("user")).otherwise(agent_of(F.col("text")))
    text = F.coalesce(F.col("text"), F.lit(""))
    line = F.concat(F.lit("["), F.upper(agent), F.lit("]: "), text)
    key = F.struct(F.col("turn"), _sent_at(turns), F.col("text"), agent.alias("agent"), line.alias("line"))
    agg = kept.groupBy("conv_id").agg(F.array_sort(F.collect_list(key)).alias("_l"))
    return agg.select("conv_id", F.array_join(F.transform("_l", lambda x: x.getField("line")), "\n\n").alias("transcript"))


def conversation_stats(turns: DataFrame) -> DataFrame:
    """Per conversation: questions asked and distinct agents that answered."""
    attributed = attribute_roles(turns)
    return attributed.groupBy("conv_id").agg(
        F.count_if(F.col("agent") == "user").alias("questions"),
        F.countDistinct(F.when(F.col("agent") != "user", F.col("agent"))).alias("agents"),
    )


def daily_response_times(turns: DataFrame, target_seconds: int = 30) -> DataFrame:
    """Per day of asking: questions, those answered, those answered within the target, and the mean wait.

    All user rows of a turn are one question, asked when the first was sent.
    It is answered if the conversation's next turn has an assistant row.
    Repeated rows change nothing.
    """
    sent = lambda role: F.min(F.when(F.col("role") == role, F.col("sent_at")))
    by_turn = turns.where(F.col("role").isin("user", "assistant")).groupBy("conv_id", "turn").agg(
        F.bool_or(F.col("role") == "user").alias("asks"), F.bool_or(F.col("role") == "assistant").alias("answers"), sent("user").alias("asked_at"), sent("assistant").alias("answered_at")
    )
    following = Window.partitionBy("conv_id").orderBy("turn")
    paired = by_turn.select("asks", "asked_at", F.coalesce(F.lead("answers").over(following), F.lit(False)).alias("answered"), F.lead("answered_at").over(following).alias("answered_at"))
    wait = F.when(F.col("answered"), F.timestamp_diff("MICROSECOND", F.col("asked_at"), F.col("answered_at")) / F.lit(1e6))
    return paired.where("asks").select(F.to_date("asked_at").alias("asked_on"), "answered", wait.alias("wait")).groupBy("asked_on").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("answered").alias("answered"),
        F.count_if(F.col("wait") < target_seconds).alias("within_target"), F.avg("wait").alias("mean_wait_seconds"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

def _duck_contains_all(words):
    return " AND ".join(f"contains(lower(text), '{w}')" for w in words)


CLASSIFY_QUESTIONS_SQL = f"""
SELECT conv_id, turn, text,
       CASE WHEN {_duck_contains_all(SOCIAL_TIME_KEYWORDS)} THEN 'social_media_time_by_user'
            WHEN {_duck_contains_all(TOP_APPS_KEYWORDS)} THEN 'top_apps' ELSE 'preview' END AS intent,
       COALESCE({' OR '.join(f"contains(lower(text), '{w}')" for w in DATA_REQUEST_STEMS)}, false) AS needs_data
FROM chat_turns WHERE role = 'user'
"""

LAST_USER_MESSAGE_SQL = f"""
SELECT c.conv_id, COALESCE(NULLIF(q.text, ''), '{DEFAULT_QUESTION}') AS question
FROM (SELECT DISTINCT conv_id FROM chat_turns) c
LEFT JOIN (
  SELECT conv_id, text, row_number() OVER (
    PARTITION BY conv_id ORDER BY turn DESC, COALESCE(text <> '', false) DESC, sent_at DESC NULLS LAST, text DESC NULLS LAST) AS rn
  FROM chat_turns WHERE role = 'user'
) q ON q.conv_id = c.conv_id AND q.rn = 1
"""

_AGENT_CASE = "CASE WHEN role = 'user' THEN 'user' " + " ".join(
    f"WHEN contains(text, '{tag}') OR contains(text, '{phrase}') THEN '{agent}'" for tag, phrase, agent in AGENT_MARKERS
) + " ELSE 'assistant' END"

ATTRIBUTE_ROLES_SQL = f"""
SELECT conv_id, turn, {_AGENT_CASE} AS agent, text FROM chat_turns WHERE role IN ('user', 'assistant')
"""

CONVERSATION_STATS_SQL = f"""
SELECT conv_id, COUNT(*) FILTER (WHERE agent = 'user') AS questions,
       COUNT(DISTINCT agent) FILTER (WHERE agent <> 'user') AS agents
FROM ({ATTRIBUTE_ROLES_SQL}) GROUP BY conv_id
"""

RENDER_TRANSCRIPTS_SQL = f"""
SELECT conv_id, string_agg('[' || upper(agent) || ']: ' || COALESCE(text, ''), chr(10) || chr(10)
                           ORDER BY turn, sent_at NULLS FIRST, text NULLS FIRST, agent) AS transcript
FROM ({ATTRIBUTE_ROLES_SQL.replace('SELECT conv_id, turn,', 'SELECT conv_id, turn, sent_at,')}) GROUP BY conv_id
"""

DAILY_RESPONSE_TIMES_SQL = """
WITH asked AS (SELECT conv_id, turn, MIN(sent_at) AS asked_at FROM chat_turns WHERE role = 'user' GROUP BY ALL),
answers AS (SELECT conv_id, turn, MIN(sent_at) AS answered_at FROM chat_turns WHERE role = 'assistant' GROUP BY ALL),
nexts AS (
  SELECT a.*, (SELECT MIN(t.turn) FROM chat_turns t WHERE t.conv_id = a.conv_id AND t.turn > a.turn AND t.role IN ('user', 'assistant')) AS next_turn
  FROM asked a),
pairs AS (
  SELECT CAST(asked_at AS DATE) AS asked_on, r.turn IS NOT NULL AS done, date_diff('microsecond', asked_at, answered_at) / 1e6 AS wait
  FROM nexts n LEFT JOIN answers r ON r.conv_id = n.conv_id AND r.turn = n.next_turn)
SELECT asked_on, COUNT(*) AS questions, COUNT(*) FILTER (WHERE done) AS answered,
       COUNT(*) FILTER (WHERE wait < 30) AS within_target, AVG(wait) AS mean_wait_seconds
FROM pairs GROUP BY asked_on
"""
