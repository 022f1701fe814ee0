"""Conversation operators against their reference SQL, plus golden questions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from trafficlens.operators import conversations as C
from trafficlens.plans import conversation_reports as jobs

CASES = [
    ("classify_questions", jobs.question_intents, C.CLASSIFY_QUESTIONS_SQL),
    ("last_user_message", jobs.latest_questions, C.LAST_USER_MESSAGE_SQL),
    ("attribute_roles", jobs.turn_agents, C.ATTRIBUTE_ROLES_SQL),
    ("conversation_stats", jobs.conversation_counts, C.CONVERSATION_STATS_SQL),
    ("render_transcripts", jobs.transcripts, C.RENDER_TRANSCRIPTS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, ref):
    assert_same_rows(job(spark, sf001), sf001, ref)


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, ref):
    assert_same_rows(job(spark, odd), odd, ref)


@pytest.mark.parametrize(
    "question,intent,needs",
    [
        ("TOP 3 aplikacje", "top_apps", True),
        ("Kto ma NAJWIĘCEJ CZASU na social media?", "social_media_time_by_user", False),
        ("top aplikacje: social media, najwięcej czasu", "social_media_time_by_user", True),
        ("aplikacje na laptopie", "top_apps", True),
        ("Pokaż ruch", "preview", True),
        (None, "preview", False),
    ],
)
def test_golden_questions(spark, question, intent, needs):
    df = spark.createDataFrame([(1, 0, "user", question)], "conv_id bigint, turn bigint, role string, text string")
    row = C.classify_questions(df).collect()[0]
    assert (row.intent, row.needs_data) == (intent, needs)


def test_answer_questions_runs_each_query_once_and_renders(spark, sf001):
    out = jobs.answered_questions(spark, sf001)
    rows = out.collect()
    convs = {r.conv_id for r in rows}
    assert len(convs) == len(rows)
    for r in rows:
        lines = r.result_text.split("\n")
        assert lines[0] == f"Znaleziono {r.row_count} wyników:"
        if r.row_count:
            assert lines[1] == "" and lines[3] == "-" * 80 and len(lines) == 4 + r.row_count


def shared_turns(spark, rows):
    """Made-up chat rows: (role, text, minute sent), all of one turn."""
    return spark.createDataFrame([(1, 0, r, t, m) for r, t, m in rows], "conv_id long, turn long, role string, text string, minute int").selectExpr(
        "conv_id", "turn", "role", "text", "make_timestamp(2026, 3, 2, 10, minute, 0) AS sent_at"
    )


def test_latest_of_several_questions_in_one_turn_counts(spark):
    rows = [("user", "z older", 1), ("user", "a newer", 2), ("user", "", 3), ("user", "z unknown", None), ("assistant", "x", 4)]
    assert C.last_user_message(shared_turns(spark, rows)).collect()[0].question == "a newer"


def test_missing_text_comes_before_empty_text_in_a_transcript(spark):
    rows = [("assistant", "", 1), ("user", None, 1), ("user", "", 1), ("user", "b", None)]
    assert C.render_transcripts(shared_turns(spark, rows)).collect()[0].transcript == "[USER]: b\n\n[USER]: \n\n[ASSISTANT]: \n\n[USER]: "
