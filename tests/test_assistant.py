"""The questions here are made up for the tests."""

from tests.support import anomaly, timestamp_at, create_df, collect_rows
from viewtide.operators.answers import FALLBACK_ANSWER, generate_answers
from viewtide.operators.questions import attach_current_evidence, with_route
from viewtide.sources.schemas import ANOMALY_LOG, CHAT_QUESTIONS

LEADERBOARD_SCHEMA = "content_id string, play_count bigint"


def create_questions_df(spark, texts):
    return create_df(
        spark,
        CHAT_QUESTIONS,
        [
            (question_id, timestamp_at(0), text, None)
            for question_id, text in enumerate(texts)
        ],
    )


def test_routing_matches_substrings_and_uses_first_matching_route(spark):
    expected_intents = {
        "What is trending now?": "fetch_trending",
        "Any ANOMALY today?": "detect_anomaly",
        "top drops": "fetch_trending",
        "Why did playback stop?": "fetch_trending",
        "List anomalies": "unknown",
        "TRENDİNG": "unknown",
        "x" * 5000 + "\ndrop": "detect_anomaly",
        None: "unknown",
    }
    assert (
        dict(
            collect_rows(
                with_route(create_questions_df(spark, expected_intents)),
                "query_text",
                "intent",
            )
        )
        == expected_intents
    )


def test_answers_include_supporting_evidence(spark):
    leaderboard_df = create_df(
        spark,
        LEADERBOARD_SCHEMA,
        [("show_1", 40), ("show_2", 9), ("show_3", 2), ("show_4", 1)],
    )
    anomalies_df = create_df(
        spark,
        ANOMALY_LOG,
        [anomaly("x", 9, "show_2"), anomaly("y", 5, None, drop_percent=None)],
    )
    expected_answers = {
        "What is trending?": "Trending now: show_1 (40 plays), show_2 (9 plays), show_3 (2 plays).",
        "Top TWO please": "Trending now: show_1 (40 plays), show_2 (9 plays).",
        "Is SHOW_4 trending?": "show_4 is number 4, with 1 play.",
        "is show_40 the top 1": "show_40 is not in the top ten. Trending now: show_1 (40 plays).",
        "drops in the last 1 hour": "Latest drops: show_2 (down 70.0%), an unnamed title (size unknown).",
        "Did show_2 drop?": "show_2 dropped in the last hour (down 70.0%).",
        "How long is show_2?": FALLBACK_ANSWER,
        None: FALLBACK_ANSWER,
    }
    assert dict(
        collect_rows(
            generate_answers(
                create_questions_df(spark, expected_answers),
                leaderboard_df,
                anomalies_df,
            ),
            "question_id",
            "answer",
        )
    ) == dict(enumerate(expected_answers.values()))


def test_questions_without_evidence_are_retained_and_answered(spark):
    inputs = (
        create_questions_df(spark, ["top", "drop"]),
        create_df(spark, LEADERBOARD_SCHEMA, []),
        create_df(spark, ANOMALY_LOG, []),
    )
    assert collect_rows(
        attach_current_evidence(*inputs), "question_id", "position"
    ) == [(0, 0), (1, 0)]
    assert collect_rows(generate_answers(*inputs), "answer") == [
        ("No drops have been logged.",),
        ("Nothing is trending now.",),
    ]
