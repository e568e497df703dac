"""Batch queries that run the dashboard assistant and its metrics tool over their full logs."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import metric_requests, questions
from viewtide.operators.answers import generate_answers
from viewtide.operators.history import build_leaderboard_from_history
from viewtide.operators.trending import count_plays
from viewtide.plans.anomalies import RECENT_ANOMALIES_SQL
from viewtide.plans.shared_sql import ARCHIVE_COUNTS, ARCHIVED_EVENTS, MOST_PLAYED_FIRST
from viewtide.sources.datasets import load

_STORED_BOARD = f"""
board AS (
    SELECT content_id, first(play_count ORDER BY window_end DESC, date_hour DESC) AS play_count
    FROM minute_trending WHERE play_count IS NOT NULL GROUP BY ALL
),
top_ten AS (SELECT *, row_number() OVER ({MOST_PLAYED_FIRST})::INT AS position FROM board QUALIFY position <= 10)"""

_ROUTED = """
routed AS (
    SELECT *, CASE WHEN regexp_matches(query_text, 'trending|top', 'i') THEN 'fetch_trending'
                   WHEN regexp_matches(query_text, 'anomaly|drop', 'i') THEN 'detect_anomaly'
                   ELSE 'unknown' END AS intent
    FROM chat_questions
)"""


def metric_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each metric request, and answer it with the top ten or one content's current score."""
    leaderboard = build_leaderboard_from_history(
        load(spark, data_dir, "minute_trending")
    )
    return metric_requests.answer_from_leaderboard(
        load(spark, data_dir, "metric_requests"), leaderboard
    )


METRIC_REQUEST_JOB_SQL = f"""
WITH {_STORED_BOARD},
checked AS (
    SELECT *, CASE WHEN metric IS NULL OR time_range IS NULL THEN 'invalid'
                   WHEN metric IN ('trending', 'play_count') THEN 'ok' ELSE 'unsupported' END AS outcome,
           if(outcome = 'ok', metric, '') AS asked
    FROM metric_requests
)
SELECT request_id, outcome, 0 AS position, content_id, coalesce(play_count, 0) AS play_count
FROM checked LEFT JOIN board USING (content_id) WHERE asked = 'play_count'
UNION ALL
SELECT request_id, outcome, coalesce(position, 0), top_ten.content_id, play_count
FROM checked LEFT JOIN top_ten ON asked = 'trending' WHERE asked <> 'play_count'
"""


def content_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored per-minute counts for each request's content and hour, newest first."""
    requests = load(spark, data_dir, "metric_requests")
    return metric_requests.answer_from_history(
        requests, load(spark, data_dir, "minute_trending")
    )


CONTENT_HOUR_HISTORY_SQL = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY window_end DESC)::INT AS position,
       content_id, date_hour, make_timestamp(epoch_us(window_end)) AS window_end, play_count
FROM metric_requests JOIN minute_trending USING (content_id)
WHERE date_hour = strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%d-%H')
"""


def ranged_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays in each play-count request's time range, ending at the request time."""
    requests = load(spark, data_dir, "metric_requests")
    return metric_requests.answer_from_events(
        requests, load(spark, data_dir, "playback_events")
    )


RANGED_PLAY_COUNTS_SQL = f"""
WITH {ARCHIVED_EVENTS},
asked AS (
    SELECT *, epoch_us(requested_at) AS at_us,
           CASE WHEN regexp_full_match(time_range, 'last_[0-9]{{1,4}}[mh]')
                THEN time_range[6:-2]::INT * if(time_range[-1] = 'h', 60, 1) END AS range_minutes
    FROM metric_requests WHERE metric = 'play_count'
)
SELECT request_id, asked.content_id, range_minutes,
       if(range_minutes IS NULL, NULL, count(timestamp_ms)) AS play_count
FROM asked LEFT JOIN plays ON plays.content_id = asked.content_id
     AND timestamp_ms * 1000 >= at_us - range_minutes::BIGINT * 60000000 AND timestamp_ms * 1000 < at_us
GROUP BY 1, 2, 3
"""


def question_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged question to a tool by keyword and attach that tool's current results."""
    return questions.attach_current_evidence(
        load(spark, data_dir, "chat_questions"),
        build_leaderboard_from_history(load(spark, data_dir, "minute_trending")),
        load(spark, data_dir, "anomaly_log"),
    )


QUESTION_ROUTING_JOB_SQL = f"""
WITH {_STORED_BOARD}, {_ROUTED},
evidence AS (
    SELECT 'fetch_trending' AS intent, * FROM top_ten
    UNION ALL BY NAME
    SELECT 'detect_anomaly' AS intent, * FROM ({RECENT_ANOMALIES_SQL})
)
SELECT question_id, intent,
       CASE intent WHEN 'fetch_trending' THEN 'query_metrics' WHEN 'detect_anomaly' THEN intent END AS tool,
       coalesce(position, 0) AS position, content_id, play_count, drop_percent
FROM routed LEFT JOIN evidence USING (intent)
"""


def question_evidence_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach evidence to each logged question as of the time it was asked, to audit past answers."""
    return questions.attach_past_evidence(
        load(spark, data_dir, "chat_questions"),
        count_plays(load(spark, data_dir, "playback_events")),
        load(spark, data_dir, "anomaly_log"),
    )


QUESTION_EVIDENCE_REPLAY_SQL = f"""
WITH {ARCHIVE_COUNTS}, {_ROUTED},
evidence AS (
    SELECT question_id, list(content_id {MOST_PLAYED_FIRST})[:10] AS ids
    FROM routed JOIN counts ON end_ms = epoch_us(asked_at) // 60000000 * 60000
    WHERE intent = 'fetch_trending' GROUP BY ALL
    UNION ALL
    SELECT question_id, list(anomaly_id ORDER BY detected_at DESC, anomaly_id)[:5]
    FROM routed JOIN anomaly_log ON detected_at > asked_at - INTERVAL 1 HOUR AND detected_at <= asked_at
    WHERE intent = 'detect_anomaly' GROUP BY ALL
)
SELECT question_id, intent, coalesce(ids, []) AS evidence_ids FROM routed LEFT JOIN evidence USING (question_id)
"""


def intent_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword router's intent confusion matrix against hand-labelled questions."""
    return questions.compute_routing_confusion_matrix(
        load(spark, data_dir, "chat_questions")
    )


INTENT_RULE_QUALITY_SQL = f"""
WITH {_ROUTED}
SELECT reviewed_intent, intent AS routed_intent, count(*) AS questions,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_intent) AS share_of_reviewed,
       count(*) / sum(count(*)) OVER (PARTITION BY intent) AS share_of_routed
FROM routed WHERE reviewed_intent IS NOT NULL GROUP BY reviewed_intent, intent
"""


def answer_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short answer to each logged question from its text and its tool's evidence."""
    return generate_answers(
        load(spark, data_dir, "chat_questions"),
        build_leaderboard_from_history(load(spark, data_dir, "minute_trending")),
        load(spark, data_dir, "anomaly_log"),
    )
