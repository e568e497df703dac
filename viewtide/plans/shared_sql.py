"""Shared expressions and common table expressions (CTEs) used to build the SQL definitions."""

VALID_MS_RANGE = "BETWEEN 0 AND 253402300799999"
IS_PLAY = "event_type = 'play' AND content_id IS NOT NULL"
IS_ON_TIME = "epoch_us(received_at) < (end_ms + 5000) * 1000"
IS_WITHIN_CLOCK_TOLERANCE = (
    "abs(epoch_us(received_at) - timestamp_ms * 1000) <= 3600000000"
)
MOST_PLAYED_FIRST = "ORDER BY play_count DESC, content_id DESC"
LATEST_ARRIVAL_MS = "(SELECT max(epoch_us(received_at)) // 1000 FROM playback_events)"
WINDOW_END = "make_timestamp(end_ms * 1000)"
DATE_HOUR = "strftime(make_timestamp((end_ms - 60000) * 1000), '%Y-%m-%d-%H')"
ANOMALY_ID = "sha256(content_id || ':' || end_ms)"
DROP_PERCENT = "((2000 * (history_plays - 5 * play_count) + history_plays) // (2 * history_plays)) / 10"

_MINUTE_END = "(timestamp_ms // 60000 + 1) * 60000 AS end_ms"
_JSON_OBJECT_PAYLOAD = "CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END"

ARCHIVED_EVENTS = f"""
events AS (SELECT *, {_MINUTE_END} FROM playback_events WHERE timestamp_ms {VALID_MS_RANGE}),
plays AS (SELECT * FROM events WHERE {IS_PLAY})"""

DECODED_MESSAGES = f"""
decoded AS (
    SELECT *, body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type,
           body ->> 'user_id_token' AS user_id_token, body ->> 'content_id' AS content_id,
           body ->> 'region' AS region, body ->> 'device_type' AS device_type,
           CASE WHEN json_type(body, 'timestamp_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'timestamp_ms' AS BIGINT) END AS timestamp_ms
    FROM (SELECT *, {_JSON_OBJECT_PAYLOAD} AS body FROM event_messages)
)"""

FEED_EVENTS = f"""{DECODED_MESSAGES},
events AS (SELECT *, {_MINUTE_END} FROM decoded WHERE timestamp_ms {VALID_MS_RANGE}),
plays AS (SELECT * FROM events WHERE {IS_PLAY})"""

ALERTS = f"""
alerts AS (
    SELECT message_id, received_at, body ->> 'anomaly_id' AS given_id, body ->> 'content_id' AS content_id,
           try_cast(body ->> 'drop_percent' AS DOUBLE) AS drop_percent,
           try_cast(body ->> 'window_end' AS BIGINT) AS end_ms
    FROM (SELECT *, {_JSON_OBJECT_PAYLOAD} AS body FROM alert_messages)
    WHERE content_id IS NOT NULL
      AND json_type(body, 'drop_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(drop_percent)
      AND json_type(body, 'window_end') IN ('BIGINT', 'UBIGINT') AND end_ms {VALID_MS_RANGE}
)"""

ARCHIVE_COUNTS = f"""{ARCHIVED_EVENTS},
counts AS (SELECT content_id, end_ms, count(*) AS play_count FROM plays GROUP BY ALL)"""

ON_TIME_COUNTS = f"""
counts AS (SELECT content_id, end_ms, count(*) AS play_count FROM plays WHERE {IS_ON_TIME} GROUP BY ALL)"""

COUNTS_WITH_BASELINE = """
judged AS (
    SELECT *, (sum(play_count) OVER last_five)::BIGINT AS history_plays, count(*) OVER last_five AS n_windows,
           min(end_ms) OVER last_five AS first_end_ms,
           n_windows = 5 AND play_count * 25 < history_plays * 2 AS is_drop
    FROM counts
    WINDOW last_five AS (PARTITION BY content_id ORDER BY end_ms ROWS 4 PRECEDING)
)"""

LATENCY_SAMPLES = """
samples AS (
    SELECT measured_at, coalesce(endpoint, 'unknown') AS endpoint, latency_s
    FROM latency_samples WHERE isfinite(latency_s) AND latency_s >= 0
)"""

P99 = """list_sort(list(latency_s))[
    (99 * count(*) + 49 + (99 * count(*) // 100) % 2) // 100
]"""


def to_utc(column: str) -> str:
    """Return a SQL expression that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"
