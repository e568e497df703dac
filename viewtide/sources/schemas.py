"""Explicit schemas for all messages and datasets. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG, _INSTANT = BooleanType(), TimestampType()

# Values that producers are expected to send.
EVENT_TYPES = ("play", "pause", "search", "click")
REGIONS = ("US", "EU", "JP", "BR", "IN")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT = _build_schema(
    event_id=_TEXT,
    event_type=_TEXT,
    user_id_token=_TEXT,
    content_id=_TEXT,
    timestamp_ms=_LONG,
    region=_TEXT,
    device_type=_TEXT,
)
ALERT = _build_schema(
    anomaly_id=_TEXT, content_id=_TEXT, drop_percent=_DOUBLE, window_end=_LONG
)

EVENT_MESSAGES = _build_schema(
    message_id=_LONG, shard=_LONG, received_at=_INSTANT, payload=_TEXT
)
ALERT_MESSAGES = _build_schema(message_id=_LONG, received_at=_INSTANT, payload=_TEXT)
PLAYBACK_EVENTS = StructType([*EVENT, StructField("received_at", _INSTANT)])
DEVICE_EVENTS = _build_schema(
    event_id=_TEXT,
    event_type=_TEXT,
    user_id=_TEXT,
    content_id=_TEXT,
    timestamp_ms=_LONG,
    region=_TEXT,
    device_type=_TEXT,
    collected_at=_INSTANT,
)
ANOMALY_LOG = _build_schema(
    anomaly_id=_TEXT,
    content_id=_TEXT,
    detected_at=_INSTANT,
    drop_percent=_DOUBLE,
    window_end=_INSTANT,
    resolved=_FLAG,
)
MINUTE_TRENDING = _build_schema(
    content_id=_TEXT, date_hour=_TEXT, window_end=_INSTANT, play_count=_LONG
)
BUDGET_REQUESTS = _build_schema(
    request_id=_LONG, user_token=_TEXT, query_time=_INSTANT, endpoint=_TEXT
)
BUDGET_BALANCES = _build_schema(
    user_token=_TEXT, remaining=_DOUBLE, expires_at=_INSTANT
)
METRIC_REQUESTS = _build_schema(
    request_id=_LONG,
    requested_at=_INSTANT,
    metric=_TEXT,
    time_range=_TEXT,
    content_id=_TEXT,
)
CHAT_QUESTIONS = _build_schema(
    question_id=_LONG, asked_at=_INSTANT, query_text=_TEXT, reviewed_intent=_TEXT
)
LATENCY_SAMPLES = _build_schema(measured_at=_INSTANT, endpoint=_TEXT, latency_s=_DOUBLE)
REQUEST_FEED = StructType(
    [*_build_schema(log_position=_LONG, logged_at=_INSTANT), *BUDGET_REQUESTS]
)
PLAY_TALLIES = _build_schema(content_id=_TEXT, minute_start=_INSTANT, plays=_LONG)
KNOWN_OUTAGES = _build_schema(
    outage_id=_LONG, content_id=_TEXT, started_at=_INSTANT, ended_at=_INSTANT
)

DATASETS = {
    "alert_messages": ALERT_MESSAGES,
    "anomaly_log": ANOMALY_LOG,
    "budget_balances": BUDGET_BALANCES,
    "budget_requests": BUDGET_REQUESTS,
    "chat_questions": CHAT_QUESTIONS,
    "device_events": DEVICE_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "known_outages": KNOWN_OUTAGES,
    "latency_samples": LATENCY_SAMPLES,
    "metric_requests": METRIC_REQUESTS,
    "minute_trending": MINUTE_TRENDING,
    "play_tallies": PLAY_TALLIES,
    "playback_events": PLAYBACK_EVENTS,
    "request_feed": REQUEST_FEED,
}
