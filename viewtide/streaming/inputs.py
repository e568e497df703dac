"""Decode feeds into event and alert streams, with metrics for rejected messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from viewtide.functions.times import HOUR, SECOND, from_epoch_ms, to_micros
from viewtide.operators.messages import INVALID_JSON, decode_alerts, decode_events

CLOCK_SKEW_TOLERANCE = HOUR


def to_event_stream(stream: DataFrame) -> DataFrame:
    """Return an event stream from a feed of either raw messages or decoded events.

    No rows are dropped, because every arrival time is used to track feed progress. ``event_time`` is null
    for rows without a valid timestamp. A feed without a ``shard`` column is treated as a single shard.
    """
    if "shard" not in stream.columns:
        stream = stream.withColumn("shard", lit(0).cast("long"))
    message_count = count("*").alias("messages")
    if "payload" not in stream.columns:
        return stream.withColumn("event_time", from_epoch_ms("timestamp_ms")).observe(
            "feed", message_count
        )
    return decode_events(stream).observe(
        "feed",
        message_count,
        count("reject_reason").alias("rejected_messages"),
        count_if(col("reject_reason") == INVALID_JSON).alias("unparsable_messages"),
    )


def to_alert_stream(stream: DataFrame) -> DataFrame:
    """Decode a feed of raw messages and return the valid alerts."""
    counters = count("*").alias("alert_messages"), count("reject_reason").alias(
        "rejected_alerts"
    )
    alerts = (
        decode_alerts(stream)
        .observe("feed", *counters)
        .filter(col("reject_reason").isNull())
    )
    return alerts.drop("payload", "reject_reason")


def filter_within_clock_tolerance(
    events: DataFrame, tolerance: timedelta = CLOCK_SKEW_TOLERANCE
) -> DataFrame:
    """Keep events whose event time is within ``tolerance`` of their arrival time, in either direction."""
    return events.filter(
        F.abs(unix_micros("received_at") - unix_micros("event_time"))
        <= to_micros(tolerance)
    )


def get_watermark_delay(tolerance: timedelta = CLOCK_SKEW_TOLERANCE) -> timedelta:
    """Return a watermark delay that drops no event within ``tolerance``, even if a slow clock follows a fast one."""
    return 2 * tolerance + SECOND
