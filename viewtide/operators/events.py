"""Play and late-event predicates, and maintenance operations for the event archive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from viewtide.functions.columns import full_match, or_unknown, explode_rows
from viewtide.functions.identifiers import user_token
from viewtide.functions.times import (
    MINUTE,
    SECOND,
    from_epoch_ms,
    is_valid_time,
    shift_timestamp,
    utc_day,
    window_end,
)
from viewtide.sources.schemas import EVENT, EVENT_TYPES, PLAYBACK_EVENTS, REGIONS

ALLOWED_LATENESS = 5 * SECOND
SEGMENT_DIMENSIONS = ("region", "device_type")

# The regex that each profiled field must match in full.
FIELD_PATTERNS = {
    "event_id": "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "event_type": "|".join(EVENT_TYPES),
    "user_id_token": "[0-9a-f]{64}",
    "content_id": "show_[0-9]+",
    "region": "|".join(REGIONS),
}


def is_play() -> Column:
    """Return whether an event has the exact type "play" and a non-null ``content_id``."""
    return (col("event_type") == "play") & col("content_id").isNotNull()


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` from the sender's ``timestamp_ms``, dropping rows where it is invalid."""
    return events.filter(is_valid_time("timestamp_ms")).withColumn(
        "event_time", from_epoch_ms("timestamp_ms")
    )


def filter_plays(events: DataFrame) -> DataFrame:
    return with_event_time(events.filter(is_play()))


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether an event reached the broker ``allowed_lateness`` or more after the end of its minute."""
    return col("received_at") >= shift_timestamp(
        window_end("event_time", MINUTE), allowed_lateness
    )


def latest_arrival_time(events: DataFrame) -> Column:
    """Return the latest broker timestamp as the archive's current time, since sender clocks can be wrong."""
    return events.agg(F.max("received_at")).scalar()


def explode_segments() -> Column:
    """Return a generator expression that emits one row per ``dimension``, with its value as ``segment``."""
    return explode_rows(
        *(
            {"dimension": lit(name), "segment": or_unknown(name)}
            for name in SEGMENT_DIMENSIONS
        )
    )


def pseudonymize(device_events: DataFrame, salt: str) -> DataFrame:
    """Prepare device events for publishing: replace ``user_id`` with a token and fill in missing timestamps."""
    return device_events.withColumns(
        {
            "user_id_token": user_token("user_id", salt),
            "timestamp_ms": coalesce("timestamp_ms", unix_millis("collected_at")),
        }
    ).select(*EVENT.names)


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``event_id``, with its number of ``copies``.

    ``conflicting`` flags an ID that was used for different events. Rows without an ID can't be matched and are
    all kept. Duplicates are partially aggregated before the shuffle, so a heavily duplicated event causes no skew.
    """
    payload = struct(
        "timestamp_ms",
        "event_type",
        "user_id_token",
        "content_id",
        "region",
        "device_type",
    )
    has_id = col("event_id").isNotNull() & (col("event_id") != "")
    deduplicated = (
        events.filter(has_id)
        .groupBy("event_id")
        .agg(
            F.min(struct("received_at", payload.alias("facts"))).alias("first"),
            count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select(
            "event_id", "first.received_at", "first.facts.*", "copies", "conflicting"
        )
    )
    events_without_id = events.filter(~has_id).select(
        *PLAYBACK_EVENTS.names,
        lit(1).cast("long").alias("copies"),
        lit(False).alias("conflicting"),
    )
    return events_without_id.unionByName(deduplicated)


def profile_field_quality(events: DataFrame) -> DataFrame:
    """Count the null and malformed values of each field per arrival day, in one scan."""
    profiles = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("total_rows"),
            count_if(col(name).isNull()).alias("null_rows"),
            count_if(~full_match(name, pattern)).alias("malformed_rows"),
        )
        for name, pattern in FIELD_PATTERNS.items()
    ]
    events_by_day = events.groupBy(utc_day("received_at").alias("received_day"))
    return events_by_day.agg(array(*profiles).alias("profiles")).select(
        "received_day", inline("profiles")
    )


def compute_lateness_losses(
    events: DataFrame, allowances_s: Sequence[int] = (0, 5, 30, 60, 300, 3600)
) -> DataFrame:
    """Count the plays that would be dropped and the windows affected, per allowed lateness and device type."""
    # Plays that are on time under every allowance share one group, so only late ones are shuffled.
    affected_window = when(
        is_late(min(allowances_s) * SECOND),
        struct("content_id", window_end("event_time", MINUTE)),
    )
    per_window = (
        filter_plays(events)
        .groupBy(or_unknown("device_type").alias("device_type"), affected_window)
        .agg(
            count("*").alias("plays"),
            *(
                count_if(is_late(seconds * SECOND)).alias(f"late_{seconds}")
                for seconds in allowances_s
            ),
        )
    )
    losses = [
        struct(
            lit(seconds).alias("allowance_s"),
            "device_type",
            F.sum("plays").alias("plays"),
            F.sum(f"late_{seconds}").alias("late_plays"),
            (F.sum(f"late_{seconds}") / F.sum("plays")).alias("late_share"),
            count_if(col(f"late_{seconds}") > 0).alias("windows_hit"),
        )
        for seconds in allowances_s
    ]
    return (
        per_window.groupBy("device_type")
        .agg(array(*losses).alias("losses"))
        .select(inline("losses"))
    )
