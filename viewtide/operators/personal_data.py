"""Serve personal data requests based on privacy budget decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from viewtide.operators.events import with_event_time
from viewtide.operators.joins import salted_join
from viewtide.sources.schemas import EVENT_TYPES

_EVENT_COLUMNS = ("event_id", "event_type", "content_id", "timestamp_ms")


def serve_history(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the user's events as of ``query_time`` for granted requests, and population totals for denied ones."""
    granted_requests = decisions.filter("granted").select(
        "request_id", "user_token", "query_time"
    )
    denied_requests = decisions.filter(~col("granted")).select("request_id")
    personal = _join_user_events(granted_requests, events).withColumn(
        "mode", lit("personal")
    )
    aggregate = _compute_population_totals(denied_requests, events).withColumn(
        "mode", lit("aggregate")
    )
    responses = personal.unionByName(aggregate, allowMissingColumns=True)
    return responses.select("request_id", "mode", *_EVENT_COLUMNS, "event_count")


def _join_user_events(granted_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join each granted request to its user's events as of ``query_time``, emitting a zero-count row if none match."""
    user_events = with_event_time(events).select(
        col("user_id_token").alias("user_token"), "event_time", *_EVENT_COLUMNS
    )
    matched = (
        salted_join(user_events, granted_requests, ["user_token"])
        .filter(col("event_time") <= col("query_time"))
        .select("request_id", *_EVENT_COLUMNS, lit(1).cast("long").alias("event_count"))
    )
    first_seen = user_events.groupBy("user_token").agg(
        F.min("event_time").alias("first_seen")
    )
    unmatched = (
        granted_requests.join(first_seen, "user_token", "left")
        .filter(col("first_seen").isNull() | (col("first_seen") > col("query_time")))
        .select("request_id", lit(0).cast("long").alias("event_count"))
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _compute_population_totals(
    denied_requests: DataFrame, events: DataFrame
) -> DataFrame:
    totals = [
        struct(
            lit(event_type).alias("event_type"),
            count_if(col("event_type") == event_type).alias("event_count"),
        )
        for event_type in EVENT_TYPES
    ]
    responses = denied_requests.withColumn(
        "totals", events.agg(array(*totals)).scalar()
    )
    return responses.select("request_id", inline("totals"))
