"""Decode, encode and validate raw event and alert messages. Everything except the reports supports streaming."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    json_object_keys,
    lag,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from viewtide.functions.columns import full_match, or_zero
from viewtide.functions.identifiers import anomaly_id
from viewtide.functions.payloads import (
    integer_literal,
    is_integer,
    to_json_payload,
    parse_number_literal,
    with_json_body,
)
from viewtide.functions.printed import dict_repr_to_json
from viewtide.functions.times import (
    MINUTE,
    SECOND,
    from_epoch_ms,
    to_micros,
    shift_timestamp,
    time_bucket,
    window_end,
    window_start,
)
from viewtide.operators.joins import lookup_join
from viewtide.sources.schemas import ALERT, EVENT, EVENT_TYPES

INVALID_JSON = "invalid_json"
LOAD_KEYS = ("shard", "load_minute")


def decode_events(
    messages: DataFrame, parse_timestamp: Callable[[Column], Column] = integer_literal
) -> DataFrame:
    """Parse event payloads, adding the event fields, ``event_time`` and ``reject_reason`` (null if valid).

    Unknown keys and event types are allowed. All events require a timestamp, and plays require a ``content_id``.
    """
    fields = {name: col("body")[name] for name in EVENT.names}
    fields["timestamp_ms"] = parse_timestamp(fields["timestamp_ms"])
    reject_reason = (
        when(col("body").isNull(), INVALID_JSON)
        .when(col("event_time").isNull(), "bad_timestamp")
        .when(
            (col("event_type") == "play") & col("content_id").isNull(),
            "missing_content",
        )
    )
    return (
        with_json_body(messages, EVENT)
        .withColumns(fields)
        .withColumn("event_time", from_epoch_ms("timestamp_ms"))
        .withColumn("reject_reason", reject_reason)
        .drop("body")
    )


def decode_events_leniently(messages: DataFrame) -> DataFrame:
    """Decode like :func:`decode_events`, but tolerate unambiguous formatting errors.

    The payload may be the ``repr`` of a flat Python dict. The timestamp may be a string of digits or any number,
    which is truncated toward zero.
    """

    def parse_timestamp(value: Column) -> Column:
        is_numeric = value["is_number"] | full_match(value["text"], "[0-9]+")
        return when(
            is_numeric, value["text"].try_cast("decimal(38, 22)").try_cast("long")
        )

    as_json = coalesce(dict_repr_to_json(col("payload")), "payload")
    decoded = decode_events(
        messages.withColumns({"as_sent": col("payload"), "payload": as_json}),
        parse_timestamp,
    )
    return decoded.withColumn("payload", col("as_sent")).drop("as_sent")


def decode_events_strictly(messages: DataFrame) -> DataFrame:
    """Decode like :func:`decode_events`, but reject unknown fields and add ``load_minute``."""
    unknown_keys = array_except(json_object_keys("payload"), lit(EVENT.names))
    reject_reason = coalesce(
        "reject_reason", when(size(unknown_keys) > 0, "unknown_field")
    )
    return (
        decode_events(messages)
        .withColumn("reject_reason", reject_reason)
        .select("*", load_minute())
    )


def load_minute() -> Column:
    """Truncate ``received_at`` to the minute. A load is the batch of messages a shard received in one minute."""
    return window_start("received_at", MINUTE).alias("load_minute")


def validate_loads(decoded: DataFrame) -> DataFrame:
    """Count total and rejected messages per load, and report the lowest rejected message ID."""
    rejected_id = when(col("reject_reason").isNotNull(), col("message_id"))
    return decoded.groupBy(*LOAD_KEYS).agg(
        count("*").alias("messages"),
        count("reject_reason").alias("bad_messages"),
        F.min(rejected_id).alias("first_bad_id"),
    )


def filter_to_valid_loads(
    decoded: DataFrame, validation_results: DataFrame
) -> DataFrame:
    valid_loads = validation_results.filter(col("bad_messages") == 0).select(*LOAD_KEYS)
    return lookup_join(decoded, valid_loads, LOAD_KEYS, "left_semi")


def encode_events(events: DataFrame) -> DataFrame:
    return events.select(to_json_payload(EVENT.names).alias("payload"))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse alert payloads, adding the alert fields and ``reject_reason``. Derive ``anomaly_id`` if missing."""
    fields = {
        "content_id": col("body.content_id"),
        "drop_percent": parse_number_literal(col("body.drop_percent")),
        "window_end": from_epoch_ms(integer_literal(col("body.window_end"))),
    }
    reject_reason = (
        when(col("body").isNull(), INVALID_JSON)
        .when(col("content_id").isNull(), "missing_content")
        .when(col("drop_percent").isNull(), "bad_drop_percent")
        .when(col("window_end").isNull(), "bad_window_end")
    )
    resolved_id = coalesce("body.anomaly_id", anomaly_id("content_id", "window_end"))
    decoded = with_json_body(messages, ALERT).withColumns(fields)
    return decoded.withColumns(
        {"anomaly_id": resolved_id, "reject_reason": reject_reason}
    ).drop("body")


def encode_alerts(drops: DataFrame) -> DataFrame:
    alerts = drops.withColumns(
        {
            "anomaly_id": anomaly_id("content_id", "window_end"),
            "window_end": unix_millis("window_end"),
        }
    )
    return alerts.select(to_json_payload(ALERT.names).alias("payload"))


def find_contract_violations(messages: DataFrame) -> DataFrame:
    """Validate messages against the event feed's data contract, returning one row per message and violation."""
    is_json = col("body").isNotNull()

    def has_key(key: str) -> Column:
        return array_contains("keys", key)

    is_known_type = col("body.event_type").isin(*EVENT_TYPES).eqNullSafe(True)
    is_integer_timestamp = is_integer(col("body.timestamp_ms"))
    violations = array(
        when(~is_json, INVALID_JSON),
        *(when(~has_key(key), f"missing_{key}") for key in EVENT.names),
        when(has_key("event_type") & ~is_known_type, "unknown_type"),
        when(has_key("timestamp_ms") & ~is_integer_timestamp, "non_integer_timestamp"),
    )
    return (
        with_json_body(messages, EVENT)
        .withColumn("keys", when(is_json, json_object_keys("payload")))
        .select("message_id", explode(violations).alias("violation"))
        .filter(col("violation").isNotNull())
    )


def summarize_contract_violations(violations: DataFrame) -> DataFrame:
    """Return a single summary row with a ``passes`` flag and ``totals`` by violation type."""
    totals = violations.groupBy("violation").agg(count("*").alias("messages"))
    return totals.agg(
        (count("*") == 0).alias("passes"),
        or_zero(F.sum("messages")).alias("violations"),
        sort_array(collect_list(struct("violation", "messages"))).alias("totals"),
    )


def compute_throughput(
    messages: DataFrame, deadline: timedelta = 10 * SECOND
) -> DataFrame:
    """Compute volume, peak messages per second and events delayed beyond ``deadline`` per arrival minute."""
    is_late = col("reject_reason").isNull() & (
        col("received_at") > shift_timestamp("event_time", deadline)
    )
    per_second_stats = (
        decode_events(messages)
        .groupBy(
            window_end("received_at", MINUTE).alias("window_end"),
            time_bucket("received_at", SECOND),
        )
        .agg(
            count("*").alias("messages"),
            or_zero(F.sum(octet_length("payload"))).alias("payload_bytes"),
            count("reject_reason").alias("rejected"),
            count_if(is_late).alias("past_deadline"),
        )
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("messages", "payload_bytes", "rejected", "past_deadline")
    ]
    return per_second_stats.groupBy("window_end").agg(
        *totals, F.max("messages").alias("peak_per_second")
    )


def find_stalls(
    messages: DataFrame,
    max_gap: timedelta = 30 * SECOND,
    failure_gap: timedelta = MINUTE,
) -> DataFrame:
    """Find per-shard message gaps longer than ``max_gap``, flagging gaps of at least ``failure_gap`` as failed.

    A stall cannot fit within a time bucket of width ``max_gap``, so each bucket is pre-aggregated to its first
    and last message. The window function then sorts a shard's buckets instead of all its messages.
    """
    buckets = messages.groupBy(
        "shard", time_bucket("received_at", max_gap).alias("span")
    ).agg(
        F.min(struct("received_at", "message_id")).alias("first"),
        F.max("received_at").alias("last_at"),
    )
    gaps = buckets.select(
        "shard",
        col("first.message_id").alias("resumed_id"),
        lag("last_at")
        .over(Window.partitionBy("shard").orderBy("span"))
        .alias("silent_from"),
        col("first.received_at").alias("silent_until"),
    )
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    return gaps.filter(gap_micros > to_micros(max_gap)).withColumns(
        {
            "gap_s": gap_micros / to_micros(SECOND),
            "failed": gap_micros >= to_micros(failure_gap),
        }
    )
