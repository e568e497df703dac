"""Engagement metrics from user event sequences: watch time and the search-to-play funnel."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    last,
    sequence,
    struct,
    unix_millis,
    when,
)

from viewtide.functions.columns import or_zero
from viewtide.functions.times import (
    MINUTE,
    to_millis,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from viewtide.operators.events import with_event_time
from viewtide.operators.ordered import preceding_rows_window, with_next_row

MAX_VIEWING_GAP = 30 * MINUTE


def select_user_actions(events: DataFrame, *event_types: str) -> DataFrame:
    """Select events of the given types with non-null user and content IDs, keeping only the sequencing columns."""
    has_user_and_content = (
        col("user_id_token").isNotNull() & col("content_id").isNotNull()
    )
    actions = with_event_time(
        events.filter(has_user_and_content & col("event_type").isin(*event_types))
    )
    return actions.select("user_id_token", "content_id", "event_type", "event_time")


def compute_watch_time(
    events: DataFrame, max_gap: timedelta = MAX_VIEWING_GAP
) -> DataFrame:
    """Compute watch time per content and day. A play lasts until the user's next play or pause of any content.

    A play with no such event within ``max_gap`` adds no time. Redelivered events are deduplicated.
    """
    actions = select_user_actions(events, "play", "pause").distinct()
    # At equal timestamps, "pause" sorts before "play".
    order_by = ["event_time", "event_type", "content_id"]
    actions_with_next = with_next_row(
        actions, ["user_id_token"], order_by, time_bucket("event_time", MINUTE)
    )
    elapsed_ms = unix_millis("next.event_time") - unix_millis("event_time")
    watch_ms = when(elapsed_ms <= to_millis(max_gap), elapsed_ms)
    return (
        actions_with_next.filter(col("event_type") == "play")
        .groupBy("content_id", utc_day("event_time").alias("play_day"))
        .agg(
            count("*").alias("plays"),
            count(watch_ms).alias("closed_plays"),
            count_distinct("user_id_token").alias("viewers"),
            or_zero(F.sum(watch_ms)).alias("watch_ms"),
        )
    )


def compute_search_funnel(
    events: DataFrame, step_timeout: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count searches, searches followed by a click, and searches whose click led to a play, per content.

    Each step must be by the same user on the same content, strictly later and within ``step_timeout``. A funnel
    therefore spans at most two timeouts, so even a very active user's events can be partitioned into time
    buckets, each overlapping the next by two timeouts.
    """
    funnel_keys = ["user_id_token", "content_id"]
    event_types = ("search", "click", "play")
    action_flags = (
        select_user_actions(events, *event_types)
        .groupBy(*funnel_keys, "event_time")
        .agg(
            *(
                bool_or(col("event_type") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
    bucket_width = 12 * step_timeout
    event_bucket = time_bucket("event_time", bucket_width)
    buckets = sequence(
        time_bucket(shift_timestamp("event_time", step_timeout, -2), bucket_width),
        event_bucket,
    )

    later_events_window = preceding_rows_window(
        [*funnel_keys, "slice"], [desc("event_time")]
    )
    next_play = F.min(when(col("play"), col("event_time"))).over(later_events_window)
    click = struct(
        "event_time",
        (col("next_play") <= shift_timestamp("event_time", step_timeout)).alias(
            "was_played"
        ),
    )
    searches = (
        action_flags.withColumn("slice", explode(buckets))
        .withColumn("next_play", next_play)
        .withColumn(
            "next_click",
            last(when(col("click"), click), ignorenulls=True).over(later_events_window),
        )
        .filter(col("search") & (col("slice") == event_bucket))
    )
    is_clicked = col("next_click.event_time") <= shift_timestamp(
        "event_time", step_timeout
    )
    funnel = searches.groupBy("content_id").agg(
        count("*").alias("searches"),
        count_if(is_clicked).alias("clicked"),
        count_if(is_clicked & col("next_click.was_played")).alias("played"),
    )
    return funnel.withColumn("conversion", col("played") / col("searches"))
