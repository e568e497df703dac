"""Audience metrics: active users, reach, overlap and retention, computed exactly or estimated from sketches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from viewtide.functions.columns import ALL, or_unknown
from viewtide.functions.sketches import (
    jaccard,
    merged_user_count,
    overlap_sketch,
    user_sketch,
)
from viewtide.functions.times import (
    MINUTE,
    time_bucket,
    time_bucket_start,
    utc_day,
    window_end,
)
from viewtide.operators.events import is_play, with_event_time
from viewtide.operators.ranking import most_played_first, top_n

ACTIVE_USER_WINDOW = 5 * MINUTE
CUBE_DIMENSIONS = ("region", "device_type", "event_type")


def _filter_identified_events(events: DataFrame) -> DataFrame:
    return events.filter(col("user_id_token").isNotNull())


def active_users(
    events: DataFrame, window_duration: timedelta = ACTIVE_USER_WINDOW
) -> DataFrame:
    """Return the exact distinct user count for the sliding window of ``window_duration`` ending at each minute.

    Each active minute starts an interval that ends after ``window_duration`` or at the user's next active minute,
    whichever comes first. A user's intervals never overlap, so they can be summed without duplicating each event
    for every window that contains it.
    """
    active_minutes = (
        _filter_identified_events(with_event_time(events))
        .select(
            "user_id_token", (time_bucket("event_time", MINUTE) + 1).alias("first_tick")
        )
        .distinct()
    )
    next_active_tick = lead("first_tick").over(
        Window.partitionBy("user_id_token").orderBy("first_tick")
    )
    return (
        active_minutes.withColumn(
            "last_tick",
            least(next_active_tick, col("first_tick") + window_duration // MINUTE) - 1,
        )
        .groupBy("first_tick", "last_tick")
        .agg(count("*").alias("users"))
        .select(explode(sequence("first_tick", "last_tick")).alias("tick"), "users")
        .groupBy(time_bucket_start("tick", MINUTE).alias("window_end"))
        .agg(F.sum("users").alias("active_users"))
    )


def audience_aggregates() -> list[Column]:
    """Return the aggregates for a mergeable audience summary: ``event_count`` and a distinct-user ``sketch``."""
    return [
        count("*").alias("event_count"),
        user_sketch("user_id_token").alias("sketch"),
    ]


def summarize_audience_by_minute(events: DataFrame) -> DataFrame:
    by_minute = with_event_time(events).groupBy(
        window_end("event_time", MINUTE).alias("window_end")
    )
    return by_minute.agg(*audience_aggregates())


def merge_sliding_audiences(
    minute_summaries: DataFrame, window_duration: timedelta = ACTIVE_USER_WINDOW
) -> DataFrame:
    """Merge per-minute audience summaries into event counts and estimated users per sliding window."""
    first_tick = time_bucket("window_end", MINUTE)
    return (
        minute_summaries.withColumn(
            "tick",
            explode(sequence(first_tick, first_tick + window_duration // MINUTE - 1)),
        )
        .groupBy(time_bucket_start("tick", MINUTE).alias("window_end"))
        .agg(
            F.sum("event_count").alias("event_count"),
            merged_user_count("sketch").alias("active_users"),
        )
    )


def estimate_active_users(
    events: DataFrame, window_duration: timedelta = ACTIVE_USER_WINDOW
) -> DataFrame:
    """Approximate :func:`active_users`, shuffling one small sketch per minute instead of user rows."""
    return merge_sliding_audiences(
        summarize_audience_by_minute(_filter_identified_events(events)), window_duration
    )


def summarize_audience_by_content_day(events: DataFrame) -> DataFrame:
    """Summarize the audience per content and day.

    The result contains no user tokens, so it can be retained longer than the raw events.
    """
    valid_events = _filter_identified_events(with_event_time(events)).filter(
        col("content_id").isNotNull()
    )
    by_content_day = valid_events.groupBy(
        "content_id", utc_day("event_time").alias("event_day")
    )
    return by_content_day.agg(*audience_aggregates())


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Return event counts and estimated distinct users per content and day, per content, per day and overall."""
    grains = lit(["content_day", "content", "day", "all"])
    merged = summaries.cube("content_id", "event_day").agg(
        get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("event_count").alias("event_count"),
        merged_user_count("sketch").alias("users"),
    )
    return merged.select(
        "grain",
        coalesce("content_id", lit(ALL)).alias("content_id"),
        coalesce(col("event_day").cast("string"), lit(ALL)).alias("day_label"),
        "event_count",
        "users",
    )


def build_population_cube(events: DataFrame) -> DataFrame:
    """Count daily events and exact distinct users for every combination of region, device type and event type.

    A rolled-up dimension has the value "*" and sets its bit in ``rolled_up``: 4, 2 and 1 respectively.
    Events are pre-aggregated by user, day and cube cell. When several of a user's cells roll up into the same row,
    only the first counts the user. All eight grouping sets then reduce to sums, with no per-user state in memory.
    """
    user_cells = (
        with_event_time(events)
        .withColumn("event_day", utc_day("event_time"))
        .groupBy(
            "user_id_token",
            "event_day",
            *(or_unknown(dimension).alias(dimension) for dimension in CUBE_DIMENSIONS)
        )
        .agg(count("*").alias("events"))
    )
    labels = {
        dimension: when(bit_get("rolled_up", lit(bit)) == 1, ALL).otherwise(
            col(dimension)
        )
        for bit, dimension in enumerate(reversed(CUBE_DIMENSIONS))
    }
    is_first_user_cell = col("is_first") & col("user_id_token").isNotNull()
    return (
        user_cells.withColumn("firsts", _first_user_cell_flags())
        .select("*", posexplode("firsts").alias("rolled_up", "is_first"))
        .withColumns(labels)
        .groupBy("event_day", "rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("events").alias("event_count"),
            count_if(is_first_user_cell).alias("users"),
        )
    )


def _first_user_cell_flags() -> Column:
    """Return flags, indexed by ``rolled_up``, marking the first cell per user, day and remaining dimension values.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all eight subsets.
    """
    flags = {}
    for rotation in range(len(CUBE_DIMENSIONS)):
        sort_cols = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        user_day_window = Window.partitionBy("user_id_token", "event_day").orderBy(
            *sort_cols
        )
        grouping_id, is_new_group = 2 ** len(sort_cols) - 1, lit(False)
        flags.setdefault(grouping_id, row_number().over(user_day_window) == 1)
        for dimension in sort_cols:
            grouping_id -= 2 ** CUBE_DIMENSIONS[::-1].index(dimension)
            is_new_group = is_new_group | ~lag(dimension).over(
                user_day_window
            ).eqNullSafe(col(dimension))
            flags.setdefault(grouping_id, is_new_group)
    return array(*(flags[grouping_id] for grouping_id in sorted(flags)))


def estimate_audience_overlaps(events: DataFrame, n: int = 100) -> DataFrame:
    """Estimate the audience overlap (Jaccard similarity) for each pair of the ``n`` most played titles.

    Pairs are generated from the ``n`` sketches, avoiding a self-join on users or plays.
    """
    plays = events.filter(is_play())
    play_counts = plays.groupBy("content_id").agg(count("*").alias("play_count"))
    top_content = top_n(play_counts, n, most_played_first()).select(
        "content_id", "position"
    )
    audiences = (
        plays.join(broadcast(top_content), "content_id")
        .groupBy("content_id", "position")
        .agg(overlap_sketch("user_id_token").alias("sketch"))
    )
    partner_audiences = audiences.toDF(
        "partner_id", "partner_position", "partner_sketch"
    )
    positions = events.sparkSession.range(2, n + 1).select(
        col("id").cast("int").alias("position")
    )
    return (
        positions.withColumn(
            "partner_position", explode(sequence(lit(1), col("position") - 1))
        )
        .join(broadcast(audiences), "position")
        .join(broadcast(partner_audiences), "partner_position")
        .select(
            least("content_id", "partner_id").alias("content_a"),
            greatest("content_id", "partner_id").alias("content_b"),
            jaccard("sketch", "partner_sketch").alias("overlap"),
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily active users and retention for each cohort of users first seen on the same day."""
    active_days = (
        _filter_identified_events(events)
        .select("user_id_token", utc_day("received_at").alias("day"))
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id_token"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )
