"""Play counts, leaderboards and rankings over time.

Rankings are built from counts per content and time window. Each content has at most one such row per
minute, so window partitions keyed by content grow with the time range rather than with traffic.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    unix_millis,
    when,
)

from viewtide.functions.columns import or_zero, explode_rows
from viewtide.functions.times import (
    HOUR,
    LAST_VALID_MS,
    MINUTE,
    to_millis,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
    window_end,
    window_start,
)
from viewtide.operators.events import (
    latest_arrival_time,
    explode_segments,
    filter_plays,
)
from viewtide.operators.joins import lookup_join, shared
from viewtide.operators.ordered import preceding_rows_window
from viewtide.operators.ranking import (
    most_played_first,
    top_n,
    top_n_over_spans,
    top_n_per_group,
)

SLIDING_RANGES = {"last_5m": 5 * MINUTE, "last_1h": HOUR}

_END_MINUTE_SENTINEL = LAST_VALID_MS // to_millis(MINUTE) + 2


def count_plays(events: DataFrame, window_duration: timedelta = MINUTE) -> DataFrame:
    """Count plays per content and event-time window, without deduplicating. Empty windows produce no row."""
    grouped = filter_plays(events).groupBy(
        "content_id", window_end("event_time", window_duration).alias("window_end")
    )
    return grouped.agg(count("*").alias("play_count"))


def count_plays_in_closed_windows(events: DataFrame) -> DataFrame:
    """Count plays in the one-minute windows that had ended when the archive's last event arrived."""
    return count_plays(events).filter(col("window_end") <= latest_arrival_time(events))


def build_leaderboard(counts: DataFrame) -> DataFrame:
    """Score each content by the play count of its latest window. Inactive content keeps its last score."""
    return counts.groupBy("content_id").agg(
        max_by("play_count", "window_end").alias("play_count"),
        F.max("window_end").alias("window_end"),
    )


def with_freshness(leaderboard: DataFrame) -> DataFrame:
    """Add ``is_fresh``: whether a score comes from the latest window across the leaderboard."""
    return leaderboard.withColumn(
        "is_fresh", col("window_end") == leaderboard.agg(F.max("window_end")).scalar()
    )


def get_leaderboard_top_n(leaderboard: DataFrame, n: int = 10) -> DataFrame:
    return top_n(leaderboard, n, most_played_first()).select(
        "position", "content_id", "play_count"
    )


def get_top_n_per_window(counts: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n_per_group(counts, ["window_end"], n, most_played_first())
    return ranked.select("window_end", "position", "content_id", "play_count")


def build_leader_timeline(events: DataFrame, points: int = 21) -> DataFrame:
    """Return the most played content for each of the last ``points`` minutes, or "none" if it had no plays."""
    last_tick = window_start(F.max("received_at"), MINUTE)
    ticks = events.agg(last_tick.alias("last_tick")).dropna()
    ticks = ticks.select(
        "last_tick", explode(sequence(lit(0), lit(points - 1))).alias("age")
    )
    ticks = ticks.select(
        shift_timestamp("last_tick", MINUTE, -col("age")).alias("window_end")
    )

    # Filter on the stored column so the scan can skip files outside the timeline's range.
    start_ms = events.agg(
        unix_millis(shift_timestamp(last_tick, MINUTE, -points))
    ).scalar()
    end_ms = events.agg(unix_millis(last_tick)).scalar()
    events_in_range = events.filter(
        (col("timestamp_ms") >= start_ms) & (col("timestamp_ms") < end_ms)
    )
    leaders = get_top_n_per_window(count_plays(events_in_range), 1)
    return ticks.join(leaders, "window_end", "left").select(
        col("window_end").alias("tick"),
        coalesce("content_id", lit("none")).alias("top_content"),
        or_zero("play_count").alias("play_count"),
    )


def replay_leaderboard(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the leaderboard's top ``n`` after each minute that had a play. Scores never expire."""
    scores = counts.withColumn("first_tick", time_bucket("window_end", MINUTE))
    overwritten_at = lead("first_tick").over(
        Window.partitionBy("content_id").orderBy("first_tick")
    )
    spans = scores.withColumn(
        "end_tick", coalesce(overwritten_at, lit(_END_MINUTE_SENTINEL))
    )
    ticks = (
        scores.filter(col("play_count") > 0)
        .select(col("first_tick").alias("tick"))
        .distinct()
    )
    return top_n_over_spans(
        spans, ticks, n, most_played_first(), _END_MINUTE_SENTINEL
    ).select(
        time_bucket_start("tick", MINUTE).alias("tick"),
        "position",
        "content_id",
        "play_count",
        col("window_end").alias("scored_at"),
    )


def get_sliding_top_n(
    counts: DataFrame, ranges: Mapping[str, timedelta] = SLIDING_RANGES, n: int = 10
) -> DataFrame:
    """Return the top ``n`` by plays in each named sliding window, evaluated every minute.

    A content's sliding sum changes only when one of its minute counts enters or leaves the window, so
    the cost scales with the number of count rows and is largely independent of the window length.
    """
    range_minutes = {name: duration // MINUTE for name, duration in ranges.items()}
    counts_by_range = counts.filter(col("play_count") > 0).select(
        "content_id",
        "play_count",
        time_bucket("window_end", MINUTE).alias("enters"),
        explode_rows(
            *(
                {"time_range": lit(name), "length": lit(length)}
                for name, length in range_minutes.items()
            )
        ),
    )
    expiry_tick = col("enters") + col("length")
    deltas = counts_by_range.select(
        "time_range",
        "content_id",
        explode_rows(
            {"first_tick": col("enters"), "change": col("play_count")},
            {"first_tick": expiry_tick, "change": -col("play_count")},
        ),
    )
    content_window = Window.partitionBy("time_range", "content_id").orderBy(
        "first_tick"
    )
    spans = deltas.select(
        "time_range",
        "content_id",
        "first_tick",
        lead("first_tick").over(content_window).alias("end_tick"),
        F.sum("change")
        .over(content_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("play_count"),
    ).filter((col("play_count") > 0) & (col("end_tick") > col("first_tick")))

    active_minutes = counts_by_range.select("time_range", "enters", "length").distinct()
    ticks = active_minutes.select(
        "time_range", explode(sequence("enters", expiry_tick - 1)).alias("tick")
    )
    ranked = top_n_over_spans(
        spans,
        ticks.distinct(),
        n,
        most_played_first(),
        max(range_minutes.values()),
        keys=["time_range"],
    )
    return ranked.select(
        "time_range",
        time_bucket_start("tick", MINUTE).alias("tick"),
        "position",
        "content_id",
        "play_count",
    )


def get_top_n_per_segment(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the hourly top ``n`` per region and per device type.

    ``play_share`` is a content's share of its segment's plays. ``lift`` is ``play_share`` divided by the
    content's share of all plays in that hour.
    """
    hour_keys = ["dimension", "hour_start"]
    segment_keys = [*hour_keys, "segment"]
    content_keys = [*hour_keys, "content_id"]
    counts = (
        filter_plays(events)
        .select(
            "content_id",
            window_start("event_time", HOUR).alias("hour_start"),
            explode_segments(),
        )
        .groupBy(*segment_keys, "content_id")
        .agg(count("*").alias("play_count"))
    )
    ranked = top_n_per_group(counts, segment_keys, n, most_played_first())
    for keys, alias in (
        (segment_keys, "segment_plays"),
        (content_keys, "content_plays"),
        (hour_keys, "hour_plays"),
    ):
        ranked = ranked.join(
            counts.groupBy(*keys).agg(F.sum("play_count").alias(alias)), keys
        )

    play_share = col("play_count") / col("segment_plays")
    return ranked.select(
        "dimension",
        "segment",
        "hour_start",
        "position",
        "content_id",
        "play_count",
        play_share.alias("play_share"),
        (play_share / (col("content_plays") / col("hour_plays"))).alias("lift"),
    )


def compute_rank_changes(events: DataFrame, n: int = 10) -> DataFrame:
    """Compare the top ``n`` of each hour with plays to the previous hour. Positions are exact even beyond ``n``."""
    hourly = filter_plays(events).groupBy(
        time_bucket("event_time", HOUR).alias("hour"), "content_id"
    )
    hourly = shared(hourly.agg(count("*").alias("play_count")), "hour")
    leaders = top_n_per_group(hourly, ["hour"], n, most_played_first())
    adjacent_hours = explode(sequence(col("hour") - 1, col("hour") + 1))
    candidate_keys = leaders.select(adjacent_hours.alias("hour"), "content_id")
    ranked = _with_exact_position(
        hourly.join(candidate_keys, ["hour", "content_id"], "left_semi"), hourly
    )

    def get_lagged_value(column: str, hours_ago: int) -> Column:
        return F.max(when(col("hours_ago") == hours_ago, col(column)))

    compared = (
        ranked.withColumn("hours_ago", explode(lit([0, 1])))
        .groupBy(
            time_bucket_start(col("hour") + col("hours_ago"), HOUR).alias("hour_start"),
            "content_id",
        )
        .agg(
            get_lagged_value("position", 0).alias("position"),
            get_lagged_value("position", 1).alias("previous_position"),
            or_zero(get_lagged_value("play_count", 0)).alias("play_count"),
            or_zero(get_lagged_value("play_count", 1)).alias("previous_count"),
        )
    )
    is_in_top_n, was_in_top_n = (
        (col(name) <= n).eqNullSafe(True) for name in ("position", "previous_position")
    )
    movement = (
        when(~was_in_top_n, "entered")
        .when(~is_in_top_n, "left")
        .when(col("position") < col("previous_position"), "up")
        .when(col("position") > col("previous_position"), "down")
        .otherwise("same")
    )
    return (
        compared.filter(is_in_top_n | was_in_top_n)
        .withColumn(
            "hour_has_plays",
            bool_or(is_in_top_n).over(Window.partitionBy("hour_start")),
        )
        .filter("hour_has_plays")
        .drop("hour_has_plays")
        .withColumn("movement", movement)
    )


def _with_exact_position(candidates: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rank a few rows per hour without a full sort: count higher scores with a histogram, then join to break ties."""
    join_keys = ["hour", "play_count"]
    higher_score_count = or_zero(
        F.sum("count").over(preceding_rows_window(["hour"], [desc("play_count")]))
    )
    histogram = (
        hourly.groupBy(*join_keys)
        .count()
        .select(*join_keys, higher_score_count.alias("ahead"))
    )
    peers = hourly.withColumnRenamed("content_id", "rival")
    return (
        lookup_join(peers, candidates.join(histogram, join_keys), join_keys, "inner")
        .groupBy(*join_keys, "content_id", "ahead")
        .agg(
            (col("ahead") + count_if(col("rival") >= col("content_id")))
            .cast("int")
            .alias("position")
        )
        .drop("ahead")
    )


def find_streaks(counts: DataFrame, n: int = 10) -> DataFrame:
    """Find each run of consecutive minutes that a content spent in the top ``n``."""
    content_window = Window.partitionBy("content_id").orderBy("window_end")
    # Gaps and islands: the minute index minus the row number is constant within a streak.
    streak_id = time_bucket("window_end", MINUTE) - row_number().over(content_window)
    return (
        get_top_n_per_window(counts, n)
        .withColumn("run", streak_id)
        .groupBy("content_id", "run")
        .agg(
            shift_timestamp(F.min("window_end"), -MINUTE).alias("streak_start"),
            count("*").alias("length_minutes"),
            F.min("position").alias("best_position"),
            F.sum("play_count").alias("play_count"),
        )
        .drop("run")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find content with at least ``min_share`` of an hour's plays, using memory independent of catalogue size.

    A frequent-items sketch with ``k`` counters has an error below ``3.5 / k`` of the total plays. Here that
    is under a quarter of ``min_share``, so a threshold of ``0.75 * min_share`` keeps all content that
    reaches ``min_share`` and excludes any below half of it.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("content_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        filter_plays(events)
        .groupBy(window_start("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("hour_plays"), frequent_items.alias("frequent"))
        .select(
            "hour_start",
            "hour_plays",
            inline("frequent").alias("content_id", "estimated_plays"),
        )
        .filter(col("estimated_plays") >= 0.75 * min_share * col("hour_plays"))
        .select("hour_start", "content_id", "hour_plays", "estimated_plays")
    )
