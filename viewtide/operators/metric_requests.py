"""Batch processing of requests to the metrics tool."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    regexp_extract,
    row_number,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from viewtide.functions.columns import (
    ColumnOrName,
    as_column,
    or_zero,
    explode_rows,
    integer_divide,
)
from viewtide.functions.times import HOUR, MINUTE, date_hour, to_millis
from viewtide.operators.events import filter_plays
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_total_before
from viewtide.operators.trending import get_leaderboard_top_n

TRENDING = "trending"
PLAY_COUNT = "play_count"


def answer_from_leaderboard(
    requests: DataFrame, leaderboard: DataFrame, n: int = 10
) -> DataFrame:
    """Validate each request and return either the leaderboard's top ``n`` or the requested content's score.

    Every request produces at least one row. ``position`` is 0 for rows that are not part of a top-n result.
    """
    outcome = (
        when(col("metric").isNull() | col("time_range").isNull(), "invalid")
        .when(col("metric").isin(TRENDING, PLAY_COUNT), "ok")
        .otherwise("unsupported")
    )
    validated = requests.withColumns(
        {"outcome": outcome, "metric": when(outcome == "ok", col("metric"))}
    )
    is_play_count = col("metric").eqNullSafe(PLAY_COUNT)

    scores = lookup_join(
        validated.filter(is_play_count),
        leaderboard.select("content_id", "play_count"),
        ["content_id"],
    )
    trending = get_leaderboard_top_n(leaderboard, n).withColumn("metric", lit(TRENDING))
    other_responses = (
        validated.filter(~is_play_count)
        .drop("content_id")
        .join(broadcast(trending), "metric", "left")
    )
    responses = other_responses.unionByName(
        scores.fillna(0, ["play_count"]), allowMissingColumns=True
    )
    return responses.select(
        "request_id",
        "outcome",
        or_zero("position").alias("position"),
        "content_id",
        "play_count",
    )


def query_leaderboard(
    leaderboard: DataFrame, titles: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the leaderboard's top ``n``, plus the score of each ``content_id`` in ``titles`` at ``position`` 0."""
    trending = get_leaderboard_top_n(leaderboard, n).select(
        lit(TRENDING).alias("metric"), "content_id", "position", "play_count"
    )
    if titles is None:
        return trending
    scores = (
        titles.select("content_id")
        .dropna()
        .distinct()
        .join(leaderboard, "content_id", "left")
    )
    return trending.union(
        scores.select(lit(PLAY_COUNT), "content_id", lit(0), or_zero("play_count"))
    )


def answer_from_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the per-minute history for each request's content ID and request hour, ranked newest first."""
    join_keys = ["content_id", "date_hour"]
    request_keys = requests.select(
        "request_id", "content_id", date_hour("requested_at").alias("date_hour")
    )
    position = row_number().over(
        Window.partitionBy(*join_keys).orderBy(desc("window_end"))
    )
    matched_history = history.join(
        request_keys.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    responses = lookup_join(
        request_keys,
        matched_history.withColumn("position", position),
        join_keys,
        "inner",
    )
    return responses.select(
        "request_id", "position", *join_keys, "window_end", "play_count"
    )


def parse_range_minutes(time_range: ColumnOrName) -> Column:
    """Parse a range such as ``last_5m`` or ``last_24h`` into minutes, returning null for any other format."""
    amount = regexp_extract(time_range, r"\Alast_([0-9]{1,4})[mh]\z", 1).try_cast("int")
    return amount * when(as_column(time_range).endswith("h"), 60).otherwise(1)


def answer_from_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count the plays in ``[requested_at - range, requested_at)`` for each play-count request.

    Each count is the difference between the content's running play totals at the range boundaries. This
    avoids a range join, so the cost scales with the sum of the two table sizes rather than their product.
    """
    count_requests = requests.filter(col("metric") == PLAY_COUNT).withColumn(
        "range_minutes", parse_range_minutes("time_range")
    )
    # Play timestamps have millisecond precision, so round the request time up to a whole millisecond.
    end_ms = unix_millis(timestamp_micros(unix_micros("requested_at") + 999))
    start_ms = end_ms - col("range_minutes").cast("long") * to_millis(MINUTE)
    boundaries = count_requests.select(
        "request_id",
        "content_id",
        "range_minutes",
        explode_rows(
            {"timestamp_ms": end_ms, "sign": lit(1)},
            {"timestamp_ms": start_ms, "sign": lit(-1)},
        ),
    )

    join_keys = ["content_id", "timestamp_ms"]
    timeline = filter_plays(events).select(*join_keys, lit(True).alias("is_play"))
    timeline = timeline.unionByName(
        boundaries.select(*join_keys, lit(False).alias("is_play")).dropna()
    )
    play_counts = timeline.groupBy(*join_keys, "is_play").agg(
        count_if("is_play").alias("plays")
    )
    hour_bucket = integer_divide(col("timestamp_ms"), to_millis(HOUR))
    running_totals = with_total_before(
        play_counts, ["content_id"], ["timestamp_ms", "is_play"], hour_bucket, "plays"
    )

    plays_in_range = or_zero(F.sum(col("sign") * col("total_before")))
    return (
        lookup_join(boundaries, running_totals.filter(~col("is_play")), join_keys)
        .groupBy("request_id", "content_id", "range_minutes")
        .agg(when(col("range_minutes").isNotNull(), plays_in_range).alias("play_count"))
    )
