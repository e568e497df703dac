"""Queries for current and historical trending content."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import audience, dashboard, history, trending
from viewtide.plans.shared_sql import (
    ARCHIVE_COUNTS,
    ARCHIVED_EVENTS,
    DATE_HOUR,
    LATEST_ARRIVAL_MS,
    MOST_PLAYED_FIRST,
    WINDOW_END,
    to_utc,
)
from viewtide.session import make_unique_path
from viewtide.sources.datasets import load
from viewtide.sources.stores import leaderboard_table, history_table


def minute_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per content item and minute over the whole archive."""
    return trending.count_plays(load(spark, data_dir, "playback_events"))


MINUTE_PLAY_COUNTS_SQL = f"""
WITH {ARCHIVE_COUNTS}
SELECT content_id, {WINDOW_END} AS window_end, play_count FROM counts
"""


def top_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top 10, scoring each content item by its latest closed one-minute window."""
    counts_df = trending.count_plays_in_closed_windows(
        load(spark, data_dir, "playback_events")
    )
    return trending.get_leaderboard_top_n(trending.build_leaderboard(counts_df))


_BOARD = f"""{ARCHIVE_COUNTS},
board AS (
    SELECT * FROM counts WHERE end_ms <= {LATEST_ARRIVAL_MS}
    QUALIFY end_ms = max(end_ms) OVER (PARTITION BY content_id)
)"""

TOP_TRENDING_SQL = f"""
WITH {_BOARD}
SELECT row_number() OVER ({MOST_PLAYED_FIRST})::INT AS position, content_id, play_count
FROM board QUALIFY position <= 10
"""


def leaderboard_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the leaderboard table from the archive and return its scores with a freshness flag."""
    table = leaderboard_table(
        spark, f"{output_dir or make_unique_path(spark, 'leaderboard')}/board"
    )
    table.replace(
        trending.build_leaderboard(
            trending.count_plays_in_closed_windows(
                load(spark, data_dir, "playback_events")
            )
        )
    )
    return trending.with_freshness(table.read())


LEADERBOARD_REBUILD_SQL = f"""
WITH {_BOARD}
SELECT content_id, play_count, {WINDOW_END} AS window_end, end_ms = max(end_ms) OVER () AS is_fresh FROM board
"""


def top_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played content items for each minute."""
    return trending.get_top_n_per_window(minute_play_counts(spark, data_dir))


TOP_PER_MINUTE_SQL = f"""
WITH {ARCHIVE_COUNTS}
SELECT {WINDOW_END} AS window_end,
       row_number() OVER (PARTITION BY end_ms {MOST_PLAYED_FIRST})::INT AS position, content_id, play_count
FROM counts QUALIFY position <= 100
"""


def top_content_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top content item in each of the last 21 minutes, for the dashboard chart."""
    return trending.build_leader_timeline(load(spark, data_dir, "playback_events"))


TOP_CONTENT_TIMELINE_SQL = f"""
WITH {ARCHIVE_COUNTS},
ticks AS (SELECT ({LATEST_ARRIVAL_MS} // 60000 - age) * 60000 AS end_ms FROM range(21) AS ages(age))
SELECT {WINDOW_END} AS tick, coalesce(content_id, 'none') AS top_content,
       coalesce(counts.play_count, 0) AS play_count
FROM ticks LEFT JOIN counts USING (end_ms) WHERE end_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY end_ms {MOST_PLAYED_FIRST}) = 1
"""


def leaderboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard's top 10 as of each minute. Scores never expire, so stale ones are included."""
    return trending.replay_leaderboard(minute_play_counts(spark, data_dir))


LEADERBOARD_REPLAY_SQL = f"""
WITH {ARCHIVE_COUNTS},
grid AS (FROM (SELECT DISTINCT end_ms AS tick_ms FROM counts), (SELECT DISTINCT content_id FROM counts)),
scores AS (
    SELECT tick_ms, counts.*
    FROM grid ASOF JOIN counts ON grid.content_id = counts.content_id AND tick_ms >= end_ms
)
SELECT make_timestamp(tick_ms * 1000) AS tick,
       row_number() OVER (PARTITION BY tick_ms {MOST_PLAYED_FIRST})::INT AS position,
       content_id, play_count, {WINDOW_END} AS scored_at
FROM scores QUALIFY position <= 10
"""


def sliding_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 over five-minute and one-hour windows that slide every minute."""
    return trending.get_sliding_top_n(minute_play_counts(spark, data_dir))


SLIDING_TRENDING_SQL = f"""
WITH {ARCHIVE_COUNTS},
sums AS (
    SELECT time_range, make_timestamp((end_ms + age * 60000) * 1000) AS tick, content_id,
           sum(play_count)::BIGINT AS play_count
    FROM counts, (VALUES ('last_5m', 5), ('last_1h', 60)) AS ranges(time_range, span), range(60) AS ages(age)
    WHERE age < span GROUP BY ALL
)
SELECT time_range, tick,
       row_number() OVER (PARTITION BY time_range, tick {MOST_PLAYED_FIRST})::INT AS position,
       content_id, play_count
FROM sums QUALIFY position <= 10
"""


def segment_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 10 per region and per device type, with lift relative to the overall audience."""
    return trending.get_top_n_per_segment(load(spark, data_dir, "playback_events"))


_HOUR_START = "make_timestamp(timestamp_ms // 3600000 * 3600000000) AS hour_start"

SEGMENT_TRENDING_SQL = f"""
WITH {ARCHIVED_EVENTS},
counts AS (
    SELECT dimension, coalesce(if(dimension = 'region', region, device_type), 'unknown') AS segment,
           {_HOUR_START}, content_id, count(*) AS play_count
    FROM plays, unnest(['region', 'device_type']) AS dimensions(dimension) GROUP BY ALL
)
SELECT dimension, segment, hour_start,
       row_number() OVER (PARTITION BY dimension, segment, hour_start {MOST_PLAYED_FIRST})::INT AS position,
       content_id, play_count,
       play_count / sum(play_count) OVER (PARTITION BY dimension, segment, hour_start) AS play_share,
       play_share * sum(play_count) OVER (PARTITION BY dimension, hour_start)
           / sum(play_count) OVER (PARTITION BY dimension, hour_start, content_id) AS lift
FROM counts QUALIFY position <= 10
"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hour-over-hour rank changes in the top 10 as entered, left, up, down or same."""
    return trending.compute_rank_changes(load(spark, data_dir, "playback_events"))


RANK_MOVERS_SQL = f"""
WITH {ARCHIVED_EVENTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start {MOST_PLAYED_FIRST})::INT AS position
    FROM (SELECT {_HOUR_START}, content_id, count(*) AS play_count FROM plays GROUP BY ALL)
),
earlier AS (
    SELECT hour_start + INTERVAL 1 HOUR AS hour_start, content_id, position AS previous_position,
           play_count AS previous_count
    FROM ranked
)
SELECT hour_start, content_id, position, previous_position, coalesce(play_count, 0) AS play_count,
       coalesce(previous_count, 0) AS previous_count,
       CASE WHEN coalesce(previous_position, 11) > 10 THEN 'entered'
            WHEN coalesce(position, 11) > 10 THEN 'left'
            WHEN position < previous_position THEN 'up'
            WHEN position > previous_position THEN 'down' ELSE 'same' END AS movement
FROM ranked FULL JOIN earlier USING (hour_start, content_id)
WHERE least(position, previous_position) <= 10 AND hour_start IN (SELECT hour_start FROM ranked)
"""


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each content item's streaks of consecutive minutes in the top 10."""
    return trending.find_streaks(minute_play_counts(spark, data_dir))


TOP_TEN_STREAKS_SQL = f"""
WITH {ARCHIVE_COUNTS},
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY end_ms {MOST_PLAYED_FIRST})::INT AS position
    FROM counts QUALIFY position <= 10
),
runs AS (
    SELECT *, end_ms // 60000 - row_number() OVER (PARTITION BY content_id ORDER BY end_ms) AS run FROM leaders
)
SELECT content_id, make_timestamp((min(end_ms) - 60000) * 1000) AS streak_start, count(*) AS length_minutes,
       min(position) AS best_position, sum(play_count)::BIGINT AS play_count
FROM runs GROUP BY content_id, run
"""


def heavy_hitter_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find content items with roughly 1% or more of each hour's plays."""
    return trending.find_heavy_hitters(load(spark, data_dir, "playback_events"))


def live_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the dashboard metrics from the archive, including late events, with exact active user counts."""
    events_df = load(spark, data_dir, "playback_events")
    return dashboard.build_live_metrics(
        trending.count_plays(events_df), audience.active_users(events_df)
    )


LIVE_METRICS_BACKFILL_SQL = f"""
WITH {ARCHIVE_COUNTS},
leaders AS (
    SELECT end_ms, list(struct_pack(content_id, play_count) {MOST_PLAYED_FIRST})[:10] AS trending
    FROM counts GROUP BY ALL
),
active AS (
    SELECT end_ms + age * 60000 AS end_ms, count(DISTINCT user_id_token) AS users
    FROM events, range(5) AS ages(age) WHERE user_id_token IS NOT NULL GROUP BY 1
)
SELECT {WINDOW_END} AS tick, coalesce(trending, []) AS trending, coalesce(users, 0) AS active_users
FROM leaders FULL JOIN active USING (end_ms)
"""


def trending_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stored per-minute history with a recount of the archive and write it partitioned by hour."""
    table = history_table(
        spark, f"{output_dir or make_unique_path(spark, 'history-backfill')}/history"
    )
    stored_df = load(spark, data_dir, "minute_trending")
    table.replace(history.merge_recount(stored_df, minute_play_counts(spark, data_dir)))
    # An empty partition value is read back as null, so restore the empty string.
    return table.read().fillna("", ["date_hour"])


_MERGED_HISTORY = f"""{ARCHIVE_COUNTS},
merged AS (
    SELECT *, CASE WHEN was_stored IS NULL THEN 'inserted' WHEN recounted IS NULL THEN 'untouched'
                   WHEN recounted = kept THEN 'confirmed' ELSE 'updated' END AS outcome
    FROM (
        SELECT content_id, date_hour, {to_utc("window_end")} AS window_end, play_count AS kept, true AS was_stored
        FROM minute_trending
    ) FULL JOIN (
        SELECT content_id, {DATE_HOUR} AS date_hour, {WINDOW_END} AS window_end, play_count AS recounted
        FROM counts
    ) USING (content_id, date_hour, window_end)
)"""

TRENDING_HISTORY_BACKFILL_SQL = f"""
WITH {_MERGED_HISTORY}
SELECT content_id, date_hour, window_end, coalesce(recounted, kept) AS play_count, outcome FROM merged
"""


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored per-minute history with a recount of the archive to find hours that need a backfill."""
    return history.reconcile(
        load(spark, data_dir, "minute_trending"), minute_play_counts(spark, data_dir)
    )


HISTORY_RECONCILIATION_SQL = f"""
WITH {_MERGED_HISTORY}
SELECT date_hour, count(*) FILTER (outcome = 'confirmed') AS equal_keys,
       count(*) FILTER (outcome = 'updated') AS differing_keys,
       count(*) FILTER (outcome = 'untouched') AS only_stored,
       count(*) FILTER (outcome = 'inserted') AS only_recounted,
       coalesce(sum(kept), 0)::BIGINT AS stored_plays, coalesce(sum(recounted), 0)::BIGINT AS recounted_plays
FROM merged GROUP BY ALL
"""


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored per-minute history by hour, day and all time, with each content item's peak minute."""
    return history.roll_up(load(spark, data_dir, "minute_trending"))


HISTORY_ROLLUP_SQL = f"""
SELECT content_id, grain,
       CASE grain WHEN 'hour' THEN date_hour WHEN 'day' THEN date_hour[:10] ELSE '*' END AS period_label,
       sum(play_count)::BIGINT AS play_count, count(*) AS windows, max(play_count) AS peak_count,
       first({to_utc("window_end")} ORDER BY play_count DESC, window_end) AS peak_window_end
FROM minute_trending, unnest(['hour', 'day', 'all']) AS grains(grain)
WHERE play_count IS NOT NULL GROUP BY ALL
"""
