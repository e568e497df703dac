"""Queries for audience size, retention, engagement and content transitions."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import audience, content_flow, engagement
from viewtide.plans.shared_sql import ARCHIVED_EVENTS, to_utc
from viewtide.session import make_unique_path
from viewtide.sources.datasets import load
from viewtide.sources.tables import save


def active_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over a five-minute window that slides every minute."""
    return audience.active_users(load(spark, data_dir, "playback_events"))


ACTIVE_USERS_EXACT_SQL = f"""
WITH {ARCHIVED_EVENTS}
SELECT make_timestamp((end_ms + age * 60000) * 1000) AS window_end,
       count(DISTINCT user_id_token) AS active_users
FROM events, range(5) AS ages(age) WHERE user_id_token IS NOT NULL GROUP BY ALL
"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and estimate active users over a five-minute window that slides every minute."""
    return audience.estimate_active_users(load(spark, data_dir, "playback_events"))


def audience_sketch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write audience sketches per content and day, then roll them up to estimate reach at every grain."""
    sketches = audience.summarize_audience_by_content_day(
        load(spark, data_dir, "playback_events")
    )
    return audience.estimate_reach(
        save(
            sketches,
            f"{output_dir or make_unique_path(spark, 'reach')}/audience_summaries",
        )
    )


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the 100 most played content items."""
    return audience.estimate_audience_overlaps(load(spark, data_dir, "playback_events"))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily event and user counts by region, device type and event type."""
    return audience.build_population_cube(load(spark, data_dir, "playback_events"))


AUDIENCE_CUBE_SQL = f"""
WITH {ARCHIVED_EVENTS},
labelled AS (
    SELECT make_timestamp(timestamp_ms * 1000)::DATE AS event_day, user_id_token,
           coalesce(region, 'unknown') AS r, coalesce(device_type, 'unknown') AS d,
           coalesce(event_type, 'unknown') AS t
    FROM events
)
SELECT event_day, grouping(r, d, t)::INT AS rolled_up, coalesce(r, '*') AS region,
       coalesce(d, '*') AS device_type, coalesce(t, '*') AS event_type, count(*) AS event_count,
       count(DISTINCT user_id_token) AS users
FROM labelled GROUP BY event_day, CUBE (r, d, t)
"""


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day."""
    return audience.retention(load(spark, data_dir, "playback_events"))


DAILY_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id_token, {to_utc("received_at")}::DATE AS active_day
    FROM playback_events WHERE user_id_token IS NOT NULL
),
members AS (SELECT user_id_token, min(active_day) AS cohort_day FROM active GROUP BY ALL),
cohorts AS (SELECT cohort_day, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_day, (active_day - cohort_day)::INT AS day_offset, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id_token) JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, active_day, cohort_users
"""


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch time per content and day from play and pause events."""
    return engagement.compute_watch_time(load(spark, data_dir, "playback_events"))


_ACTIONS = f"""{ARCHIVED_EVENTS},
actions AS (
    SELECT DISTINCT user_id_token, content_id, event_type, timestamp_ms
    FROM events WHERE user_id_token IS NOT NULL AND content_id IS NOT NULL
)"""

WATCH_TIME_SQL = f"""
WITH {_ACTIONS},
timed AS (
    SELECT *, lead(timestamp_ms) OVER in_order - timestamp_ms AS elapsed
    FROM actions WHERE event_type IN ('play', 'pause')
    WINDOW in_order AS (PARTITION BY user_id_token ORDER BY timestamp_ms, event_type = 'play', content_id)
)
SELECT content_id, make_timestamp(timestamp_ms * 1000)::DATE AS play_day, count(*) AS plays,
       count(*) FILTER (elapsed <= 1800000) AS closed_plays, count(DISTINCT user_id_token) AS viewers,
       coalesce(sum(elapsed) FILTER (elapsed <= 1800000), 0)::BIGINT AS watch_ms
FROM timed WHERE event_type = 'play' GROUP BY ALL
"""


def search_to_play_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from search to click to play, per content."""
    return engagement.compute_search_funnel(load(spark, data_dir, "playback_events"))


SEARCH_TO_PLAY_FUNNEL_SQL = f"""
WITH {_ACTIONS},
clicked AS (
    SELECT *, (
        SELECT min(c.timestamp_ms) FROM actions AS c
        WHERE c.event_type = 'click' AND c.user_id_token = s.user_id_token AND c.content_id = s.content_id
          AND c.timestamp_ms - s.timestamp_ms BETWEEN 1 AND 600000
    ) AS click_ms
    FROM actions AS s WHERE event_type = 'search'
),
followed AS (
    SELECT *, EXISTS (
        FROM actions AS p
        WHERE p.event_type = 'play' AND p.user_id_token = s.user_id_token AND p.content_id = s.content_id
          AND p.timestamp_ms - s.click_ms BETWEEN 1 AND 600000
    ) AS was_played
    FROM clicked AS s
)
SELECT content_id, count(*) AS searches, count(click_ms) AS clicked, count(*) FILTER (was_played) AS played,
       played / searches AS conversion
FROM followed GROUP BY content_id
"""


def content_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank content by centrality in the graph of viewers' play-to-play transitions."""
    return content_flow.rank_content_by_flow(load(spark, data_dir, "playback_events"))


def content_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of content that viewers watch consecutively, such as series."""
    return content_flow.group_content_by_flow(load(spark, data_dir, "playback_events"))


CONTENT_FLOW_GROUPS_SQL = f"""
WITH RECURSIVE {_ACTIONS},
steps AS (
    SELECT content_id, lead(content_id) OVER in_order AS next_id,
           lead(timestamp_ms) OVER in_order - timestamp_ms AS elapsed
    FROM actions WHERE event_type = 'play'
    WINDOW in_order AS (PARTITION BY user_id_token ORDER BY timestamp_ms, content_id)
),
strong AS (
    SELECT content_id, next_id FROM steps WHERE content_id <> next_id AND elapsed <= 1800000
    GROUP BY content_id, next_id
    QUALIFY count(*) >= 2 AND 4 * count(*) >= sum(count(*)) OVER (PARTITION BY content_id)
),
links AS (SELECT content_id, next_id FROM strong UNION SELECT next_id, content_id FROM strong),
reached AS (
    SELECT content_id AS origin, content_id FROM steps
    UNION
    SELECT origin, next_id FROM reached JOIN links USING (content_id)
)
SELECT origin AS content_id, min(reached.content_id) AS group_id, count(*) AS group_size
FROM reached GROUP BY origin
"""
