"""Plans that replay archived feeds through the streaming event and alert jobs, with a restart halfway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewtide.operators.metric_requests import PLAY_COUNT
from viewtide.plans.shared_sql import (
    ALERTS,
    ANOMALY_ID,
    ARCHIVED_EVENTS,
    DATE_HOUR,
    DECODED_MESSAGES,
    DROP_PERCENT,
    FEED_EVENTS,
    IS_ON_TIME,
    IS_WITHIN_CLOCK_TOLERANCE,
    IS_PLAY,
    COUNTS_WITH_BASELINE,
    LATEST_ARRIVAL_MS,
    MOST_PLAYED_FIRST,
    ON_TIME_COUNTS,
    WINDOW_END,
    to_utc,
)
from viewtide.serving import read_live_board, timed_read
from viewtide.session import make_unique_path, materialize
from viewtide.sources.datasets import dataset_path, load
from viewtide.sources.feeds import MessageFolder
from viewtide.sources.schemas import ALERT, ANOMALY_LOG
from viewtide.streaming.alerts import AlertImpactJob, AlertLogJob, DropToLogPipeline
from viewtide.streaming.counts import (
    DistinctPlaysJob,
    LateCorrectionJob,
    ShardWatermarkJob,
)
from viewtide.streaming.drops import DropAlertJob, SilenceAlertJob
from viewtide.streaming.engagement import ClickToPlayJob, ViewingSessionJob
from viewtide.streaming.replay import replay
from viewtide.streaming.slowest_shard import SlowestShardJob
from viewtide.streaming.trending import (
    IntervalLeaderboardJob,
    LiveMetricsJob,
    TrendingJob,
)


def _load_archived_events(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Load all archived events, pruned to the columns the job needs because replay copies its input."""
    events = load(spark, data_dir, "playback_events")
    return events.select(
        "event_type", "content_id", "timestamp_ms", "received_at", *more
    )


def _replay_trending(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TrendingJob:
    base_path = make_unique_path(spark, "trending", output_dir)
    messages = load(spark, data_dir, "event_messages")
    return replay(
        TrendingJob,
        messages,
        history_path=f"{base_path}/history",
        board_path=f"{base_path}/board",
    )


def trending_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-minute play counts from the raw feed, joined with each title's leaderboard score."""
    job = _replay_trending(spark, data_dir, output_dir)
    scores = job.board.read().select(
        "content_id", col("play_count").alias("board_score")
    )
    return job.history.read().drop("outcome").join(scores, "content_id", "left")


TRENDING_JOB_SQL = f"""
WITH {FEED_EVENTS}, {ON_TIME_COUNTS}
SELECT content_id, {DATE_HOUR} AS date_hour, {WINDOW_END} AS window_end, play_count,
       arg_max(play_count, end_ms) OVER (PARTITION BY content_id) AS board_score
FROM counts
"""


def live_board_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the trending job, then serve the top 10 and the requested scores using only its leaderboard."""
    board_path = _replay_trending(spark, data_dir, output_dir).board_path
    play_count_requests = load(spark, data_dir, "metric_requests").filter(
        col("metric") == PLAY_COUNT
    )
    with timed_read():
        return materialize(read_live_board(spark, board_path, play_count_requests))


LIVE_BOARD_READ_SQL = f"""
WITH {FEED_EVENTS}, {ON_TIME_COUNTS},
board AS (SELECT content_id, arg_max(play_count, end_ms) AS play_count FROM counts GROUP BY ALL)
SELECT 'trending' AS metric, content_id, row_number() OVER ({MOST_PLAYED_FIRST})::INT AS position, play_count
FROM board QUALIFY position <= 10
UNION ALL
SELECT DISTINCT metric, content_id, 0, coalesce(play_count, 0)
FROM metric_requests LEFT JOIN board USING (content_id) WHERE metric = 'play_count' AND content_id IS NOT NULL
"""


def interval_leaderboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 100 most played titles per 5-second arrival-time interval, flagging the current interval."""
    base_path = make_unique_path(spark, "interval-board", output_dir)
    job = replay(
        IntervalLeaderboardJob,
        load(spark, data_dir, "event_messages"),
        board_path=f"{base_path}/interval_board",
        archive_path=f"{base_path}/interval_archive",
    )
    current_interval_end = job.board.read().agg(F.max("interval_end")).scalar()
    return job.archive.read().withColumn(
        "is_current", col("interval_end") == current_interval_end
    )


INTERVAL_LEADERBOARD_JOB_SQL = f"""
WITH {DECODED_MESSAGES},
counts AS (
    SELECT make_timestamp((epoch_us(received_at) // 5000000 + 1) * 5000000) AS interval_end, content_id,
           count(*) AS play_count
    FROM decoded WHERE {IS_PLAY} GROUP BY ALL
)
SELECT interval_end, row_number() OVER (PARTITION BY interval_end {MOST_PLAYED_FIRST})::INT AS position,
       content_id, play_count, interval_end = max(interval_end) OVER () AS is_current
FROM counts QUALIFY position <= 100
"""


def live_metrics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return dashboard metrics: each minute's top 10 and approximate distinct users over the last 5 minutes."""
    path = make_unique_path(spark, "live-metrics", output_dir)
    events = _load_archived_events(spark, data_dir, "user_id_token")
    return replay(LiveMetricsJob, events, metrics_path=path).metrics.read()


def drop_alert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the drop detector on the raw feed, and read back the JSON alerts it publishes."""
    alerts = MessageFolder(make_unique_path(spark, "drop-alerts", output_dir))
    replay(DropAlertJob, load(spark, data_dir, "event_messages"), alerts=alerts)
    return alerts.read(spark, ALERT)


DROP_ALERT_JOB_SQL = f"""
WITH {FEED_EVENTS}, {ON_TIME_COUNTS}, {COUNTS_WITH_BASELINE}
SELECT {ANOMALY_ID} AS anomaly_id, content_id, {DROP_PERCENT} AS drop_percent, end_ms AS window_end
FROM judged WHERE is_drop
"""


def stream_drops_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect drops with the detector's state initialized from recent counts in the stored history."""
    base_path = make_unique_path(spark, "warm-start", output_dir)
    job = replay(
        DropAlertJob,
        load(spark, data_dir, "event_messages"),
        alerts=MessageFolder(f"{base_path}/alerts"),
        drops_path=f"{base_path}/drops",
        warm_start=load(spark, data_dir, "minute_trending"),
    )
    return job.drops.read().select(
        "content_id", "window_end", "drop_percent", "stored_windows"
    )


STREAM_DROPS_WARM_START_SQL = f"""
WITH {FEED_EVENTS}, {ON_TIME_COUNTS},
series AS (
    SELECT content_id, play_count, 1 AS is_stored, window_end AS stored_end, date_hour
    FROM minute_trending WHERE play_count IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 0 AS is_stored FROM counts
),
judged AS (
    SELECT *, (sum(play_count) OVER last_five)::BIGINT AS history_plays, count(*) OVER last_five AS n_windows,
           (sum(is_stored) OVER last_five)::INT AS stored_windows
    FROM series
    WINDOW last_five AS (
        PARTITION BY content_id ORDER BY is_stored DESC, stored_end, date_hour, end_ms ROWS 4 PRECEDING
    )
)
SELECT content_id, {WINDOW_END} AS window_end, {DROP_PERCENT} AS drop_percent, stored_windows
FROM judged WHERE is_stored = 0 AND n_windows = 5 AND play_count * 25 < history_plays * 2
"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for titles whose plays stop after 5 consecutive active minutes."""
    path = make_unique_path(spark, "silence", output_dir)
    return replay(
        SilenceAlertJob, _load_archived_events(spark, data_dir), alerts_path=path
    ).alerts.read()


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {ARCHIVED_EVENTS}, {ON_TIME_COUNTS}
SELECT content_id, make_timestamp((end_ms + 60000) * 1000) AS window_end,
       (sum(play_count) OVER (in_order ROWS 4 PRECEDING))::BIGINT AS plays_before
FROM counts
WINDOW in_order AS (PARTITION BY content_id ORDER BY end_ms)
QUALIFY lag(end_ms, 4) OVER in_order = end_ms - 4 * 60000
    AND lead(end_ms) OVER in_order IS DISTINCT FROM end_ms + 60000
    AND end_ms + 65000 <= {LATEST_ARRIVAL_MS}
"""


def alert_log_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the full alert feed into a copy of the anomaly log, and return the updated copy."""
    job = replay(
        AlertLogJob,
        load(spark, data_dir, "alert_messages"),
        order_by="message_id",
        log_path=make_unique_path(spark, "alert-log", output_dir),
        opening_log=load(spark, data_dir, "anomaly_log"),
    )
    return job.log.read().select(*ANOMALY_LOG.names)


_LOG_WITH_ENTRIES = f"""
FROM entries
UNION ALL BY NAME
SELECT * REPLACE ({to_utc("detected_at")} AS detected_at, {to_utc("window_end")} AS window_end)
FROM anomaly_log ANTI JOIN entries USING (anomaly_id)
"""

ALERT_LOG_JOB_SQL = f"""
WITH {ALERTS},
entries AS (
    SELECT coalesce(given_id, {ANOMALY_ID}) AS anomaly_id, content_id, {to_utc("received_at")} AS detected_at,
           drop_percent, {WINDOW_END} AS window_end, false AS resolved
    FROM alerts QUALIFY message_id = max(message_id) OVER (PARTITION BY anomaly_id)
){_LOG_WITH_ENTRIES}"""


def drop_to_log_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive through the drop detector and logger, and return an updated copy of the anomaly log."""
    base_path = make_unique_path(spark, "drop-to-log", output_dir)
    pipeline = replay(
        DropToLogPipeline,
        _load_archived_events(spark, data_dir),
        alert_folder=f"{base_path}/alerts",
        log_path=f"{base_path}/anomaly_log",
        opening_log=load(spark, data_dir, "anomaly_log"),
    )
    return pipeline.logger.log.read().select(*ANOMALY_LOG.names)


DROP_TO_LOG_JOB_SQL = f"""
WITH {ARCHIVED_EVENTS}, {ON_TIME_COUNTS}, {COUNTS_WITH_BASELINE},
entries AS (
    SELECT {ANOMALY_ID} AS anomaly_id, content_id, {WINDOW_END} AS detected_at,
           {DROP_PERCENT} AS drop_percent, {WINDOW_END} AS window_end, false AS resolved
    FROM judged WHERE is_drop
){_LOG_WITH_ENTRIES}"""


def stream_alert_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each alert with its title's play count, viewer count and top region over the preceding 5 minutes."""
    job = replay(
        AlertImpactJob,
        load(spark, data_dir, "alert_messages"),
        order_by="message_id",
        archive_path=dataset_path(data_dir, "playback_events"),
        impact_path=make_unique_path(spark, "alert-impact", output_dir),
    )
    return job.impact.read()


STREAM_ALERT_IMPACT_SQL = f"""
WITH {ALERTS}, {ARCHIVED_EVENTS},
near AS (
    SELECT message_id, user_id_token, region FROM alerts JOIN plays USING (content_id)
    WHERE timestamp_ms >= alerts.end_ms - 300000 AND timestamp_ms < alerts.end_ms
),
totals AS (SELECT message_id, count(*) AS total, count(DISTINCT user_id_token) AS users FROM near GROUP BY ALL),
regions AS (
    SELECT message_id, region FROM near WHERE region IS NOT NULL GROUP BY message_id, region
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY count(*) DESC, region) = 1
)
SELECT message_id, content_id, {WINDOW_END} AS window_end, coalesce(total, 0) AS play_count,
       coalesce(users, 0) AS viewers, region AS top_region
FROM alerts LEFT JOIN totals USING (message_id) LEFT JOIN regions USING (message_id)
"""


def stream_watermark_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count on-time and late plays per minute, using a 5-second event-time watermark per shard."""
    path = make_unique_path(spark, "watermark-counts", output_dir)
    messages = load(spark, data_dir, "event_messages")
    return replay(
        ShardWatermarkJob, messages, order_by="message_id", counts_path=path
    ).counts.read()


STREAM_WATERMARK_COUNTS_SQL = f"""
WITH {FEED_EVENTS},
marked AS (
    SELECT *, coalesce(max(timestamp_ms) OVER earlier >= end_ms + 5000, false) AS is_late FROM events
    WINDOW earlier AS (PARTITION BY shard ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT content_id, {WINDOW_END} AS window_end, count(*) FILTER (NOT is_late) AS play_count,
       count(*) FILTER (is_late) AS late_count
FROM marked WHERE {IS_PLAY} GROUP BY ALL
"""


def slowest_shard_close_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count on-time and late plays per minute, closing a window once the slowest shard's watermark passes it."""
    base_path = make_unique_path(spark, "slowest-shard", output_dir)
    messages = load(spark, data_dir, "event_messages")
    return replay(
        SlowestShardJob,
        messages,
        counts_path=f"{base_path}/counts",
        tallies_path=f"{base_path}/tallies",
    ).report()


SLOWEST_SHARD_CLOSE_JOB_SQL = f"""
WITH {FEED_EVENTS},
numbered AS (SELECT *, row_number() OVER (ORDER BY received_at, message_id) AS turn FROM events),
passes AS (
    SELECT minutes.end_ms, shard, min(turn) AS turn
    FROM (SELECT DISTINCT end_ms FROM plays) AS minutes JOIN numbered ON timestamp_ms >= minutes.end_ms + 5000
    GROUP BY ALL
),
closings AS (
    SELECT end_ms, max(turn) AS closing_turn FROM passes
    GROUP BY ALL HAVING count(*) = (SELECT count(DISTINCT shard) FROM event_messages)
),
closers AS (SELECT turn AS closing_turn, {to_utc("received_at")} AS closed_at, shard AS closed_by FROM numbered)
SELECT content_id, {WINDOW_END} AS window_end, count(*) - count(*) FILTER (turn > closing_turn) AS play_count,
       count(*) FILTER (turn > closing_turn) AS late_count, closed_at, closed_by
FROM numbered LEFT JOIN closings USING (end_ms) LEFT JOIN closers USING (closing_turn)
WHERE {IS_PLAY} GROUP BY ALL
"""


def stream_late_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-minute play counts as first published and as corrected for all late-arriving plays."""
    path = make_unique_path(spark, "corrections", output_dir)
    return replay(
        LateCorrectionJob, _load_archived_events(spark, data_dir), history_path=path
    ).history.read()


STREAM_LATE_CORRECTIONS_SQL = f"""
WITH {ARCHIVED_EVENTS}
SELECT content_id, {WINDOW_END} AS window_end, count(*) FILTER ({IS_ON_TIME}) AS first_count,
       count(*) AS play_count, max({to_utc("received_at")}) AS last_received_at
FROM plays GROUP BY ALL
"""


def stream_dedup_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count plays per minute after deduplicating redelivered events."""
    path = make_unique_path(spark, "distinct-plays", output_dir)
    return replay(
        DistinctPlaysJob,
        _load_archived_events(spark, data_dir, "event_id"),
        counts_path=path,
    ).counts.read()


STREAM_DEDUP_COUNTS_SQL = f"""
WITH {ARCHIVED_EVENTS}
SELECT content_id, {WINDOW_END} AS window_end,
       count(DISTINCT (event_id, timestamp_ms)) FILTER (event_id <> '')
           + count(*) FILTER (coalesce(event_id, '') = '') AS play_count,
       count(*) - play_count AS duplicates
FROM plays WHERE {IS_WITHIN_CLOCK_TOLERANCE} GROUP BY 1, 2
"""


def stream_viewing_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    path = make_unique_path(spark, "sessions", output_dir)
    events = _load_archived_events(spark, data_dir, "user_id_token")
    return replay(ViewingSessionJob, events, sessions_path=path).sessions.read()


STREAM_VIEWING_SESSIONS_SQL = f"""
WITH {ARCHIVED_EVENTS},
gaps AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id_token ORDER BY timestamp_ms) AS gap
    FROM events WHERE user_id_token IS NOT NULL AND {IS_WITHIN_CLOCK_TOLERANCE}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id_token ORDER BY timestamp_ms) AS number
    FROM gaps
)
SELECT user_id_token, make_timestamp(min(timestamp_ms) * 1000) AS session_start,
       make_timestamp(max(timestamp_ms) * 1000) AS session_end, count(*) AS event_count,
       count(*) FILTER ({IS_PLAY}) AS play_count, count(DISTINCT content_id) FILTER ({IS_PLAY}) AS contents_played
FROM numbered GROUP BY user_id_token, number
"""


def stream_click_to_play(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each click with its click-to-play delay, which is null if no play follows within 5 minutes."""
    path = make_unique_path(spark, "clicks", output_dir)
    events = _load_archived_events(spark, data_dir, "user_id_token")
    return replay(ClickToPlayJob, events, clicks_path=path).clicks.read()


STREAM_CLICK_TO_PLAY_SQL = f"""
WITH {ARCHIVED_EVENTS},
actions AS (FROM events WHERE user_id_token IS NOT NULL AND content_id IS NOT NULL AND {IS_WITHIN_CLOCK_TOLERANCE})
SELECT c.user_id_token, c.content_id, make_timestamp(c.timestamp_ms * 1000) AS clicked_at,
       min(p.timestamp_ms - c.timestamp_ms) AS delay_ms
FROM actions AS c
LEFT JOIN (FROM actions WHERE event_type = 'play') AS p
       ON p.user_id_token = c.user_id_token AND p.content_id = c.content_id
      AND p.timestamp_ms BETWEEN c.timestamp_ms AND c.timestamp_ms + 300000
WHERE c.event_type = 'click' GROUP BY ALL
"""
