"""Queries for play count drops and the log of reported anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewtide.operators import anomaly_log, drops
from viewtide.operators.events import latest_arrival_time
from viewtide.operators.trending import count_plays_in_closed_windows, count_plays
from viewtide.plans.shared_sql import (
    ARCHIVE_COUNTS,
    DROP_PERCENT,
    COUNTS_WITH_BASELINE,
    LATEST_ARRIVAL_MS,
    WINDOW_END,
    to_utc,
)
from viewtide.session import make_unique_path
from viewtide.sources.datasets import load
from viewtide.sources.stores import anomaly_table
from viewtide.sources.tables import save


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts with a baseline: the mean of the content's last five minutes that had plays."""
    return drops.with_baseline(count_plays(load(spark, data_dir, "playback_events")))


TRAILING_BASELINE_SQL = f"""
WITH {ARCHIVE_COUNTS}, {COUNTS_WITH_BASELINE}
SELECT content_id, {WINDOW_END} AS window_end, play_count, history_plays / n_windows AS baseline,
       n_windows::INT AS n_windows
FROM judged
"""


def drop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all drops in the archive using the same rule as the streaming detector."""
    return drops.find_drops(count_plays(load(spark, data_dir, "playback_events")))


DROP_BACKFILL_SQL = f"""
WITH {ARCHIVE_COUNTS}, {COUNTS_WITH_BASELINE}
SELECT content_id, {WINDOW_END} AS window_end, play_count, history_plays, {DROP_PERCENT} AS drop_percent
FROM judged WHERE is_drop
"""


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops with silent minutes counted as zero, so that a total outage alerts too."""
    events = load(spark, data_dir, "playback_events")
    return drops.find_outages(count_plays(events), until=latest_arrival_time(events))


OUTAGE_ALERTS_SQL = f"""
WITH {ARCHIVE_COUNTS},
spans AS (
    SELECT content_id, end_ms + age * 60000 AS end_ms, sum(if(age = 0, play_count, 0))::BIGINT AS own_plays,
           sum(play_count)::BIGINT AS history_plays
    FROM counts, range(5) AS ages(age) GROUP BY 1, 2
)
SELECT content_id, {WINDOW_END} AS window_end, own_plays AS play_count, history_plays / 5 AS baseline,
       100 * (1 - own_plays / baseline) AS drop_percent
FROM spans JOIN (SELECT content_id, min(end_ms) AS first_ms FROM counts GROUP BY ALL) USING (content_id)
WHERE end_ms BETWEEN first_ms + 4 * 60000 AND {LATEST_ARRIVAL_MS}
  AND baseline > 2.5 AND own_plays * 25 < history_plays * 2
"""


def drop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive drops per content into incidents to avoid duplicate alerts."""
    return drops.find_incidents(count_plays(load(spark, data_dir, "playback_events")))


DROP_INCIDENTS_SQL = f"""
WITH {ARCHIVE_COUNTS}, {COUNTS_WITH_BASELINE},
cleared AS (
    SELECT *, min(if(is_drop, NULL, {WINDOW_END})) OVER (PARTITION BY content_id ORDER BY end_ms DESC) AS cleared_at
    FROM judged
)
SELECT content_id, min({WINDOW_END}) AS first_window_end, max({WINDOW_END}) AS last_window_end,
       count(*) AS drops, max(100 * (1 - 5 * play_count / history_plays)) AS worst_drop_percent, cleared_at
FROM cleared WHERE is_drop GROUP BY ALL
"""


def drop_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each drop's lost plays by region and by device type."""
    return drops.explain_drops(load(spark, data_dir, "playback_events"))


DROP_BREAKDOWN_SQL = f"""
WITH {ARCHIVE_COUNTS}, {COUNTS_WITH_BASELINE},
segments AS (
    SELECT judged.content_id, make_timestamp(judged.end_ms * 1000) AS window_end, dimension,
           coalesce(if(dimension = 'region', region, device_type), 'unknown') AS segment,
           count(*) FILTER (plays.end_ms = judged.end_ms) AS play_count, count(*) AS history_plays
    FROM judged
    JOIN plays ON plays.content_id = judged.content_id AND plays.end_ms BETWEEN first_end_ms AND judged.end_ms,
         unnest(['region', 'device_type']) AS dimensions(dimension)
    WHERE is_drop GROUP BY ALL
)
SELECT *, (history_plays - 5 * play_count)
          / sum(history_plays - 5 * play_count) OVER (PARTITION BY content_id, window_end, dimension) AS loss_share
FROM segments
"""


def drop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert volume across a grid of history lengths and thresholds."""
    return drops.sweep_rules(count_plays(load(spark, data_dir, "playback_events")))


DROP_THRESHOLD_SWEEP_SQL = f"""
WITH {ARCHIVE_COUNTS},
recent AS (
    SELECT *, list(play_count) OVER (PARTITION BY content_id ORDER BY end_ms ROWS 9 PRECEDING) AS last_ten
    FROM counts
),
tried AS (
    SELECT *, 100 * history_size * play_count < ratio_percent * list_sum(last_ten[-history_size:]) AS alerted
    FROM unnest([3, 5, 10]) AS sizes(history_size)
    CROSS JOIN unnest([20, 40, 60]) AS ratios(ratio_percent)
    LEFT JOIN recent ON len(last_ten) >= history_size
)
SELECT history_size, ratio_percent, count(content_id) AS checked_windows, count(*) FILTER (alerted) AS alerts,
       count(DISTINCT content_id) FILTER (alerted) AS alerted_contents
FROM tried GROUP BY ALL
"""


def list_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest logged anomalies, formatted for the dashboard."""
    return anomaly_log.listing(load(spark, data_dir, "anomaly_log"))


LIST_ANOMALIES_SQL = f"""
SELECT row_number() OVER (ORDER BY logged.detected_at DESC, anomaly_id)::INT AS position, anomaly_id, content_id,
       replace(strftime({to_utc("detected_at")}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS detected_at,
       drop_percent, resolved
FROM anomaly_log AS logged WHERE logged.detected_at IS NOT NULL QUALIFY position <= 20
"""


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest anomalies in the log's last hour, with the total count for that hour."""
    return anomaly_log.get_recent_anomalies(load(spark, data_dir, "anomaly_log"))


RECENT_ANOMALIES_SQL = """
SELECT row_number() OVER (ORDER BY detected_at DESC, anomaly_id)::INT AS position, content_id, drop_percent,
       count(*) OVER () AS total_recent
FROM anomaly_log WHERE detected_at > (SELECT max(detected_at) FROM anomaly_log) - INTERVAL 1 HOUR
QUALIFY position <= 5
"""


def anomaly_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the log and resolve each anomaly whose content has a later closed window with plays and no drop."""
    table = anomaly_table(
        spark, f"{output_dir or make_unique_path(spark, 'resolution')}/anomaly_log"
    )
    table.seed(
        load(spark, data_dir, "anomaly_log").withColumn("recovered_at", lit(None))
    )
    counts = count_plays_in_closed_windows(load(spark, data_dir, "playback_events"))
    table.write(anomaly_log.find_recovered_anomalies(table.read(), counts))
    return table.read()


ANOMALY_RESOLUTION_SQL = f"""
WITH {ARCHIVE_COUNTS}, {COUNTS_WITH_BASELINE},
healthy AS (
    SELECT content_id, {WINDOW_END} AS recovered_at FROM judged WHERE NOT is_drop AND end_ms <= {LATEST_ARRIVAL_MS}
),
logged AS (
    SELECT * REPLACE ({to_utc("detected_at")} AS detected_at, {to_utc("window_end")} AS window_end) FROM anomaly_log
)
SELECT logged.* REPLACE (if(recovered_at IS NULL, resolved, true) AS resolved), recovered_at
FROM logged ASOF LEFT JOIN healthy ON logged.content_id = healthy.content_id AND window_end < recovered_at
"""


def anomaly_log_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate anomalies that replays logged under different IDs and write the result."""
    deduplicated = anomaly_log.deduplicate(load(spark, data_dir, "anomaly_log"))
    return save(
        deduplicated,
        f"{output_dir or make_unique_path(spark, 'anomaly-dedup')}/distinct_anomalies",
    )


ANOMALY_LOG_DEDUP_SQL = f"""
SELECT anomaly_id, content_id, {to_utc("detected_at")} AS detected_at, drop_percent,
       {to_utc("window_end")} AS window_end, coalesce(bool_or(resolved) OVER anomaly, false) AS resolved,
       count(*) OVER anomaly AS copies
FROM anomaly_log
WINDOW anomaly AS (
    PARTITION BY content_id, window_end, if(content_id IS NULL OR window_end IS NULL, anomaly_id, '')
    ORDER BY detected_at NULLS LAST, anomaly_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY anomaly_id = first(anomaly_id) OVER anomaly
"""


def alert_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily alert latency, from window end to log entry, against the 30-second target."""
    return anomaly_log.summarize_delivery_delays(load(spark, data_dir, "anomaly_log"))


ALERT_DELIVERY_DELAY_SQL = f"""
WITH delays AS (
    SELECT {to_utc("window_end")}::DATE AS alert_day, (epoch_us(detected_at) - epoch_us(window_end)) / 1000000 AS delay_s
    FROM anomaly_log WHERE window_end IS NOT NULL
)
SELECT alert_day, count(delay_s) AS alerts, count(*) - alerts AS unmeasured, avg(delay_s) AS mean_s,
       list_sort(list(delay_s))[greatest(round_even(alerts / 2, 0), 1)::BIGINT] AS p50_s,
       list_sort(list(delay_s))[greatest(round_even(99 * alerts / 100, 0), 1)::BIGINT] AS p99_s,
       max(delay_s) AS max_s, count(*) FILTER (delay_s > 30) AS over_target,
       (alerts - over_target) / nullif(alerts, 0) AS within_share
FROM delays GROUP BY alert_day
"""
