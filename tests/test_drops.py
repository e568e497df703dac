import pytest
from pyspark.sql.functions import lit

from tests.support import HOUR, MINUTE, anomaly, timestamp_at, create_df, collect_rows
from viewtide.operators import anomaly_log, drops
from viewtide.sources.schemas import ANOMALY_LOG

# Each case holds per-minute play counts and the expected drop percentage for each flagged minute.
SERIES = {
    "plain drop": ([100, 100, 100, 100, 10], {5: 87.8}),
    "history not full": ([100, 100, 100, 1], {}),
    "mean includes the minute": ([100, 100, 100, 100, 35], {}),
    "just past the threshold": ([100, 100, 100, 100, 34], {5: 60.8}),
    "on the threshold": ([23, 23, 23, 23, 8], {}),
    "half a tenth goes up": ([20, 20, 20, 19, 1], {5: 93.8}),
    "no cooldown": ([100] * 4 + [10] * 5, {5: 87.8, 6: 84.4, 7: 78.3, 8: 64.3}),
    "after a rush": ([10, 10, 10, 1000, 10], {5: 95.2}),
    "silent minute": ([100, 100, 100, 100, 0, 100], {}),
}


def create_minute_counts_df(spark, counts_by_content):
    records = [
        (content_id, timestamp_at(minute * MINUTE), play_count)
        for content_id, counts in counts_by_content.items()
        for minute, play_count in enumerate(counts, 1)
        if play_count
    ]
    return create_df(
        spark, "content_id string, window_end timestamp, play_count bigint", records
    )


def test_find_drops_reports_expected_minutes_and_percentages(spark):
    drops_df = drops.find_drops(
        create_minute_counts_df(
            spark, {name: counts for name, (counts, _) in SERIES.items()}
        )
    )
    expected = [
        (name, minute * MINUTE, percent)
        for name, (_, drop_percents) in SERIES.items()
        for minute, percent in drop_percents.items()
    ]
    assert collect_rows(drops_df, "content_id", "window_end", "drop_percent") == sorted(
        expected
    )


def test_drop_rule_rejects_invalid_history_size():
    with pytest.raises(ValueError, match="history_size"):
        drops.DropRule(history_size=1)


def test_outages_require_minimum_baseline_and_stop_at_cutoff(spark):
    counts_df = create_minute_counts_df(
        spark, {"busy": [100] * 4, "just enough": [4, 3, 3, 3], "too quiet": [3] * 4}
    )
    outages_df = drops.find_outages(counts_df, until=lit(timestamp_at(6 * MINUTE)))
    assert collect_rows(outages_df) == [
        ("busy", 300, 0, 80, 100),
        ("busy", 360, 0, 60, 100),
        ("just enough", 300, 0, 2.6, 100),
    ]


def test_minutes_without_plays_do_not_split_an_incident(spark):
    incidents_df = drops.find_incidents(
        create_minute_counts_df(spark, {"a": [100] * 4 + [1, 0, 0, 1, 100, 1]})
    )
    assert collect_rows(
        incidents_df, "first_window_end", "last_window_end", "drops", "cleared_at"
    ) == [
        (300, 480, 2, 540),
        (600, 600, 1, None),
    ]


def test_anomaly_recovers_at_next_healthy_minute(spark):
    counts_df = create_minute_counts_df(spark, {"a": [100] * 4 + [1, 1, 100]})
    anomalies = [
        anomaly("over", 0, window_end=300),
        anomaly("last", 0, window_end=420),
        anomaly("unplayed", 0, "b"),
    ]
    recovered_df = anomaly_log.find_recovered_anomalies(
        create_df(spark, ANOMALY_LOG, anomalies), counts_df
    )
    assert collect_rows(recovered_df, "anomaly_id", "resolved", "recovered_at") == [
        ("over", True, 420)
    ]


def test_recent_anomalies_exclude_hour_old_and_future_records(spark):
    anomalies = [
        anomaly(str(seconds), seconds, str(seconds))
        for seconds in (0, 1, HOUR, HOUR + 1, None)
    ]
    recent_df = anomaly_log.get_recent_anomalies(
        create_df(spark, ANOMALY_LOG, anomalies), as_of=lit(timestamp_at(HOUR))
    )
    assert collect_rows(recent_df, "position", "content_id", "total_recent") == [
        (1, "3600", 2),
        (2, "1", 2),
    ]
