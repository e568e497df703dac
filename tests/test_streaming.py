"""Tests for streaming jobs: output timing, reported metrics and crash recovery."""

import re
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    FileFeedFixture,
    alert_message,
    anomaly,
    timestamp_at,
    budget_request,
    event,
    create_df,
    message_of,
    ms,
    make_play_events,
    raw_message,
    collect_rows,
)
from viewtide.plans.anomalies import recent_anomalies
from viewtide.sources import schemas
from viewtide.sources.datasets import dataset_path
from viewtide.sources.feeds import MessageFolder, parse_kafka_records
from viewtide.sources.folders import AtomicFolder
from viewtide.streaming.alerts import AlertLogJob, DropToLogPipeline
from viewtide.streaming.budget import PrivacyBudgetJob, ReorderingBudgetJob
from viewtide.streaming.counts import (
    DistinctPlaysJob,
    LateCorrectionJob,
    ShardWatermarkJob,
)
from viewtide.streaming.drops import DropAlertJob, SilenceAlertJob
from viewtide.streaming.engagement import ClickToPlayJob, ViewingSessionJob
from viewtide.streaming.latency import LatencySloJob
from viewtide.streaming.slowest_shard import SlowestShardJob
from viewtide.streaming.trending import (
    IntervalLeaderboardJob,
    LiveMetricsJob,
    TrendingJob,
)


@pytest.fixture
def set_up(spark, tmp_path):
    """Return a factory that creates a job with its own feed and a separate directory for each of ``path_params``."""

    def create_job(
        job_type,
        *path_params,
        schema=schemas.PLAYBACK_EVENTS,
        options=None,
        **job_kwargs,
    ):
        source = FileFeedFixture(tmp_path / "feed", schema, **(options or {}))
        paths = {name: str(tmp_path / name) for name in ("checkpoint", *path_params)}
        return source, job_type(
            spark=spark, feed=source.feed, state_partitions=2, **paths, **job_kwargs
        )

    return create_job


@pytest.fixture
def finish_despite_crashes(monkeypatch):
    """Return a helper that finishes a job, injecting a crash after each table or sink write, and counts the crashes."""
    original_publish = AtomicFolder.publish

    def publish_then_crash(folder, name, *args, **kwargs):
        original_publish(folder, name, *args, **kwargs)
        is_batch_write = re.search(r"_(\d+|end)$", name)
        if is_batch_write:
            raise OSError("a crash made up for the test")

    def run_with_retries(run):
        for crash_count in range(20):
            try:
                run()
                return crash_count
            except (StreamingQueryException, OSError) as error:
                assert "made up for the test" in str(error)
        pytest.fail("The job makes no progress")

    def finish(job, catch_up_first=False):
        monkeypatch.setattr(AtomicFolder, "publish", publish_then_crash)
        return sum(
            map(
                run_with_retries,
                [job.catch_up, job.finish] if catch_up_first else [job.finish],
            )
        )

    return finish


def test_window_is_emitted_when_any_message_advances_watermark_to_its_end(set_up):
    source, job = set_up(
        TrendingJob, "history_path", "board_path", schema=schemas.EVENT_MESSAGES
    )
    source.deliver(
        *map(
            message_of,
            [
                event(10),
                event(365 * DAY, "fast", arrives=11),
                event(50, arrives=64.999),
            ],
        )
    )
    job.catch_up()
    assert collect_rows(job.history.read()) == []

    source.deliver(
        message_of(event(20, arrives=64.999)), raw_message("not JSON", arrives=65)
    )
    assert +job.catch_up() == {
        "messages": 2,
        "rejected_messages": 1,
        "unparsable_messages": 1,
    }
    assert collect_rows(job.board.read()) == [("a", 3, 60)]

    source.deliver(*map(message_of, [event(30, arrives=65), event(70)]))
    assert +job.finish() == {"messages": 2, "late_plays": 1}
    history = collect_rows(job.history.read(), "content_id", "window_end", "play_count")
    assert history == [("a", 60, 3), ("a", 120, 1), ("fast", 365 * DAY + 60, 1)]
    assert collect_rows(job.board.read(), "content_id", "play_count") == [
        ("a", 1),
        ("fast", 1),
    ]


def test_shard_lag_prevents_dropping_out_of_order_plays(set_up):
    source, job = set_up(
        TrendingJob, "history_path", "board_path", shard_lag=timedelta(minutes=2)
    )
    source.deliver(event(10), event(150, "b"))
    job.catch_up()
    source.deliver(event(20), event(30, arrives=65))
    assert job.finish()["behind_watermark"] == 0
    assert collect_rows(job.board.read()) == [("a", 2, 60), ("b", 1, 180)]


def test_finish_drains_rate_limited_feed(set_up):
    source, job = set_up(
        TrendingJob, "history_path", "board_path", options={"maxFilesPerTrigger": "1"}
    )
    for seconds in range(4):
        source.deliver(event(seconds))
    job.finish()
    assert collect_rows(job.board.read()) == [("a", 4, 60)]


def test_retrying_interrupted_finish_flushes_open_windows(set_up, monkeypatch):
    source, job = set_up(DistinctPlaysJob, "counts_path")
    source.deliver(event(1))
    with monkeypatch.context() as patch:
        skip_final_batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        patch.setattr(
            "viewtide.streaming.job._REQUIRED_SETTINGS", skip_final_batch_conf
        )
        job.finish()
    assert collect_rows(job.counts.read()) == []
    job.finish()
    assert collect_rows(job.counts.read()) == [("a", 60, 1, 0)]


def test_windows_wait_for_declared_shard_until_idle_timeout(set_up):
    shard_options = {"shards": [0, 1], "idle_after": timedelta(minutes=10)}
    source, job = set_up(
        TrendingJob,
        "history_path",
        "board_path",
        schema=schemas.EVENT_MESSAGES,
        **shard_options,
    )
    source.deliver(*map(message_of, [event(10), event(664.999, kind="pause")]))
    job.catch_up()
    assert collect_rows(job.board.read()) == []
    source.deliver(raw_message(None, arrives=665))
    job.catch_up()
    assert collect_rows(job.board.read()) == [("a", 1, 60)]


@pytest.mark.parametrize("resume", [TrendingJob.catch_up, TrendingJob.finish])
def test_undeclared_shard_updates_history_without_overwriting_newer_score(
    set_up, resume
):
    source, job = set_up(
        TrendingJob, "history_path", "board_path", schema=schemas.EVENT_MESSAGES
    )
    source.deliver(
        *map(message_of, [*make_play_events([1, 3]), event(HOUR, kind="pause")])
    )
    job.catch_up()
    source.deliver(message_of(event(20), shard=1))
    resume(job)
    assert collect_rows(job.history.read(), "window_end", "play_count") == [
        (60, 2),
        (120, 3),
    ]
    assert collect_rows(job.board.read()) == [("a", 3, 120)]


def test_out_of_order_events_update_live_metrics(set_up):
    source, job = set_up(LiveMetricsJob, "metrics_path")
    source.deliver(event(1), event(HOUR, kind="pause", arrives=2 * HOUR))
    job.catch_up()
    source.deliver(event(2, user="v"))
    job.finish()
    first_tick, *later_ticks = collect_rows(job.metrics.read())
    assert first_tick == (60, [{"content_id": "a", "play_count": 2}], 2)
    assert later_ticks == [(minute * MINUTE, [], 2) for minute in range(2, 6)]


def test_detector_records_missed_plays_for_closed_windows(set_up, caplog):
    source, pipeline = set_up(
        DropToLogPipeline, "alert_folder", "log_path", lateness=timedelta(minutes=1)
    )
    source.deliver(event(1), event(HOUR))
    pipeline.detector.catch_up()
    source.deliver(event(2, arrives=119), event(3, arrives=120))
    pipeline.detector.catch_up()
    assert collect_rows(pipeline.detector.missed.read()) == [("a", 60, 1)]
    assert "windows that had closed" in caplog.text


def test_window_closes_exactly_once_on_slowest_shard_watermark(
    set_up, finish_despite_crashes
):
    source, job = set_up(
        SlowestShardJob,
        "counts_path",
        "tallies_path",
        schema=schemas.EVENT_MESSAGES,
        shards=[0, 1],
    )
    source.deliver(
        *map(message_of, [event(10), event(200, "b"), event(20, arrives=201)])
    )
    job.catch_up()
    assert collect_rows(job.counts.read()) == []
    lagging_events = [
        event(30),
        event(64.999, kind="pause"),
        event(40, arrives=65),
        event(65),
        event(50, arrives=67),
    ]
    source.deliver(*(message_of(row, shard=1) for row in lagging_events))
    assert finish_despite_crashes(job) == 4
    assert collect_rows(job.counts.read()) == [("a", 60, 5)]
    assert collect_rows(job.report()) == [
        ("a", 60, 5, 0, 200, 0),
        ("a", 120, 1, 0, None, None),
        ("b", 240, 1, 0, None, None),
    ]


def test_message_folder_preserves_line_order_within_file(spark, tmp_path):
    def run_job(job_type, name, messages, **paths):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.json").write_text(
            "\r\n".join(message["payload"] for message in messages)
        )
        feed = MessageFolder(str(tmp_path / name))
        job = job_type(
            spark=spark,
            feed=feed,
            checkpoint=str(tmp_path / f"{name}-checkpoint"),
            **paths,
        )
        job.catch_up()
        return job

    alerts = [
        alert_message(anomaly_id="x", drop_percent=percent) for percent in (99, 61)
    ]
    log_job = run_job(AlertLogJob, "alerts", alerts, log_path=str(tmp_path / "log"))
    assert collect_rows(log_job.log.read(), "drop_percent") == [(61,)]
    plays = [message_of(event(seconds)) for seconds in (601, 1)]
    count_job = run_job(
        ShardWatermarkJob, "plays", plays, counts_path=str(tmp_path / "counts")
    )
    assert collect_rows(count_job.counts.read()) == [("a", 60, 0, 1), ("a", 660, 1, 0)]


def test_catch_up_raises_after_finish(set_up):
    _, job = set_up(TrendingJob, "history_path", "board_path")
    job.finish()
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_start_at_latest_skips_backlog_only_on_first_run(set_up):
    source, job = set_up(LateCorrectionJob, "history_path", start_at="latest")
    source.deliver(event(0, "before"))
    job.catch_up()
    source.deliver(event(1, "while stopped"))
    job.catch_up()
    assert collect_rows(job.history.read(), "content_id") == [("while stopped",)]


def test_trending_job_recovers_from_crashes(set_up, finish_despite_crashes):
    source, job = set_up(TrendingJob, "history_path", "board_path")
    source.deliver(*make_play_events([3, 2]))
    assert finish_despite_crashes(job) == 5
    assert collect_rows(job.history.read_unmerged(), "window_end", "play_count") == [
        (60, 3),
        (120, 2),
    ]
    assert collect_rows(job.board.read_unmerged()) == [("a", 2, 120)]


@pytest.mark.parametrize(("catch_up_first", "writes"), [(True, 7), (False, 5)])
def test_detector_restores_state_and_alerts_exactly_once_after_crashes(
    spark, set_up, finish_despite_crashes, tmp_path, catch_up_first, writes
):
    alerts = MessageFolder(str(tmp_path / "alerts"))
    source, job = set_up(DropAlertJob, alerts=alerts)
    source.deliver(*make_play_events([20, 20, 20]))
    job.catch_up()
    source.deliver(*make_play_events([20, 2, 2], first_minute=3))
    assert finish_despite_crashes(job, catch_up_first) == writes
    assert collect_rows(
        alerts.read(spark, schemas.ALERT), "window_end", "drop_percent"
    ) == [(ms(300), 87.8), (ms(360), 84.4)]


def test_warm_start_is_read_only_once(spark, set_up, tmp_path):
    history_df = create_df(
        spark,
        schemas.MINUTE_TRENDING,
        [("a", "", timestamp_at(-minute * MINUTE), 20) for minute in range(6)],
    )
    source, job = set_up(
        DropAlertJob,
        "drops_path",
        alerts=MessageFolder(str(tmp_path / "alerts")),
        warm_start=history_df,
    )
    source.deliver(*make_play_events([2, 2]))
    job.catch_up()
    job.warm_start = history_df.limit(0)
    job.finish()
    assert collect_rows(
        job.drops.read(), "window_end", "drop_percent", "stored_windows"
    ) == [(60, 87.8, 4), (120, 84.4, 3)]


def test_detector_and_logger_resume_independently(set_up):
    source, pipeline = set_up(DropToLogPipeline, "alert_folder", "log_path")
    pipeline.logger.catch_up()
    source.deliver(*make_play_events([20, 20, 20, 20, 2]))
    pipeline.detector.finish()
    assert collect_rows(pipeline.logger.log.read()) == []
    assert pipeline.logger.catch_up()["alert_messages"] == 1
    assert collect_rows(
        pipeline.logger.log.read(), "content_id", "detected_at", "drop_percent"
    ) == [("a", 300, 87.8)]


def test_alert_log_upserts_latest_alert_and_is_idempotent_on_replay(spark, set_up):
    initial_log_df = create_df(
        spark,
        schemas.ANOMALY_LOG,
        [anomaly("x", 0, resolved=True), anomaly("y", 0, resolved=True)],
    )
    source, job = set_up(
        AlertLogJob,
        "log_path",
        schema=schemas.ALERT_MESSAGES,
        opening_log=initial_log_df,
    )
    source.deliver(alert_message(anomaly_id="x", drop_percent=99), raw_message("{"))
    assert job.catch_up()["rejected_alerts"] == 1
    source.deliver(alert_message(anomaly_id="x", drop_percent=61))
    for checkpoint in (job.checkpoint, f"{job.checkpoint}-anew"):
        job.checkpoint = checkpoint
        job.catch_up()
        assert collect_rows(
            job.log.read(), "anomaly_id", "drop_percent", "resolved"
        ) == [("x", 61, False), ("y", 70, True)]


def test_batch_query_reads_table_written_by_streaming_job(spark, set_up, tmp_path):
    source, job = set_up(
        AlertLogJob,
        schema=schemas.ALERT_MESSAGES,
        log_path=dataset_path(tmp_path, "anomaly_log"),
    )
    for drop_percent in (99, 61):
        source.deliver(alert_message(anomaly_id="x", drop_percent=drop_percent))
        job.catch_up()
    assert collect_rows(recent_anomalies(spark, str(tmp_path))) == [(1, "a", 61, 1)]


def test_silence_alert_fires_once_without_new_events_for_content(set_up):
    source, job = set_up(SilenceAlertJob, "alerts_path")
    source.deliver(*make_play_events([1, 2, 3, 4, 5]), event(364.999, "other", "pause"))
    job.finish()
    assert collect_rows(job.alerts.read()) == []
    for seconds in (365, HOUR):
        source.deliver(event(seconds, "other", "pause"))
        job.catch_up()
        assert collect_rows(job.alerts.read()) == [("a", 360, 15)]


def test_interval_without_plays_does_not_update_leaderboard(set_up):
    source, job = set_up(IntervalLeaderboardJob, "board_path", "archive_path")
    source.deliver(
        event(0, "old"), event(5), event(9.999), event(9, "b"), event(30, kind="pause")
    )
    job.catch_up()
    assert collect_rows(job.board.read()) == [(10, 1, "a", 2), (10, 2, "b", 1)]
    source.deliver(event(31, "last"))
    job.finish()
    assert collect_rows(job.board.read()) == [(35, 1, "last", 1)]


def test_live_metrics_are_readable_while_job_runs(set_up):
    source, job = set_up(LiveMetricsJob, "metrics_path")
    query = job.start(every=timedelta(milliseconds=100))
    try:
        source.deliver(
            event(1),
            event(2, kind="search", user="v"),
            event(125, kind="pause", user=None),
        )
        deadline = time.monotonic() + 120
        while (
            not (ticks := collect_rows(job.metrics.read()))
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert ticks == [(60, [{"content_id": "a", "play_count": 1}], 2), (120, [], 2)]


def test_budget_requests_are_charged_exactly_once(set_up, finish_despite_crashes):
    source, job = set_up(
        PrivacyBudgetJob, "audit_path", "balances_path", schema=schemas.BUDGET_REQUESTS
    )
    first_request = budget_request(0)
    source.deliver(first_request, budget_request(1, user=None))
    assert job.catch_up()["requests_without_token"] == 1
    source.deliver(first_request, budget_request(2))
    assert finish_despite_crashes(job) == 2
    assert collect_rows(job.audit.read_unmerged(), "query_time", "remaining") == [
        (0, 0.9),
        (2, 0.8),
    ]
    assert collect_rows(job.balances.read()) == [("u", 0.8, DAY + 2)]


@pytest.mark.parametrize("catch_up_first", [True, False])
def test_out_of_order_requests_are_processed_in_event_time_order(
    set_up, finish_despite_crashes, catch_up_first
):
    path_params = "audit_path", "balances_path", "set_aside_path"
    source, job = set_up(
        ReorderingBudgetJob,
        *path_params,
        schema=schemas.BUDGET_REQUESTS,
        delay=timedelta(minutes=1),
    )
    source.deliver(budget_request(0), budget_request(100))
    job.catch_up()
    assert collect_rows(job.audit.read(), "query_time") == [(0,)]
    source.deliver(budget_request(50), budget_request(40))
    assert finish_despite_crashes(job, catch_up_first) > 0
    assert collect_rows(job.audit.read(), "query_time", "remaining") == [
        (0, 0.9),
        (50, 0.8),
        (100, 0.7),
    ]
    assert collect_rows(job.set_aside.read(), "query_time", "reason") == [(40, "late")]


def test_watermark_is_tracked_per_shard(set_up, finish_despite_crashes):
    source, job = set_up(
        ShardWatermarkJob, "counts_path", schema=schemas.EVENT_MESSAGES
    )
    source.deliver(
        *map(
            message_of,
            [event(64.999, kind="pause"), event(10), event(65, kind="pause")],
        )
    )
    job.catch_up()
    source.deliver(
        message_of(event(20)),
        message_of(event(20), shard=1),
        message_of(event(HOUR, "b"), shard=1),
    )
    assert finish_despite_crashes(job) == 2
    assert collect_rows(job.counts.read()) == [("a", 60, 2, 1), ("b", HOUR + 60, 1, 0)]


def test_late_plays_update_history_exactly_once(set_up, finish_despite_crashes):
    source, job = set_up(LateCorrectionJob, "history_path")
    source.deliver(event(1))
    job.catch_up()
    assert collect_rows(job.history.read()) == [("a", 60, 1, 1, 1)]
    source.deliver(event(2, arrives=30 * DAY))
    assert finish_despite_crashes(job) == 1
    assert collect_rows(job.history.read()) == [("a", 60, 1, 2, 30 * DAY)]


def test_deduplicates_plays_across_restart_despite_clock_skew(set_up):
    source, job = set_up(DistinctPlaysJob, "counts_path")
    play = event(59.999)
    play_without_id = event(1, event_id="")
    source.deliver(
        play,
        play_without_id,
        play_without_id,
        event(2 * HOUR + 59.999, "fast", arrives=HOUR + 59.999),
    )
    job.catch_up()
    source.deliver(play | {"received_at": timestamp_at(HOUR + 59.999)})
    job.finish()
    assert collect_rows(job.counts.read()) == [
        ("a", 60, 3, 1),
        ("fast", 2 * HOUR + 60, 1, 0),
    ]


def test_late_event_merges_two_open_sessions(set_up):
    source, job = set_up(ViewingSessionJob, "sessions_path")
    source.deliver(event(-DAY, "closed"), event(0), event(HOUR), event(HOUR, "b"))
    job.catch_up()
    source.deliver(
        event(30 * MINUTE, kind="pause", arrives=90 * MINUTE),
        event(90 * MINUTE + 0.001, kind="click"),
    )
    job.finish()
    assert collect_rows(job.sessions.read().drop("user_id_token")) == [
        (-DAY, -DAY, 1, 1, 1),
        (0, HOUR, 4, 3, 2),
        (5400.001, 5400.001, 1, 0, 0),
    ]


def test_played_titles_are_retained_only_while_session_is_open(set_up):
    source, job = set_up(ViewingSessionJob, "sessions_path")
    keepalive_events = [
        event(half_hours * 30 * MINUTE, kind="pause") for half_hours in range(10)
    ]
    source.deliver(event(-DAY, "closed"), event(0), event(HOUR, "b"), *keepalive_events)
    job.catch_up()
    job.played_titles.compact()
    assert collect_rows(job.played_titles.read(), "content_id") == [("a",), ("b",)]
    job.finish()
    assert collect_rows(job.sessions.read(), "session_start", "contents_played") == [
        (-DAY, 1),
        (0, 2),
    ]


def test_played_titles_are_stored_once_and_only_for_open_sessions(
    set_up, finish_despite_crashes
):
    source, job = set_up(ViewingSessionJob, "sessions_path")
    keepalive_events = [
        event(half_hours * 30 * MINUTE, kind="pause") for half_hours in range(30)
    ]
    source.deliver(
        event(-DAY, "closed"),
        event(0, "closed", user="v"),
        event(0),
        *keepalive_events[:10],
    )
    job.catch_up()
    source.deliver(event(5 * HOUR, "b"), *keepalive_events[10:20])
    job.catch_up()
    source.deliver(event(10 * HOUR), event(14 * HOUR, "c"), *keepalive_events[20:])
    assert finish_despite_crashes(job) > 0
    assert collect_rows(job.sessions.read()) == [
        ("u", -DAY, -DAY, 1, 1, 1),
        ("u", 0, 14.5 * HOUR, 34, 4, 3),
        ("v", 0, 0, 1, 1, 1),
    ]
    assert collect_rows(job.played_titles.read(), "content_id") == [("a",), ("b",)]


def test_sessions_count_duplicate_and_incomplete_events_at_any_time_of_day(set_up):
    source, job = set_up(ViewingSessionJob, "sessions_path")
    session_starts = range(0, DAY, 70 * MINUTE)
    actions = [
        (0, "a", "play"),
        (1, None, "play"),
        (2, "b", None),
        (3, "", "play"),
        (30 * MINUTE, "a", "play"),
    ]
    events = [
        event(start + delay, content_id, event_type, user)
        for start in session_starts
        for delay, content_id, event_type in actions
        for user in ("", None)
    ]
    for batch in (events[:94], events[94:]):
        source.deliver(*batch, *batch)
        job.catch_up()
    job.finish()
    assert collect_rows(job.sessions.read()) == [
        ("", start, start + 30 * MINUTE, 10, 6, 2) for start in session_starts
    ]


def test_clicks_are_matched_to_plays_across_restart(set_up):
    source, job = set_up(ClickToPlayJob, "clicks_path")
    source.deliver(
        event(7, "early play"),
        *(event(590, content_id, "click") for content_id in ("in time", "too slow")),
    )
    job.catch_up()
    source.deliver(
        event(7, "early play", "click", arrives=600),
        event(890, "in time"),
        event(890.001, "too slow"),
    )
    job.finish()
    assert collect_rows(job.clicks.read(), "content_id", "delay_ms") == [
        ("early play", 0),
        ("in time", 300_000),
        ("too slow", None),
    ]


def test_late_sample_updates_slo_result_for_its_window(set_up, finish_despite_crashes):
    source, job = set_up(LatencySloJob, "verdicts_path", schema=schemas.LATENCY_SAMPLES)
    source.deliver((timestamp_at(1), "/a", 0.1), (timestamp_at(DAY), "/a", 0.2))
    job.catch_up()
    source.deliver((timestamp_at(2), "/a", 0.5))
    assert finish_despite_crashes(job) == 2
    assert collect_rows(job.verdicts.read()) == [
        ("/a", 60, 2, 0.5, False),
        ("/a", DAY + 60, 1, 0.2, True),
    ]


def test_kafka_records_are_parsed_into_messages(spark):
    kafka_schema = "offset bigint, partition int, timestamp timestamp, value binary"
    messages_df = parse_kafka_records(
        create_df(
            spark,
            kafka_schema,
            [(7, 2, timestamp_at(1), "é".encode()), (8, 2, timestamp_at(2), b"\xff")],
        )
    )
    assert messages_df.schema == schemas.EVENT_MESSAGES
    assert collect_rows(messages_df) == [(7, 2, 1, "é"), (8, 2, 2, None)]
