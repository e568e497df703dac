"""Query tests with hand-computed expected results, covering range boundaries, ties and nulls."""

import json
from datetime import date

import pytest
from pytest import approx

from tests import awkward_data
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    alert_message,
    anomaly,
    timestamp_at,
    budget_request,
    event,
    message_of,
    ms,
    make_play_events,
    raw_message,
    collect_rows,
)
from viewtide.plans.catalog import QUERIES

FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **datasets: QUERIES[name].run(
        spark, awkward_data.write(tmp_path, datasets)
    )


def make_history_row(content_id, minute, play_count):
    return (
        content_id,
        timestamp_at(minute * MINUTE).strftime("%Y-%m-%d-%H"),
        timestamp_at((minute + 1) * MINUTE),
        play_count,
    )


def test_sliding_trending(run):
    events = [
        event(0),
        event(59.999, "b"),
        event(299.999),
        event(300, "b"),
        event(1, None),
        event(1, kind="pause"),
    ]
    ranked = collect_rows(run("sliding_trending", playback_events=events))
    last_5m = {
        (window_end // MINUTE, rank): entry
        for time_range, window_end, rank, *entry in ranked
        if time_range == "last_5m"
    }
    assert [last_5m[1, 1], last_5m[1, 2]] == [["b", 1], ["a", 1]]
    assert [last_5m[5, 1], last_5m[5, 2]] == [["a", 2], ["b", 1]]
    assert [last_5m[6, 1], last_5m[6, 2]] == [["b", 1], ["a", 1]]
    assert (max(last_5m), last_5m[10, 1], len(last_5m)) == ((10, 1), ["b", 1], 19)
    last_1h = [
        (window_end // MINUTE, *entry)
        for time_range, window_end, _, *entry in ranked
        if time_range == "last_1h" and window_end >= HOUR
    ]
    assert (last_1h[:4], last_1h[-1]) == (
        [(60, "b", 2), (60, "a", 2), (61, "b", 1), (61, "a", 1)],
        (65, "b", 1),
    )


def test_segment_trending(run):
    events = [
        event(0),
        event(1, "b"),
        event(2, region=None),
        event(HOUR - 0.001, region=None),
        event(HOUR, "b"),
    ]
    by_region_df = (
        run("segment_trending", playback_events=events)
        .filter("dimension = 'region'")
        .drop("dimension")
    )
    assert collect_rows(by_region_df) == [
        ("US", 0, 1, "b", 1, 0.5, 2),
        ("US", 0, 2, "a", 1, 0.5, approx(2 / 3)),
        ("US", HOUR, 1, "b", 1, 1, 1),
        ("unknown", 0, 1, "a", 2, 1, approx(4 / 3)),
    ]


def test_top_ten_streaks(run):
    tiebreak_winners = [event(2 * MINUTE, f"z{i}") for i in range(10)]
    events = [
        *make_play_events([1, 3, 1, 2, 0, 1]),
        event(59.999, "b"),
        event(60, None),
        *tiebreak_winners,
    ]
    streaks_df = run("top_ten_streaks", playback_events=events).filter(
        "content_id < 'z'"
    )
    assert collect_rows(streaks_df) == [
        ("a", 0, 2, 1, 4),
        ("a", 180, 1, 1, 2),
        ("a", 300, 1, 1, 1),
        ("b", 0, 1, 1, 1),
    ]


def test_history_rollup(run):
    history = [
        make_history_row("a", 0, 5),
        make_history_row("a", 59, 5),
        make_history_row("a", 60, 7),
        make_history_row("a", 1440, 7),
        make_history_row("b", 1, None),
    ]
    assert collect_rows(run("history_rollup", minute_trending=history)) == [
        ("a", "all", "*", 24, 4, 7, 3660),
        ("a", "day", "2024-01-01", 17, 3, 7, 3660),
        ("a", "day", "2024-01-02", 7, 1, 7, DAY + 60),
        ("a", "hour", "2024-01-01-00", 10, 2, 5, 60),
        ("a", "hour", "2024-01-01-01", 7, 1, 7, 3660),
        ("a", "hour", "2024-01-02-00", 7, 1, 7, DAY + 60),
    ]


RECOUNT_DATASETS = {
    "minute_trending": [
        make_history_row("a", 0, 2),
        make_history_row("a", 1, 9),
        make_history_row("a", 2, None),
        make_history_row("b", 0, None),
    ],
    "playback_events": [
        *map(event, [0, 59.999, 60, 120, HOUR - 0.001, HOUR]),
        event(0, None),
    ],
}


def test_history_reconciliation(run):
    assert collect_rows(run("history_reconciliation", **RECOUNT_DATASETS)) == [
        ("2024-01-01-00", 1, 2, 1, 1, 11, 5),
        ("2024-01-01-01", 0, 0, 0, 1, 0, 1),
    ]


def test_trending_history_backfill(run):
    assert collect_rows(run("trending_history_backfill", **RECOUNT_DATASETS)) == [
        ("a", "2024-01-01-00", 60, 2, "confirmed"),
        ("a", "2024-01-01-00", 120, 1, "updated"),
        ("a", "2024-01-01-00", 180, 1, "updated"),
        ("a", "2024-01-01-00", HOUR, 1, "inserted"),
        ("a", "2024-01-01-01", HOUR + 60, 1, "inserted"),
        ("b", "2024-01-01-00", 60, None, "untouched"),
    ]


def test_trailing_baseline(run):
    events = [
        *make_play_events([10, 0, 2, 3, 1, 4, 5]),
        event(59.999, "b"),
        event(60, "b"),
        event(0, None),
    ]
    assert collect_rows(run("trailing_baseline", playback_events=events)) == [
        ("a", 60, 10, 10, 1),
        ("a", 180, 2, 6, 2),
        ("a", 240, 3, 5, 3),
        ("a", 300, 1, 4, 4),
        ("a", 360, 4, 4, 5),
        ("a", 420, 5, 3, 5),
        ("b", 60, 1, 1, 1),
        ("b", 120, 1, 1, 2),
    ]


def test_drop_breakdown(run):
    too_old_event = event(-1, region="JP")
    new_region_event = event(299.999, region=None)
    at_threshold_events = make_play_events([6, 6, 6, 5, 2], "b")
    events = [
        too_old_event,
        *make_play_events([6, 6, 6, 6]),
        new_region_event,
        *at_threshold_events,
    ]
    assert collect_rows(run("drop_breakdown", playback_events=events)) == [
        ("a", 300, "device_type", "phone", 1, 25, 1),
        ("a", 300, "region", "US", 0, 24, 1.2),
        ("a", 300, "region", "unknown", 1, 1, -0.2),
    ]


def test_drop_threshold_sweep(run):
    events = [
        *make_play_events([6, 6, 6, 5, 2]),
        *make_play_events([7, 7, 1], "b"),
        *make_play_events([9, 9, 1], None),
    ]
    assert collect_rows(run("drop_threshold_sweep", playback_events=events)) == [
        (3, 20, 4, 0, 0),
        (3, 40, 4, 1, 1),
        (3, 60, 4, 2, 2),
        (5, 20, 1, 0, 0),
        (5, 40, 1, 0, 0),
        (5, 60, 1, 1, 1),
        *((10, ratio, 0, 0, 0) for ratio in (20, 40, 60)),
    ]


def test_list_anomalies(run):
    log = [anomaly(f"old{i:02}", 0) for i in range(20)] + [
        anomaly("undated", None),
        anomaly("b", 5),
        anomaly("a", 5),
    ]
    log.append(anomaly("new", 5.25, None, drop_percent=None, resolved=True))
    rows = collect_rows(run("list_anomalies", anomaly_log=log))
    assert rows[:3] == [
        (1, "new", None, "2024-01-01T00:00:05.250000", None, True),
        (2, "a", "a", "2024-01-01T00:00:05", 70, False),
        (3, "b", "a", "2024-01-01T00:00:05", 70, False),
    ]
    assert rows[-1][:2] == (20, "old16")


def test_anomaly_log_dedup(run):
    duplicates = [
        anomaly("a", None, resolved=True),
        anomaly("c", 5, drop_percent=99),
        anomaly("b", 5),
    ]
    null_key_rows = [
        anomaly("d", 1, None, resolved=None),
        anomaly("e", 1, None),
        anomaly("f", 1, window_end=None),
    ]
    assert collect_rows(
        run("anomaly_log_dedup", anomaly_log=duplicates + null_key_rows)
    ) == [
        ("b", "a", 5, 70, 60, True, 3),
        ("d", None, 1, 70, 60, False, 1),
        ("e", None, 1, 70, 60, False, 1),
        ("f", "a", 1, 70, None, False, 1),
    ]


def test_stream_alert_impact(run):
    outside_window = [
        event(329.999, user="early", region="BR"),
        event(630, user="late", region="BR"),
    ]
    inside_window = [
        event(330),
        event(500, region="EU"),
        event(600, user=None, region=None),
    ]
    inside_window.append(event(629.999, user="v", region=None))
    alerts = [
        alert_message("a", 630),
        alert_message("a", 630),
        alert_message("b", -9 * DAY),
        raw_message(None),
    ]
    impact_df = run(
        "stream_alert_impact",
        alert_messages=alerts,
        playback_events=outside_window + inside_window,
    )
    assert collect_rows(impact_df.drop("message_id")) == [
        ("a", 630, 4, 2, "EU")
    ] * 2 + [("b", -9 * DAY, 0, 0, None)]


def test_event_dedup(run):
    redelivered_events = [
        event(1, event_id="x", arrives=seconds) for seconds in (9, 2, 2)
    ]
    conflicting_events = [
        event(1, content_id, event_id="y") for content_id in ("b", None)
    ]
    missing_id_events = [event(1, event_id=event_id) for event_id in (None, None, "")]
    deduplicated_df = run(
        "event_dedup",
        playback_events=redelivered_events + conflicting_events + missing_id_events,
    )
    assert collect_rows(
        deduplicated_df,
        "event_id",
        "content_id",
        "received_at",
        "copies",
        "conflicting",
    ) == [
        (None, "a", 1, 1, False),
        (None, "a", 1, 1, False),
        ("", "a", 1, 1, False),
        ("x", "a", 2, 3, False),
        ("y", None, 1, 2, True),
    ]


def test_event_field_quality(run):
    valid_event = event(
        0, "show_1", user="f" * 64, event_id="0123abcd-0000-0000-0000-0123456789ab"
    )
    invalid_event = event(
        DAY - 0.001, "show_", "Play", "F" * 64, event_id=None, region="US\n"
    )
    profile = collect_rows(
        run(
            "event_field_quality",
            playback_events=[
                valid_event,
                valid_event,
                invalid_event,
                event(DAY, None, region=""),
            ],
        )
    )
    assert profile == [
        (FIRST_DAY, "content_id", 3, 0, 1),
        (FIRST_DAY, "event_id", 3, 1, 0),
        (FIRST_DAY, "event_type", 3, 0, 1),
        (FIRST_DAY, "region", 3, 0, 1),
        (FIRST_DAY, "user_id_token", 3, 0, 1),
        (SECOND_DAY, "content_id", 1, 1, 0),
        (SECOND_DAY, "event_id", 1, 0, 1),
        (SECOND_DAY, "event_type", 1, 0, 0),
        (SECOND_DAY, "region", 1, 0, 1),
        (SECOND_DAY, "user_id_token", 1, 0, 1),
    ]


def test_lateness_tradeoff(run):
    events = [event(1, arrives=seconds) for seconds in (59.999, 60, 64.999)] + [
        event(1, "b", arrives=65)
    ]
    losses = collect_rows(
        run(
            "lateness_tradeoff",
            playback_events=[*events, event(1, arrives=3660, device_type=None)],
        )
    )
    assert [row for row in losses if row[0] in (0, 5, 3600)] == [
        (0, "phone", 4, 3, 0.75, 2),
        (0, "unknown", 1, 1, 1, 1),
        (5, "phone", 4, 1, 0.25, 1),
        (5, "unknown", 1, 1, 1, 1),
        (3600, "phone", 4, 0, 0, 0),
        (3600, "unknown", 1, 1, 1, 1),
    ]


def test_feed_throughput(run):
    on_time, delayed = (
        message_of(event(0, arrives=seconds)) for seconds in (10, 10.001)
    )
    messages = [on_time, delayed, raw_message(None, 59.999), raw_message("é", 60)]
    payload_bytes = len(on_time["payload"]) + len(delayed["payload"])
    assert collect_rows(run("feed_throughput", event_messages=messages)) == [
        (60, 3, payload_bytes, 1, 1, 2),
        (120, 1, 2, 1, 0, 1),
    ]


def test_metric_request_job(run):
    history = [
        make_history_row("a", 0, 9),
        make_history_row("a", 1, 3),
        make_history_row("a", 2, None),
        make_history_row("b", 0, 3),
    ]
    request_params = [
        ("trending", "", None),
        ("play_count", "x", "a"),
        ("play_count", "x", None),
        ("Trending", "x", "a"),
    ]
    requests = [
        (request_id, timestamp_at(0), *params)
        for request_id, params in enumerate([*request_params, ("trending", None, "a")])
    ]
    assert collect_rows(
        run("metric_request_job", metric_requests=requests, minute_trending=history)
    ) == [
        (0, "ok", 1, "b", 3),
        (0, "ok", 2, "a", 3),
        (1, "ok", 0, "a", 3),
        (2, "ok", 0, None, 0),
        (3, "unsupported", 0, None, None),
        (4, "invalid", 0, None, None),
    ]


def test_content_hour_history(run):
    history = [
        make_history_row("a", 0, 4),
        make_history_row("a", 59, None),
        make_history_row("a", 60, 6),
        make_history_row("b", 0, 1),
    ]
    request_params = [
        (0, "a"),
        (HOUR - 0.001, "a"),
        (HOUR, "a"),
        (HOUR, "b"),
        (0, None),
    ]
    requests = [
        (request_id, timestamp_at(seconds), None, None, content_id)
        for request_id, (seconds, content_id) in enumerate(request_params)
    ]
    result_df = run(
        "content_hour_history", metric_requests=requests, minute_trending=history
    )
    assert collect_rows(
        result_df, "request_id", "position", "window_end", "play_count"
    ) == [
        (0, 1, HOUR, None),
        (0, 2, 60, 4),
        (1, 1, HOUR, None),
        (1, 2, 60, 4),
        (2, 1, HOUR + 60, 6),
    ]


def test_ranged_play_counts(run):
    events = [
        *map(event, [-0.001, 0, 3299.999, 3300, 3300, 3599.999, HOUR]),
        event(3400, None),
    ]
    request_params = [
        ("last_5m", "a"),
        ("last_1h", "a"),
        ("last_0m", "a"),
        ("last_5m", None),
        ("LAST_5M", "a"),
        (None, "a"),
    ]
    requests = [
        (request_id, timestamp_at(HOUR), "play_count", *params)
        for request_id, params in enumerate(request_params)
    ]
    requests += [
        (6, timestamp_at(HOUR + 0.000001), "play_count", "last_5m", "a"),
        (7, timestamp_at(HOUR), "trending", "last_5m", "a"),
    ]
    assert collect_rows(
        run("ranged_play_counts", metric_requests=requests, playback_events=events)
    ) == [
        (0, "a", 5, 3),
        (1, "a", 60, 5),
        (2, "a", 0, 0),
        (3, None, 5, 0),
        (4, "a", None, None),
        (5, "a", None, None),
        (6, "a", 5, 2),
    ]


# The questions in the next two tests are synthetic.
def test_question_evidence_replay(run):
    questions = [
        (60, "TOP?"),
        (119.999, "why stop"),
        (120, "trending drops"),
        (59.999, "top"),
        (HOUR, "drop"),
        (60, None),
    ]
    log = [
        anomaly("too old", 0),
        anomaly("oldest", 0.001),
        anomaly("y", HOUR),
        anomaly("x", HOUR),
    ]
    evidence_df = run(
        "question_evidence_replay",
        chat_questions=[
            (question_id, timestamp_at(seconds), text, None)
            for question_id, (seconds, text) in enumerate(questions)
        ],
        playback_events=[
            event(0, "a"),
            event(59.999, "b"),
            event(60, "c"),
            event(1, None),
        ],
        anomaly_log=[*log, anomaly("too new", HOUR + 0.001), anomaly("undated", None)],
    )
    assert collect_rows(evidence_df) == [
        (0, "fetch_trending", ["b", "a"]),
        (1, "fetch_trending", ["b", "a"]),
        (2, "fetch_trending", ["c"]),
        (3, "fetch_trending", []),
        (4, "detect_anomaly", ["x", "y", "oldest"]),
        (5, "unknown", []),
    ]


def test_intent_rule_quality(run):
    labeled_questions = [
        ("top", "fetch_trending"),
        ("top", "fetch_trending"),
        ("STOP", "unknown"),
        (None, "unknown"),
    ]
    labeled_questions += [("anomalies", "detect_anomaly"), ("drop", None)]
    questions = [
        (question_id, timestamp_at(0), *question)
        for question_id, question in enumerate(labeled_questions)
    ]
    assert collect_rows(run("intent_rule_quality", chat_questions=questions)) == [
        ("detect_anomaly", "unknown", 1, 1, 0.5),
        ("fetch_trending", "fetch_trending", 2, 1, approx(2 / 3)),
        ("unknown", "fetch_trending", 1, 0.5, approx(1 / 3)),
        ("unknown", "unknown", 1, 0.5, 0.5),
    ]


def test_audience_cube(run):
    events = [
        event(0),
        event(1, region=None),
        event(DAY - 0.001, user="v", region="unknown"),
        event(DAY, user=None),
    ]
    cube_df = run("audience_cube", playback_events=[*events, event(0, timestamp_ms=-1)])
    assert cube_df.count() == 20
    assert collect_rows(cube_df.filter("rolled_up IN (3, 7)")) == [
        (FIRST_DAY, 3, "US", "*", "*", 1, 1),
        (FIRST_DAY, 3, "unknown", "*", "*", 2, 2),
        (FIRST_DAY, 7, "*", "*", "*", 3, 2),
        (SECOND_DAY, 3, "US", "*", "*", 1, 0),
        (SECOND_DAY, 7, "*", "*", "*", 1, 0),
    ]


def test_daily_retention(run):
    visits = [
        ("u", 0),
        ("u", 0),
        ("u", 2 * DAY),
        ("v", DAY - 0.001),
        ("w", DAY),
        (None, 0),
    ]
    events = [event(-9 * DAY, user=user, arrives=seconds) for user, seconds in visits]
    assert collect_rows(run("daily_retention", playback_events=events)) == [
        (FIRST_DAY, 0, 2, 2, 1),
        (FIRST_DAY, 2, 1, 2, 0.5),
        (SECOND_DAY, 0, 1, 1, 1),
    ]


def test_budget_policy_comparison(run):
    request_times = [DAY - 1] * 6 + [DAY, 2 * DAY - 1.001, 2 * DAY - 1]
    requests = [*map(budget_request, request_times), budget_request(0, None)]
    assert collect_rows(
        run("budget_policy_comparison", budget_requests=requests + requests[:1])
    ) == [
        (5, "calendar", 9, 0, 0),
        (5, "sliding", 9, 0, 0),
        (10, "calendar", 9, 0, 0),
        (10, "sliding", 9, 0, 0),
        (20, "calendar", 8, 1, 1),
        (20, "sliding", 6, 3, 1),
    ]


def test_latency_under_load(run):
    measurements = [
        (0, 0.5),
        (59.999, 0.25),
        (1, -1.0),
        (1, None),
        (1, float("nan")),
        (60, 0.0),
    ]
    samples = [
        *((timestamp_at(seconds), "/a", latency) for seconds, latency in measurements),
        (timestamp_at(120), None, 0.499),
    ]
    assert collect_rows(
        run(
            "latency_under_load",
            latency_samples=samples,
            playback_events=make_play_events([3, 4]),
        )
    ) == [
        ("/a", 2, 2, 0.375, 0.5, 1),
        ("/a", 4, 1, 0, 0, 0),
        ("unknown", 0, 1, 0.499, 0.499, 0),
    ]


def test_invalid_message_fails_only_its_own_batch(run):
    unknown_field_message = raw_message(
        json.dumps({"timestamp_ms": 5, "extra": 1}), 59.999
    )
    failing_batch = [message_of(event(0)), unknown_field_message, raw_message(None, 1)]
    valid_messages = [
        message_of(event(60)),
        raw_message('{"timestamp_ms": 5}', 61),
        message_of(event(0), shard=1),
    ]
    assert collect_rows(
        run("event_ingest_strict", event_messages=failing_batch + valid_messages)
    ) == [
        (0, 0, 3, 2, unknown_field_message["message_id"], 0),
        (0, 60, 2, 0, None, 2),
        (1, 0, 1, 0, None, 1),
    ]


def test_alert_delivery_delay(run):
    delays = [-2, 1.5, 30, 30.5, 40, None]
    log = [
        anomaly(str(delay), None if delay is None else 60 + delay) for delay in delays
    ]
    log += [
        anomaly("next day", None, window_end=DAY),
        anomaly("no window", 5, window_end=None),
    ]
    assert collect_rows(run("alert_delivery_delay", anomaly_log=log)) == [
        (FIRST_DAY, 5, 1, 20, 1.5, 40, 40, 2, 0.6),
        (SECOND_DAY, 0, 1, None, None, None, None, 0, None),
    ]


def test_drop_detector_comparison(run):
    play_counts = [
        ("a", timestamp_at(minute * MINUTE), 10)
        for minute in range(4)
        for _ in range(2)
    ] + [("a", timestamp_at(240), 1)]
    play_counts += [
        ("b", timestamp_at(360), 1),
        ("b", timestamp_at(DAY), 0),
        ("void", timestamp_at(0), -1),
        (None, timestamp_at(DAY), 5),
        ("a", timestamp_at(300), None),
    ]
    intervals = [
        (299.999, 300),
        (240, 360),
        (100, 120),
        (300, 300),
        (400, 200),
        (240, None),
        (420, 500),
    ]
    outages = [
        (outage_id, "a", timestamp_at(start), timestamp_at(end))
        for outage_id, (start, end) in enumerate(intervals)
    ]
    assert collect_rows(
        run("drop_detector_comparison", play_tallies=play_counts, known_outages=outages)
    ) == [
        ("a", 3, 1, 0, 2, 3, 1, 2, 0, 0, 0, []),
        ("b", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, []),
    ]


def test_quarantine_repair_job(run):
    # These payloads are intentionally malformed.
    title = "it's \"é\"\n\x00\\ ​\U000e0001 None, 'a': 1"
    payload_dicts = [
        {"content_id": content_id, "timestamp_ms": ms(1), 7: None}
        for content_id in (title, "it's", 12, None)
    ]
    timestamps = ['"1704067202000"', "1704067203000.9", "1.704067204e12"]
    unrecoverable = [
        "{'timestamp_ms': 5",
        "{'timestamp_ms':5}",
        "{'timestamp_ms': 5, 'a': True}",
        "{'a': 1}",
        None,
        "[{}]",
    ]
    unrecoverable += [
        f'{{"timestamp_ms": {timestamp}}}'
        for timestamp in ('"1.5"', '"-5"', "1704067203000000", "-1.5", "null")
    ]
    unrecoverable += [
        '{"timestamp_ms": 5, "a": None}',
        "{'event_type': 'play', 'timestamp_ms': '5'}",
    ]
    payloads = [
        *map(str, payload_dicts),
        *(f'{{"timestamp_ms": {timestamp}}}' for timestamp in timestamps),
        *unrecoverable,
    ]
    repaired_df = run(
        "quarantine_repair_job",
        event_messages=[*map(raw_message, payloads), message_of(event(0))],
    )
    assert [
        row[1:]
        for row in collect_rows(
            repaired_df, "message_id", "recovered", "content_id", "event_time"
        )
    ] == [
        *((True, content_id, 1) for content_id in (title, "it's", "12", None)),
        *((True, None, seconds) for seconds in (2, 3, 4)),
        *[(False, None, None)] * len(unrecoverable),
    ]
