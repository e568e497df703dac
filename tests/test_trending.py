from tests.support import (
    HOUR,
    archive,
    event,
    create_df,
    make_play_events,
    collect_rows,
)
from viewtide.operators import history, trending


def test_play_on_window_boundary_belongs_to_next_window(spark):
    counts_df = trending.count_plays(
        archive(spark, [event(0), event(59.999), event(60)])
    )
    assert collect_rows(counts_df) == [("a", 60, 2), ("a", 120, 1)]


def test_count_plays_requires_exact_event_type_and_content_id_and_keeps_duplicates(
    spark,
):
    play = event(1)
    ignored_events = [
        event(1, kind=event_type) for event_type in ("PLAY", "play ", "pause", None)
    ] + [event(1, content=None)]
    assert collect_rows(
        trending.count_plays(archive(spark, [play, play, *ignored_events]))
    ) == [("a", 60, 2)]


def test_history_hour_is_derived_from_window_start(spark):
    counts_df = trending.count_plays(archive(spark, [event(HOUR - 0.001)]))
    assert collect_rows(history.to_history_rows(counts_df)) == [
        ("a", "2024-01-01-00", HOUR, 1)
    ]


def test_leaderboard_keeps_stale_scores_and_excludes_open_windows(spark):
    events_df = archive(
        spark, make_play_events([9], "a") + make_play_events([2, 3, 0, 50], "b")
    )
    leaderboard_df = trending.with_freshness(
        trending.build_leaderboard(trending.count_plays_in_closed_windows(events_df))
    )
    assert collect_rows(leaderboard_df) == [("a", 9, 60, False), ("b", 3, 120, True)]


def test_ties_are_broken_by_content_id_in_descending_byte_order(spark):
    scores = [("show_1", 7), ("show_2", 5), ("show_9", 5), ("show_10", 5)]
    top_df = trending.get_leaderboard_top_n(
        create_df(spark, "content_id string, play_count bigint", scores)
    )
    assert [content_id for _, content_id, _ in collect_rows(top_df)] == [
        "show_1",
        "show_9",
        "show_2",
        "show_10",
    ]


def test_leader_timeline_fills_gaps_and_ignores_future_dated_events(spark):
    events_df = archive(
        spark,
        [event(1), event(130, "b"), event(185, kind="pause"), event(9000, arrives=100)],
    )
    assert collect_rows(trending.build_leader_timeline(events_df, points=3)) == [
        (60, "a", 1),
        (120, "none", 0),
        (180, "b", 1),
    ]


def test_stale_score_regains_top_rank_when_leader_score_drops(spark):
    counts_df = trending.count_plays(
        archive(spark, make_play_events([2], "a") + make_play_events([0, 5, 0, 1], "b"))
    )
    assert collect_rows(
        trending.replay_leaderboard(counts_df, n=1), "tick", "content_id", "scored_at"
    ) == [
        (60, "a", 60),
        (120, "b", 120),
        (240, "a", 60),
    ]


def test_rank_changes_report_exact_positions_outside_top_n(spark):
    events = [event(0, content_id) for content_id in "aaabbc"] + [
        event(HOUR, content_id) for content_id in "cccbba"
    ]
    changes_df = trending.compute_rank_changes(archive(spark, events), n=1)
    assert collect_rows(
        changes_df,
        "hour_start",
        "content_id",
        "position",
        "previous_position",
        "movement",
    ) == [
        (0, "a", 1, None, "entered"),
        (HOUR, "a", 3, 1, "left"),
        (HOUR, "c", 1, 3, "entered"),
    ]
