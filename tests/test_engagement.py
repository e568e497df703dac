from tests.support import DAY, HOUR, MINUTE, archive, event, collect_rows
from viewtide.operators import audience, content_flow, engagement


def test_play_is_closed_by_next_user_action_within_thirty_minutes(spark):
    def make_user_events(name, *actions):
        return [
            event(seconds, content_id or name, event_type, user=name)
            for seconds, event_type, content_id in actions
        ]

    events = [
        *make_user_events(
            "at the limit",
            (0, "play", None),
            (0, "play", None),
            (30 * MINUTE, "pause", "other"),
        ),
        *make_user_events(
            "past the limit", (0, "play", None), (30 * MINUTE + 0.001, "pause", None)
        ),
        *make_user_events(
            "over midnight",
            (DAY - 1, "play", None),
            (DAY, "click", None),
            (DAY + 1, "pause", None),
        ),
        *make_user_events(
            "pause sorts first",
            (0, "play", None),
            (0, "pause", None),
            (5, "pause", None),
        ),
    ]
    assert collect_rows(
        engagement.compute_watch_time(archive(spark, events)),
        "content_id",
        "plays",
        "closed_plays",
        "watch_ms",
    ) == [
        ("at the limit", 1, 1, 1_800_000),
        ("over midnight", 1, 1, 2000),
        ("past the limit", 1, 0, 0),
        ("pause sorts first", 1, 1, 5000),
    ]


def test_watch_time_skips_invalid_rows_and_deduplicates_events(spark):
    valid_events = [
        event(seconds, "", user="") for seconds in (1, 20, 59, 61, 62, 10 * MINUTE)
    ]
    invalid_events = [
        event(2, None, user=""),
        event(3, "", user=None),
        event(4, "", None, ""),
        event(5, timestamp_ms=-1),
    ]
    watch_time_df = engagement.compute_watch_time(
        archive(spark, 2 * (valid_events + invalid_events))
    )
    assert collect_rows(watch_time_df.drop("play_day")) == [("", 6, 5, 1, 599_000)]


def test_each_funnel_step_is_strictly_later_and_within_ten_minutes(spark):
    # Click and play delays in seconds after the search, then the expected clicked and played counts.
    cases = {
        "both at the limit": ([600], [1200], 1, 1),
        "click at once": ([0], [5], 0, 0),
        "click too late": ([600.001], [605], 0, 0),
        "only the first click leads on": ([1, 500], [700], 1, 0),
        "play at once": ([5], [5], 1, 0),
        "play too late": ([5], [605.001], 1, 0),
    }
    search_time = 2 * HOUR - 0.001
    events = [
        event(search_time + delay, name, event_type)
        for name, (click_delays, play_delays, *_) in cases.items()
        for event_type, delays in (
            ("search", [0, 0]),
            ("click", click_delays),
            ("play", play_delays),
        )
        for delay in delays
    ]
    funnel_df = engagement.compute_search_funnel(archive(spark, events))
    assert collect_rows(funnel_df.drop("conversion")) == [
        (name, 1, *case[2:]) for name, case in cases.items()
    ]


def test_content_edge_requires_two_transitions_and_quarter_of_outgoing_total(spark):
    transitions = (
        [("a", "a quarter")] * 2
        + [("a", "the rest")] * 6
        + [("b", "under a quarter")] * 2
        + [("b", "c")] * 7
    )
    transitions = [(*pair, 30 * MINUTE) for pair in [*transitions, ("d", "once")]] + [
        ("e", "too slow", 30 * MINUTE + 0.001)
    ] * 2
    events = [
        event(seconds, content_id, user=str(user))
        for user, (source, target, gap) in enumerate(transitions)
        for seconds, content_id in ((0, source), (gap, target))
    ]
    groups_df = content_flow.group_content_by_flow(archive(spark, events))
    assert groups_df.count() == 10
    assert collect_rows(groups_df.filter("group_size > 1")) == [
        ("a", "a", 3),
        ("a quarter", "a", 3),
        ("b", "b", 2),
        ("c", "b", 2),
        ("the rest", "a", 3),
    ]


def test_user_is_active_for_five_minutes_after_each_event(spark):
    events = [
        event(0),
        event(2 * MINUTE, kind=None),
        event(59.999, user=""),
        event(HOUR, user=None),
    ]
    active_counts = collect_rows(audience.active_users(archive(spark, events)))
    assert active_counts == [
        (minute * MINUTE, user_count)
        for minute, user_count in enumerate([2, 2, 2, 2, 2, 1, 1], 1)
    ]
