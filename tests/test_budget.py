import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    archive,
    timestamp_at,
    budget_request,
    event,
    create_df,
    collect_rows,
)
from viewtide.operators import budget
from viewtide.operators.personal_data import serve_history
from viewtide.session import materialize
from viewtide.sources.schemas import BUDGET_BALANCES, BUDGET_REQUESTS

TEN_GRANTS = [(True, tenths / 10) for tenths in range(9, -1, -1)]

# Each case holds the request times and the expected (granted, remaining balance) per request.
CASES = {
    "a minute apart": ([n * MINUTE for n in range(11)], [*TEN_GRANTS, (False, 0)]),
    "each grant restarts the day": (
        [n * 23 * HOUR for n in range(11)],
        [*TEN_GRANTS, (False, 0)],
    ),
    "a denial does not": (
        [0] * 10 + [23 * HOUR, 25 * HOUR],
        [*TEN_GRANTS, (False, 0), (True, 0.9)],
    ),
    "exactly a day later": ([0] * 10 + [DAY], [*TEN_GRANTS, (True, 0.9)]),
}


def collect_budget_decisions(spark, requests, **options):
    decisions_df = budget.ledger(create_df(spark, BUDGET_REQUESTS, requests), **options)
    return [
        row[1:]
        for row in collect_rows(decisions_df, "request_id", "granted", "remaining")
    ]


def test_budget_resets_one_day_after_last_grant(spark):
    requests = [
        budget_request(seconds, user)
        for user, (times, _) in CASES.items()
        for seconds in times
    ]
    assert collect_budget_decisions(spark, requests) == [
        decision for _, expected in CASES.values() for decision in expected
    ]


def test_balances_have_no_rounding_error(spark):
    decisions = collect_budget_decisions(
        spark,
        [budget_request(0) for _ in range(21)],
        policy=budget.BudgetPolicy(cost=0.05),
    )
    assert decisions[-2:] == [(True, 0), (False, 0)]


def test_deduplicates_requests_and_drops_null_tokens(spark):
    request = budget_request(0, user="")
    assert collect_budget_decisions(
        spark, [request, request, budget_request(0, user=None)]
    ) == [(True, 0.9)]


@pytest.mark.parametrize(("page_size", "hours"), [(7, 80), (25, 80), (1, 900)])
def test_paged_ledger_matches_sequential_processing(spark, page_size, hours):
    rng = random.Random(page_size)
    users = ["flood"] * 10 + ["steady", "poor", "poor"]
    requests = [
        budget_request(rng.randrange(hours) * HOUR, rng.choice(users))
        for _ in range(500)
    ]
    accounts = {"poor": (25, timestamp_at(30 * HOUR))}
    opening_balances_df = create_df(
        spark, BUDGET_BALANCES, [("poor", 0.25, timestamp_at(30 * HOUR))]
    )

    expected = {}
    for request in sorted(
        requests, key=lambda request: (request["query_time"], request["request_id"])
    ):
        balance_hundredths, expiry = accounts.get(
            request["user_token"], (100, timestamp_at(0))
        )
        if request["query_time"] >= expiry:
            balance_hundredths = 100
        if granted := balance_hundredths >= 10:
            balance_hundredths = balance_hundredths - 10
            expiry = request["query_time"] + timedelta(days=1)
        accounts[request["user_token"]] = balance_hundredths, expiry
        expected[request["request_id"]] = granted, balance_hundredths / 100

    actual = collect_budget_decisions(
        spark, requests, opening_balances=opening_balances_df, page_size=page_size
    )
    assert actual == [expected[request_id] for request_id in sorted(expected)]


def test_hot_key_pass_count_is_logarithmic_in_number_of_days(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        budget, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    requests = [budget_request(day * DAY) for day in range(90) for _ in range(12)]
    assert (
        collect_budget_decisions(spark, requests, page_size=12)
        == [*TEN_GRANTS, (False, 0), (False, 0)] * 90
    )
    assert len(materialized_dfs) <= 6 + (90).bit_length()


def test_compare_policies_handles_edge_cases_and_hot_key(spark):
    hot_key_requests = [
        budget_request(hours * HOUR, "flood")
        for hours in (12, 30, 48)
        for _ in range(budget.PAGE_SIZE // 2)
    ]
    # The same request ID on two endpoints counts as two requests; exact duplicates are dropped.
    burst = [budget_request(0, "") for _ in range(5)]
    edge_cases = [
        *burst,
        burst[0] | {"endpoint": None},
        budget_request(0, None),
        budget_request(None, "timeless"),
    ]
    assert collect_rows(
        budget.compare_policies(
            create_df(spark, BUDGET_REQUESTS, 2 * (hot_key_requests + edge_cases))
        )
    ) == [
        (5, "calendar", 67, 1440, 1),
        (5, "sliding", 47, 1460, 1),
        (10, "calendar", 37, 1470, 1),
        (10, "sliding", 27, 1480, 1),
        (20, "calendar", 21, 1486, 2),
        (20, "sliding", 16, 1491, 2),
    ]


def test_budget_status_thresholds(spark):
    balances = [
        ("empty", 0.0, timestamp_at(9)),
        ("low", 0.1, timestamp_at(9)),
        ("ok", 0.2, timestamp_at(9)),
        ("renewed", 0.0, timestamp_at(5)),
    ]
    users_df = create_df(
        spark,
        "user_token string",
        zip(["empty", "low", "new", "ok", "ok", "renewed", None]),
    )
    status_df = budget.get_budget_status(
        users_df,
        create_df(spark, BUDGET_BALANCES, balances),
        as_of=lit(timestamp_at(5)),
    )
    assert collect_rows(status_df, "user_token", "remaining_budget", "status") == [
        ("empty", 0, "exhausted"),
        ("low", 0.1, "low"),
        ("new", 1, "ok"),
        ("ok", 0.2, "ok"),
        ("renewed", 1, "ok"),
    ]


def test_denied_request_returns_no_personal_data(spark):
    requests = [budget_request(10), budget_request(10)]
    decisions_df = budget.ledger(
        create_df(spark, BUDGET_REQUESTS, requests), budget.BudgetPolicy(cost=1)
    )
    events_df = archive(
        spark, [event(10, "own"), event(11, "later"), event(1, "foreign", user="v")]
    )
    responses = collect_rows(
        serve_history(decisions_df, events_df),
        "mode",
        "event_type",
        "content_id",
        "event_count",
    )
    totals = [
        ("aggregate", event_type, None, 3 if event_type == "play" else 0)
        for event_type in ("click", "pause", "play", "search")
    ]
    assert responses == [*totals, ("personal", "play", "own", 1)]


def test_policy_rejects_cost_above_budget():
    with pytest.raises(ValueError, match="cost"):
        budget.BudgetPolicy(cost=2)
