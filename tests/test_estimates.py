"""Check that approximate queries match exact results within their error bounds."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unix_millis

from tests import awkward_data
from tests.support import timestamp_at, connect_duckdb, event, collect_rows
from viewtide.plans import audience, latency, live, trending
from viewtide.plans.shared_sql import (
    ARCHIVED_EVENTS,
    IS_ON_TIME,
    IS_PLAY,
    LATENCY_SAMPLES,
    ON_TIME_COUNTS,
)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset with more users, content IDs and samples than the sketches can represent exactly."""
    events = [
        event(user % 180, f"hit_{hit}", user=str(user))
        for hit, users in enumerate(
            [range(50_000), range(25_000, 75_000), range(49_000, 51_000)]
        )
        for user in users
    ]
    events += [event(5, f"tail_{i % 9000}", user=None) for i in range(20_000)]
    samples = [
        (timestamp_at(0), "/a", seconds)
        for seconds in np.random.default_rng(1).lognormal(size=60_000)
    ]
    datasets = {"playback_events": events, "latency_samples": samples}
    return awkward_data.write(tmp_path_factory.mktemp("crowd"), datasets)


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, select_sql, ctes=ARCHIVED_EVENTS):
    return connect_duckdb(data_dir).execute(f"WITH {ctes} {select_sql}").fetchall()


def assert_user_counts_close(actual, expected):
    """Assert that the last column matches within 5% or 5 users and all other columns match exactly."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=5
    )
    assert [row[-1] > 0 for row in actual] == [row[-1] > 0 for row in expected]


def test_active_users(spark, data_dir):
    actual = audience.active_users_approx(spark, data_dir)
    expected_sql = """
        SELECT end_ms + age * 60000, count(*), count(DISTINCT user_id_token)
        FROM events, range(5) AS ages(age) WHERE user_id_token IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = collect_rows(
        actual, unix_millis("window_end"), "event_count", "active_users"
    )
    assert_user_counts_close(actual, query_exact_results(data_dir, expected_sql))


def test_live_metrics(spark, data_dir):
    expected_sql = """
        SELECT end_ms, coalesce(trending, []), users
        FROM (
            SELECT end_ms + age * 60000 AS end_ms, count(DISTINCT user_id_token) AS users
            FROM kept, range(5) AS ages(age) GROUP BY 1
        ) LEFT JOIN (
            SELECT end_ms,
                   list(struct_pack(content_id, play_count) ORDER BY play_count DESC, content_id DESC)[:10] AS trending
            FROM counts GROUP BY 1
        ) USING (end_ms) ORDER BY 1"""
    ctes = (
        f"{ARCHIVED_EVENTS}, {ON_TIME_COUNTS}, kept AS (FROM events WHERE {IS_ON_TIME})"
    )
    actual = collect_rows(
        live.live_metrics_job(spark, data_dir),
        unix_millis("tick"),
        "trending",
        "active_users",
    )
    assert_user_counts_close(actual, query_exact_results(data_dir, expected_sql, ctes))


def test_audience_rollup_estimates_reach_from_compact_sketches(
    spark, data_dir, tmp_path
):
    expected_sql = """
        SELECT ['content_day', 'content', 'day', 'all'][grouping(content_id, label) + 1],
               coalesce(content_id, '*'), coalesce(label, '*'), count(*), count(DISTINCT user_id_token)
        FROM (SELECT *, make_timestamp(timestamp_ms * 1000)::DATE::TEXT AS label FROM events)
        WHERE user_id_token IS NOT NULL AND content_id IS NOT NULL GROUP BY CUBE (content_id, label)"""
    actual = collect_rows(
        audience.audience_sketch_rollup(spark, data_dir, str(tmp_path))
    )
    assert_user_counts_close(
        actual, sorted(query_exact_results(data_dir, expected_sql))
    )
    sketches_df = spark.read.parquet(str(tmp_path / "audience_summaries"))
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_audience_overlap(spark, data_dir):
    top_content_sql = f"""
        SELECT content_id, list(DISTINCT user_id_token) FROM playback_events WHERE {IS_PLAY}
        GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 100"""
    users = {
        content_id: set(tokens) - {None}
        for content_id, tokens in query_exact_results(data_dir, top_content_sql)
    }
    expected = {
        (a, b): len(users[a] & users[b]) / max(len(users[a] | users[b]), 1)
        for a, b in combinations(sorted(users), 2)
    }
    actual = {
        (a, b): overlap
        for a, b, overlap in collect_rows(
            audience.audience_overlap_approx(spark, data_dir)
        )
    }
    assert actual == pytest.approx(expected, abs=0.03)


def test_heavy_hitters(spark, data_dir):
    actual = trending.heavy_hitter_contents(spark, data_dir).withColumn(
        "hour_start", unix_millis("hour_start")
    )
    actual = {
        (hour, content_id): (total, estimate)
        for hour, content_id, total, estimate in collect_rows(actual)
    }
    counts_sql = """
        SELECT timestamp_ms // 3600000 * 3600000 AS start, content_id, count(*), sum(count(*)) OVER (PARTITION BY start)
        FROM plays GROUP BY 1, 2"""
    for hour, content_id, play_count, total in query_exact_results(
        data_dir, counts_sql
    ):
        if (hour, content_id) in actual:
            assert actual.pop((hour, content_id)) == (
                total,
                pytest.approx(play_count, abs=0.005 * total),
            )
            assert play_count >= 0.005 * total
        else:
            assert play_count < 0.01 * total
    assert not actual


def test_latency_quantiles(spark, data_dir):
    daily_samples_sql = """
        SELECT endpoint, make_timestamp(epoch_us(measured_at))::DATE, list(latency_s ORDER BY latency_s)
        FROM samples GROUP BY ALL ORDER BY ALL"""
    actual = collect_rows(latency.latency_quantiles_approx(spark, data_dir))
    for row, (endpoint, day, values) in zip(
        actual,
        query_exact_results(data_dir, daily_samples_sql, LATENCY_SAMPLES),
        strict=True,
    ):
        sample_count = len(values)
        assert row[:3] == (endpoint, day, sample_count)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.002) * sample_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * sample_count + 1), sample_count
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_flow_rank(spark, awkward_dir):
    transitions = """
        SELECT content_id, lead(content_id) OVER in_order, lead(timestamp_ms) OVER in_order - timestamp_ms
        FROM (SELECT DISTINCT user_id_token, content_id, timestamp_ms FROM plays WHERE user_id_token IS NOT NULL)
        WINDOW in_order AS (PARTITION BY user_id_token ORDER BY timestamp_ms, content_id)"""
    transitions = query_exact_results(awkward_dir, transitions)
    content_ids = sorted({source for source, _, _ in transitions})
    weights = np.zeros((len(content_ids), len(content_ids)))
    for source, target, elapsed_ms in transitions:
        if target not in (None, source) and elapsed_ms <= 1_800_000:
            weights[content_ids.index(source), content_ids.index(target)] += 1

    actual_ids, transitions_in, transitions_out, scores = map(
        list, zip(*collect_rows(audience.content_flow_rank(spark, awkward_dir)))
    )
    assert (actual_ids, transitions_in, transitions_out) == (
        content_ids,
        list(weights.sum(axis=0)),
        list(weights.sum(axis=1)),
    )
    incoming_rank = np.array(scores) @ (weights / weights.sum(axis=1, keepdims=True))
    assert scores == pytest.approx(
        0.15 / len(content_ids) + 0.85 * incoming_rank, abs=1e-9
    )
