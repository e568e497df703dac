"""Models are judged on held-out data. The questions built here are made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    archive,
    timestamp_at,
    connect_duckdb,
    event,
    create_df,
    make_play_events,
    collect_rows,
)
from viewtide.learning import forecast, intents, normal_plays, recommendations, segments
from viewtide.plans import models
from viewtide.plans.shared_sql import ARCHIVED_EVENTS, LATEST_ARRIVAL_MS
from viewtide.sources.datasets import load
from viewtide.sources.schemas import CHAT_QUESTIONS


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).first()


def test_saved_intent_model_outperforms_keyword_baseline(spark, archive_dir, tmp_path):
    predictions_df = models.intent_classifier(spark, archive_dir, str(tmp_path))
    holdout_df = predictions_df.join(
        load(spark, archive_dir, "chat_questions"), "question_id"
    ).filter("held_out")
    pairs = collect_rows(
        holdout_df.dropna(subset="reviewed_intent"),
        "predicted_intent",
        "reviewed_intent",
    )
    accuracy = np.mean([prediction == label for prediction, label in pairs])
    metrics = read_quality_metrics(spark, tmp_path)
    assert (
        metrics.keyword_accuracy
        < 0.8
        <= accuracy
        == pytest.approx(metrics.model_accuracy)
    )
    assert predictions_df.filter(~col("confidence").between(0, 1)).isEmpty()


def test_intent_predictions_ignore_case_whitespace_and_held_out_labels(spark):
    def train_and_predict(held_out_label):
        train_rows = [
            (timestamp_at(0), "what is hot", "fetch_trending"),
            (timestamp_at(0), "what broke", "detect_anomaly"),
        ]
        holdout_rows = [
            (timestamp_at(48 * HOUR), text, held_out_label)
            for text in ("is it hot", "\t IS it HOT\n", None, "")
        ]
        records = [
            (question_id, *question)
            for question_id, question in enumerate(train_rows + holdout_rows)
        ]
        questions_df = intents.with_holdout(create_df(spark, CHAT_QUESTIONS, records))
        predictions_df = intents.predict(intents.train(questions_df), questions_df)
        return [
            row[1:]
            for row in collect_rows(
                predictions_df,
                "question_id",
                "held_out",
                "predicted_intent",
                "confidence",
            )
        ]

    train_row, _, normalized_row, unnormalized_row, null_row, empty_row = (
        predictions
    ) = train_and_predict("unknown")
    assert (train_row[:2], normalized_row[:2]) == (
        (False, "fetch_trending"),
        (True, "fetch_trending"),
    )
    assert (unnormalized_row, null_row) == (normalized_row, empty_row)
    assert train_and_predict("detect_anomaly") == predictions


def test_intent_model_predicts_with_one_or_no_training_labels(spark):
    for label, expected in [("only", "only"), (None, "unknown")]:
        questions_df = create_df(
            spark,
            CHAT_QUESTIONS,
            [
                (1, timestamp_at(0), "hello", label),
                (2, timestamp_at(3 * DAY), "there", None),
            ],
        )
        questions_df = intents.with_holdout(questions_df)
        assert (
            collect_rows(
                intents.predict(intents.train(questions_df), questions_df),
                "predicted_intent",
            )
            == [(expected,)] * 2
        )


def test_forecast_outperforms_zero_and_previous_hour_baselines(
    spark, large_archive_dir, tmp_path
):
    forecasts = collect_rows(
        models.play_forecast(spark, large_archive_dir, str(tmp_path))
    )
    actual, predicted = (
        np.log1p([row[column] for row in forecasts]).reshape(-1, 24)
        for column in (2, 3)
    )
    squared_error = ((predicted - actual) ** 2).sum()
    assert squared_error < 0.9 * min((actual**2).sum(), (np.diff(actual) ** 2).sum())
    assert read_quality_metrics(spark, tmp_path).model_error == pytest.approx(
        squared_error
    )
    assert predicted.min() >= 0


def test_forecast_has_no_leakage_from_target_hour(spark):
    history = [
        event(hour * HOUR, content_id)
        for hour in range(72)
        for content_id in "aab"[: hour % 4]
    ]
    edge_cases = [event(-9000 * DAY, "ancient", arrives=0), event(2 * DAY, "new today")]
    spike_events = [event(2 * DAY + 12 * HOUR, "b") for _ in range(50)]
    without_spike, with_spike = (
        collect_rows(
            forecast.forecast_last_day(archive(spark, events)),
            "hour_start",
            "content_id",
            "predicted_plays",
        )
        for events in (history + edge_cases, history + edge_cases + spike_events)
    )
    assert [content_id for _, content_id, _ in without_spike] == [
        "a",
        "ancient",
        "b",
    ] * 24
    assert without_spike[: 13 * 3] == with_spike[: 13 * 3]
    assert without_spike != with_spike


def test_oldest_plays_in_long_archive_affect_forecast(spark):
    history = [
        event(hour * HOUR, content_id)
        for hour in range(0, 70 * 24, 5)
        for content_id in "ab"
    ]
    oldest_events = [event(hour * HOUR) for hour in range(10 * 24) for _ in range(3)]
    before, after = (
        collect_rows(forecast.forecast_last_day(archive(spark, events)))
        for events in (history, history + oldest_events)
    )
    assert before != after


def test_learned_detector_saves_false_alarm_rate_for_held_out_day(
    spark, archive_dir, tmp_path
):
    window_ends = [
        end
        for (end,) in collect_rows(
            models.learned_drop_detector(spark, archive_dir, str(tmp_path)),
            "window_end",
        )
    ]
    assert max(window_ends) - min(window_ends) < DAY
    assert 0 <= read_quality_metrics(spark, tmp_path).false_alarm_rate < 0.01


def test_learned_detector_finds_most_known_outages_with_few_false_alerts(
    spark, large_archive_dir, tmp_path
):
    scores_df = models.drop_detector_comparison(spark, large_archive_dir, str(tmp_path))
    assert scores_df.filter(size("learned_minutes") != col("learned_alerts")).isEmpty()
    metrics = {
        row.detector: row
        for row in spark.read.parquet(str(tmp_path / "quality")).collect()
    }
    assert (
        metrics["learned"].found_share >= 0.6 and metrics["learned"].false_share <= 0.5
    ), metrics


def test_recommendations_exclude_seen_content_and_outperform_popularity_baseline(
    spark, large_archive_dir, tmp_path
):
    plays_sql = f"""
        WITH {ARCHIVED_EVENTS}
        SELECT DISTINCT user_id_token, content_id, sign(timestamp_ms // 86400000 - {LATEST_ARRIVAL_MS} // 86400000)
        FROM plays WHERE user_id_token IS NOT NULL"""
    train_by_user = defaultdict(set)
    holdout_by_user = defaultdict(set)
    viewer_counts = defaultdict(int)
    recs_by_user = defaultdict(list)
    for user, content_id, period in (
        connect_duckdb(large_archive_dir).execute(plays_sql).fetchall()
    ):
        if period < 0:
            train_by_user[user].add(content_id)
            viewer_counts[content_id] += 1
        elif period == 0:
            holdout_by_user[user].add(content_id)
    for user, _, content_id, score in collect_rows(
        models.content_recommendations(spark, large_archive_dir, str(tmp_path))
    ):
        recs_by_user[user].append((score, content_id))

    by_popularity = sorted(
        viewer_counts,
        key=lambda content_id: (viewer_counts[content_id], content_id),
        reverse=True,
    )
    model_hits = popularity_hits = 0
    for user, seen in train_by_user.items():
        unseen = [content_id for content_id in by_popularity if content_id not in seen]
        recommended = {content_id for _, content_id in recs_by_user[user]}
        assert len(recommended) == min(10, len(unseen)) and recommended <= set(unseen)
        assert recs_by_user[user] == sorted(recs_by_user[user], reverse=True)
        model_hits += bool(recommended & holdout_by_user[user])
        popularity_hits += bool(set(unseen[:10]) & holdout_by_user[user])
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.model_hits == model_hits > popularity_hits == metrics.popularity_hits


def test_recommendation_count_is_limited_by_unseen_content(spark):
    events = [
        event(n, content_id, user=user)
        for user in ("abc", "ab", "a")
        for n, content_id in enumerate(user)
    ]
    recs_df = recommendations.Recommender(archive(spark, events)).recommend()
    assert collect_rows(recs_df, "user_id_token", "position", "content_id") == [
        ("a", 1, "b"),
        ("a", 2, "c"),
        ("ab", 1, "c"),
    ]


def test_segments_form_compact_converged_clusters(spark, archive_dir, tmp_path):
    members = collect_rows(models.viewer_segments(spark, archive_dir, str(tmp_path)))
    features = np.array([row[1:5] for row in members])
    assignments = np.array([row[5] for row in members])
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    profiles = np.array(
        collect_rows(
            spark.read.parquet(str(tmp_path / "segments")),
            "segment",
            "users",
            *segments.SHARE_COLUMNS,
        )
    )
    assert profiles[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(assignments), centroids])
    )


def test_identical_event_type_shares_get_same_segment_in_small_dataset(spark):
    events = [
        event(0, user="a"),
        event(0, user="b"),
        event(1, user="b"),
        event(0, kind="click", user="c"),
    ]
    events += [event(0, kind="seek", user="d"), event(0, user=None)]
    members_df = segments.assign_segments(
        segments.event_type_shares(archive(spark, events))
    )
    assignments = dict(collect_rows(members_df, "user_id_token", "segment"))
    assert assignments.keys() == {"a", "b", "c"}
    assert assignments["a"] == assignments["b"] != assignments["c"]


def test_learned_detector_flags_drops_but_not_nightly_lows_or_end_of_spike(spark):
    rng = np.random.default_rng(5)
    busy_counts = rng.poisson(np.tile(np.repeat([2, 25], DAY // MINUTE // 2), 4))
    busy_counts[800:810] = 400
    busy_counts[3700:3705] = 0
    busy_counts[5300] = 2
    quiet_counts = np.tile([1, 0, 0, 0, 0], len(busy_counts) // 5)
    quiet_counts[2401:2600] = 0
    edge_cases = [
        event(0, "played once"),
        event(-9000 * DAY, "busy", arrives=0),
        event(400 * DAY, "quiet", arrives=0),
    ]
    events_df = archive(
        spark,
        make_play_events(busy_counts, "busy")
        + make_play_events(quiet_counts, "quiet")
        + edge_cases,
    )

    def fit_and_score(train_df, eval_df):
        baseline = normal_plays.fit_baseline(normal_plays.MinuteCounts.of(train_df))
        return normal_plays.score_minutes(
            normal_plays.MinuteCounts.of(eval_df), baseline
        )

    def collect_drops(scores_df):
        return collect_rows(
            scores_df.filter("is_drop"),
            "content_id",
            "window_end",
            "minutes",
            "play_count",
        )

    is_held_out = col("received_at") >= timestamp_at(2 * DAY)
    holdout_scores_df = fit_and_score(
        events_df.filter(~is_held_out), events_df.filter(is_held_out)
    )
    assert collect_drops(holdout_scores_df) == [
        ("busy", 3705 * MINUTE, 5, 0),
        ("busy", 5301 * MINUTE, 1, 2),
    ]

    in_sample_scores_df = fit_and_score(events_df, events_df)
    assert collect_drops(in_sample_scores_df) == [
        ("busy", 3705 * MINUTE, 5, 0),
        ("busy", 5301 * MINUTE, 1, 2),
        ("quiet", 2600 * MINUTE, 199, 0),
    ]
    scored_minutes = dict(
        collect_rows(in_sample_scores_df.groupBy("content_id").sum("minutes"))
    )
    assert scored_minutes == dict.fromkeys(
        ["busy", "played once", "quiet"], len(busy_counts) - 1
    )
