"""Plans for ML models. Those evaluated on held-out data log their metrics and save them under ``quality``."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, sort_array

from viewtide.functions.times import DAY, MINUTE, time_bucket, time_bucket_start
from viewtide.learning import forecast, intents, normal_plays, recommendations, segments
from viewtide.operators.detector_scores import summarize_detector_scores, score_alerts
from viewtide.operators.drops import find_drops, find_outages
from viewtide.session import make_unique_path, materialize, working_area
from viewtide.sources.datasets import load
from viewtide.sources.tables import save

logger = logging.getLogger(__name__)


def intent_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an intent classifier on labelled questions, then reload it to classify every question."""
    output_dir = output_dir or make_unique_path(spark, "intents")
    questions = intents.with_holdout(load(spark, data_dir, "chat_questions"))
    model = intents.train(questions)
    if model is not None:
        model_path = f"{output_dir}/models/{model.uid}"
        model.save(model_path)
        model = PipelineModel.load(model_path)
        logger.info("Saved the intent model to %s", model_path)
    predictions = save(intents.predict(model, questions), f"{output_dir}/predictions")
    _report_quality(intents.held_out_accuracy(predictions), output_dir)
    return predictions.select(
        "question_id", "held_out", "predicted_intent", "confidence"
    )


def play_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each title's plays one hour ahead, for every hour of the archive's last day."""
    output_dir = output_dir or make_unique_path(spark, "forecast")
    with working_area(spark):
        predictions = forecast.forecast_last_day(
            load(spark, data_dir, "playback_events")
        )
        forecasts = save(predictions, f"{output_dir}/forecasts")
    _report_quality(forecast.forecast_errors(forecasts), output_dir)
    return forecasts.drop("previous_plays")


def content_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the top 10 unwatched titles for each user, training on plays before the last day."""
    output_dir = output_dir or make_unique_path(spark, "recommendations")
    training, test = recommendations.split_at_last_day(
        load(spark, data_dir, "playback_events")
    )
    with working_area(spark):
        model = recommendations.Recommender(training)
        user_recs = save(model.recommend(), f"{output_dir}/recommendations")
        _report_quality(
            recommendations.hit_counts(user_recs, model.most_popular(), test),
            output_dir,
        )
    return user_recs


def viewer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into four segments by event type shares, and save each segment's size and mean shares."""
    assignments = segments.assign_segments(
        segments.event_type_shares(load(spark, data_dir, "playback_events"))
    )
    save(
        segments.segment_profiles(assignments),
        f"{output_dir or make_unique_path(spark, 'segments')}/segments",
    )
    return assignments


def learned_drop_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a time-of-day play baseline per title, and flag the last day's minutes that fall far below it."""
    output_dir = output_dir or make_unique_path(spark, "normal-plays")
    minute_counts = normal_plays.MinuteCounts.of(
        load(spark, data_dir, "playback_events")
    )
    holdout_start = minute_counts.open_minute - DAY // MINUTE
    baseline = save(
        normal_plays.fit_baseline(minute_counts.before(holdout_start)),
        f"{output_dir}/normal_plays",
    )
    scored = normal_plays.score_minutes(minute_counts, baseline).filter(
        time_bucket("window_end", MINUTE) > holdout_start
    )
    scored = save(scored, f"{output_dir}/verdicts")
    _report_quality(normal_plays.alert_rate(scored, holdout_start), output_dir)
    return scored


def drop_detector_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the fixed-threshold, outage and learned detectors against the last two days' known outages."""
    output_dir = output_dir or make_unique_path(spark, "detectors")
    minute_counts = normal_plays.MinuteCounts.of_tallies(
        load(spark, data_dir, "play_tallies")
    )
    eval_range = range(
        minute_counts.open_minute - 2 * DAY // MINUTE, minute_counts.open_minute
    )
    counts = minute_counts.counts.select(
        "content_id",
        time_bucket_start(col("minute") + 1, MINUTE).alias("window_end"),
        col("plays").alias("play_count"),
    )

    def get_alert_minutes(detections: DataFrame) -> DataFrame:
        minute = time_bucket("window_end", MINUTE) - 1
        return materialize(
            detections.filter(minute >= eval_range.start).select(
                "content_id", minute.alias("minute")
            )
        )

    baseline = materialize(
        normal_plays.fit_baseline(minute_counts.before(eval_range.start))
    )
    scored_minutes = normal_plays.score_minutes(minute_counts, baseline)
    alerts = {
        "fixed": get_alert_minutes(find_drops(counts)),
        "outage": get_alert_minutes(
            find_outages(
                counts, time_bucket_start(lit(eval_range.stop).cast("long"), MINUTE)
            )
        ),
        "learned": materialize(
            normal_plays.alerting_minutes(scored_minutes, baseline, eval_range.start)
        ),
    }
    content_ids = counts.select("content_id").distinct()
    outages = load(spark, data_dir, "known_outages")
    scores = save(
        score_alerts(content_ids, alerts, outages, eval_range), f"{output_dir}/scores"
    )
    _report_quality(summarize_detector_scores(scores, list(alerts)), output_dir)

    start_times = sort_array(collect_list(time_bucket_start("minute", MINUTE)))
    report = scores.join(
        alerts["learned"].groupBy("content_id").agg(start_times.alias("starts")),
        "content_id",
        "left",
    )
    return report.withColumn("learned_minutes", coalesce("starts", array())).drop(
        "starts"
    )


def _report_quality(summary_metrics: DataFrame, output_dir: str) -> None:
    for row in save(summary_metrics, f"{output_dir}/quality").collect():
        logger.info("Held-out quality: %s", row.asDict())
