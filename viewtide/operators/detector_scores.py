"""Evaluation of drop detectors against reported outages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from viewtide.functions.columns import or_zero
from viewtide.functions.times import MINUTE, time_bucket
from viewtide.operators.joins import lookup_join


def score_alerts(
    contents: DataFrame,
    alerts: Mapping[str, DataFrame],
    outages: DataFrame,
    eval_minutes: range,
) -> DataFrame:
    """For each row of ``contents``, count its ``outages`` within ``eval_minutes`` and score each named detector.

    A detector's alerts are distinct rows of ``content_id`` and epoch ``minute``. ``<name>_alerts`` counts all alerts,
    ``<name>_false`` the alerts outside any outage, and ``<name>_found`` the outages with at least one alert.
    """
    join_keys = ["content_id", "minute"]
    outage_minutes = _explode_outage_minutes(outages, eval_minutes)
    all_alerts = reduce(
        DataFrame.union,
        (df.select(*join_keys, lit(name).alias("by")) for name, df in alerts.items()),
    )
    combined = lookup_join(outage_minutes, all_alerts, join_keys).unionByName(
        all_alerts, allowMissingColumns=True
    )

    def build_score_columns(name: str) -> list[Column]:
        is_from_detector = col("by") == name
        alert_count = count_if(is_from_detector & col("outage_id").isNull())
        true_positives = count_distinct(
            when(is_from_detector & col("outage_id").isNotNull(), col("minute"))
        )
        detected_outages = count_distinct(when(is_from_detector, col("outage_id")))
        return [
            alert_count.alias(f"{name}_alerts"),
            (alert_count - true_positives).alias(f"{name}_false"),
            detected_outages.alias(f"{name}_found"),
        ]

    totals = combined.groupBy("content_id").agg(
        count_distinct("outage_id").alias("outages"),
        *(score for name in alerts for score in build_score_columns(name)),
    )
    return contents.join(totals, "content_id", "left").fillna(0)


def summarize_detector_scores(scores: DataFrame, detectors: list[str]) -> DataFrame:
    """Return one row per ``detector`` with its alert count, outage recall and share of false alerts."""

    def ratio_of_sums(numerator_col: str, denominator_col: str) -> Column:
        return try_divide(F.sum(numerator_col), F.sum(denominator_col))

    summaries = [
        struct(
            lit(name).alias("detector"),
            or_zero(F.sum(f"{name}_alerts")).alias("alerts"),
            ratio_of_sums(f"{name}_found", "outages").alias("found_share"),
            ratio_of_sums(f"{name}_false", f"{name}_alerts").alias("false_share"),
        )
        for name in detectors
    ]
    return scores.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _explode_outage_minutes(outages: DataFrame, eval_minutes: range) -> DataFrame:
    """Return a row per outage and evaluated minute it overlaps. Empty, reversed and open intervals yield no rows."""
    first_minute = greatest(time_bucket("started_at", MINUTE), lit(eval_minutes.start))
    last_minute = least(
        time_bucket(timestamp_micros(unix_micros("ended_at") - 1), MINUTE),
        lit(eval_minutes.stop - 1),
    )
    overlapping = outages.filter(
        (col("started_at") < col("ended_at")) & (first_minute <= last_minute)
    )
    return overlapping.select(
        "outage_id",
        "content_id",
        explode(sequence(first_minute, last_minute)).alias("minute"),
    )
