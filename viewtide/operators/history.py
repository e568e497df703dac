"""Historical play counts per content ID and minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from viewtide.functions.columns import ALL, or_zero, explode_rows
from viewtide.functions.times import MINUTE, date_hour, shift_timestamp

HISTORY_KEYS = ("content_id", "date_hour", "window_end")


def to_history_rows(counts: DataFrame) -> DataFrame:
    """Convert per-minute counts to the history schema, deriving ``date_hour`` from the window start."""
    with_date_hour = counts.withColumn(
        "date_hour", date_hour(shift_timestamp("window_end", -MINUTE))
    )
    return with_date_hour.select(*HISTORY_KEYS, "play_count")


def build_leaderboard_from_history(history: DataFrame) -> DataFrame:
    """Return the latest non-null play count for each content ID."""
    latest = F.max(struct("window_end", "date_hour", "play_count"))
    non_null_counts = history.filter(col("play_count").isNotNull())
    return non_null_counts.groupBy("content_id").agg(
        latest["play_count"].alias("play_count")
    )


def merge_recount(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert recomputed per-minute counts into the history, recording each row's merge result in ``outcome``.

    The merge is idempotent because a recount overwrites the stored count instead of incrementing it.
    """
    stored = history.select(
        *HISTORY_KEYS, col("play_count").alias("stored"), lit(True).alias("was_stored")
    )
    recounted = to_history_rows(counts).withColumnRenamed("play_count", "recounted")
    outcome = (
        when(col("was_stored").isNull(), "inserted")
        .when(col("recounted").isNull(), "untouched")
        .when(col("recounted") == col("stored"), "confirmed")
        .otherwise("updated")
    )
    return stored.join(recounted, list(HISTORY_KEYS), "full").select(
        *HISTORY_KEYS,
        coalesce("recounted", "stored").alias("play_count"),
        outcome.alias("outcome"),
        "stored",
        "recounted",
    )


def reconcile(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Summarize the differences between stored and recomputed counts per hour."""
    outcome_by_column = {
        "equal_keys": "confirmed",
        "differing_keys": "updated",
        "only_stored": "untouched",
        "only_recounted": "inserted",
    }
    grouped_by_hour = merge_recount(history, counts).groupBy("date_hour")
    return grouped_by_hour.agg(
        *(
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ),
        or_zero(F.sum("stored")).alias("stored_plays"),
        or_zero(F.sum("recounted")).alias("recounted_plays"),
    )


def roll_up(history: DataFrame) -> DataFrame:
    """Compute total plays and the earliest peak minute per content ID at hourly, daily and all-time grain."""
    peak = struct("play_count", (-unix_micros("window_end")).alias("earliness"))
    hourly_stats = (
        history.filter(col("play_count").isNotNull())
        .groupBy("content_id", "date_hour")
        .agg(
            F.sum("play_count").alias("plays"),
            count("*").alias("windows"),
            F.max(peak).alias("peak"),
        )
    )
    periods = explode_rows(
        {"grain": lit("hour"), "period_label": col("date_hour")},
        {
            "grain": lit("day"),
            "period_label": substring("date_hour", 1, len("yyyy-MM-dd")),
        },
        {"grain": lit("all"), "period_label": lit(ALL)},
    )
    return (
        hourly_stats.select("*", periods)
        .groupBy("content_id", "grain", "period_label")
        .agg(
            F.sum("plays").alias("play_count"),
            F.sum("windows").alias("windows"),
            F.max("peak")["play_count"].alias("peak_count"),
            timestamp_micros(-F.max("peak")["earliness"]).alias("peak_window_end"),
        )
    )
