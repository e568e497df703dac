"""Audience metrics for the lookback window before each alert.

Joining alerts directly to plays would cause a row explosion for hot content IDs. Instead, time is bucketed
into slices of the lookback length. For each slice with an alert, plays from that slice and the previous one
become signed deltas to running totals: one for viewers, and one for plays in each region. Each alert
then reads these running totals as of its timestamp.
"""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_millis,
    when,
)

from viewtide.functions.columns import explode_rows
from viewtide.functions.times import HOUR, MINUTE, to_millis, time_bucket
from viewtide.operators.events import filter_plays
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import preceding_rows_window
from viewtide.session import materialize

_ALERT_KEYS = ("content_id", "window_end")
_SLICE_KEYS = ("content_id", "slice")
_RUNNING_TOTAL_KEYS = (*_SLICE_KEYS, "counts_viewers", "region")
_SLICE_START_SENTINEL = -1
_MAX_SKIPPED_GAPS = 15


def with_recent_audience(
    alerts: DataFrame, events: DataFrame, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Add ``play_count``, ``viewers`` and ``top_region`` computed over ``[window_end - lookback, window_end)``."""
    alert_times = alerts.select(
        *_ALERT_KEYS, time_bucket("window_end", lookback).alias("slice")
    ).distinct()
    plays = materialize(
        get_plays_near_alerts(
            alert_times,
            events.filter(_build_pushdown_filter(alerts, lookback)),
            lookback,
        )
    )
    deltas = (
        _compute_play_deltas(plays, lookback)
        .unionByName(_compute_viewer_deltas(plays, lookback), allowMissingColumns=True)
        .filter(col("after_ms").isNotNull())
        .groupBy(*_RUNNING_TOTAL_KEYS, "after_ms")
        .agg(F.sum("step").alias("step"))
    )
    metric_keys = explode_rows(
        {"counts_viewers": lit(False), "region": col("region")},
        {"counts_viewers": lit(True), "region": lit(None)},
    )
    query_points = alert_times.join(
        plays.select(*_SLICE_KEYS, metric_keys).distinct(), list(_SLICE_KEYS)
    )
    query_points = query_points.withColumn("after_ms", unix_millis("window_end"))
    running_total = F.sum("step").over(
        preceding_rows_window(
            _RUNNING_TOTAL_KEYS, ["after_ms", asc_nulls_first("step")]
        )
    )
    totals = deltas.unionByName(query_points, allowMissingColumns=True).withColumn(
        "level", running_total
    )

    region_sort_key = when(col("region").isNotNull(), struct(-col("level"), "region"))
    audience = (
        totals.filter(col("window_end").isNotNull() & (col("level") > 0))
        .groupBy(*_ALERT_KEYS)
        .agg(
            F.sum(when(~col("counts_viewers"), col("level"))).alias("play_count"),
            F.sum(when(col("counts_viewers"), col("level"))).alias("viewers"),
            F.min(region_sort_key)["region"].alias("top_region"),
        )
    )
    return lookup_join(alerts, audience, _ALERT_KEYS).fillna(
        0, ["play_count", "viewers"]
    )


def _build_pushdown_filter(alerts: DataFrame, lookback: timedelta) -> Column:
    """Build a predicate of literal ``timestamp_ms`` ranges so scans can skip the largest gaps between alerts."""
    end_ms = unix_millis("window_end")
    hourly_bounds = alerts.groupBy(time_bucket("window_end", HOUR)).agg(
        F.min(end_ms) - to_millis(lookback), F.max(end_ms)
    )
    bounds = [(lower, upper) for _, lower, upper in sorted(hourly_bounds.collect())]
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *indices_by_gap[:_MAX_SKIPPED_GAPS], len(bounds)})
    predicates = (
        col("timestamp_ms").between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(splits)
    )
    return reduce(or_, predicates, lit(False))


def get_plays_near_alerts(
    alert_times: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count plays by timestamp, user and region in each alert slice and the previous slice (``is_earlier``)."""
    lookback_slices = explode_rows(
        {"played_in": col("slice"), "is_earlier": lit(False)},
        {"played_in": col("slice") - 1, "is_earlier": lit(True)},
    )
    slice_lookup = alert_times.select(*_SLICE_KEYS, lookback_slices).distinct()
    plays = filter_plays(events).withColumn(
        "played_in", time_bucket("event_time", lookback)
    )
    matched_plays = lookup_join(
        plays, slice_lookup, ["content_id", "played_in"], "inner"
    )
    grouped = matched_plays.groupBy(
        *_SLICE_KEYS, "is_earlier", "timestamp_ms", "user_id_token", "region"
    )
    return grouped.agg(count("*").alias("plays"))


def _explode_deltas(*deltas: tuple[Column, Column | int]) -> Column:
    return explode_rows(
        *(
            {"after_ms": after_ms.cast("long"), "step": lit(delta)}
            for after_ms, delta in deltas
        )
    )


def _compute_play_deltas(plays: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit deltas that count current-slice plays after they occur and previous-slice plays until they expire."""
    start_ms = when(col("is_earlier"), _SLICE_START_SENTINEL).otherwise(
        col("timestamp_ms")
    )
    expiry_ms = when(col("is_earlier"), col("timestamp_ms") + to_millis(lookback))
    deltas = _explode_deltas((start_ms, col("plays")), (expiry_ms, -col("plays")))
    return plays.select(
        *_SLICE_KEYS, lit(False).alias("counts_viewers"), "region", deltas
    )


def _compute_viewer_deltas(plays: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit deltas for the distinct viewer count.

    A user is counted until their last previous-slice play expires, and after their first current-slice play.
    """
    user_bounds = (
        plays.filter(col("user_id_token").isNotNull())
        .groupBy(*_SLICE_KEYS, "user_id_token")
        .agg(
            F.max(
                when(col("is_earlier"), col("timestamp_ms") + to_millis(lookback))
            ).alias("leaves"),
            F.min(when(~col("is_earlier"), col("timestamp_ms"))).alias("returns"),
        )
    )
    deltas = _explode_deltas(
        (when(col("leaves").isNotNull(), _SLICE_START_SENTINEL), 1),
        (col("leaves"), -1),
        (when(col("returns").isNotNull(), greatest("returns", "leaves")), 1),
    )
    return user_bounds.select(*_SLICE_KEYS, lit(True).alias("counts_viewers"), deltas)
