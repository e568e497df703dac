"""Detection of drops in play counts against a per-content, time-of-day baseline.

The fixed drop rule fires after every traffic spike and misses both gradual declines and total outages. This
detector compares each minute with the same time of day in the archive instead of with the preceding minutes.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from viewtide.functions.columns import or_zero, explode_rows, integer_divide
from viewtide.functions.times import DAY, HOUR, MINUTE, time_bucket, time_bucket_start
from viewtide.operators.events import filter_plays
from viewtide.session import materialize

_MINUTES_PER_HOUR = HOUR // MINUTE
_HOURS_PER_DAY = DAY // HOUR

# An item's own history for an hour outweighs the service-wide seasonal prior once the prior predicts this many plays.
_SEASONALITY_PRIOR = 2


class MinuteCounts(NamedTuple):
    """The ``plays`` per content item and epoch ``minute``, over an archive's ingestion time range."""

    counts: DataFrame
    first_minute: int
    open_minute: int

    @classmethod
    def of(cls, events: DataFrame) -> "MinuteCounts":
        arrival_minute = time_bucket("received_at", MINUTE)
        first, last = events.agg(
            or_zero(F.min(arrival_minute)), or_zero(F.max(arrival_minute))
        ).first()
        by_minute = filter_plays(events).groupBy(
            "content_id", time_bucket("event_time", MINUTE).alias("minute")
        )
        closed_counts = by_minute.agg(count("*").alias("plays")).filter(
            col("minute").between(first, last - 1)
        )
        return cls(materialize(closed_counts), first, last)

    @classmethod
    def of_tallies(cls, server_counts: DataFrame) -> "MinuteCounts":
        """Sum server-reported counts per content item and ``minute_start``, ignoring non-positive counts."""
        valid_df = server_counts.filter(
            col("content_id").isNotNull() & (col("plays") > 0)
        )
        by_minute = valid_df.groupBy(
            "content_id", time_bucket("minute_start", MINUTE).alias("minute")
        )
        counts = materialize(by_minute.agg(F.sum("plays").alias("plays")))
        first, last = counts.agg(
            or_zero(F.min("minute")), or_zero(F.max("minute"))
        ).first()
        return cls(counts, first, last + 1)

    def before(self, minute: int) -> "MinuteCounts":
        return MinuteCounts(
            self.counts.filter(col("minute") < minute), self.first_minute, minute
        )


def fit_baseline(history: MinuteCounts) -> DataFrame:
    """Estimate each item's ``daily_plays``, and its ``hourly_plays`` and ``plays_before`` per ``hour_of_day``.

    Each day's count is capped at the hour's median plus a noise margin, so that spikes don't inflate the
    baseline. The fewer plays an item has, the more its profile is shrunk towards the service-wide seasonality.
    Each hour uses the minimum level of itself and the adjacent hours, since rising or falling traffic is
    well below the hourly mean for part of the hour.
    """

    def day_index(hour: int) -> Column:
        return floor((hour - col("hour_of_day")) / _HOURS_PER_DAY)

    first_hour = history.first_minute // _MINUTES_PER_HOUR
    last_hour = (history.open_minute - 1) // _MINUTES_PER_HOUR
    days = day_index(last_hour) - day_index(first_hour - 1)
    plays_desc = sort_array(collect_list("plays"), asc=False)
    median = or_zero(get(plays_desc, integer_divide(days, 2).cast("int")))
    outlier_cap = col("median") + 3 * sqrt(col("median") + 1)
    capped_total = aggregate(
        "by_day", lit(0.0), lambda acc, plays: acc + least(plays, outlier_cap)
    )
    hourly = materialize(
        history.counts.groupBy(
            "content_id", integer_divide(col("minute"), _MINUTES_PER_HOUR).alias("hour")
        )
        .agg(F.sum("plays").alias("plays"))
        .groupBy("content_id", _hour_of_day(col("hour")))
        .agg(plays_desc.alias("by_day"), median.alias("median"))
        .select("content_id", "hour_of_day", (capped_total / days).alias("usual"))
    )
    seasonal = hourly.groupBy("hour_of_day").agg(F.sum("usual").alias("total"))
    seasonal = seasonal.select(
        "hour_of_day",
        (col("total") / hourly.agg(F.sum("usual")).scalar()).alias("share"),
    )

    prior_mean = col("daily_plays") * or_zero("share")
    level = (
        prior_mean
        * (or_zero("usual") * days + _SEASONALITY_PRIOR)
        / (prior_mean * days + _SEASONALITY_PRIOR)
    )
    hour_window = Window.partitionBy("content_id").orderBy("hour_of_day")
    full_day_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_level = coalesce(
        lag("level").over(hour_window), F.last("level").over(full_day_window)
    )
    next_level = coalesce(
        lead("level").over(hour_window), F.first("level").over(full_day_window)
    )
    return (
        hourly.groupBy("content_id")
        .agg(F.sum("usual").alias("daily_plays"))
        .withColumn("hour_of_day", explode(lit(list(range(_HOURS_PER_DAY)))))
        .join(hourly, ["content_id", "hour_of_day"], "left")
        .join(broadcast(seasonal), "hour_of_day", "left")
        .withColumn("level", level)
        .withColumn("hourly_plays", least(previous_level, "level", next_level))
        .select(
            "content_id",
            F.sum("hourly_plays").over(full_day_window).alias("daily_plays"),
            "hour_of_day",
            "hourly_plays",
            (F.sum("hourly_plays").over(hour_window) - col("hourly_plays")).alias(
                "plays_before"
            ),
        )
    )


def score_minutes(
    observed: MinuteCounts,
    baseline: DataFrame,
    drop_ratio: float = 0.25,
    threshold: float = 10.0,
) -> DataFrame:
    """Score observed against expected plays per minute for each item in ``baseline``, from its first play on.

    Consecutive minutes without plays form one row, with its length in ``minutes``. ``evidence`` is Page's CUSUM:
    the cumulative log-likelihood ratio that plays have fallen to ``drop_ratio`` times the baseline. A single
    low minute can therefore flag a high-traffic item, while a low-traffic item needs a sustained drop. ``is_drop``
    marks the rows over which the statistic rises to a peak of at least ``threshold``.
    """
    timeline = _build_timeline(observed.counts, baseline, observed.open_minute)
    return _with_drop_scores(timeline, drop_ratio, threshold).select(
        "content_id",
        time_bucket_start("end", MINUTE).alias("window_end"),
        "minutes",
        "play_count",
        F.round("expected_plays", 4).alias("expected_plays"),
        F.round("evidence", 4).alias("evidence"),
        "is_drop",
    )


def alerting_minutes(scores: DataFrame, baseline: DataFrame, since: int) -> DataFrame:
    """Return each content item and ``minute`` covered by a detected drop, starting at ``since``.

    Alerts are suppressed during hours whose baseline is below one play.
    """
    end = time_bucket("window_end", MINUTE)
    drop_minute = explode(sequence(greatest(end - col("minutes"), lit(since)), end - 1))
    minutes = scores.filter(col("is_drop") & (end > since)).select(
        "content_id", drop_minute.alias("minute")
    )
    minutes = minutes.select(
        "*", _hour_of_day(integer_divide(col("minute"), _MINUTES_PER_HOUR))
    )
    monitored_hours = baseline.filter(col("hourly_plays") >= 1)
    return minutes.join(
        monitored_hours, ["content_id", "hour_of_day"], "left_semi"
    ).drop("hour_of_day")


def alert_rate(scores: DataFrame, since: int) -> DataFrame:
    """Return one row with the fraction of minutes flagged, starting at ``since``.

    This is the false alarm rate if the period had no real incidents.
    """
    minutes = greatest(
        least("minutes", time_bucket("window_end", MINUTE) - since), lit(0)
    )
    total = or_zero(F.sum(minutes))
    flagged = or_zero(F.sum(when(col("is_drop"), minutes)))
    rate = try_divide(flagged, total)
    return scores.agg(
        total.alias("judged_minutes"),
        flagged.alias("flagged_minutes"),
        rate.alias("false_alarm_rate"),
    )


def _hour_of_day(hour: Column) -> Column:
    return (hour % _HOURS_PER_DAY).cast("int").alias("hour_of_day")


def _build_timeline(
    counts: DataFrame, baseline: DataFrame, open_minute: int
) -> DataFrame:
    """Return one row per active minute and per zero-play gap up to ``open_minute``, with its expected plays."""
    minute = col("minute")
    hour = integer_divide(minute, _MINUTES_PER_HOUR)
    minute_rate = col("hourly_plays") / _MINUTES_PER_HOUR
    day_offset = integer_divide(hour, _HOURS_PER_DAY) - open_minute // (DAY // MINUTE)
    cumulative_expected = (
        day_offset * col("daily_plays")
        + col("plays_before")
        + minute % _MINUTES_PER_HOUR * minute_rate
    )
    time_window = Window.partitionBy("content_id").orderBy("minute")
    gap_row = {
        "end": minute,
        "minutes": col("silent_minutes"),
        "play_count": lit(0),
        "expected_plays": col("missed_plays"),
    }
    active_row = {
        "end": minute + 1,
        "minutes": lit(1),
        "play_count": col("plays"),
        "expected_plays": minute_rate,
    }
    sentinel_rows = counts.select("content_id", lit(open_minute), lit(0)).distinct()
    return (
        counts.union(sentinel_rows)
        .select("*", _hour_of_day(hour))
        .join(baseline, ["content_id", "hour_of_day"])
        .withColumns(
            {
                "silent_minutes": minute - lag(minute + 1).over(time_window),
                "missed_plays": cumulative_expected
                - lag(cumulative_expected + minute_rate).over(time_window),
            }
        )
        .select("content_id", explode_rows(gap_row, active_row))
        .filter((col("minutes") > 0) & (col("end") <= open_minute))
    )


def _with_drop_scores(
    timeline: DataFrame, drop_ratio: float, threshold: float
) -> DataFrame:
    log_likelihood_ratio = col("play_count") * math.log(drop_ratio) + col(
        "expected_plays"
    ) * (1 - drop_ratio)
    time_window = Window.partitionBy("content_id").orderBy("end")
    # CUSUM is the running sum minus its running minimum, so that minimum identifies each excursion from zero.
    excursion_window = Window.partitionBy("content_id", "lowest")
    peak = F.max("evidence").over(excursion_window)
    at_or_before_peak = (
        F.max("evidence").over(excursion_window.orderBy(desc("end"))) == peak
    )
    is_rising = (col("evidence") > 0) & at_or_before_peak & (peak >= threshold)
    return (
        timeline.withColumn("running", F.sum(log_likelihood_ratio).over(time_window))
        .withColumn("lowest", least(F.min("running").over(time_window), lit(0.0)))
        .withColumn("evidence", col("running") - col("lowest"))
        .withColumn("is_drop", is_rising | (log_likelihood_ratio >= threshold))
    )
