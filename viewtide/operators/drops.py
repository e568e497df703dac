"""Detection and attribution of sharp drops in play counts.

Per-content window functions run over minute counts, so partition size grows with the time range, not with traffic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from viewtide.functions.columns import ColumnOrName, as_column, or_zero, integer_divide
from viewtide.functions.times import (
    MINUTE,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
    window_end,
)
from viewtide.operators.events import SEGMENT_DIMENSIONS, explode_segments, filter_plays
from viewtide.operators.joins import shared


@dataclass(frozen=True)
class DropRule:
    """A window is a drop if its count is under ``ratio_percent`` of its baseline.

    The baseline is the mean of the content's last ``history_size`` windows that had plays, including the
    current one. A full history is required. The comparison uses integer arithmetic, so it is exact.
    """

    history_size: int = 5
    ratio_percent: int = 40

    def __post_init__(self) -> None:
        if self.history_size < 2 or not 0 < self.ratio_percent <= 100:
            raise ValueError(
                "history_size must be 2 or more, and ratio_percent from 1 to 100"
            )

    def history(self, order_by: Sequence[ColumnOrName] = ("window_end",)) -> WindowSpec:
        return (
            Window.partitionBy("content_id")
            .orderBy(*order_by)
            .rowsBetween(1 - self.history_size, 0)
        )

    def is_under_threshold(
        self, count: ColumnOrName, history_plays: ColumnOrName
    ) -> Column:
        return (
            as_column(count) * (100 * self.history_size)
            < as_column(history_plays) * self.ratio_percent
        )

    def is_drop(self, order_by: Sequence[ColumnOrName] = ("window_end",)) -> Column:
        history_window = self.history(order_by)
        has_full_history = F.count("*").over(history_window) == self.history_size
        return has_full_history & self.is_under_threshold(
            "play_count", F.sum("play_count").over(history_window)
        )

    def shortfall(self) -> Column:
        """Return the baseline minus the window's play count, scaled by ``history_size``."""
        return col("history_plays") - col("play_count") * self.history_size

    def exact_percent(self) -> Column:
        return 100 * self.shortfall() / col("history_plays")

    def reported_percent(self) -> Column:
        """Return the drop percentage, rounded half up to one decimal place."""
        history_plays = col("history_plays")
        return (
            integer_divide(2000 * self.shortfall() + history_plays, 2 * history_plays)
            / 10
        )


DEFAULT_RULE = DropRule()


def with_baseline(counts: DataFrame, rule: DropRule = DEFAULT_RULE) -> DataFrame:
    """Add the rolling mean ``baseline`` and ``n_windows``, the number of windows it averages."""
    return counts.withColumns(
        {
            "baseline": avg("play_count").over(rule.history()),
            "n_windows": F.count("*").over(rule.history()).cast("int"),
        }
    )


def find_drops(
    counts: DataFrame,
    rule: DropRule = DEFAULT_RULE,
    order_by: Sequence[ColumnOrName] = ("window_end",),
) -> DataFrame:
    """Return the rows of ``counts`` that are drops, adding ``history_plays`` and ``drop_percent``."""
    flagged = counts.withColumns(
        {
            "history_plays": F.sum("play_count").over(rule.history(order_by)),
            "is_drop": rule.is_drop(order_by),
        }
    )
    return (
        flagged.filter("is_drop")
        .drop("is_drop")
        .withColumn("drop_percent", rule.reported_percent())
    )


def find_outages(
    counts: DataFrame, until: Column, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Drops over clock minutes up to ``until``, with silent minutes counted as zero.

    A baseline so low that a single play would pass raises no alert. Only the few silent minutes right
    after a busy spell can alert, so only those are filled in, and never a content's whole calendar.
    """
    lookback = rule.history_size - 1
    content_window = Window.partitionBy("content_id").orderBy("minute")
    recent_plays = F.sum("play_count").over(content_window.rangeBetween(-lookback, 0))
    gap_minutes = least(
        lead("minute").over(content_window) - col("minute") - 1, lit(lookback)
    )
    active_minutes = counts.withColumn(
        "minute", time_bucket("window_end", MINUTE)
    ).withColumns(
        {
            "first_minute": first("minute").over(content_window),
            "to_fill": or_zero(
                when(rule.is_under_threshold(lit(1), recent_plays), gap_minutes)
            ),
        }
    )
    zero_filled = active_minutes.withColumn(
        "later", explode(sequence(lit(0), "to_fill"))
    ).withColumns(
        {
            "minute": col("minute") + col("later"),
            "play_count": or_zero(when(col("later") == 0, col("play_count"))),
        }
    )
    return (
        zero_filled.withColumns(
            {
                "history_plays": recent_plays,
                "window_end": time_bucket_start("minute", MINUTE),
            }
        )
        .filter(
            (col("minute") - col("first_minute") >= lookback)
            & (col("window_end") <= until)
        )
        .filter(
            rule.is_under_threshold(greatest("play_count", lit(1)), "history_plays")
        )
        .select(
            "content_id",
            "window_end",
            "play_count",
            (col("history_plays") / rule.history_size).alias("baseline"),
            rule.exact_percent().alias("drop_percent"),
        )
    )


def find_silences(counts: DataFrame, min_active_minutes: int = 5) -> DataFrame:
    """Return the end of each empty minute after ``min_active_minutes`` active ones, and their ``plays_before``."""
    content_window = Window.partitionBy("content_id").orderBy("minute")
    trailing_window = content_window.rangeBetween(1 - min_active_minutes, 0)
    has_next_minute = lead("minute").over(content_window).eqNullSafe(col("minute") + 1)
    flagged = counts.withColumn("minute", time_bucket("window_end", MINUTE)).select(
        "content_id",
        shift_timestamp("window_end", MINUTE).alias("window_end"),
        F.sum("play_count").over(trailing_window).alias("plays_before"),
        (
            (F.count("*").over(trailing_window) == min_active_minutes)
            & ~has_next_minute
        ).alias("falls_silent"),
    )
    return flagged.filter("falls_silent").drop("falls_silent")


def find_incidents(counts: DataFrame, rule: DropRule = DEFAULT_RULE) -> DataFrame:
    """Merge each run of consecutive drops into one incident, with the window that cleared it."""
    content_window = Window.partitionBy("content_id").orderBy("window_end")
    flagged = counts.withColumns(
        {
            "history_plays": F.sum("play_count").over(rule.history()),
            "is_drop": rule.is_drop(),
            "next_window_end": lead("window_end").over(content_window),
        }
    )
    return (
        flagged.withColumn(
            "healthy_so_far", count_if(~col("is_drop")).over(content_window)
        )
        .filter("is_drop")
        .groupBy("content_id", "healthy_so_far")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("drops"),
            F.max(rule.exact_percent()).alias("worst_drop_percent"),
            max_by("next_window_end", "window_end").alias("cleared_at"),
        )
        .drop("healthy_so_far")
    )


def explain_drops(events: DataFrame, rule: DropRule = DEFAULT_RULE) -> DataFrame:
    """Attribute each drop's lost plays to regions and to device types.

    A segment that gained plays has a negative ``loss_share``. The shares of a dimension sum to 1.
    """
    minute_end = window_end("event_time", MINUTE).alias("minute_end")
    segment_counts = filter_plays(events).groupBy(
        "content_id", minute_end, *SEGMENT_DIMENSIONS
    )
    segment_counts = shared(
        segment_counts.agg(F.count("*").alias("plays")), "minute_end"
    )
    counts = segment_counts.groupBy("content_id", col("minute_end").alias("window_end"))
    counts = counts.agg(F.sum("plays").alias("play_count"))
    drops = find_drops(
        counts.withColumn("minutes", collect_list("window_end").over(rule.history())),
        rule,
    )
    drop_minutes = drops.select(
        "content_id",
        "window_end",
        rule.shortfall().alias("loss"),
        explode("minutes").alias("minute_end"),
    )
    is_last_minute = col("minute_end") == col("window_end")
    return (
        drop_minutes.join(segment_counts, ["content_id", "minute_end"])
        .select("*", explode_segments())
        .groupBy("content_id", "window_end", "dimension", "segment", "loss")
        .agg(
            or_zero(F.sum(when(is_last_minute, col("plays")))).alias("play_count"),
            F.sum("plays").alias("history_plays"),
        )
        .withColumn("loss_share", rule.shortfall() / col("loss"))
        .drop("loss")
    )


def sweep_rules(
    counts: DataFrame,
    history_sizes: Sequence[int] = (3, 5, 10),
    ratio_percents: Sequence[int] = (20, 40, 60),
) -> DataFrame:
    """Compute the alert volume for every parameter combination, sorting the counts only once."""
    rules = {
        f"alerts_{size}_{ratio}": DropRule(size, ratio)
        for size, ratio in product(history_sizes, ratio_percents)
    }
    per_content = (
        counts.withColumns({name: rule.is_drop() for name, rule in rules.items()})
        .groupBy("content_id")
        .agg(
            F.count("*").alias("windows"),
            *(count_if(name).alias(name) for name in rules),
        )
    )
    volumes = [
        struct(
            lit(rule.history_size).alias("history_size"),
            lit(rule.ratio_percent).alias("ratio_percent"),
            or_zero(
                F.sum(greatest(col("windows") - rule.history_size + 1, lit(0)))
            ).alias("checked_windows"),
            or_zero(F.sum(name)).alias("alerts"),
            count_if(col(name) > 0).alias("alerted_contents"),
        )
        for name, rule in rules.items()
    ]
    return per_content.agg(array(*volumes).alias("volumes")).select(inline("volumes"))
