"""Per-minute count jobs that handle late and duplicate events differently from the trending job."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, when, window

from viewtide.functions.times import (
    MINUTE,
    format_duration,
    shift_timestamp,
    window_end,
    window_start,
)
from viewtide.operators.events import ALLOWED_LATENESS, is_late, is_play, filter_plays
from viewtide.operators.joins import lookup_join
from viewtide.sources.tables import FREQUENT_COMPACTION_THRESHOLD, Table
from viewtide.streaming.inputs import (
    CLOCK_SKEW_TOLERANCE,
    to_event_stream,
    get_watermark_delay,
    filter_within_clock_tolerance,
)
from viewtide.streaming.job import StreamJob

_MINUTE_KEYS = ("content_id", "window_end")


@dataclass(kw_only=True)
class ShardWatermarkJob(StreamJob):
    """Count plays per minute using a per-shard event-time watermark, and count late plays separately.

    A play is late if an earlier message of any type in its shard has an event time at least ``lateness``
    past the end of the play's minute. Spark's built-in watermark is shared by all shards and advances only
    between micro-batches, so each shard's watermark is stored in a table instead.
    """

    counts_path: str
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def counts(self) -> Table:
        return Table(
            self.spark,
            self.counts_path,
            "content_id string, window_end timestamp, play_count bigint, late_count bigint",
            keys=_MINUTE_KEYS,
            accumulate={"play_count": F.sum, "late_count": F.sum},
            cluster_by="window_end",
        )

    @property
    def progress(self) -> Table:
        """State table holding the end of each shard's last closed minute."""
        return Table(
            self.spark,
            self.state_path("progress"),
            "shard bigint, closed_until timestamp",
            keys=("shard",),
            accumulate={"closed_until": F.max},
            compact_after=FREQUENT_COMPACTION_THRESHOLD,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = to_event_stream(stream).filter(col("event_time").isNotNull())
        return events.select(
            "shard",
            struct(*self.feed.order).alias("message"),
            window_start(shift_timestamp("event_time", -self.lateness), MINUTE).alias(
                "closed_until"
            ),
            when(is_play(), col("content_id")).alias("content_id"),
            window_end("event_time", MINUTE).alias("window_end"),
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        plays = batch.filter(col("content_id").isNotNull())
        was_closed = col("closed_earlier") | (
            col("message") > col("closed_by")
        ).eqNullSafe(True)
        counts = (
            lookup_join(plays, self._closing_messages(batch), ["shard", "window_end"])
            .groupBy(*_MINUTE_KEYS)
            .agg(
                count_if(~was_closed).alias("play_count"),
                count_if(was_closed).alias("late_count"),
            )
        )
        # Write progress last, so that a retry sees the previous batch's progress.
        self.counts.write(counts, write_id)
        self.progress.write(
            batch.groupBy("shard").agg(F.max("closed_until").alias("closed_until")),
            write_id,
        )

    def _closing_messages(self, batch: DataFrame) -> DataFrame:
        """For each shard and minute, find whether an earlier batch closed it or which message first closes it.

        The window functions run over each shard's minutes, which avoids sorting its messages.
        """
        markers = (
            batch.select("shard", "closed_until", "message", lit(False))
            .toDF("shard", "window_end", "message", "is_earlier")
            .union(batch.select("shard", "window_end", lit(None), lit(False)))
            .union(
                self.progress.read().select(
                    "shard", "closed_until", lit(None), lit(True)
                )
            )
        )
        lookahead_window = Window.partitionBy("shard").orderBy(desc("window_end"))
        return markers.groupBy("shard", "window_end").agg(
            F.min(F.min("message")).over(lookahead_window).alias("closed_by"),
            F.max(F.max("is_earlier")).over(lookahead_window).alias("closed_earlier"),
        )


@dataclass(kw_only=True)
class LateCorrectionJob(StreamJob):
    """Publish per-minute counts immediately and update them for late plays, with no limit on lateness.

    ``first_count`` is the count excluding late plays. Windows never close, so streaming state would
    grow without bound. Instead, each batch upserts partial counts for the minutes it contains, and the
    table sums them.
    """

    history_path: str
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def history(self) -> Table:
        metrics_ddl = (
            "first_count bigint, play_count bigint, last_received_at timestamp"
        )
        return Table(
            self.spark,
            self.history_path,
            f"content_id string, window_end timestamp, {metrics_ddl}",
            keys=_MINUTE_KEYS,
            accumulate={
                "first_count": F.sum,
                "play_count": F.sum,
                "last_received_at": F.max,
            },
            cluster_by="window_end",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_plays(to_event_stream(stream)).select(
            "content_id", "event_time", "received_at"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            "content_id", window_end("event_time", MINUTE).alias("window_end")
        ).agg(
            count_if(~is_late(self.lateness)).alias("first_count"),
            count("*").alias("play_count"),
            F.max("received_at").alias("last_received_at"),
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.history.write(batch, write_id)


@dataclass(kw_only=True)
class DistinctPlaysJob(StreamJob):
    """Count deduplicated plays per minute, along with the number of duplicates.

    Duplicates share an id, content and timestamp; plays without an id are never deduplicated. The job uses a
    windowed aggregation which, unlike ``dropDuplicates``, combines bursts of duplicates before the shuffle.
    """

    counts_path: str
    clock_tolerance: timedelta = CLOCK_SKEW_TOLERANCE

    @property
    def counts(self) -> Table:
        schema = "content_id string, window_end timestamp, play_count bigint, duplicates bigint"
        return Table(self.spark, self.counts_path, schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        plays = filter_within_clock_tolerance(
            to_event_stream(stream), self.clock_tolerance
        ).filter(is_play())
        dedup_key = when(
            col("event_id") != "", struct("event_id", "timestamp_ms")
        ).alias("identity")
        distinct_plays = when(col("identity").isNull(), col("copies")).otherwise(1)
        return (
            self.watermarked(
                plays, "event_time", get_watermark_delay(self.clock_tolerance)
            )
            .groupBy(
                window("event_time", format_duration(MINUTE)), "content_id", dedup_key
            )
            .agg(count("*").alias("copies"))
            .select(
                "content_id",
                col("window.end").alias("window_end"),
                "copies",
                distinct_plays.alias("plays"),
            )
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        counts = batch.groupBy(*_MINUTE_KEYS).agg(
            F.sum("plays").alias("play_count"),
            F.sum(col("copies") - col("plays")).alias("duplicates"),
        )
        self.counts.write(counts, write_id)
