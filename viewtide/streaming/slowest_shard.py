"""One-minute event-time windows that close once every shard's watermark has passed them."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from viewtide.functions.times import MINUTE, shift_timestamp, window_end, window_start
from viewtide.operators.events import ALLOWED_LATENESS, is_play
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import preceding_rows_window
from viewtide.sources.tables import Table
from viewtide.streaming.clock import (
    BEGINNING,
    ShardProgress,
    ShardedJob,
    window_ends_within,
    micros_to_timestamp,
)
from viewtide.streaming.inputs import to_event_stream
from viewtide.streaming.windows import PLAY_COUNTS_SCHEMA

_MINUTE_WINDOW_KEYS = ("content_id", "window_end")


@dataclass(kw_only=True)
class SlowestShardJob(ShardedJob):
    """Publish each minute's play counts once, when the slowest shard's watermark passes it, and record late plays.

    A shard's watermark passes a window on its first event, of any type, timestamped at least ``lateness`` after the
    window end. Stalled or lagging shards therefore lose no plays. Open windows are not closed when the feed ends.
    """

    counts_path: str
    tallies_path: str
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def counts(self) -> Table:
        """The final play counts of closed windows."""
        return Table(
            self.spark, self.counts_path, PLAY_COUNTS_SCHEMA, cluster_by="window_end"
        )

    @property
    def tallies(self) -> Table:
        """Running counts of on-time plays (read before their window closed) and late plays."""
        return Table(
            self.spark,
            self.tallies_path,
            f"{PLAY_COUNTS_SCHEMA}, late_count bigint",
            keys=_MINUTE_WINDOW_KEYS,
            accumulate={"play_count": F.sum, "late_count": F.sum},
            cluster_by="window_end",
        )

    def report(self) -> DataFrame:
        """Return the running counts with the arrival time and shard of each window's closing message, if any."""
        counts_df = self.tallies.read()
        joined_df = lookup_join(
            counts_df, self._closers(counts_df, self.progress()), ["window_end"]
        )
        closing_msg = col("closer")
        closed_at = closing_msg["received_at"].alias("closed_at")
        closed_by = closing_msg["shard"].alias("closed_by")
        return joined_df.select(*counts_df.columns, closed_at, closed_by)

    def transform(self, stream: DataFrame) -> DataFrame:
        events = to_event_stream(stream).filter(col("event_time").isNotNull())
        return events.select(
            "shard",
            struct("received_at", "message_id", "shard").alias("message"),
            window_start(shift_timestamp("event_time", -self.lateness), MINUTE).alias(
                "passed"
            ),
            when(is_play(), col("content_id")).alias("content_id"),
            window_end("event_time", MINUTE).alias("window_end"),
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        previous = self.progress()
        if previous.write_id == write_id:
            return
        shard_watermarks = dict(
            batch.groupBy("shard").agg(unix_micros(F.max("passed"))).collect()
        )
        current = self.advanced(previous, shard_watermarks, timedelta(0), MINUTE)
        self._advances.write(self._advances_in(batch, previous), write_id)

        plays = batch.filter(col("content_id").isNotNull())
        is_late = (col("window_end") <= micros_to_timestamp(previous.closed_until)) | (
            col("message") > col("closer")
        )
        grouped_plays = lookup_join(
            plays, self._closers(plays, current), ["window_end"]
        ).groupBy(*_MINUTE_WINDOW_KEYS)
        late_count = count_if(is_late)
        self.tallies.write(
            grouped_plays.agg(
                (count("*") - late_count).alias("play_count"),
                late_count.alias("late_count"),
            ),
            write_id,
        )
        newly_closed_df = self.tallies.read().filter(
            window_ends_within(previous.closed_until, current.closed_until)
        )
        self.counts.write(newly_closed_df.filter(col("play_count") > 0), write_id)
        self.record(current, write_id)

    @property
    def _advances(self) -> Table:
        """For each past shard watermark, the last message that advanced a shard beyond it."""
        message_type = (
            "struct<received_at: timestamp, message_id: bigint, shard: bigint>"
        )
        return Table(
            self.spark,
            self.state_path("advances"),
            f"window_end timestamp, message {message_type}",
        )

    def _advances_in(self, batch: DataFrame, previous: ShardProgress) -> DataFrame:
        first_messages = batch.groupBy("shard", "passed").agg(
            F.min("message").alias("message")
        )
        prev_watermark = greatest(
            F.max("passed").over(preceding_rows_window(["shard"], ["message"])),
            _get_shard_watermark(previous),
        )
        advances = first_messages.withColumn("window_end", prev_watermark).filter(
            col("passed") > col("window_end")
        )
        return advances.groupBy("window_end").agg(F.max("message").alias("message"))

    def _closers(self, df: DataFrame, progress: ShardProgress) -> DataFrame:
        """Return the ``closer`` of each closed window in ``df``: the message that advanced the last shard past it.

        This is a single pass over minute windows, so its cost scales with the time range rather than event volume.
        """
        closed_windows = (
            df.filter(window_ends_within(BEGINNING, progress.closed_until))
            .select("window_end")
            .distinct()
        )
        timeline = closed_windows.unionByName(
            self._advances.read(), allowMissingColumns=True
        )
        window_spec = preceding_rows_window(
            [col("window_end").isNull()], ["window_end", asc_nulls_first("message")]
        )
        closing_messages = timeline.withColumn(
            "closer", F.max("message").over(window_spec)
        )
        return closing_messages.filter(col("message").isNull()).select(
            "window_end", "closer"
        )


def _get_shard_watermark(progress: ShardProgress) -> Column:
    map_args = [
        lit(value).cast("long") for pair in progress.reached.items() for value in pair
    ]
    watermark_micros = try_element_at(
        create_map(*map_args).cast("map<bigint, bigint>"), "shard"
    )
    return timestamp_micros(coalesce(watermark_micros, lit(BEGINNING)))
