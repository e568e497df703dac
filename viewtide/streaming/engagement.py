"""User engagement jobs: viewing sessions and click-to-play delay."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    last,
    lit,
    sequence,
    session_window,
    struct,
    unix_millis,
    when,
    window,
)

from viewtide.functions.columns import explode_rows, integer_divide
from viewtide.functions.times import (
    MINUTE,
    format_duration,
    to_millis,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
)
from viewtide.operators.engagement import MAX_VIEWING_GAP, select_user_actions
from viewtide.operators.events import is_play
from viewtide.operators.joins import lookup_join
from viewtide.session import get_shuffle_partitions
from viewtide.sources.tables import FREQUENT_COMPACTION_THRESHOLD, Table
from viewtide.streaming.inputs import (
    CLOCK_SKEW_TOLERANCE,
    to_event_stream,
    get_watermark_delay,
    filter_within_clock_tolerance,
)
from viewtide.streaming.job import StreamJob

_SESSION_COLUMNS = ("session_start", "session_end", "event_count", "play_count")

# Large enough that most sessions fit in one slice, small enough to spread a heavy user's titles across tasks.
_SLOTS_PER_SLICE = 8


@dataclass(kw_only=True)
class ViewingSessionJob(StreamJob):
    """Sessionize each user's events and write closed sessions. Inactivity longer than ``gap`` starts a new session.

    Session state has a fixed size regardless of duration. The set of titles played is unbounded, so titles
    are tracked separately, keyed by user and a time bucket (``slot``) of width ``gap``. All of a user's events
    in a bucket belong to one session, and the titles in its buckets are counted when it closes. Only titles
    whose session is still open after their batch are buffered in a state table.
    """

    sessions_path: str
    gap: timedelta = MAX_VIEWING_GAP
    clock_tolerance: timedelta = CLOCK_SKEW_TOLERANCE

    @property
    def sessions(self) -> Table:
        session_ddl = (
            "user_id_token string, session_start timestamp, session_end timestamp"
        )
        metrics_ddl = "event_count bigint, play_count bigint, contents_played bigint"
        return Table(self.spark, self.sessions_path, f"{session_ddl}, {metrics_ddl}")

    @property
    def played_titles(self) -> Table:
        return Table(
            self.spark,
            self.state_path("played_titles"),
            "user_id_token string, slot bigint, content_id string",
            compact_after=FREQUENT_COMPACTION_THRESHOLD,
            retain=self._of_open_sessions,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = filter_within_clock_tolerance(
            to_event_stream(stream), self.clock_tolerance
        ).dropna(subset="user_id_token")
        # Each title and bucket gets its own session window, which closes no later than the enclosing user session.
        event_row = {"counts": lit(True), "slot": lit(None), "content_id": lit(None)}
        title_row = {
            "counts": is_play(),
            "slot": time_bucket("event_time", self.gap),
            "content_id": col("content_id"),
        }
        exploded = events.select(
            "user_id_token",
            "event_time",
            is_play().alias("is_play"),
            explode_rows(event_row, title_row),
        )
        return (
            self.watermarked(
                exploded.filter("counts"),
                "event_time",
                get_watermark_delay(self.clock_tolerance),
            )
            .groupBy(
                "user_id_token",
                "slot",
                "content_id",
                session_window("event_time", format_duration(self.gap)),
            )
            .agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                count("*").alias("event_count"),
                count_if("is_play").alias("play_count"),
            )
            .drop("session_window")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Aggregate a session's title rows into ``contents_played`` if all are in this batch and its first slice."""
        title_window = Window.partitionBy(
            "user_id_token", "slice", "session_start"
        ).orderBy(asc_nulls_last("content_id"))
        unbounded_window = title_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first_slice = col("slice") == time_bucket(
            "session_start", _SLOTS_PER_SLICE * self.gap
        )
        is_complete = is_first_slice & (
            F.sum("title_plays").over(unbounded_window) == col("play_count")
        )
        # The session row has a null content_id, so it ranks immediately after its distinct titles.
        contents_played = when(is_complete, dense_rank().over(title_window) - 1)
        should_keep = when(col("content_id").isNull(), is_first_slice).otherwise(
            col("contents_played").isNull()
        )
        # Each task sorts its rows twice, so double the partition count to halve the rows per task.
        sliced = self._sliced(batch).repartition(
            2 * get_shuffle_partitions(self.spark), "user_id_token", "slice"
        )
        with_counts = self._with_sessions(sliced).withColumn(
            "contents_played", contents_played
        )
        return with_counts.filter(should_keep).drop("slice", "title_plays")

    def write(self, batch: DataFrame, write_id: str) -> None:
        buffered = self.played_titles.read()
        self.played_titles.write(batch.filter(col("session_start").isNull()), write_id)

        is_counted = col("contents_played").isNotNull()
        remaining_sessions = (
            self._with_sessions(
                self._sliced(
                    batch.filter(~is_counted).unionByName(
                        buffered, allowMissingColumns=True
                    )
                )
            )
            .filter(col("session_start").isNotNull())
            .groupBy("user_id_token", *_SESSION_COLUMNS)
            .agg(count_distinct("content_id").alias("contents_played"))
        )
        self.sessions.write(
            batch.filter(is_counted)
            .select(remaining_sessions.columns)
            .union(remaining_sessions),
            write_id,
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Explode each row into every time ``slice`` it overlaps. A session row's ``slot`` is its first bucket."""
        is_title = col("content_id").isNotNull()
        first_bucket = when(is_title, col("slot")).otherwise(
            time_bucket("session_start", self.gap)
        )
        last_bucket = when(is_title, col("slot")).otherwise(
            time_bucket("session_end", self.gap)
        )
        slices = sequence(
            integer_divide(first_bucket, _SLOTS_PER_SLICE),
            integer_divide(last_bucket, _SLOTS_PER_SLICE),
        )
        return df.withColumn("slice", explode(slices)).withColumn("slot", first_bucket)

    def _with_sessions(self, sliced: DataFrame) -> DataFrame:
        """Forward-fill session columns onto title rows, leaving nulls if the session is not in the input."""
        is_title = col("content_id").isNotNull()
        fill_window = Window.partitionBy("user_id_token", "slice").orderBy("slot")
        return (
            sliced.withColumn(
                "latest",
                last(when(~is_title, struct(*_SESSION_COLUMNS)), ignorenulls=True).over(
                    fill_window
                ),
            )
            .withColumn(
                "session",
                when(
                    col("slot") <= time_bucket("latest.session_end", self.gap),
                    col("latest"),
                ),
            )
            .withColumn("title_plays", when(is_title, col("play_count")).otherwise(0))
            .select(
                "user_id_token",
                "slice",
                "slot",
                "content_id",
                "title_plays",
                "session.*",
            )
        )

    def _of_open_sessions(self, titles: DataFrame) -> DataFrame:
        min_bucket_start = titles.agg(
            time_bucket_start(F.min("slot"), self.gap)
        ).scalar()
        sessions = self.sessions.read().filter(col("session_end") >= min_bucket_start)
        last_closed = sessions.groupBy("user_id_token").agg(
            time_bucket(F.max("session_end"), self.gap).alias("closed_slot")
        )
        is_open = col("closed_slot").isNull() | (col("slot") > col("closed_slot"))
        return lookup_join(titles, last_closed, ["user_id_token"]).filter(is_open)


@dataclass(kw_only=True)
class ClickToPlayJob(StreamJob):
    """Write each distinct click with the delay to the user's first play of that content within the ``patience`` timeout.

    A stream-stream join would match every click with every nearby play. Instead, distinct click and play times
    are collected per user, content and short window, so the window length bounds the state size. Plays early
    in a window are also copied to the previous one, so that each window can be processed independently.
    """

    clicks_path: str
    patience: timedelta = 5 * MINUTE
    clock_tolerance: timedelta = CLOCK_SKEW_TOLERANCE

    @property
    def clicks(self) -> Table:
        schema = "user_id_token string, content_id string, clicked_at timestamp, delay_ms bigint"
        return Table(self.spark, self.clicks_path, schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        width = 2 * self.patience
        actions = select_user_actions(
            filter_within_clock_tolerance(
                to_event_stream(stream), self.clock_tolerance
            ),
            "click",
            "play",
        )
        match_start = when(
            is_play(), shift_timestamp("event_time", -self.patience)
        ).otherwise(col("event_time"))
        buckets = explode(
            sequence(time_bucket(match_start, width), time_bucket("event_time", width))
        )
        bucketed = actions.withColumn("slot", buckets).withColumn(
            "slot_start", time_bucket_start("slot", width)
        )
        return (
            self.watermarked(
                bucketed,
                "slot_start",
                get_watermark_delay(self.clock_tolerance) + self.patience,
            )
            .groupBy(
                "user_id_token",
                "content_id",
                window("slot_start", format_duration(width)),
            )
            .agg(
                collect_set(struct("event_time", is_play().alias("is_play"))).alias(
                    "actions"
                )
            )
            .filter(array_contains("actions.is_play", False))
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        group_keys = ["user_id_token", "content_id", "window"]
        lookahead_window = Window.partitionBy(*group_keys).orderBy(desc("event_time"))
        next_play_time = F.min(when(col("is_play"), col("event_time"))).over(
            lookahead_window
        )
        clicks = (
            batch.select(*group_keys, inline("actions"))
            .withColumn(
                "wait_ms", unix_millis(next_play_time) - unix_millis("event_time")
            )
            .filter(~col("is_play"))
            .withColumn(
                "delay_ms",
                when(col("wait_ms") <= to_millis(self.patience), col("wait_ms")),
            )
        )
        self.clicks.write(
            clicks.withColumnRenamed("event_time", "clicked_at"), write_id
        )
