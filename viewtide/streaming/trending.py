"""Streaming jobs that update the leaderboards and dashboard metrics."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_union_agg,
    lit,
    unix_micros,
    when,
)

from viewtide.functions.columns import explode_rows
from viewtide.functions.sketches import merged_user_count, user_sketch
from viewtide.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    shift_timestamp,
    window_end,
)
from viewtide.operators.audience import ACTIVE_USER_WINDOW
from viewtide.operators.dashboard import build_live_metrics
from viewtide.operators.events import is_play
from viewtide.operators.history import to_history_rows
from viewtide.operators.trending import build_leaderboard, get_top_n_per_window
from viewtide.sources.stores import leaderboard_table, history_table
from viewtide.sources.tables import Table
from viewtide.streaming.clock import window_ends_within, micros_to_timestamp
from viewtide.streaming.inputs import to_event_stream
from viewtide.streaming.windows import (
    PLAY_COUNTS_SCHEMA,
    EventTimeMinuteJob,
    PlayCountJob,
)

_LEADERBOARD_ENTRY_SCHEMA = (
    "interval_end timestamp, position int, content_id string, play_count bigint"
)


@dataclass(kw_only=True)
class TrendingJob(EventTimeMinuteJob):
    """Count plays per minute and upsert each closed window into the history and leaderboard tables."""

    history_path: str
    board_path: str

    revises = True

    @property
    def history(self) -> Table:
        return history_table(self.spark, self.history_path)

    @property
    def board(self) -> Table:
        return leaderboard_table(self.spark, self.board_path)

    def publish(self, after: int, until: int, write_id: str) -> None:
        counts = self.totals(after, until)
        self.board.write(build_leaderboard(counts), write_id)
        self.history.write(
            to_history_rows(counts).withColumn("outcome", lit(None)), write_id
        )


@dataclass(kw_only=True)
class IntervalLeaderboardJob(PlayCountJob):
    """Overwrite the leaderboard with the most played content of each arrival-time interval that has plays.

    Event time is ignored. Every published leaderboard is also written to an archive table.
    """

    board_path: str
    archive_path: str
    interval: timedelta = 5 * SECOND
    size: int = 100

    revises = True

    @property
    def board(self) -> Table:
        return Table(self.spark, self.board_path, _LEADERBOARD_ENTRY_SCHEMA)

    @property
    def archive(self) -> Table:
        keys = ("interval_end", "position")
        return Table(
            self.spark,
            self.archive_path,
            _LEADERBOARD_ENTRY_SCHEMA,
            keys=keys,
            cluster_by="interval_end",
        )

    def closing(self) -> tuple[timedelta, timedelta]:
        return timedelta(0), self.interval

    def transform(self, stream: DataFrame) -> DataFrame:
        interval_end = when(is_play(), window_end("received_at", self.interval))
        return to_event_stream(stream).withColumn("window_end", interval_end)

    def publish(self, after: int, until: int, write_id: str) -> None:
        ranked_df = get_top_n_per_window(self.totals(after, until), self.size)
        self.archive.write(
            ranked_df.withColumnRenamed("window_end", "interval_end"), write_id
        )
        leaderboards = self.archive.rows_written_by(write_id)
        latest_end = leaderboards.agg(unix_micros(F.max("interval_end"))).first()[0]
        if latest_end is not None:
            self.board.replace(
                leaderboards.filter(
                    col("interval_end") == micros_to_timestamp(latest_end)
                ),
                write_id,
            )


@dataclass(kw_only=True)
class LiveMetricsJob(EventTimeMinuteJob):
    """Write a dashboard row for each closed minute, with its top ten titles and five-minute active user count.

    Users are aggregated into one HLL sketch per minute (null ``content_id``), then merged over a sliding window.
    """

    metrics_path: str

    revises = True

    @property
    def metrics(self) -> Table:
        schema = "tick timestamp, trending array<struct<content_id: string, play_count: bigint>>, active_users bigint"
        return Table(
            self.spark, self.metrics_path, schema, keys=("tick",), cluster_by="tick"
        )

    @property
    def shares(self) -> Table:
        aggregations = {"play_count": F.sum, "sketch": hll_union_agg}
        return replace(
            super().shares,
            schema=f"{PLAY_COUNTS_SCHEMA}, sketch binary",
            accumulate=aggregations,
        )

    def counted(self) -> Column:
        return lit(True)

    def condense(self, batch: DataFrame) -> DataFrame:
        user_row = {
            "counts": lit(True),
            "content_id": lit(None),
            "user": col("user_id_token"),
        }
        play_row = {
            "counts": is_play(),
            "content_id": col("content_id"),
            "user": lit(None),
        }
        exploded = batch.select(
            "shard", "window_end", "received_at", explode_rows(user_row, play_row)
        ).filter("counts")
        return exploded.groupBy("shard", "window_end", "content_id").agg(
            count("content_id").alias("play_count"),
            user_sketch("user").alias("sketch"),
            F.max("received_at").alias("received_at"),
        )

    def publish(self, after: int, until: int, write_id: str) -> None:
        counts = self.totals(after, until).filter(col("content_id").isNotNull())
        active_users = (
            self.totals(after - to_micros(ACTIVE_USER_WINDOW), until)
            .filter(col("content_id").isNull())
            .withColumn("age", explode(lit(list(range(ACTIVE_USER_WINDOW // MINUTE)))))
            .groupBy(
                shift_timestamp("window_end", MINUTE, col("age")).alias("window_end")
            )
            .agg(merged_user_count("sketch").alias("active_users"))
        )
        self.metrics.write(
            build_live_metrics(
                counts, active_users.filter(window_ends_within(after, until))
            ),
            write_id,
        )
