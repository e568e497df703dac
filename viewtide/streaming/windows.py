"""Windowed jobs whose watermark follows the broker arrival time of the slowest shard.

Producer clocks can't drive a watermark: one event dated next year would close every window. Events are therefore
grouped into one-minute event-time windows, but a window closes when *arrival time* passes its end plus the allowed
lateness. Whether an event is late then depends only on that event, so results are deterministic regardless of
batch boundaries and shard interleaving.
"""

import logging
from abc import abstractmethod
from collections import Counter
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from viewtide.functions.times import MINUTE, to_micros, window_end
from viewtide.operators.events import ALLOWED_LATENESS, is_late, is_play
from viewtide.session import working_area
from viewtide.sources.tables import Table
from viewtide.streaming.clock import (
    END,
    ShardProgress,
    ShardedJob,
    window_ends_within,
    micros_to_timestamp,
)
from viewtide.streaming.inputs import to_event_stream

logger = logging.getLogger(__name__)

PLAY_COUNTS_SCHEMA = "content_id string, window_end timestamp, play_count bigint"


@dataclass(kw_only=True)
class WindowJob(ShardedJob):
    """Base job that stores each batch's partial window results and publishes windows as they close.

    ``shard_lag`` keeps windows open longer to allow for out-of-order data within a shard. Rows that arrive for a
    closed window, e.g. from a shard the job didn't wait for, are never lost. If ``revises`` is true, the job
    republishes the window. Otherwise it writes the rows to ``missed`` and logs a warning.
    """

    shard_lag: timedelta = timedelta(0)

    revises: ClassVar[bool]

    @property
    @abstractmethod
    def shares(self) -> Table:
        """The table of partial results, which stores each batch's rows that have a ``window_end``."""

    @abstractmethod
    def closing(self) -> tuple[timedelta, timedelta]:
        """Return the delay from a window's end until it closes, and the interval between window ends."""

    @abstractmethod
    def publish(self, after: int, until: int, write_id: str) -> None:
        """Write the results of the windows that end within the given time range."""

    @property
    def missed(self) -> Table:
        return replace(self.shares, path=self.state_path("missed"))

    def totals(self, after: int, until: int) -> DataFrame:
        return self.shares.read().filter(window_ends_within(after, until))

    def write(self, batch: DataFrame, write_id: str) -> None:
        """Process rows with ``shard`` and ``received_at``. Rows with no ``window_end`` only advance the watermark."""
        previous = self.progress()
        if previous.write_id == write_id:
            return
        bounds = batch.groupBy("shard").agg(
            unix_micros(F.max("received_at")), unix_micros(F.min("window_end"))
        )
        bounds = bounds.collect()
        delay, step = self.closing()
        current = self.advanced(
            previous,
            {shard: latest for shard, latest, _ in bounds},
            delay + self.shard_lag,
            step,
        )
        earliest_end = min((end for *_, end in bounds if end is not None), default=END)

        after = previous.closed_until
        if not previous.reached or (earliest_end <= after and self.revises):
            after = earliest_end - to_micros(step)
        elif earliest_end <= after:
            logger.warning(
                "Rows came for windows that had closed, and are kept in %s",
                self.missed.path,
            )
            self.missed.write(
                batch.filter(col("window_end") <= micros_to_timestamp(after)), write_id
            )
        if earliest_end < END:
            self.shares.write(
                batch.filter(col("window_end") > micros_to_timestamp(after)), write_id
            )
        if previous.closed_until < END and self._is_finished():
            # Defer publishing, since finish() is about to close and publish all remaining windows together.
            current = current._replace(closed_until=min(after, current.closed_until))
        self._close(after, current, write_id)

    def finish(self) -> Counter[str]:
        counters = super().finish()
        progress = self.progress()
        if progress.closed_until < END:
            with working_area(self.spark):
                self._close(
                    progress.closed_until,
                    progress._replace(closed_until=END),
                    f"{self.job_id}_end",
                )
        return counters

    def _close(self, after: int, progress: ShardProgress, write_id: str) -> None:
        if after < progress.closed_until:
            self.publish(after, progress.closed_until, write_id)
        self.record(progress, write_id)


@dataclass(kw_only=True)
class PlayCountJob(WindowJob):
    """Base job that counts plays per content id and window."""

    @property
    def shares(self) -> Table:
        return Table(
            self.spark,
            self.state_path("shares"),
            PLAY_COUNTS_SCHEMA,
            keys=("content_id", "window_end"),
            accumulate={"play_count": F.sum},
            cluster_by="window_end",
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        content_id = when(col("window_end").isNotNull(), col("content_id")).alias(
            "content_id"
        )
        grouped_events = batch.groupBy("shard", "window_end", content_id)
        return grouped_events.agg(
            count("*").alias("play_count"), F.max("received_at").alias("received_at")
        )


@dataclass(kw_only=True)
class EventTimeMinuteJob(PlayCountJob):
    """Base job for one-minute event-time windows that stay open for ``lateness`` after they end."""

    lateness: timedelta = ALLOWED_LATENESS

    def closing(self) -> tuple[timedelta, timedelta]:
        return self.lateness, MINUTE

    def counted(self) -> Column:
        """Return the predicate that selects which on-time events to count."""
        return is_play()

    def transform(self, stream: DataFrame) -> DataFrame:
        late = is_late(self.lateness)
        events = to_event_stream(stream).observe(
            "lateness", count_if(is_play() & late).alias("late_plays")
        )
        return events.withColumn(
            "window_end", when(self.counted() & ~late, window_end("event_time", MINUTE))
        )
