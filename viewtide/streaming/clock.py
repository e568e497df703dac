"""Per-shard progress tracking and the resulting watermark that closes windows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_micros

from viewtide.functions.times import to_micros
from viewtide.sources.folders import AtomicFolder
from viewtide.streaming.job import StreamJob

# Epoch microseconds, like all timestamps here, with headroom so that arithmetic does not overflow.
BEGINNING, END = -(2**61), 2**61


class ShardProgress(NamedTuple):
    """Each shard's latest timestamp (``reached``) and the watermark (``closed_until``) after batch ``write_id``."""

    reached: Mapping[int, int]
    closed_until: int = BEGINNING
    write_id: str | None = None


def micros_to_timestamp(epoch_micros: int) -> Column:
    return timestamp_micros(lit(epoch_micros))


def window_ends_within(after: int, until: int) -> Column:
    return (col("window_end") > micros_to_timestamp(after)) & (
        col("window_end") <= micros_to_timestamp(until)
    )


@dataclass(kw_only=True)
class ShardedJob(StreamJob):
    """A job whose watermark follows the slowest shard, unlike Spark's built-in one, which follows the fastest.

    The declared ``shards`` are tracked from the start, and any others from their first message. An idle shard
    stalls the watermark, unless it lags the fastest shard by ``idle_after``.
    """

    shards: Sequence[int] = ()
    idle_after: timedelta | None = None

    def progress(self) -> ShardProgress:
        entries = self._entries()
        if not entries:
            return ShardProgress({})
        shard_times, closed_until, write_id = json.loads(
            self._journal.read_text(entries[-1])
        )
        return ShardProgress(
            {int(shard): micros for shard, micros in shard_times.items()},
            closed_until,
            write_id,
        )

    def advanced(
        self,
        previous: ShardProgress,
        latest: Mapping[int, int],
        delay: timedelta,
        step: timedelta,
    ) -> ShardProgress:
        """Return the progress given the ``latest`` shard timestamps. Windows end every ``step`` and close after ``delay``."""
        shards = {*self.shards, *previous.reached, *latest}
        shard_times = {
            shard: max(
                previous.reached.get(shard, BEGINNING), latest.get(shard, BEGINNING)
            )
            for shard in shards
        }
        slowest = min(shard_times.values())
        if self.idle_after is not None:
            slowest = max(
                slowest, max(shard_times.values()) - to_micros(self.idle_after)
            )
        return ShardProgress(
            shard_times,
            max(
                previous.closed_until,
                (slowest - to_micros(delay)) // to_micros(step) * to_micros(step),
            ),
        )

    def record(self, progress: ShardProgress, write_id: str) -> None:
        """Persist ``progress``. Call this last in a batch, so that a retry sees the previous batch's progress."""
        entries = self._entries()
        sequence_number = int(entries[-1].partition("-")[0]) + 1 if entries else 0
        payload = json.dumps(progress._replace(write_id=write_id)).encode()
        self._journal.publish_file(
            f"{sequence_number:010d}-{write_id}", payload, expendable=True
        )
        for entry in entries:
            self._journal.withdraw(entry)

    @property
    def _journal(self) -> AtomicFolder:
        return AtomicFolder(self.spark, f"{self.checkpoint}/progress")

    def _entries(self) -> list[str]:
        return [name for name in self._journal.names() if name[0].isdigit()]
