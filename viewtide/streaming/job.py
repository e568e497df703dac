"""Base class for streaming jobs: checkpointing, idempotent writes, metrics logging and graceful shutdown."""

import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from viewtide.functions.times import (
    DAY,
    LAST_VALID_MS,
    SECOND,
    format_duration,
    to_millis,
)
from viewtide.session import cached, settings, working_area
from viewtide.sources.feeds import Feed, StartPosition
from viewtide.sources.folders import AtomicFolder

logger = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_END_OF_TIME_MS = LAST_VALID_MS + to_millis(365 * DAY)
_END_MARKER = "marker"
_POLL_SECONDS = 10
_MAX_BATCH_PARTITIONS = 100_000
_START_LOCK = threading.Lock()

# Input volume counters. All other counters track dropped rows and are logged as warnings when nonzero.
_VOLUME_COUNTERS = {"messages", "alert_messages", "requests"}

# Unless the session overrides these, state is stored off-heap and checkpointed incrementally, and
# session windows are merged within each partition first, to avoid shuffling every row of a high-volume user.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Windows are emitted one batch after the watermark advances, so that batch must run even without input.
_REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}


@dataclass(kw_only=True)
class StreamJob(ABC):
    """Base job that reads a feed, transforms it and writes each micro-batch, resumable from ``checkpoint``.

    Spark reruns a micro-batch if the job stopped before committing it. To keep writes idempotent, each batch
    has a write id that is stable across retries, and tables and sinks skip ids they have already written.

    ``start_at`` and ``state_partitions`` are fixed on the first run. The number of state partitions
    defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    feed: Feed
    checkpoint: str
    start_at: StartPosition = "earliest"
    state_partitions: int | None = None

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation, which runs in append mode."""

    @abstractmethod
    def write(self, batch: DataFrame, write_id: str) -> None:
        """Write one micro-batch of :meth:`transform` output. The batch is cached and never empty."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate a micro-batch before it is cached and written. By default, return it unchanged."""
        return batch

    def prepare(self) -> None:
        """Set up the job's tables before each start. This is a no-op by default."""

    def start(self, every: timedelta = 5 * SECOND) -> StreamingQuery:
        """Start the query in the background, using ``every`` as the trigger interval."""
        self._require_unfinished()
        return self._start(processingTime=format_duration(every))

    def follow(self, every: timedelta = 5 * SECOND) -> Counter[str]:
        """Run until the query is stopped or fails, logging its counters for each batch."""
        return monitor_queries(self.start(every))

    def catch_up(self) -> Counter[str]:
        """Process all available input and stop. Open windows stay open for the next run."""
        self._require_unfinished()
        return monitor_queries(self._start(availableNow=True))

    def finish(self) -> Counter[str]:
        """Process the remaining input of a feed that has ended, and finalize all open windows.

        This is safe to retry on failure, but the job can't be resumed from this checkpoint afterwards.
        """
        # Drain any multi-batch backlog first, so that the end marker isn't processed ahead of it.
        needs_catch_up = self.feed.is_rate_limited and not self._is_finished()
        totals = self.catch_up() if needs_catch_up else Counter()
        # Write a new marker on each attempt, since a restarted query runs no batch without new input.
        self._end_of_input.remember(
            f"{_END_MARKER}-{uuid.uuid4().hex}", lambda: "The feed has ended."
        )
        totals.update(monitor_queries(self._start(availableNow=True)))
        return totals

    def watermarked(self, df: DataFrame, column: str, delay: timedelta) -> DataFrame:
        """Apply ``withWatermark`` in a way that lets :meth:`finish` advance the watermark past every window."""
        self._end_of_input.create()
        marker_stream = self.spark.readStream.text(self._end_of_input.path)
        sentinel_df = marker_stream.select(
            timestamp_millis(lit(_END_OF_TIME_MS)).alias(column)
        )
        return df.unionByName(sentinel_df, allowMissingColumns=True).withWatermark(
            column, format_duration(delay)
        )

    def state_path(self, name: str) -> str:
        """Return the path of a state table that is stored in the checkpoint and deleted with it."""
        return f"{self.checkpoint}/tables/{name}"

    @property
    def job_id(self) -> str:
        return AtomicFolder(self.spark, self.checkpoint).remember(
            "job_id", lambda: uuid.uuid4().hex
        )

    @property
    def _end_of_input(self) -> AtomicFolder:
        return AtomicFolder(self.spark, f"{self.checkpoint}/end_of_input")

    def _is_finished(self) -> bool:
        return any(name.startswith(_END_MARKER) for name in self._end_of_input.names())

    def _require_unfinished(self) -> None:
        if self._is_finished():
            raise RuntimeError(
                f"The job at {self.checkpoint} was finished; start anew from another checkpoint"
            )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint = AtomicFolder(self.spark, self.checkpoint)
        job_id = self.job_id
        self.prepare()
        output = self.transform(self.feed.stream(self.spark, self.start_at, checkpoint))
        # A batch that retains its output partitioning misses the cache in a self-join, so the stateful
        # operator runs twice. Coalescing clears the partitioning metadata without a shuffle.
        writer = output.coalesce(_MAX_BATCH_PARTITIONS).writeStream.trigger(**trigger)

        # A query copies the session config at startup, so the overrides are only needed while it starts.
        with _START_LOCK:
            shuffle_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
            state_settings = {
                key: self.spark.conf.get(key, value)
                for key, value in _STATE_STORE_DEFAULTS.items()
            }
            state_settings[_SHUFFLE_PARTITIONS] = str(
                self.state_partitions or shuffle_partitions
            )
            with settings(self.spark, state_settings | _REQUIRED_SETTINGS):
                return writer.foreachBatch(
                    partial(self._write_batch, job_id, shuffle_partitions)
                ).start(
                    queryName=f"{type(self).__name__}-{job_id}",
                    checkpointLocation=f"{self.checkpoint}/stream",
                )

    def _write_batch(
        self, job_id: str, shuffle_partitions: str, batch: DataFrame, batch_id: int
    ) -> None:
        # Stateful queries disable adaptive query execution, but the joins in a write need it to handle skew.
        batch_settings = {
            "spark.sql.adaptive.enabled": "true",
            _SHUFFLE_PARTITIONS: shuffle_partitions,
        }
        with cached(self.condense(batch)) as cached_batch:
            # count() evaluates the whole batch, which Spark needs to commit state even if nothing is written.
            if cached_batch.count() > 0:
                with settings(batch.sparkSession, batch_settings), working_area(
                    self.spark
                ):
                    self.write(cached_batch, f"{job_id}_{batch_id}")


def monitor_queries(*queries: StreamingQuery) -> Counter[str]:
    """Log each micro-batch's counters until any query terminates, then stop the rest and return the totals.

    In addition to job-specific counters, such as rejected messages, ``behind_watermark`` counts the rows Spark
    dropped because they were further out of order than the watermark allows. It should stay at zero.
    """
    totals: Counter[str] = Counter()
    last_logged_batch_ids = {query.id: -1 for query in queries}
    any_terminated = False
    try:
        while not any_terminated:
            any_terminated = any(
                query.awaitTermination(_POLL_SECONDS) for query in queries
            )
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        progress.numInputRows
                        and progress.batchId > last_logged_batch_ids[query.id]
                    ):
                        totals.update(_log_progress(progress))
                        last_logged_batch_ids[query.id] = progress.batchId
    finally:
        for query in queries:
            query.stop()
    return totals


def _log_progress(progress: StreamingQueryProgress) -> Counter[str]:
    dropped_count = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    counters = Counter(behind_watermark=dropped_count)
    for metrics in progress.observedMetrics.values():
        counters.update(metrics.asDict())
    level = logging.INFO if set(+counters) <= _VOLUME_COUNTERS else logging.WARNING
    logger.log(
        level, "%s, batch %d: %s", progress.name, progress.batchId, dict(counters)
    )
    return counters
