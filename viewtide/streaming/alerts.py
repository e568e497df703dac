"""Jobs that consume the alert feed."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.times import MINUTE, SECOND
from viewtide.operators.anomaly_log import build_log_entries
from viewtide.operators.drops import DEFAULT_RULE, DropRule
from viewtide.operators.events import ALLOWED_LATENESS
from viewtide.operators.impact import with_recent_audience
from viewtide.sources.datasets import read_dataset
from viewtide.sources.feeds import Feed, MessageFolder, StartPosition
from viewtide.sources.stores import anomaly_table
from viewtide.sources.tables import Table
from viewtide.streaming.drops import DropAlertJob
from viewtide.streaming.inputs import to_alert_stream
from viewtide.streaming.job import StreamJob, monitor_queries


@dataclass(kw_only=True)
class AlertLogJob(StreamJob):
    """Upsert alerts into the anomaly log, keeping the latest message. Invalid messages are counted and skipped.

    The log is created if missing, and seeded from ``opening_log`` if provided. ``detected_at`` selects the column
    used as each entry's timestamp. Wall-clock time is never used, so replaying the feed is idempotent.
    """

    log_path: str
    opening_log: DataFrame | None = None
    detected_at: Literal["received_at", "window_end"] = "received_at"

    @property
    def log(self) -> Table:
        return anomaly_table(self.spark, self.log_path)

    def prepare(self) -> None:
        self.log.create()
        if self.opening_log is not None:
            self.log.seed(self.opening_log.withColumn("recovered_at", lit(None)))

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_alert_stream(stream)

    def write(self, batch: DataFrame, write_id: str) -> None:
        entries = build_log_entries(batch, self.feed.order, self.detected_at)
        self.log.write(entries.withColumn("recovered_at", lit(None)), write_id)


@dataclass(kw_only=True)
class AlertImpactJob(StreamJob):
    """Store each alert enriched with its content's plays, viewers and top region over the lookback period.

    The event archive at ``archive_path`` is re-listed for each batch, so it can grow while the job runs.
    """

    archive_path: str
    impact_path: str
    lookback: timedelta = 5 * MINUTE

    @property
    def impact(self) -> Table:
        alert_ddl = "message_id bigint, content_id string, window_end timestamp"
        return Table(
            self.spark,
            self.impact_path,
            f"{alert_ddl}, play_count bigint, viewers bigint, top_region string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_alert_stream(stream).select("message_id", "content_id", "window_end")

    def write(self, batch: DataFrame, write_id: str) -> None:
        archive = read_dataset(self.spark, self.archive_path, "playback_events")
        self.impact.write(with_recent_audience(batch, archive, self.lookback), write_id)


@dataclass(kw_only=True)
class DropToLogPipeline:
    """Run the drop detector and the alert logger, which communicate only through a directory of JSON alerts.

    Each job has its own checkpoint, so they can be stopped and resumed independently. The fields
    from ``rule`` onward configure the detector.
    """

    spark: SparkSession
    feed: Feed
    checkpoint: str
    alert_folder: str
    log_path: str
    opening_log: DataFrame | None = None
    rule: DropRule = DEFAULT_RULE
    warm_start: DataFrame | None = None
    lateness: timedelta = ALLOWED_LATENESS
    shards: Sequence[int] = ()
    idle_after: timedelta | None = None
    shard_lag: timedelta = timedelta(0)
    start_at: StartPosition = "earliest"
    state_partitions: int | None = None

    @property
    def detector(self) -> DropAlertJob:
        return DropAlertJob(
            spark=self.spark,
            feed=self.feed,
            checkpoint=f"{self.checkpoint}/detector",
            alerts=MessageFolder(self.alert_folder),
            rule=self.rule,
            warm_start=self.warm_start,
            lateness=self.lateness,
            shards=self.shards,
            idle_after=self.idle_after,
            shard_lag=self.shard_lag,
            start_at=self.start_at,
            state_partitions=self.state_partitions,
        )

    @property
    def logger(self) -> AlertLogJob:
        return AlertLogJob(
            spark=self.spark,
            feed=MessageFolder(self.alert_folder),
            checkpoint=f"{self.checkpoint}/logger",
            log_path=self.log_path,
            opening_log=self.opening_log,
            detected_at="window_end",
        )

    def start(
        self, every: timedelta = 5 * SECOND
    ) -> tuple[StreamingQuery, StreamingQuery]:
        return self.detector.start(every), self.logger.start(every)

    def follow(self, every: timedelta = 5 * SECOND) -> Counter[str]:
        return monitor_queries(*self.start(every))

    def catch_up(self) -> Counter[str]:
        return self.detector.catch_up() + self.logger.catch_up()

    def finish(self) -> Counter[str]:
        return self.detector.finish() + self.logger.catch_up()
