"""Jobs that alert on sharp drops in play counts."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit, posexplode, reverse, struct

from viewtide.functions.times import MINUTE, to_micros
from viewtide.operators.drops import DEFAULT_RULE, DropRule, find_drops, find_silences
from viewtide.operators.messages import encode_alerts
from viewtide.operators.ranking import collect_ranked_list, top_n_per_group
from viewtide.session import materialize
from viewtide.sources.feeds import MessageSink
from viewtide.sources.tables import FREQUENT_COMPACTION_THRESHOLD, Table
from viewtide.streaming.clock import window_ends_within
from viewtide.streaming.windows import EventTimeMinuteJob


@dataclass(kw_only=True)
class DropAlertJob(EventTimeMinuteJob):
    """Publish a JSON alert for every closed minute in which a drop is detected.

    Each batch of closed minutes is appended to the recent counts per content and evaluated by the same code
    as the backfill. If ``drops_path`` is set, drops are also written to a table with their supporting metrics.

    A new checkpoint has no recent counts, so it cannot detect drops in a content's first few minutes. To avoid
    this, pass the stored minute history as ``warm_start``. It is only read on the first start.
    """

    alerts: MessageSink
    drops_path: str | None = None
    warm_start: DataFrame | None = None
    rule: DropRule = DEFAULT_RULE

    revises = False

    @property
    def drops(self) -> Table:
        metrics_ddl = "play_count bigint, history_plays bigint, drop_percent double, stored_windows int"
        return Table(
            self.spark,
            self.drops_path,
            f"content_id string, window_end timestamp, {metrics_ddl}",
        )

    @property
    def recent_counts(self) -> Table:
        """State table of the latest counts per content, newest first. They never expire, even for inactive content."""
        return Table(
            self.spark,
            self.state_path("recent_counts"),
            "content_id string, recent array<struct<play_count: bigint, is_stored: boolean>>",
            keys=("content_id",),
            compact_after=FREQUENT_COMPACTION_THRESHOLD,
        )

    def prepare(self) -> None:
        if self.warm_start is not None:
            stored_counts = self.warm_start.dropna(subset="play_count").withColumn(
                "is_stored", lit(True)
            )
            self.recent_counts.seed(
                self._latest(stored_counts, "window_end", "date_hour")
            )

    def publish(self, after: int, until: int, write_id: str) -> None:
        # Recent counts are written last, so a batch committed there has been fully processed.
        if self.recent_counts.has_write(write_id):
            return
        closed_counts = self.totals(after, until)
        history = (
            self.recent_counts.read()
            .join(closed_counts, "content_id", "left_semi")
            .select("content_id", posexplode(reverse("recent")).alias("place", "entry"))
            .select("content_id", "place", "entry.*")
        )
        # History rows have a null window_end, so they sort first.
        order_by = ("window_end", "place")
        series = closed_counts.withColumn("is_stored", lit(False)).unionByName(
            history, allowMissingColumns=True
        )
        series = materialize(series)
        stored_windows = count_if("is_stored").over(self.rule.history(order_by))
        drops = find_drops(
            series.withColumn("stored_windows", stored_windows), self.rule, order_by
        )
        drops = drops.filter(col("window_end").isNotNull())

        self.alerts.publish(encode_alerts(drops), write_id)
        if self.drops_path:
            self.drops.write(drops, write_id)
        self.recent_counts.write(self._latest(series, *order_by), write_id)

    def _latest(self, series: DataFrame, *order_by: str) -> DataFrame:
        newest_first = [desc(name) for name in order_by]
        latest = top_n_per_group(
            series, ["content_id"], self.rule.history_size - 1, newest_first
        )
        return latest.groupBy("content_id").agg(
            collect_ranked_list(struct("play_count", "is_stored")).alias("recent")
        )


@dataclass(kw_only=True)
class SilenceAlertJob(EventTimeMinuteJob):
    """Alert on the first silent minute of a content that was played in each of the minutes before it.

    The arrival clock closes the silent minute, whether or not the content ever returns.
    """

    alerts_path: str
    steady_minutes: int = 5

    revises = False

    @property
    def alerts(self) -> Table:
        return Table(
            self.spark,
            self.alerts_path,
            "content_id string, window_end timestamp, plays_before bigint",
        )

    def publish(self, after: int, until: int, write_id: str) -> None:
        counts = self.totals(after - to_micros(self.steady_minutes * MINUTE), until)
        self.alerts.write(
            find_silences(counts, self.steady_minutes).filter(
                window_ends_within(after, until)
            ),
            write_id,
        )

    def finish(self) -> Counter[str]:
        """Process the remaining input without flushing open minutes, so the end of the feed raises no false alerts."""
        return self.catch_up()
