"""Streaming latency SLO monitoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewtide.functions.times import MINUTE, window_end
from viewtide.operators.joins import lookup_join
from viewtide.operators.latency import TARGET_S, evaluate_p99_slo, tally, clean_samples
from viewtide.session import cached
from viewtide.sources.tables import Table
from viewtide.streaming.job import StreamJob

_KEYS = ("endpoint", "window_end")


@dataclass(kw_only=True)
class LatencySloJob(StreamJob):
    """Track whether the exact p99 latency meets the target for each endpoint and minute.

    Late samples are never dropped. Sample counts per latency value are accumulated in a state table, and each
    batch recomputes the SLO results for only the windows it affects.
    """

    verdicts_path: str
    target_s: float = TARGET_S

    @property
    def verdicts(self) -> Table:
        schema = "endpoint string, window_end timestamp, samples bigint, p99_s double, within_target boolean"
        return Table(
            self.spark, self.verdicts_path, schema, keys=_KEYS, cluster_by="window_end"
        )

    @property
    def tallies(self) -> Table:
        return Table(
            self.spark,
            self.state_path("tallies"),
            "endpoint string, window_end timestamp, latency_s double, samples bigint",
            keys=(*_KEYS, "latency_s"),
            accumulate={"samples": F.sum},
            cluster_by="window_end",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        minute_end = window_end("measured_at", MINUTE).alias("window_end")
        return clean_samples(stream).select("endpoint", minute_end, "latency_s")

    def condense(self, batch: DataFrame) -> DataFrame:
        return tally(batch, _KEYS)

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.tallies.write(batch, write_id)
        recent_df = self.tallies.read().filter(
            col("window_end") >= batch.agg(F.min("window_end")).scalar()
        )
        with cached(
            lookup_join(recent_df, batch.select(*_KEYS).distinct(), _KEYS, "left_semi")
        ) as affected_df:
            self.verdicts.write(
                evaluate_p99_slo(affected_df, _KEYS, self.target_s), write_id
            )
