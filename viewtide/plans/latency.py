"""Plans for service latency metrics and SLO checks."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import latency
from viewtide.plans.shared_sql import LATENCY_SAMPLES, P99
from viewtide.session import make_unique_path
from viewtide.sources.datasets import load
from viewtide.streaming.latency import LatencySloJob
from viewtide.streaming.replay import replay


def latency_slo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each endpoint's exact p99 latency against the 500 ms SLO."""
    return latency.evaluate_endpoint_slo(load(spark, data_dir, "latency_samples"))


LATENCY_SLO_CHECK_SQL = f"""
WITH {LATENCY_SAMPLES}
SELECT endpoint, count(*) AS samples, {P99} AS p99_s, p99_s < 0.5 AS within_target
FROM samples GROUP BY endpoint
"""


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each endpoint's latency by incoming event rate."""
    samples = load(spark, data_dir, "latency_samples")
    return latency.summarize_latency_by_load(
        samples, load(spark, data_dir, "playback_events")
    )


LATENCY_UNDER_LOAD_SQL = f"""
WITH {LATENCY_SAMPLES},
loads AS (
    SELECT epoch_us(received_at) // 60000000 AS minute_number, (2 ** floor(log2(count(*))))::BIGINT AS band
    FROM playback_events GROUP BY ALL
)
SELECT endpoint, coalesce(band, 0) AS load_band, count(*) AS samples, avg(latency_s) AS mean_s,
       {P99} AS p99_s, count(*) FILTER (latency_s >= 0.5) AS slow_samples
FROM samples LEFT JOIN loads ON minute_number = epoch_us(measured_at) // 60000000 GROUP BY 1, 2
"""


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per endpoint and day."""
    return latency.estimate_daily_quantiles(load(spark, data_dir, "latency_samples"))


def stream_latency_slo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the samples through the latency job, and return the SLO result per endpoint and minute."""
    path = make_unique_path(spark, "latency", output_dir)
    samples = load(spark, data_dir, "latency_samples")
    return replay(
        LatencySloJob, samples, order_by="measured_at", verdicts_path=path
    ).verdicts.read()


STREAM_LATENCY_SLO_SQL = f"""
WITH {LATENCY_SAMPLES}
SELECT endpoint, make_timestamp((epoch_us(measured_at) // 60000000 + 1) * 60000000) AS window_end,
       count(*) AS samples, {P99} AS p99_s, p99_s < 0.5 AS within_target
FROM samples GROUP BY 1, 2
"""
