"""Latency metrics and SLO evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    length,
    lit,
    percentile_approx,
    when,
)

from viewtide.functions.columns import or_unknown, or_zero
from viewtide.functions.times import MINUTE, time_bucket, utc_day
from viewtide.operators.joins import lookup_join
from viewtide.operators.quantiles import nearest_rank_quantile

TARGET_S = 0.5

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def clean_samples(samples: DataFrame) -> DataFrame:
    """Keep finite, non-negative latencies and replace missing endpoints with "unknown"."""
    # Spark sorts NaN above infinity, so the upper bound removes both.
    valid_samples = samples.filter(
        (col("latency_s") >= 0) & (col("latency_s") < float("inf"))
    )
    return valid_samples.withColumn("endpoint", or_unknown("endpoint"))


def tally(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each latency value per group."""
    return samples.groupBy(*keys, "latency_s").agg(count("*").alias("samples"))


def evaluate_p99_slo(
    latency_counts: DataFrame, keys: Sequence[str], target_s: float = TARGET_S
) -> DataFrame:
    """Compute the exact p99 latency per group and flag whether it is strictly below the target."""
    p99 = nearest_rank_quantile(
        latency_counts, keys, "latency_s", 0.99
    ).withColumnRenamed("quantile", "p99_s")
    return p99.withColumn("within_target", col("p99_s") < target_s)


def evaluate_endpoint_slo(samples: DataFrame, target_s: float = TARGET_S) -> DataFrame:
    return evaluate_p99_slo(
        tally(clean_samples(samples), ["endpoint"]), ["endpoint"], target_s
    )


def summarize_latency_by_load(
    samples: DataFrame, events: DataFrame, target_s: float = TARGET_S
) -> DataFrame:
    """Summarize latency by endpoint and ``load_band`` (events per minute, rounded down to a power of two)."""
    power_of_two = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin(count("*"))) - 1
    )
    load_bands = events.groupBy(time_bucket("received_at", MINUTE).alias("minute")).agg(
        power_of_two.alias("load_band")
    )
    with_minute = clean_samples(samples).withColumn(
        "minute", time_bucket("measured_at", MINUTE)
    )
    with_load = lookup_join(
        tally(with_minute, ["endpoint", "minute"]), load_bands, ["minute"]
    ).fillna(0, ["load_band"])

    keys = ["endpoint", "load_band"]
    latency_counts = with_load.groupBy(*keys, "latency_s").agg(
        F.sum("samples").alias("samples")
    )
    latency_stats = latency_counts.groupBy(*keys).agg(
        (F.sum(col("latency_s") * col("samples")) / F.sum("samples")).alias("mean_s"),
        or_zero(F.sum(when(col("latency_s") >= target_s, col("samples")))).alias(
            "slow_samples"
        ),
    )
    summary = evaluate_p99_slo(latency_counts, keys, target_s).join(latency_stats, keys)
    return summary.select(*keys, "samples", "mean_s", "p99_s", "slow_samples")


def estimate_daily_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per endpoint and day in a single pass using mergeable sketches."""
    estimates = percentile_approx(
        "latency_s",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    grouped_by_day = clean_samples(samples).groupBy(
        "endpoint", utc_day("measured_at").alias("measured_day")
    )
    return grouped_by_day.agg(
        count("*").alias("samples"),
        *(
            estimates[index].alias(f"p{percentile}_s")
            for index, percentile in enumerate(percentiles)
        ),
    )
