"""Build, query and maintain the anomaly log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    last,
    lit,
    reverse,
    struct,
    try_divide,
    unix_micros,
    when,
)

from viewtide.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    format_iso_timestamp,
    to_micros,
    shift_timestamp,
    time_bucket,
    utc_day,
    window_end,
)
from viewtide.operators.drops import DEFAULT_RULE, DropRule
from viewtide.operators.joins import lookup_join
from viewtide.operators.quantiles import nearest_rank_quantile
from viewtide.operators.ranking import top_n, top_n_over_spans, top_n_per_group
from viewtide.session import materialize
from viewtide.sources.schemas import ANOMALY_LOG


def newest_first() -> list[Column]:
    return [desc("detected_at"), asc("anomaly_id")]


def build_log_entries(
    alerts: DataFrame,
    order_by: Sequence[str] = ("message_id",),
    detected_at_col: str = "received_at",
) -> DataFrame:
    """Build one unresolved log entry per anomaly id from its latest decoded alert according to ``order_by``."""
    entry = struct(
        *order_by,
        col(detected_at_col).alias("detected_at"),
        "window_end",
        "content_id",
        "drop_percent"
    )
    latest_alerts = alerts.groupBy("anomaly_id").agg(F.max(entry).alias("last"))
    return latest_alerts.select(
        "anomaly_id", "last.*", lit(False).alias("resolved")
    ).select(*ANOMALY_LOG.names)


def listing(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest anomalies for the dashboard, with ``detected_at`` formatted as an ISO string."""
    return top_n(
        log.filter(col("detected_at").isNotNull()), limit, newest_first()
    ).select(
        "position",
        "anomaly_id",
        "content_id",
        format_iso_timestamp("detected_at").alias("detected_at"),
        "drop_percent",
        "resolved",
    )


def get_recent_anomalies(
    log: DataFrame,
    as_of: Column | None = None,
    lookback: timedelta = HOUR,
    limit: int = 5,
) -> DataFrame:
    """Return the latest anomalies in ``(as_of - lookback, as_of]``, with ``total_recent`` counted before the limit.

    ``as_of`` defaults to the latest ``detected_at`` in the log.
    """
    if as_of is None:
        as_of = log.agg(F.max("detected_at")).scalar()
    recent_anomalies = log.filter(
        (col("detected_at") > shift_timestamp(as_of, -lookback))
        & (col("detected_at") <= as_of)
    )
    total = recent_anomalies.agg(count("*")).scalar()
    latest_anomalies = top_n(recent_anomalies, limit, newest_first())
    return latest_anomalies.select(
        "position", "content_id", "drop_percent", total.alias("total_recent")
    )


def get_recent_anomalies_as_of(
    as_of_times: DataFrame, log: DataFrame, lookback: timedelta = HOUR, limit: int = 5
) -> DataFrame:
    """Return the ``anomaly_ids`` that :func:`get_recent_anomalies` would list as of each distinct ``moment``.

    To avoid joining each timestamp to every anomaly in its lookback window, each minute bucket is scanned once
    in time order, seeded with the latest ``limit`` anomalies from the preceding minutes.
    """
    as_of_times = as_of_times.select(
        "moment", time_bucket("moment", MINUTE).alias("tick")
    ).distinct()
    timestamped = log.filter(col("detected_at").isNotNull()).select(
        "anomaly_id", "detected_at"
    )
    candidates = top_n_per_group(timestamped, ["detected_at"], limit, ["anomaly_id"])
    candidates = candidates.select(
        "anomaly_id", "detected_at", time_bucket("detected_at", MINUTE).alias("tick")
    )

    lookback_ticks = lookback // MINUTE + 1
    candidate_spans = top_n_per_group(
        candidates, ["tick"], limit, newest_first()
    ).select(
        "anomaly_id",
        "detected_at",
        (col("tick") + 1).alias("first_tick"),
        (col("tick") + 1 + lookback_ticks).alias("end_tick"),
    )
    prior_anomalies = top_n_over_spans(
        candidate_spans,
        as_of_times.select("tick").distinct(),
        limit,
        newest_first(),
        lookback_ticks,
    )

    detection_window = Window.partitionBy("tick").orderBy(
        "detected_at", desc("anomaly_id")
    )
    latest_entries = collect_list(struct("detected_at", "anomaly_id")).over(
        detection_window.rowsBetween(1 - limit, 0)
    )
    snapshots = candidates.unionByName(prior_anomalies.drop("position")).withColumn(
        "newest", reverse(latest_entries)
    )

    as_of_window = Window.partitionBy("tick").orderBy(
        coalesce("detected_at", "moment"), desc_nulls_last("anomaly_id")
    )
    recent_entries = F.filter(
        "newest",
        lambda entry: entry["detected_at"] > shift_timestamp("moment", -lookback),
    )
    return (
        snapshots.unionByName(as_of_times, allowMissingColumns=True)
        .withColumn("newest", last("newest", ignorenulls=True).over(as_of_window))
        .filter(col("moment").isNotNull())
        .select(
            "moment",
            coalesce(recent_entries["anomaly_id"], array()).alias("anomaly_ids"),
        )
    )


def find_recovered_anomalies(
    log: DataFrame, counts: DataFrame, rule: DropRule = DEFAULT_RULE
) -> DataFrame:
    """Return the logged anomalies whose content had a later minute with plays and no drop, marked as resolved.

    ``recovered_at`` is the end of the first such minute.
    """
    join_keys = ["content_id", "minute_end"]
    healthy_minutes = counts.withColumn("is_drop", rule.is_drop()).filter(
        ~col("is_drop")
    )
    healthy_minutes = healthy_minutes.select(
        "content_id",
        col("window_end").alias("minute_end"),
        col("window_end").alias("healthy_at"),
    )
    anomalies = log.select(
        *ANOMALY_LOG.names, window_end("window_end", MINUTE).alias("minute_end")
    )
    anomalies = anomalies.dropna(subset=join_keys)

    lookahead_window = Window.partitionBy("content_id").orderBy(desc("minute_end"))
    recoveries = (
        healthy_minutes.unionByName(
            anomalies.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .withColumn("recovered_at", F.min("healthy_at").over(lookahead_window))
        .filter(col("healthy_at").isNull() & col("recovered_at").isNotNull())
    )
    resolved = lookup_join(anomalies, recoveries, join_keys, "inner").withColumn(
        "resolved", lit(True)
    )
    return resolved.select(*ANOMALY_LOG.names, "recovered_at")


def deduplicate(log: DataFrame) -> DataFrame:
    """Deduplicate by content and window, keeping the earliest detection and the row count as ``copies``.

    The result is resolved if any duplicate is. Rows with a null content or window are kept separate by anomaly id.
    """
    fallback_key = when(
        col("content_id").isNull() | col("window_end").isNull(), col("anomaly_id")
    )
    sort_key = struct(
        isnull("detected_at").alias("undated"),
        "detected_at",
        "anomaly_id",
        "drop_percent",
    )
    merged = log.groupBy("content_id", "window_end", fallback_key).agg(
        F.min(sort_key).alias("first"),
        (count_if("resolved") > 0).alias("resolved"),
        count("*").alias("copies"),
    )
    return merged.select("*", "first.*").select(*ANOMALY_LOG.names, "copies")


def summarize_delivery_delays(
    log: DataFrame, target: timedelta = 30 * SECOND
) -> DataFrame:
    """Summarize alert latency (seconds from ``window_end`` to ``detected_at``) and target breaches by window end day.

    Alerts with a null ``detected_at`` are counted as ``unmeasured``. Negative delays are included unchanged.
    """
    delay = (unix_micros("detected_at") - unix_micros("window_end")) / to_micros(SECOND)
    delays = log.dropna(subset="window_end").groupBy(
        utc_day("window_end").alias("alert_day"), delay.alias("delay_s")
    )
    histogram = materialize(delays.agg(count("*").alias("samples")))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("samples")).otherwise(0))

    def compute_quantile(probability: float, output_col: str) -> DataFrame:
        quantiles = nearest_rank_quantile(
            histogram.dropna(), ["alert_day"], "delay_s", probability
        )
        return quantiles.select("alert_day", col("quantile").alias(output_col))

    alert_count = count_where(col("delay_s").isNotNull())
    late_count = count_where(col("delay_s") > target / SECOND)
    daily_stats = histogram.groupBy("alert_day").agg(
        alert_count.alias("alerts"),
        count_where(col("delay_s").isNull()).alias("unmeasured"),
        try_divide(F.sum(col("delay_s") * col("samples")), alert_count).alias("mean_s"),
        F.max("delay_s").alias("max_s"),
        late_count.alias("over_target"),
        try_divide(alert_count - late_count, alert_count).alias("within_share"),
    )
    summary = daily_stats.join(
        compute_quantile(0.5, "p50_s"), "alert_day", "left"
    ).join(compute_quantile(0.99, "p99_s"), "alert_day", "left")
    return summary.select(
        "alert_day",
        "alerts",
        "unmeasured",
        "mean_s",
        "p50_s",
        "p99_s",
        "max_s",
        "over_target",
        "within_share",
    )
