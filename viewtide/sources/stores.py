"""Definitions of the tables maintained by both streaming and batch jobs."""

from pyspark.sql import SparkSession

from viewtide.sources.schemas import (
    ANOMALY_LOG,
    BUDGET_BALANCES,
    BUDGET_REQUESTS,
    EVENT_MESSAGES,
    MINUTE_TRENDING,
    PLAYBACK_EVENTS,
)
from viewtide.sources.tables import FREQUENT_COMPACTION_THRESHOLD, Table

DECISION_SCHEMA = "granted boolean, budget_consumed double, remaining double"


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of decoded events, using the archive schema plus source message metadata."""
    schema = f"message_id bigint, shard bigint, {PLAYBACK_EVENTS.toDDL()}, event_time timestamp"
    return Table(spark, path, schema, merge_after=None)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected messages, stored unmodified with their rejection reason."""
    return Table(spark, path, f"{EVENT_MESSAGES.toDDL()}, reject_reason string")


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of play counts per content item and minute, partitioned by hour.

    ``outcome`` records the result of the latest backfill.
    """
    return Table(
        spark,
        path,
        f"{MINUTE_TRENDING.toDDL()}, outcome string",
        keys=("content_id", "date_hour", "window_end"),
        partition_by=("date_hour",),
    )


def leaderboard_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each content item's score and window end. An older window never overwrites a newer one.

    The leaderboard is written about once a minute and read constantly, so it is compacted into a single snapshot.
    """
    schema = "content_id string, play_count bigint, window_end timestamp"
    return Table(
        spark,
        path,
        schema,
        keys=("content_id",),
        newest_by="window_end",
        compact_after=1,
    )


def anomaly_table(spark: SparkSession, path: str) -> Table:
    """Return the anomaly log table. ``recovered_at`` is set once recovery is detected."""
    return Table(
        spark,
        path,
        f"{ANOMALY_LOG.toDDL()}, recovered_at timestamp",
        keys=("anomaly_id",),
    )


def audit_table(spark: SparkSession, path: str) -> Table:
    """Return the audit table of all decisions on personal data requests, including denials."""
    schema = f"{BUDGET_REQUESTS.toDDL()}, {DECISION_SCHEMA}"
    return Table(spark, path, schema, keys=("request_id",), cluster_by="query_time")


def balance_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each user's remaining privacy budget and its renewal time."""
    return Table(
        spark,
        path,
        BUDGET_BALANCES,
        keys=("user_token",),
        compact_after=FREQUENT_COMPACTION_THRESHOLD,
    )
