"""Streaming jobs that enforce privacy budgets on requests for personal data."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros, when

from viewtide.functions.times import SECOND, shift_timestamp
from viewtide.operators.budget import (
    DEFAULT_POLICY,
    BudgetPolicy,
    get_closing_balances,
    ledger,
)
from viewtide.operators.joins import lookup_join
from viewtide.sources.schemas import BUDGET_REQUESTS, REQUEST_FEED
from viewtide.sources.stores import DECISION_SCHEMA, audit_table, balance_table
from viewtide.sources.tables import Table
from viewtide.streaming.clock import micros_to_timestamp
from viewtide.streaming.job import StreamJob
from viewtide.streaming.windows import WindowJob

_REQUEST_KEYS = ["request_id", "user_token", "query_time"]


@dataclass(kw_only=True)
class _BudgetJob(StreamJob):
    audit_path: str
    balances_path: str
    opening_balances: DataFrame | None = None
    policy: BudgetPolicy = DEFAULT_POLICY

    @property
    def audit(self) -> Table:
        return audit_table(self.spark, self.audit_path)

    @property
    def balances(self) -> Table:
        return balance_table(self.spark, self.balances_path)

    def prepare(self) -> None:
        if self.opening_balances is not None:
            self.balances.seed(self.opening_balances)

    def transform(self, stream: DataFrame) -> DataFrame:
        null_token_count = count_if(col("user_token").isNull())
        return stream.observe(
            "feed",
            count("*").alias("requests"),
            null_token_count.alias("requests_without_token"),
        )

    def decide(self, requests: DataFrame, write_id: str) -> None:
        if not self.audit.has_write(write_id):
            self.audit.write(
                ledger(requests, self.policy, self.balances.read()), write_id
            )
        # Balances are derived from the committed decisions, so a failure between the two writes loses no data.
        self.balances.write(
            get_closing_balances(self.audit.rows_written_by(write_id), self.policy),
            write_id,
        )


@dataclass(kw_only=True)
class PrivacyBudgetJob(_BudgetJob):
    """Grant or deny each request against its user's balance, and update the audit trail and balances.

    Batches are processed immediately and sequentially, each in ``query_time`` order. A request that is
    already in the audit table is not charged again. ``opening_balances`` seeds a new balance table.
    """

    def write(self, batch: DataFrame, write_id: str) -> None:
        # A duplicate request keeps its original query_time, so older audit files can be skipped.
        min_query_micros = batch.agg(F.min(unix_micros("query_time"))).first()[0]
        audited = self.audit.read_unmerged().filter(
            col("query_time") >= micros_to_timestamp(min_query_micros)
        )
        self.decide(
            batch.select(*BUDGET_REQUESTS.names)
            .distinct()
            .join(audited, "request_id", "left_anti"),
            write_id,
        )


@dataclass(kw_only=True)
class ReorderingBudgetJob(WindowJob, _BudgetJob):
    """Buffer each request for ``delay`` so that out-of-order requests are processed in ``query_time`` order.

    Every input row is either written to the audit table or quarantined with a ``reason``: ``no_token``, ``repeat``
    (a duplicate of an earlier row) or ``late`` (logged or read after its delay expired). If the feed has no
    ``logged_at`` and ``log_position`` columns, they default to ``query_time`` and ``request_id``.
    """

    set_aside_path: str
    delay: timedelta = 5 * SECOND

    revises = False

    @property
    def audit(self) -> Table:
        return Table(
            self.spark,
            self.audit_path,
            f"{REQUEST_FEED.toDDL()}, {DECISION_SCHEMA}",
            cluster_by="query_time",
        )

    @property
    def set_aside(self) -> Table:
        return Table(
            self.spark, self.set_aside_path, f"{REQUEST_FEED.toDDL()}, reason string"
        )

    @property
    def shares(self) -> Table:
        """State table of buffered requests, where ``window_end`` is the time each request's delay expires."""
        schema = f"{REQUEST_FEED.toDDL()}, window_end timestamp"
        return Table(
            self.spark,
            self.state_path("waiting"),
            schema,
            compact_after=2,
            retain=self._still_waiting,
        )

    def closing(self) -> tuple[timedelta, timedelta]:
        return timedelta(0), timedelta.resolution

    def transform(self, stream: DataFrame) -> DataFrame:
        if "logged_at" not in stream.columns:
            stream = stream.withColumns(
                {"logged_at": col("query_time"), "log_position": col("request_id")}
            )
        return (
            super()
            .transform(stream)
            .withColumns({"shard": lit(0), "received_at": col("logged_at")})
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        deadline = shift_timestamp("query_time", self.delay)
        is_late = deadline <= greatest(
            "logged_at", micros_to_timestamp(self.progress().closed_until)
        )
        classified = batch.withColumn(
            "reason", when(col("user_token").isNull(), "no_token").when(is_late, "late")
        )
        self.set_aside.write(
            classified.filter(col("reason").isNotNull()), f"arrivals-{write_id}"
        )
        super().write(
            classified.withColumn("window_end", when(col("reason").isNull(), deadline)),
            write_id,
        )

    def publish(self, after: int, until: int, write_id: str) -> None:
        ready = self.totals(after, until).drop("window_end")
        first_seen = ready.groupBy(*_REQUEST_KEYS).agg(
            F.min("log_position").alias("first_position")
        )
        ready = lookup_join(ready, first_seen, _REQUEST_KEYS)
        is_first = col("log_position") == col("first_position")
        self.set_aside.write(
            ready.filter(~is_first).withColumn("reason", lit("repeat")), write_id
        )
        self.decide(ready.filter(is_first).drop("first_position"), write_id)

    def _still_waiting(self, requests: DataFrame) -> DataFrame:
        return requests.filter(
            col("window_end") > micros_to_timestamp(self.progress().closed_until)
        )
