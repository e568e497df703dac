"""Plans for privacy budget accounting and budget-based access control."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from viewtide.operators import budget
from viewtide.operators.personal_data import serve_history
from viewtide.plans.shared_sql import ARCHIVED_EVENTS, to_utc
from viewtide.session import make_unique_path, working_area
from viewtide.sources.datasets import load
from viewtide.sources.schemas import BUDGET_REQUESTS
from viewtide.sources.stores import audit_table
from viewtide.streaming.budget import PrivacyBudgetJob, ReorderingBudgetJob
from viewtide.streaming.replay import replay


def _build_decisions_sql(
    costs: str = "[100000]",
    balances: str = "SELECT '', 0, 0 WHERE false",
    requests: str = "budget_requests",
) -> str:
    """Build the recursive CTEs that grant or deny each user's requests in order.

    Amounts are in millionths of a budget unit, and times are in microseconds.
    """
    return f"""
numbered AS MATERIALIZED (
    SELECT *, epoch_us(query_time) AS at_us,
           row_number() OVER (PARTITION BY user_token ORDER BY query_time, request_id) AS step
    FROM (SELECT DISTINCT * FROM {requests} WHERE user_token IS NOT NULL)
),
walk AS (
    SELECT user_token, cost, 0::BIGINT AS step, false AS granted, balance::BIGINT AS balance,
           expiry::BIGINT AS expiry
    FROM (SELECT DISTINCT user_token FROM numbered)
    LEFT JOIN ({balances}) AS opening(user_token, balance, expiry) USING (user_token),
         unnest({costs}) AS costs(cost)
    UNION ALL
    SELECT user_token, cost, step, available >= cost, available - if(available >= cost, cost, 0),
           if(available >= cost, at_us + 86400000000, expiry)
    FROM (
        SELECT numbered.*, cost, expiry, if(at_us < expiry, balance, 1000000) AS available
        FROM walk JOIN numbered ON numbered.user_token = walk.user_token AND numbered.step = walk.step + 1
    )
),
decisions AS (FROM numbered JOIN walk USING (user_token, step))"""


_AUDIT_ROWS = f"""
SELECT request_id, user_token, {to_utc("query_time")} AS query_time, endpoint, granted,
       if(granted, cost, 0) / 1000000 AS budget_consumed, balance / 1000000 AS remaining
FROM decisions
"""


def budget_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the audit table by evaluating the entire request log, starting each user with a full budget."""
    table = audit_table(
        spark, f"{output_dir or make_unique_path(spark, 'ledger')}/audit"
    )
    with working_area(spark):
        table.replace(budget.ledger(load(spark, data_dir, "budget_requests")))
    return table.read()


BUDGET_LEDGER_SQL = f"WITH RECURSIVE {_build_decisions_sql()} {_AUDIT_ROWS}"


def privacy_budget_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log through the budget job, starting from stored balances, and return its audit table."""
    base_path = make_unique_path(spark, "privacy-budget", output_dir)
    job = replay(
        PrivacyBudgetJob,
        load(spark, data_dir, "budget_requests"),
        order_by="query_time",
        audit_path=f"{base_path}/audit",
        balances_path=f"{base_path}/balances",
        opening_balances=load(spark, data_dir, "budget_balances"),
    )
    return job.audit.read()


_STORED_BALANCES = """
SELECT user_token, if(isfinite(remaining), round(remaining * 1000000), 0), epoch_us(expires_at)
FROM budget_balances"""

PRIVACY_BUDGET_JOB_SQL = (
    f"WITH RECURSIVE {_build_decisions_sql(balances=_STORED_BALANCES)} {_AUDIT_ROWS}"
)


def remaining_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's remaining budget and status as of the latest request in the log."""
    requests = load(spark, data_dir, "budget_requests")
    users = requests.select("user_token").union(
        load(spark, data_dir, "playback_events").select("user_id_token")
    )
    balances = budget.get_closing_balances(budget.ledger(requests))
    return budget.get_budget_status(
        users, balances, as_of=requests.agg(F.max("query_time")).scalar()
    )


REMAINING_BUDGET_SQL = f"""
WITH RECURSIVE {_build_decisions_sql()},
latest AS (FROM decisions QUALIFY step = max(step) OVER (PARTITION BY user_token)),
known AS (SELECT user_token FROM budget_requests UNION SELECT user_id_token FROM playback_events)
SELECT user_token, if(expiry > now_us, balance / 1000000, 1) AS remaining_budget,
       0.1::DOUBLE AS per_query_cost, 1::DOUBLE AS daily_budget,
       CASE WHEN remaining_budget < 0.1 THEN 'exhausted' WHEN remaining_budget < 0.2 THEN 'low' ELSE 'ok' END
           AS status
FROM known LEFT JOIN latest USING (user_token),
     (SELECT max(epoch_us(query_time)) AS now_us FROM budget_requests)
WHERE user_token IS NOT NULL
"""


def gated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's prior events for each granted request, and only global aggregates for each denied one."""
    decisions = budget.ledger(load(spark, data_dir, "budget_requests"))
    return serve_history(decisions, load(spark, data_dir, "playback_events"))


GATED_HISTORY_SQL = f"""
WITH RECURSIVE {_build_decisions_sql()}, {ARCHIVED_EVENTS},
totals AS (
    SELECT event_type, count(timestamp_ms) AS event_count
    FROM unnest(['play', 'pause', 'search', 'click']) AS kinds(event_type)
    LEFT JOIN playback_events USING (event_type) GROUP BY ALL
)
SELECT request_id, 'personal' AS mode, event_id, event_type, content_id, timestamp_ms,
       (timestamp_ms IS NOT NULL)::BIGINT AS event_count
FROM decisions LEFT JOIN events ON user_token = user_id_token AND timestamp_ms * 1000 <= at_us WHERE granted
UNION ALL BY NAME
SELECT request_id, 'aggregate' AS mode, event_type, event_count FROM decisions, totals WHERE NOT granted
"""


def budget_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and users that would be denied under different query costs and renewal policies."""
    return budget.compare_policies(load(spark, data_dir, "budget_requests"))


BUDGET_POLICY_COMPARISON_SQL = f"""
WITH RECURSIVE {_build_decisions_sql(costs="[50000, 100000, 200000]")},
outcomes AS (
    SELECT cost, 'sliding' AS renewal, user_token, granted FROM decisions
    UNION ALL
    SELECT cost, 'calendar', user_token,
           cost * row_number() OVER (PARTITION BY cost, user_token, at_us // 86400000000) <= 1000000
    FROM decisions
)
SELECT cost // 10000 AS cost_percent, renewal, count(*) FILTER (granted) AS granted_requests,
       count(*) FILTER (NOT granted) AS denied_requests,
       count(DISTINCT user_token) FILTER (NOT granted) AS denied_users
FROM unnest([50000, 100000, 200000]) AS costs(cost)
CROSS JOIN unnest(['sliding', 'calendar']) AS renewals(renewal)
LEFT JOIN outcomes USING (cost, renewal) GROUP BY ALL
"""


def stream_budget_out_of_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream a request log that is up to 5 seconds out of order, and return the outcome of every row."""
    base_path = make_unique_path(spark, "reordered-budget", output_dir)
    job = replay(
        ReorderingBudgetJob,
        load(spark, data_dir, "request_feed"),
        order_by="logged_at",
        audit_path=f"{base_path}/audit",
        balances_path=f"{base_path}/balances",
        set_aside_path=f"{base_path}/set_aside",
    )
    decisions = job.audit.read().withColumn(
        "outcome", when(col("granted"), "granted").otherwise("denied")
    )
    skipped_requests = job.set_aside.read().withColumnRenamed("reason", "outcome")
    outcomes = decisions.unionByName(skipped_requests, allowMissingColumns=True)
    return outcomes.select(
        "log_position", *BUDGET_REQUESTS.names, "outcome", "remaining"
    )


STREAM_BUDGET_OUT_OF_ORDER_SQL = f"""
WITH RECURSIVE timed AS (SELECT *, epoch_us(logged_at) - epoch_us(query_time) >= 5000000 AS is_late FROM request_feed),
judged AS (
    SELECT *, CASE WHEN user_token IS NULL THEN 'no_token' WHEN is_late THEN 'late'
                   WHEN log_position > min(log_position) OVER same_request THEN 'repeat' END AS reason
    FROM timed WINDOW same_request AS (PARTITION BY request_id, user_token, query_time, is_late)
), {_build_decisions_sql(requests="(FROM judged WHERE reason IS NULL)")}
SELECT log_position, request_id, user_token, {to_utc("query_time")} AS query_time, endpoint,
       coalesce(reason, if(granted, 'granted', 'denied')) AS outcome, balance / 1000000 AS remaining
FROM judged LEFT JOIN (SELECT log_position, granted, balance FROM decisions) USING (log_position)
"""
