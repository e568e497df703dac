"""The privacy budget: a quota on each user's requests for personal data.

A budget renews a fixed time after its last *grant*, so every decision depends on the earlier ones and cannot
be derived from calendar days or sessions. Amounts are stored as integer micro-units (millionths), so ten
grants of 0.1 leave exactly zero. This limits access; it adds no noise and is not differential privacy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from viewtide.functions.columns import or_zero, explode_rows, integer_divide
from viewtide.functions.times import DAY, MINUTE, shift_timestamp, time_bucket, utc_day
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import preceding_rows_window
from viewtide.operators.ranking import top_n_per_group
from viewtide.session import cached, materialize, materialize_with_cleanup

# Maximum number of requests collected into one array per user. Up to this size, Spark applies the
# per-group limit before the shuffle.
PAGE_SIZE = 1000

_UNITS = 1_000_000
_ACCOUNT = ("user_token", "cost")
_ORDER = ("query_time", "request_id")
_PLACE = (*_ACCOUNT, "rank")


@dataclass(frozen=True)
class BudgetPolicy:
    """Each granted request deducts ``cost`` from ``budget``, which resets ``renewal`` after the last grant."""

    cost: float = 0.1
    budget: float = 1.0
    renewal: timedelta = DAY

    def __post_init__(self) -> None:
        if not 1 / _UNITS <= self.cost <= self.budget or self.renewal <= timedelta(0):
            raise ValueError(
                "cost must lie between a millionth and the budget, and renewal must be positive"
            )


DEFAULT_POLICY = BudgetPolicy()


def ledger(
    requests: DataFrame,
    policy: BudgetPolicy = DEFAULT_POLICY,
    opening_balances: DataFrame | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Evaluate each user's requests in time order, adding ``granted``, ``budget_consumed`` and ``remaining``.

    Duplicate rows and requests with a null token are dropped. Users missing from
    ``opening_balances`` start with the full budget. Extra input columns are passed through.
    """
    pending = _get_distinct_valid_requests(requests)
    if opening_balances is None:
        pending = pending.withColumns(_empty_balance_columns())
    else:
        initial_state = opening_balances.select(
            "user_token",
            _to_micro_units(col("remaining")).alias("balance"),
            "expires_at",
        )
        pending = lookup_join(pending, initial_state, ["user_token"])

    is_granted = col("available") >= col("cost")
    consumed = or_zero(when(is_granted, col("cost")))
    return _with_available_balance(
        pending, [_to_micro_units(lit(policy.cost))], policy, page_size
    ).select(
        *requests.columns,
        is_granted.alias("granted"),
        (consumed / _UNITS).alias("budget_consumed"),
        ((col("available") - consumed) / _UNITS).alias("remaining"),
    )


def get_closing_balances(
    decisions: DataFrame, policy: BudgetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each user's balance and expiry after their last grant. Denials affect neither."""
    grants_by_user = decisions.filter("granted").groupBy("user_token")
    return grants_by_user.agg(
        max_by("remaining", struct(*_ORDER)).alias("remaining"),
        shift_timestamp(F.max("query_time"), policy.renewal).alias("expires_at"),
    )


def get_budget_status(
    users: DataFrame,
    balances: DataFrame,
    as_of: Column,
    policy: BudgetPolicy = DEFAULT_POLICY,
    low_threshold: float = 0.2,
) -> DataFrame:
    """Return the remaining budget and status of each distinct ``user_token`` at ``as_of``. Consumes no budget."""
    distinct_users = users.select("user_token").dropna().distinct()
    remaining = when(col("expires_at") > as_of, col("remaining")).otherwise(
        policy.budget
    )
    status = (
        when(col("remaining_budget") < policy.cost, "exhausted")
        .when(col("remaining_budget") < low_threshold, "low")
        .otherwise("ok")
    )
    user_budgets = distinct_users.join(balances, "user_token", "left").select(
        "user_token",
        remaining.alias("remaining_budget"),
        lit(float(policy.cost)).alias("per_query_cost"),
        lit(float(policy.budget)).alias("daily_budget"),
    )
    return user_budgets.withColumn("status", status)


def compare_policies(
    requests: DataFrame, cost_percents: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Count grants and denials at each cost, with renewal a day after the last grant or at UTC midnight."""
    costs = {percent: _to_micro_units(lit(percent / 100)) for percent in cost_percents}
    pending = (
        _get_distinct_valid_requests(requests)
        .select("user_token", *_ORDER)
        .withColumns(_empty_balance_columns())
    )
    decisions = _with_available_balance(pending, list(costs.values()), DEFAULT_POLICY)

    daily_requests = integer_divide(count("*"), len(costs))

    def count_daily_grants(cost_percent: int, renewal: str) -> Column:
        cost = costs[cost_percent]
        if renewal == "calendar":
            return least(daily_requests, integer_divide(lit(_UNITS), cost))
        return count_if((col("cost") == cost) & (col("available") >= cost))

    # Use one column per setting rather than separate rows, so each user-day is shuffled once for all settings.
    settings = {
        f"grants_{i}": setting
        for i, setting in enumerate(product(cost_percents, ("sliding", "calendar")))
    }
    user_totals = (
        decisions.groupBy("user_token", utc_day("query_time"))
        .agg(
            daily_requests.alias("requests"),
            *(count_daily_grants(*settings[name]).alias(name) for name in settings),
        )
        .groupBy("user_token")
        .agg(*(F.sum(name).alias(name) for name in ("requests", *settings)))
    )

    def build_outcome(grants_col: str, cost_percent: int, renewal: str) -> Column:
        denials = col("requests") - col(grants_col)
        return struct(
            lit(cost_percent).alias("cost_percent"),
            lit(renewal).alias("renewal"),
            or_zero(F.sum(grants_col)).alias("granted_requests"),
            or_zero(F.sum(denials)).alias("denied_requests"),
            count_if(denials > 0).alias("denied_users"),
        )

    outcomes = array(
        *(build_outcome(name, *setting) for name, setting in settings.items())
    )
    return user_totals.agg(outcomes.alias("outcomes")).select(inline("outcomes"))


def _get_distinct_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("user_token").isNotNull()).distinct()


def _to_micro_units(amount: Column) -> Column:
    """Convert an amount to integer micro-units, or 0 if it is not a finite number."""
    return or_zero((amount.try_cast("decimal(18, 6)") * _UNITS).cast("long"))


def _empty_balance_columns() -> dict[str, Column]:
    return {"balance": lit(0).cast("long"), "expires_at": lit(None).cast("timestamp")}


def _with_available_balance(
    pending: DataFrame,
    costs: Sequence[Column],
    policy: BudgetPolicy,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Replace the opening ``balance`` and ``expires_at`` with the amount ``available`` to each request.

    A user has one account for each of the ``costs``, so the output has one row per request and ``cost``.
    The first page of each account's requests is processed sequentially, which fully covers nearly all accounts.
    The remaining requests of hot accounts are never collected into an array: see :func:`_decide_hot_accounts`.
    """
    extra_cols = [
        name
        for name in pending.columns
        if name not in (*_ACCOUNT, *_ORDER, "balance", "expires_at")
    ]
    pages = materialize(
        _process_first_page(pending, extra_cols, costs, policy, page_size)
    )
    page_decisions = pages.select(*_ACCOUNT, inline(arrays_zip("page", "available")))
    page_decisions = page_decisions.select(*_ACCOUNT, "page.*", "available")

    hot_accounts = pages.filter(size("page") == page_size).select(
        *_ACCOUNT, "page_end", "balance", "expires_at"
    )
    # Caching and counting tells Spark how few hot accounts there are, so it can join them without a shuffle.
    with cached(hot_accounts):
        if hot_accounts.count() == 0:
            return page_decisions
        # Unlike an inner join, a semi join can be pushed below the shuffle that deduplicates requests.
        hot_requests = lookup_join(
            pending.select("user_token", *_ORDER, *extra_cols),
            hot_accounts,
            ["user_token"],
            "semi",
        )
        backlog = lookup_join(hot_requests, hot_accounts, ["user_token"], "inner")
        backlog = backlog.filter(struct(*_ORDER) > col("page_end")).drop("page_end")
        backlog_decisions = materialize_with_cleanup(
            pending.sparkSession,
            lambda: _decide_hot_accounts(backlog, policy).select(
                page_decisions.columns
            ),
        )
    return page_decisions.union(backlog_decisions)


def _decide_hot_accounts(backlog: DataFrame, policy: BudgetPolicy) -> DataFrame:
    """Add the amount ``available`` to each request, in O(log n) passes for a burst spanning n days.

    A budget period starting at a given request grants a known number of requests, and the last grant determines
    where the next period starts. Each request gets a pointer to that next start, as if it began a period itself.
    The actual starts are those reachable from the first request of a burst, which no earlier grant can affect.
    """
    backlog = materialize(backlog)
    is_unexpired = col("query_time") < col("expires_at")
    is_exhausted = is_unexpired & (col("balance") < col("cost"))
    full_budget = _to_micro_units(lit(policy.budget))
    amount = when((col("rank") == 0) & is_unexpired, col("balance")).otherwise(
        full_budget
    )
    ranked = materialize(
        _rank_requests(backlog.filter(~is_exhausted), policy.renewal).withColumn(
            "amount", amount
        )
    )

    max_grants = integer_divide(col("amount"), col("cost"))
    renewals = ranked.select(*_ACCOUNT, "burst", "rank", "renewed_rank")
    renewals = renewals.withColumnsRenamed(
        {"rank": "last_paid", "renewed_rank": "pointer"}
    )
    pointers = ranked.withColumn("last_paid", col("rank") + max_grants - 1)
    pointers = pointers.join(renewals, [*_ACCOUNT, "burst", "last_paid"], "left")
    period_starts = ranked.join(
        _find_reachable(pointers.select(*_PLACE, "pointer", "opens_burst")),
        list(_PLACE),
    )

    # An account has at most one start per renewal period.
    period_length = lead("rank").over(
        Window.partitionBy(*_ACCOUNT).orderBy("rank")
    ) - col("rank")
    period_starts = materialize(
        period_starts.select(*_PLACE, "amount", period_length.alias("length"))
    )
    grants = period_starts.withColumn(
        "earlier", explode(sequence(lit(0), least(max_grants, "length") - 1))
    ).select(
        *_ACCOUNT,
        (col("rank") + col("earlier")).alias("rank"),
        (col("amount") - col("earlier") * col("cost")).alias("available"),
    )
    first_periods = period_starts.filter(col("rank") == 0).drop("rank")
    remainder = when(col("rank") >= col("length"), full_budget).otherwise(
        col("amount")
    ) % col("cost")
    decisions = lookup_join(
        ranked.drop("amount").join(grants, list(_PLACE), "left"),
        first_periods,
        _ACCOUNT,
    )
    return decisions.withColumn(
        "available", coalesce("available", remainder)
    ).unionByName(
        backlog.filter(is_exhausted).withColumn("available", col("balance")),
        allowMissingColumns=True,
    )


def _rank_requests(requests: DataFrame, renewal: timedelta) -> DataFrame:
    """Add each request's ``rank`` within its account, plus ``renewed_rank``, ``burst`` and ``opens_burst``.

    ``renewed_rank`` is the rank of the first request at least ``renewal`` later. A gap of that length sets
    ``opens_burst``, and ``burst`` numbers the bursts. Each request gets a copy (``is_echo``) shifted by one renewal,
    so both ranks are running counts over the same time buckets, which are sorted independently.
    """
    is_shifted = col("is_echo")
    bucket_keys = [*_ACCOUNT, "slice"]
    timeline = requests.withColumn("is_echo", explode(lit([False, True])))
    timeline = timeline.withColumn(
        "moment", shift_timestamp("query_time", renewal, is_shifted.cast("int"))
    )
    timeline = timeline.withColumn("slice", time_bucket("moment", min(renewal, MINUTE)))

    requested_at = when(~is_shifted, col("moment"))
    preceding_buckets = preceding_rows_window(_ACCOUNT, ["slice"])
    renewed_at = shift_timestamp(
        F.max(F.max(requested_at)).over(preceding_buckets), renewal
    )
    opens_burst = F.min(requested_at) >= coalesce(renewed_at, F.min(requested_at))
    buckets = timeline.groupBy(*bucket_keys).agg(
        or_zero(F.sum(count_if(~is_shifted)).over(preceding_buckets)).alias(
            "requests_before"
        ),
        or_zero(F.sum(count_if(is_shifted)).over(preceding_buckets)).alias(
            "echoes_before"
        ),
        opens_burst.alias("opens_burst"),
    )
    buckets = buckets.withColumn(
        "burst",
        count_if("opens_burst").over(Window.partitionBy(*_ACCOUNT).orderBy("slice")),
    )

    preceding_rows = preceding_rows_window(
        bucket_keys, ["moment", desc("is_echo"), "request_id"]
    )
    ranked = timeline.join(buckets, bucket_keys).withColumns(
        {
            "rank": col("requests_before") + count_if(~is_shifted).over(preceding_rows),
            "echo_rank": col("echoes_before")
            + count_if(is_shifted).over(preceding_rows),
        }
    )
    ranked = materialize(ranked)
    renewed_ranks = (
        ranked.filter(is_shifted)
        .select(*_ACCOUNT, "echo_rank", "rank")
        .toDF(*_PLACE, "renewed_rank")
    )
    is_first_in_bucket = col("rank") == col("requests_before")
    return (
        ranked.filter(~is_shifted)
        .join(renewed_ranks, list(_PLACE))
        .select(
            *requests.columns,
            "rank",
            "renewed_rank",
            "burst",
            (col("opens_burst") & is_first_in_bucket).alias("opens_burst"),
        )
    )


def _find_reachable(pointers: DataFrame) -> DataFrame:
    """Return the nodes flagged in the last column and all nodes reachable from them, using pointer doubling."""
    nodes = materialize(pointers.toDF(*_PLACE, "pointer", "is_reached"))
    while not nodes.filter(col("is_reached") & col("pointer").isNotNull()).isEmpty():
        targets = nodes.select(
            *_ACCOUNT, col("rank").alias("pointer"), col("pointer").alias("doubled")
        )
        updates = explode_rows(
            {"rank": col("rank"), "pointer": col("doubled")},
            {"rank": col("pointer"), "pointer": lit(None)},
        )
        expanded = lookup_join(nodes, targets, [*_ACCOUNT, "pointer"]).select(
            *_ACCOUNT, updates, "is_reached"
        )
        active_nodes = expanded.filter(
            col("rank").isNotNull() & (col("is_reached") | col("pointer").isNotNull())
        )
        nodes = materialize(
            active_nodes.groupBy(*_PLACE).agg(
                F.max("pointer").alias("pointer"),
                bool_or("is_reached").alias("is_reached"),
            )
        )
    return nodes.filter("is_reached").select(*_PLACE)


def _process_first_page(
    pending: DataFrame,
    extra_cols: list[str],
    costs: Sequence[Column],
    policy: BudgetPolicy,
    page_size: int,
) -> DataFrame:
    """Return each account's first ``page`` of requests, the amount ``available`` to each, and the final state.

    A user's page is the same at every cost, so it is collected once and then exploded per cost.
    """

    def apply_request(state: Column, request: Column) -> Column:
        is_unexpired = request["query_time"] < state["expires_at"]
        available = when(is_unexpired, state["balance"]).otherwise(
            _to_micro_units(lit(policy.budget))
        )
        is_granted = available >= col("cost")
        renews_at = shift_timestamp(request["query_time"], policy.renewal)
        return struct(
            when(is_granted, available - col("cost"))
            .otherwise(available)
            .alias("balance"),
            when(is_granted, renews_at)
            .otherwise(state["expires_at"])
            .alias("expires_at"),
            concat(state["available"], array(available)).alias("available"),
        )

    initial_state = struct(
        "balance", "expires_at", array().cast("array<bigint>").alias("available")
    )
    return (
        top_n_per_group(pending, ["user_token"], page_size, _ORDER)
        .groupBy("user_token", "balance", "expires_at")
        .agg(
            sort_array(collect_list(struct(*_ORDER, *extra_cols))).alias("page"),
            F.max(struct(*_ORDER)).alias("page_end"),
        )
        .select("*", explode_rows(*({"cost": cost} for cost in costs)))
        .select(
            *_ACCOUNT,
            "page",
            "page_end",
            inline(array(aggregate("page", initial_state, apply_request))),
        )
    )
