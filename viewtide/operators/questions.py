"""Route the assistant's logged questions to tools and attach the tool results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, count, lit, when

from viewtide.functions.columns import or_unknown, or_zero
from viewtide.functions.times import MINUTE, window_start
from viewtide.operators import anomaly_log
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import collect_ranked_list
from viewtide.operators.trending import get_leaderboard_top_n, get_top_n_per_window

FETCH_TRENDING = "fetch_trending"
DETECT_ANOMALY = "detect_anomaly"


class Route(NamedTuple):
    intent: str
    tool: str
    keywords: tuple[str, ...]


# The tool and keywords for each intent, in order of precedence.
ROUTES = (
    Route(FETCH_TRENDING, "query_metrics", ("trending", "top")),
    Route(DETECT_ANOMALY, "detect_anomaly", ("anomaly", "drop")),
)


def with_route(questions: DataFrame, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Add the ``intent`` and ``tool`` of the first route with a keyword match in ``query_text``.

    Keywords match as substrings, so "top" matches "stop". The intent defaults to "unknown" if nothing matches.
    """

    def matches_route(route: Route) -> Column:
        return col("query_text").rlike(
            "(?i)" + "|".join(rf"\Q{keyword}\E" for keyword in route.keywords)
        )

    intent = or_unknown(
        coalesce(*(when(matches_route(route), route.intent) for route in routes))
    )
    tool = coalesce(
        *(when(col("intent") == route.intent, route.tool) for route in routes)
    )
    return questions.withColumn("intent", intent).withColumn("tool", tool)


def get_current_evidence(leaderboard: DataFrame, log: DataFrame) -> DataFrame:
    """Return the current tool results by intent: the leaderboard's top 10 and 5 recent anomalies (at most 15 rows)."""
    trending = get_leaderboard_top_n(leaderboard).withColumn(
        "intent", lit(FETCH_TRENDING)
    )
    anomalies = (
        anomaly_log.get_recent_anomalies(log)
        .drop("total_recent")
        .withColumn("intent", lit(DETECT_ANOMALY))
    )
    return trending.unionByName(anomalies, allowMissingColumns=True)


def attach_current_evidence(
    questions: DataFrame, leaderboard: DataFrame, log: DataFrame
) -> DataFrame:
    """Join questions to the current evidence by intent. Unmatched questions get one row with ``position`` 0."""
    joined = with_route(questions).join(
        broadcast(get_current_evidence(leaderboard, log)), "intent", "left"
    )
    return joined.select(
        "question_id",
        "intent",
        "tool",
        or_zero("position").alias("position"),
        "content_id",
        "play_count",
        "drop_percent",
    )


def attach_past_evidence(
    questions: DataFrame, counts: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each question's ``evidence_ids``: the trending content IDs or anomaly IDs as of ``asked_at``."""
    routed = with_route(questions).select(
        "question_id",
        "intent",
        when(col("intent") == FETCH_TRENDING, window_start("asked_at", MINUTE))
        .otherwise(col("asked_at"))
        .alias("moment"),
    )
    trending = (
        get_top_n_per_window(counts, 10)
        .groupBy(lit(FETCH_TRENDING).alias("intent"), col("window_end").alias("moment"))
        .agg(collect_ranked_list("content_id").alias("evidence_ids"))
    )
    anomalies = anomaly_log.get_recent_anomalies_as_of(
        routed.filter(col("intent") == DETECT_ANOMALY), log
    ).select(
        lit(DETECT_ANOMALY).alias("intent"),
        "moment",
        col("anomaly_ids").alias("evidence_ids"),
    )
    joined = lookup_join(routed, trending.unionByName(anomalies), ["intent", "moment"])
    return joined.select(
        "question_id", "intent", coalesce("evidence_ids", array()).alias("evidence_ids")
    )


def compute_routing_confusion_matrix(
    questions: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Count labelled questions by true and routed intent. On the diagonal, the shares are recall and precision."""
    confusion_matrix = (
        with_route(questions.filter(col("reviewed_intent").isNotNull()), routes)
        .groupBy("reviewed_intent", col("intent").alias("routed_intent"))
        .agg(count("*").alias("questions"))
    )

    def normalize_by(intent_col: str) -> Column:
        return col("questions") / F.sum("questions").over(
            Window.partitionBy(intent_col)
        )

    return confusion_matrix.withColumns(
        {
            "share_of_reviewed": normalize_by("reviewed_intent"),
            "share_of_routed": normalize_by("routed_intent"),
        }
    )
