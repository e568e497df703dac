"""The graph of viewer transitions between content items."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from viewtide.functions.columns import or_zero
from viewtide.functions.times import MINUTE, shift_timestamp, time_bucket
from viewtide.operators.engagement import MAX_VIEWING_GAP, select_user_actions
from viewtide.operators.graph import connected_components, page_rank
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_next_row
from viewtide.session import materialize


def count_transitions(
    events: DataFrame, longest_gap: timedelta | None = MAX_VIEWING_GAP
) -> DataFrame:
    """Count plays by ``source`` content and the ``target`` content played next, as ``weight``.

    A transition occurs when the user's next play is of different content and within ``longest_gap``.
    Plays without a transition have a null target, so every played content item appears as a source.
    """
    distinct_plays = select_user_actions(events, "play").drop("event_type").distinct()
    plays_with_next = with_next_row(
        distinct_plays,
        ["user_id_token"],
        ["event_time", "content_id"],
        time_bucket("event_time", MINUTE),
    )
    is_transition = col("next.content_id") != col("content_id")
    if longest_gap is not None:
        is_transition &= col("next.event_time") <= shift_timestamp(
            "event_time", longest_gap
        )
    pairs = plays_with_next.groupBy(
        col("content_id").alias("source"),
        when(is_transition, col("next.content_id")).alias("target"),
    )
    return pairs.agg(count("*").alias("weight"))


def _build_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (played content items with their ``moves_out``) and the weighted transition edges."""
    transition_counts = materialize(count_transitions(events))
    is_transition = col("target").isNotNull()
    moves_out = or_zero(F.sum(when(is_transition, col("weight"))))
    nodes = transition_counts.groupBy(col("source").alias("node")).agg(
        moves_out.alias("moves_out")
    )
    return nodes, transition_counts.filter(is_transition)


def rank_content_by_flow(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score content by PageRank over transitions: the share of visits from a viewer who keeps switching content."""
    nodes, edges = _build_graph(events)
    moves_in = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scored = (
        page_rank(nodes, edges, damping)
        .join(nodes, "node")
        .join(moves_in, "node", "left")
    )
    return scored.select(
        col("node").alias("content_id"),
        or_zero("moves_in").alias("moves_in"),
        "moves_out",
        "score",
    )


def group_content_by_flow(
    events: DataFrame, min_transitions: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Group content into connected components over strong edges, each labelled with its smallest content ID.

    An edge is strong if its weight is at least ``min_transitions`` and ``min_share`` of its source's outgoing weight.
    """
    nodes, edges = _build_graph(events)
    strong_edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).filter(
        (col("weight") >= min_transitions)
        & (col("weight") >= min_share * col("moves_out"))
    )
    members = connected_components(nodes, strong_edges).toDF("content_id", "group_id")
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_id"]).select(
        "content_id", "group_id", "group_size"
    )
