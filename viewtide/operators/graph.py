"""Graph algorithms as iterative joins, with lineage truncated by materializing to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from viewtide.functions.columns import explode_rows
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize, materialize_with_cleanup

_STEPS_PER_CHECKPOINT = 8
_HUB = -1

# The hub retains half of its score each iteration. This self-loop does not change the result, but it
# prevents scores from oscillating in a graph where most nodes have no outgoing edge.
_HUB_SELF_LOOP_SHARE = 0.5


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given edges with ``source``, ``target`` and ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. The algorithm converges
    when the L1 change in scores over one iteration is below ``tolerance``.

    All uniform redistribution is routed through one virtual node, the hub. Each iteration is then a single
    join and sum with no global aggregate, so several iterations can run between checkpoints.
    """
    return materialize_with_cleanup(
        nodes.sparkSession,
        lambda: _run_page_rank(nodes, edges, damping, tolerance, max_iterations),
    )


def _run_page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    vertices = materialize(
        nodes.select("node", monotonically_increasing_id().alias("vertex"))
    )
    node_count = vertices.count()
    if node_count == 0:
        return vertices.select("node", lit(0.0).alias("score"))

    transitions = materialize(_build_transitions(vertices, edges, node_count, damping))
    scores = vertices.select("vertex", lit(1.0 / node_count).alias("score"))
    l1_change = F.sum(F.abs(col("score") - col("previous")))
    total_without_hub = F.sum(when(col("vertex") != _HUB, col("score")))
    for _ in range(0, max_iterations, _STEPS_PER_CHECKPOINT):
        scores = materialize(_propagate_scores(scores, transitions))
        delta, total = scores.agg(l1_change, total_without_hub).first()
        if delta < tolerance:
            return vertices.join(scores, "vertex").select(
                "node", (col("score") / total).alias("score")
            )
    raise RuntimeError(f"PageRank did not converge in {max_iterations} steps")


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``vertex`` to each ``receiver``, including the hub."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    sources = vertices.withColumnRenamed("node", "source").join(
        out_weights, "source", "left"
    )
    indexed_edges = lookup_join(
        lookup_join(edges, sources, ["source"]),
        vertices.toDF("target", "receiver"),
        ["target"],
    )
    edge_transitions = indexed_edges.select(
        "vertex",
        "receiver",
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    vertex = col("vertex")
    hub = lit(_HUB).cast("long")
    teleport_share = when(col("out_weight").isNull(), 1.0).otherwise(1 - damping)
    hub_transitions = sources.select(
        explode_rows(
            {"vertex": vertex, "receiver": hub, "share": teleport_share},
            {
                "vertex": hub,
                "receiver": vertex,
                "share": lit((1 - _HUB_SELF_LOOP_SHARE) / node_count),
            },
        )
    )
    hub_self_loop = vertices.sparkSession.range(1).select(
        hub, hub, lit(_HUB_SELF_LOOP_SHARE)
    )
    return edge_transitions.union(hub_transitions).union(hub_self_loop)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate up to the next checkpoint, returning each vertex's ``score`` and the ``previous`` iteration's score."""
    contribution_cols = [
        col("receiver").alias("vertex"),
        (col("share") * col("score")).alias("score"),
    ]
    total_score = F.sum("score").alias("score")

    def compute_contributions(current_scores: DataFrame) -> DataFrame:
        return lookup_join(
            transitions, current_scores.hint("shuffle_hash"), ["vertex"], "inner"
        ).select(*contribution_cols)

    for _ in range(_STEPS_PER_CHECKPOINT - 1):
        scores = compute_contributions(scores).groupBy("vertex").agg(total_score)
    previous_scores = scores.select("vertex", col("score").alias("previous"))
    combined = compute_contributions(scores).unionByName(
        previous_scores, allowMissingColumns=True
    )
    return combined.groupBy("vertex").agg(
        total_score, F.sum("previous").alias("previous")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable from it, ignoring edge direction.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the longest path.
    """
    stars = materialize_with_cleanup(
        nodes.sparkSession, lambda: _contract_to_stars(edges)
    )
    return nodes.join(stars, "node", "left").select(
        "node", coalesce("lower", "node").alias("component")
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("lower"),
    )
    while True:
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
        if oriented_edges.filter("moved").isEmpty():
            return oriented_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("lower")).agg(
        F.min("lower").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["lower"]).select(
        "node",
        coalesce("least", "lower").alias("lower"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other lower neighbours to that minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    is_rewired = col("lower") != col("least")
    return (
        lookup_join(edges, min_neighbours, ["node"], "inner")
        .select(
            when(is_rewired, col("lower")).otherwise(col("node")).alias("node"),
            col("least").alias("lower"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("node", "lower")
        .agg(bool_or("moved").alias("moved"))
    )
